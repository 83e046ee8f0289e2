"""Secrets in texts, found by pattern and confirmed by a random forest.

Candidates are private key blocks, long unbroken runs of letters and digits, every value
assigned to a credential's name, and passwords in URLs and commands. Most of them in real text are checksums, ids,
paths, words or code. A forest tells them apart by the candidate's
length, how often it changes between kinds of characters, how much of it common words
cover, whether it has the form of a known kind of token, and the words and path beside it. It learns from labelled findings: a table
with the columns ``before``, ``candidate``, ``after`` and ``label``.

Everything runs as DataFrame functions inside the JVM. Null and empty texts have no
findings. A candidate that occurs twice in a text gives two findings. Repeated rows
are scanned one by one, and an empty table gives an empty result. Other columns are
kept by ``redact_secrets``, whatever their names, and not read by ``find_secrets``. The
time for a text grows in proportion to its length and its candidates, give or take the
square root of their number. A run counts as a candidate if it has a letter and a digit
among its first 65 characters; a key block may have up to 20,000.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SIDE = 40
_REDACTED = "[secret]"
# Words that stand beside credentials, and words that stand beside harmless runs.
_CREDENTIAL = "token|secret|passw|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i))|bearer|credential|client.?key"
_HARMLESS = "commit|checksum|sha-?[0-9]|md5|digest|hash|uuid|guid|revision|build|version|etag|example|sample|dummy|placeholder|serial|order|invoice|part|item|model|sku|article"
_SIGN = "[\"'`]?\\s{0,3}(?:=>|[:=]{1,2})\\s{0,3}"
_NAMED = f"(?i:{_CREDENTIAL})[A-Za-z0-9_.-]{{0,32}}{_SIGN}[\"'`]?"
# What stands between quotes, or else everything up to white space, closing marks or the next URL parameter.
_VALUE = r"""(?:(?<=")[^"\r\n]+(?=")|(?<=')[^'\r\n]+(?=')|(?<=`)[^`\r\n]+(?=`)|(?![\s"'`]|(?<=[:=])[:=>])(?:(?!&[A-Za-z0-9_.-]{1,64}=|[,;.)\]}>"'`]{1,8}(?:\s|\z))\S)+)"""
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:]{0,255}:)[^\s/?#]+(?=@)"
_FLAG_PASSWORD = r"(?<=\s-p)(?<=(?:mysql|mysqldump|mysqladmin|mariadb)[^\r\n]{0,100}\s-p)[^\s-]\S*"
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[\s\S]{1,20000}?-----END [A-Z ]{0,40}PRIVATE KEY-----"
# How tokens of widely used services begin, and private keys.
_KNOWN_FORM = r"^(?:-----BEGIN |xox[a-z]-|gh[opsu]_|github_pat_|glpat-|AKIA[0-9A-Z]|ASIA[0-9A-Z]|AIza|[rs]k_live_|[rs]k_test_|sk-|SG[.]|hf_|npm_|eyJ[A-Za-z0-9_-]{8})"
# A run of 16 or more characters with a digit and a letter.
_RUN = r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]{0,64}[0-9])(?=[0-9_+/.-]{0,64}[A-Za-z])[A-Za-z0-9_+/.-]{15,}[A-Za-z0-9]={0,2}"
# The first looks behind are quick and spare the last one at most places.
_CANDIDATE = f"(?:{_KEY_BLOCK}|{_URL_PASSWORD}|{_FLAG_PASSWORD}|(?<=[:=>\\s\"'`])(?<=[:=>]\\s{{0,3}}[\"'`]?)(?<={_NAMED}){_VALUE}|{_RUN})"
_LONG = 16
# Candidates whose lengths are added up together.
_BLOCK = 256
# Common parts of words in identifiers, paths and prose.
_DICTIONARY = "example|config|default|version|service|server|client|image|index|page|file|data|user|test|main|home|http|html|json|www|com|org|net|the|and|ing|tion|ment|able|ess|ver|con|pro|pre|lib|src|usr|bin|var|log|tmp|doc"
FEATURES = ("size", "changes", "digits", "capitals", "dictionary", "credential", "harmless", "assigned", "quoted", "path", "separators", "named", "in_url", "word", "code", "known_form", "flag", "address")


def _share(candidate: Column, pattern: str) -> Column:
    """Part of the candidate that a pattern's matches cover."""
    return 1 - F.length(F.regexp_replace(candidate, F.lit(pattern), F.lit(""))) / F.length(candidate)


def _features(findings: DataFrame) -> DataFrame:
    candidate, before, after = F.col("candidate"), F.lower("before"), F.lower("after")
    return findings.withColumns(
        {
            "size": F.length(candidate).cast("double"),
            "changes": F.size(F.regexp_extract_all(candidate, F.lit("[0-9](?=[A-Za-z])|[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])"), F.lit(0))) / F.length(candidate),
            "digits": _share(candidate, "[0-9]"),
            "capitals": _share(candidate, "[A-Z]"),
            "dictionary": _share(F.lower(candidate), _DICTIONARY),
            "credential": before.rlike(f"(?:{_CREDENTIAL})[^ ]*(?: [^ ]*)?$").cast("double"),
            "harmless": (before.rlike(f"(?:{_HARMLESS})[^ ]*(?: [^ ]*)?$") | after.rlike(f"^[^ ]* (?:{_HARMLESS})")).cast("double"),
            "assigned": before.rlike("[:=] ?[\"'`]?$").cast("double"),
            "quoted": (before.rlike("[\"'`]$") & after.rlike("^[\"'`]")).cast("double"),
            "path": (candidate.rlike("/.*[/.]|[.][a-z]{2,5}$") | before.rlike("[/\\\\][^ ]*$")).cast("double"),
            "separators": _share(candidate, "[_+/=.-]"),
            "named": F.col("before").rlike(f"{_NAMED}$").cast("double"),
            "in_url": (before.rlike(":$") & after.rlike("^@")).cast("double"),
            "word": candidate.rlike("^[A-Z]?[a-z]+$|^[A-Z]+$|^[0-9.]{1,5}$|^[A-Za-z]?[a-z]+( [a-z]+)+$").cast("double"),
            "known_form": candidate.rlike(_KNOWN_FORM).cast("double"),
            "address": (~before.rlike(":$") & after.rlike("^@")).cast("double"),
            "flag": F.col("before").rlike("\\s-p$").cast("double"),
            "code": candidate.rlike(r"^[$<{%\[(]|^[A-Za-z_][A-Za-z_.]*[(\[]|^(?:self|this|os|config|settings|process)[.]").cast("double"),
        }
    )


def train_filter(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7, max_rows: int = 20_000) -> PipelineModel:
    """Fit the forest on at most ``max_rows`` labelled findings."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(_features(labelled.limit(max_rows)).withColumn("label", F.col("label").cast("double")))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
    return PipelineModel([assembler, forest.fit(rows)])


def seed_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to start with: random strings in the settings where each kind occurs.

    The strings are made up from hashes of row numbers. Findings that people have
    reviewed can be added with ``union``.
    """
    number = spark.range(0, rows, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 256).alias("hex"), F.base64(F.unhex(F.sha2(F.concat(F.lit("s"), F.col("id").cast("string")), 256))).alias("mixed"))
    kind = F.col("id") % 12
    pick = lambda words, salt: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), len(words)) + 1).cast("int"))
    secret = F.when(kind % 3 == 0, F.expr("substring(hex, 1, 40)")).when(kind % 3 == 1, F.expr("substring(mixed, 1, int((id % 5) * 5 + 20))")).otherwise(F.expr("substring(hex, 1, int((id % 3) * 16 + 32))"))
    words = pick(["connection", "information", "settings", "morning", "holiday", "international"], 1)
    uuid = F.regexp_replace(F.expr("substring(hex, 1, 32)"), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    sign = pick([' = "', ": ", "=", ' "', ": '"], 2)
    close = F.when(sign.contains('"'), '"').when(sign.contains("'"), "'").otherwise("")
    good = kind < 6
    before = (
        F.when(good, F.concat(pick(["our ", "the ", "set ", "", "le ", "new "], 3), pick(["token", "secret", "password", "api_key", "access_key", "auth_token", "API-KEY", "client_secret"], 4), sign))
        .when(kind == 6, pick(["commit ", "revision ", "in commit ", "build "], 5))
        .when(kind == 7, pick(["checksum: ", "sha256 = ", "md5: ", 'digest = "'], 6))
        .when(kind == 8, pick(["id ", "uuid = ", 'guid: "', "request "], 7))
        .when(kind == 9, pick(["see ", "from ", "at ", "open "], 8))
        .when(kind == 10, pick(["write to news.17@", "and info@", "ask sales.4@"], 9))
        .otherwise(pick(["token = \"example-", "password: dummy-", "the ", "on "], 10))
    )
    candidate = (
        F.when(good, secret)
        .when(kind == 6, F.expr("substring(hex, 1, 40)"))
        .when(kind == 7, F.expr("substring(hex, 1, int((id % 2) * 32 + 32))"))
        .when(kind == 8, uuid)
        .when(kind == 9, F.concat(F.lit("www.example.com/"), words, F.lit("/page"), F.col("id").cast("string"), F.lit(".html")))
        .when(kind == 10, F.concat(F.lit("mail"), F.col("id").cast("string"), F.lit(".example.com")))
        .otherwise(F.concat(words, F.lit("-"), words, F.lit("-"), (F.col("id") % 100).cast("string")))
    )
    runs = number.select(before.alias("before"), candidate.alias("candidate"), F.when(good, F.concat(close, F.lit(" and"))).otherwise(" and").alias("after"), good.cast("int").alias("label"))
    # Short values beside credentials' names and in URLs: passwords, and words or code.
    name = pick(["password", "api_key", "db_password", "secret", "passwd", "token", "PWD"], 8)
    stem = pick(["winter", "Summer", "hunter", "Dragon", "coffee", "Monkey", "river", "Falcon"], 9)
    letters = F.regexp_replace("mixed", "[^A-Za-z]", "")
    password = (
        F.when(kind % 4 == 0, F.concat(stem, (F.col("id") % 2500).cast("string"), pick(["", "", "!", "secret", "#x"], 10)))
        .when(kind % 4 == 1, F.substring(letters, F.lit(1), (F.col("id") % 17 + 8).cast("int")))
        .when(kind % 4 == 2, F.concat(F.expr("substring(mixed, 1, int(id % 7) + 4)"), pick(["!", "$", "%&", "*", "?"], 11), F.expr("substring(hex, 1, 3)")))
        .otherwise(F.expr("substring(mixed, 1, int(id % 9) + 7)"))
    )
    harmless = pick(["required", "null", "None", "true", "string", "str", "the", "your password", "optional", "getpass()", "os.environ[", "${PASSWORD}", "<password>", "$DB_PASS", "${{ secrets.TOKEN }}", "{{ api_key }}", "%(password)s", "<YOUR_KEY>", "${env.API_KEY}", "$(cat key)", "config.password", "self.token", "get_token(user)", "Enter", "invalid", "8", "forgotten"], 12)
    in_url = good & (F.col("id") % 5 == 0)
    short_before = F.when(in_url, F.concat(pick(["postgres", "https", "redis", "mysql"], 13), F.lit("://"), pick(["admin", "app", "", "root"], 14), F.lit(":"))).otherwise(F.concat(name, sign))
    short_after = F.when(in_url, "@host/db").otherwise(F.concat(close, F.lit(" and")))
    short = number.select(short_before, F.when(good, password).otherwise(harmless), short_after, good.cast("int"))
    # Tokens of known forms and passwords in commands need no name beside them; part numbers and mail addresses look alike but are harmless.
    prefix = pick(["xoxb-", "ghp_", "glpat-", "AKIA", "AIza", "sk_live_", "hf_", "npm_", "-----BEGIN PRIVATE KEY-----"], 15)
    flagged = F.col("id") % 4 == 0
    known = F.when(flagged, password).otherwise(F.concat(prefix, F.substring(F.regexp_replace("mixed", "[+/=]", "a"), 1, 30)))
    plain = pick(["slack: ", "use ", "with ", "", "key ", "deploy: "], 16)
    number_text = F.upper(F.concat_ws("-", *[F.substring("hex", at, 4) for at in (1, 5, 9, 13)]))
    address = F.col("id") % 2 == 1
    form = number.where("id % 3 = 0").select(
        F.when(good, F.when(flagged, pick(["mysql -u root -p", "mysqldump -h db -p"], 17)).otherwise(plain)).otherwise(pick(["part ", "part number ", "item: ", "model ", "SKU ", "see "], 18)),
        F.when(good, known).when(address, F.concat(words, words, F.lit("."), (F.col("id") % 100).cast("string"))).otherwise(number_text),
        F.when(~good & address, "@mail.example.com").otherwise(" and"),
        good.cast("int"),
    )
    return runs.union(short).union(form)


def _parts(text: Column) -> Column:
    """Each candidate of a text, in order, with the text since the one before and the text after."""
    pattern = F.lit(f"(?s)\\G(.*?)({_CANDIDATE})(?=(.{{0,{_SIDE}}}))")
    gap, candidate, after = (F.regexp_extract_all(text, pattern, F.lit(i)) for i in (1, 2, 3))
    return F.arrays_zip(gap.alias("gap"), candidate.alias("candidate"), after.alias("after"))


def _findings(docs: DataFrame, key: str) -> DataFrame:
    """``key``, ``place`` (from 0), ``start`` (from 1), ``before``, ``candidate`` and ``after`` of every candidate.

    ``before`` reaches back to the candidate before the last one at most. Starts are sums
    of lengths: whole blocks are added up first, so that no start needs all parts before it.
    """
    size = lambda part: F.length(part["gap"]) + F.length(part["candidate"])
    rows = docs.where(F.col("text").rlike(_CANDIDATE)).select(key, _parts(F.col("text")).alias("parts"))
    rows = rows.withColumn("sizes", F.transform("parts", size))
    add = lambda total, n: total + n
    blocks = F.sequence(F.lit(0), F.floor((F.size("sizes") - 1) / _BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: F.aggregate(F.slice("sizes", b * _BLOCK + 1, F.lit(_BLOCK)), F.lit(0), add))
    rows = rows.where("size(parts) > 0").withColumn("sums", sums)
    offsets = F.aggregate("sums", F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
    rows = rows.withColumn("offsets", offsets)

    def finding(part: Column, i: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        earlier = F.aggregate(F.slice("sizes", block * _BLOCK + 1, i - block * _BLOCK), F.get("offsets", block), add)
        text = lambda at: F.coalesce(F.concat(F.get("parts", at)["gap"], F.get("parts", at)["candidate"]), F.lit(""))
        before = F.concat(F.right(text(i - 2), F.lit(_SIDE)), F.right(text(i - 1), F.lit(_SIDE)), part["gap"])
        return F.struct(
            i.alias("place"),
            (earlier + F.length(part["gap"]) + 1).alias("start"),
            F.right(before, F.lit(_SIDE)).alias("before"),
            part["candidate"].alias("candidate"),
            part["after"].alias("after"),
        )

    return rows.select(key, F.inline(F.transform("parts", finding)))


def _scored(findings: DataFrame, model: PipelineModel, threshold: float) -> DataFrame:
    scored = model.transform(_features(findings)).withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def find_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Every candidate: ``doc_id``, place, length, digest, score and whether it is a secret."""
    found = _findings(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    return _scored(found, model, threshold).select("doc_id", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret")


def _hidden_places(texts: DataFrame, model: PipelineModel, threshold: float) -> DataFrame:
    """For each text with secrets, by key: which of its candidates to hide, in order, and its long secrets."""
    judged = _scored(_findings(texts, "text_key"), model, threshold)
    # A long secret is hidden wherever the text has it as a candidate, short ones at their places.
    known = judged.groupBy("text_key", "candidate").agg(F.max("is_secret").alias("anywhere"), F.collect_set(F.struct("place", "is_secret")).alias("places"))
    repeated = F.col("anywhere") & (F.length("candidate") >= _LONG)
    each = known.select("text_key", F.when(repeated, F.col("candidate")).alias("long"), repeated.alias("repeated"), F.explode("places").alias("at"))
    hide = F.col("at.is_secret") | F.col("repeated")
    by_text = each.groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("at.place").alias("place"), hide.alias("hide")))).alias("hidden"), F.collect_set("long").alias("long"), F.max(hide).alias("some")
    )
    return by_text.where("some").drop("some")


def redact_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """The documents with each secret in ``text`` replaced by a mark; all rows and columns stay.

    Long secrets are replaced wherever the text repeats them, short ones at their places.
    Texts are judged by themselves, without the other columns, and only those with
    candidates are joined with what was found.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    suspect = F.coalesce(F.col("row.text").rlike(_CANDIDATE), F.lit(False))
    suspects = rows.where(suspect).withColumn("text_key", F.xxhash64("row.text"))
    hidden = _hidden_places(suspects.select("text_key", F.col("row.text").alias("text")), model, threshold)
    joined = suspects.join(hidden, "text_key", "left")
    whole = F.col("row.text")
    joined = joined.withColumn("parts", F.when(F.col("hidden").isNotNull(), _parts(whole)))
    show = lambda part, i: F.concat(part["gap"], F.when(F.get("hidden", i)["hide"], _REDACTED).otherwise(part["candidate"]))
    read = F.aggregate("parts", F.lit(0), lambda n, part: n + F.length(part["gap"]) + F.length(part["candidate"]))
    text = F.concat(F.array_join(F.transform("parts", show), ""), F.substring(whole, read + 1, F.length(whole)))
    joined = joined.withColumn("text", text)
    # What is left of them stands inside longer runs.
    left = F.array_intersect(F.regexp_extract_all("text", F.lit(f"[A-Za-z0-9]{{{_LONG},}}"), F.lit(0)), F.col("long"))
    text = F.aggregate(left, F.col("text"), lambda done, secret: F.replace(done, secret, F.lit(_REDACTED)))
    changed = F.when(F.col("hidden").isNotNull(), F.col("row").withField("text", text)).otherwise(F.col("row"))
    return rows.where(~suspect).select("row.*").union(joined.select(changed.alias("row")).select("row.*"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates in every document of a folder of tables, judged by a forest trained on the seed findings."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"), train_filter(seed_findings(spark)))
