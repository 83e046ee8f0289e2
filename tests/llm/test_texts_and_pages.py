"""Quality rules, languages, archives, main text and secrets."""

import base64
import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contactml.llm import language_id, main_text, quality_rules, secrets, warc
from tests.llm.corpus import SCHEMA, rows, spaced, texts


def _counts(text):
    own = spaced(text)
    runs = Counter(zip(own, own[1:], own[2:], strict=False))
    repeated = {j for i in range(len(own) - 2) if runs[tuple(own[i : i + 3])] > 1 for j in range(i, i + 3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if spaced(line):
            again += line in seen
            seen.add(line)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_quality_counts_match_plain_python(spark):
    got = quality_rules.text_quality(spark.createDataFrame(rows(), SCHEMA).repartition(3)).collect()
    want = [(r[0], *_counts(r[1])) for r in rows()]
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(want, key=repr)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_rule_order_never_changes_the_verdict():
    column = pa.array(texts())
    forwards = quality_rules.passes(column, quality_rules.STANDARD_RULES)
    assert forwards.tolist() == quality_rules.passes(column, quality_rules.STANDARD_RULES[::-1]).tolist()
    assert 0 < forwards.sum() < len(forwards)


def test_good_documents_keep_all_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = quality_rules.keep_good(docs)
    want = quality_rules.text_quality(docs).where("kept").select("doc_id")
    assert kept.schema == docs.schema
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in want.collect())


def test_automaton_reads_exactly_the_substrings():
    sequence = [1, 2, 1, 1, 2, 3, 1, 2]
    steps = language_id.suffix_automaton(sequence)

    def reads(part):
        state = 0
        for symbol in part:
            if symbol not in steps[state]:
                return False
            state = steps[state][symbol]
        return True

    inside = {tuple(sequence[i:j]) for i in range(len(sequence)) for j in range(i + 1, len(sequence) + 1)}
    assert all(reads(p) for p in inside)
    assert not any(reads(p) for p in [(2, 2), (3, 3), (1, 3), (2, 1, 2), (4,)])


def _phrases(text, sample):
    """Greedy parse by searching the sample itself, in pieces of 512 symbols; an unseen symbol is a phrase."""
    whole, known = (re.sub(rb"[^a-z\x80-\xff]+", b" ", t.lower().encode()) for t in (text, sample))
    found = 0
    for begin in range(0, len(whole), 512):
        left = whole[begin : begin + 512]
        while left:
            size = 1
            while size < len(left) and left[: size + 1] in known:
                size += 1
            left = left[size:]
            found += 1
    return found


def test_greedy_parse_equals_a_search_of_the_sample():
    samples = {"a": "the old cat sat on the mat, and then the hat", "b": "über den wolken muss die freiheit wohl grenzenlos sein"}
    parsed = ["the cat, the hat", "zebra über 12 wolken", "x", "", "then und the " * 90, "Über -- DEN mat", None]
    found = language_id.LanguageParser.fit(samples).phrases(pa.array(parsed)).tolist()
    assert found == [[_phrases(t or "", sample) for t in parsed] for sample in samples.values()]


def test_languages_are_learned_from_within_long_texts(spark):
    # Made-up texts that share one long notice in another language before their own words.
    docs = [(i, "xx", "notice " * 400 + f"wort{i} " * 2000) for i in range(40)]
    sample = language_id.labelled_samples(spark.createDataFrame(docs, "doc_id long, lang string, text string"), 20_000)["xx"]
    assert len(sample) == 20_000 and sample.count("wort") > sample.count("notice")


def test_languages_beyond_the_table_size_are_refused(monkeypatch):
    monkeypatch.setattr(language_id, "MAX_TABLE", 100)
    with pytest.raises(ValueError, match="fewer characters"):
        language_id.LanguageParser.fit({"a": "some words", "b": "other words"})


def test_held_out_languages(spark, data_root):
    found = language_id.document_languages(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = found.join(known, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 - 34"), (4, "hello")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, {"en": "hello there", "xx": "zzz"}).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert {r["lang_pred"] for r in language_id.identify(docs, {}).collect()} == {"und"}


# A made-up payload that quotes whole records, so that version lines occur inside it.
QUOTED = "x WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.0\r\nContent-Length: 9999\r\n\r\n"


@pytest.mark.parametrize("files", [1, 3])
def test_archives_round_trip_over_small_splits(spark, scratch, files):
    pages = [(i, f"http://a.example/{i}", (QUOTED * (i % 4) + "é" * i * 300) if i % 7 else ("" if i % 2 else None)) for i in range(50)] + [(None, None, QUOTED)]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(files), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        revisit = page_id is not None and max(same) != page_id
        want.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", max(same) if revisit else None))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


ARTICLE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a>Home</a></nav><!-- note -->
<div class="ad">Buy</div><article><h1>Head &amp; line</h1><p><b>First<br>block.<p>Second &lt;b&gt;
block<div class="user-comments"><p>Nice!</p></div><form><p>Name</p></form></article><footer>&copy;</footer></body>"""


def test_marked_articles(spark):
    pages = spark.createDataFrame([(1, "http://a.example/1", ARTICLE), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    text = "Head & line\nFirst block.\nSecond <b> block"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="content-sidebar-wrap"><article><p>Story</article></div>', "Story"),
        ('<body class="x"><div class="site has-sidebar"><article>Story</article></div>', "Story"),
        ('<div class="widget"><form><main>Story</main></form></div><aside><article>Ad</article></aside>', "Story"),
        ('<article><p class="notice">Note<p>Story<ul><li class="share">Share<li>Item</ul>End</article>', "Story\nItem\nEnd"),
        ('<article>Story<section class="comments"><article>Nice</article></section>End</article><p>Foot', "Story\nEnd"),
        ("<html><head><title>T</title><meta charset=utf-8><body><p>Story", "Story"),
        ("<head><title>T</title>Story", "Story"),
        ("<table><tr><td class=ad>Buy<td>Story<tr><td>More</table>End", "Story\nMore\nEnd"),
        ('<div><div class="ad">Buy <b>now</div>Story</div>', "Story"),
    ],
)
def test_only_announced_parts_are_left_out(html, text):
    assert "\n".join(main_text.page_blocks(html)[0]) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<main><article><p>The long story of the day.</p></article><article class="comment"><p>Nice!</p></article></main>', "The long story of the day."),
        ('<article><p>Story told at length here.</p><article class="comment">I agree.</article><p>End.</p></article>', "Story told at length here.\nEnd."),
        ("<article><p>The long story of the day, told in full.</p></article><article><a>Next</a></article>", "The long story of the day, told in full."),
        ('<article>Look up <span class="search">this</span> word</article>', "Look up this word"),
        ('<article><p class="related">All there is.</p></article>', "All there is."),
        ("<article>if a < b then <b>c</b></article>", "if a < b then c"),
    ],
)
def test_only_the_article_and_all_of_it(html, text):
    assert "\n".join(main_text.page_blocks(html)[0]) == text


@pytest.mark.parametrize("part", ["<a ", '<a "', "<!", "<b x='", "< "])
def test_damaged_pages_are_read_once(part):
    began = time.time()
    main_text.page_blocks(part * (1_000_000 // len(part)))
    assert time.time() - began < 10


def test_words_shared_within_a_host_are_not_main_text(spark):
    frame = "<body><div>Home News Sport Weather Travel Contact us today</div><p>{}</p><div>All rights kept by this made up paper</div></body>"
    story = [f"Story {i} tells of the {w} thing" for i, w in enumerate(["new", "old", "odd"])]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", frame.format(s)) for i, s in enumerate(story)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()} == dict(enumerate(story))


def test_rare_notices_are_found_over_the_whole_of_a_large_host(spark):
    notice = "This made up notice stands on very few pages"
    story = [" ".join(f"s{i}w{j}" for j in range(12)) for i in range(1500)]
    html = [f"<p>{s}</p>" + (f"<div>{notice}</div>" if i % 500 == 0 else "") for i, s in enumerate(story)]
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)]
    rows += [(1500, "http://a.example/copy", html[0]), (1501, "http://b.example/", html[0])]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(story)) | {1500: story[0], 1501: f"{story[0]}\n{notice}"}


def test_notices_that_most_articles_of_a_host_have_are_left_out(spark):
    # The notices and stories are made up for this test.
    def article(i, host="a"):
        story = " ".join(f"{host}{i}w{j}" for j in range(12))
        return [story, "Two stories quote this same passage word for word"] if host == "a" and i in (3, 4) else [story]

    def page(blocks):
        return "<body><article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article></body>"

    notice = "Please do think of joining this made up paper now"
    rows, expected = [], {}
    for i in range(12):
        text = article(i)
        rows.append((i, f"http://a.example/{i}", page([text[0], *([notice] if i % 4 else []), *text[1:]])))
        expected[i] = "\n".join(text)
    # On a host with few articles, and where copies of one article repeat it, the same words stay.
    for i in range(12, 15):
        rows.append((i, f"http://b.example/{i}", page([article(i, "b")[0], notice])))
        expected[i] = f"{article(i, 'b')[0]}\n{notice}"
    for i in range(20, 50):
        own = article(min(i, 31), "c")[0]
        rows.append((i, f"http://c.example/{i}", page([own, *([notice] if i >= 31 else [])])))
        expected[i] = f"{own}\n{notice}" if i >= 31 else own
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()} == expected


@pytest.mark.parametrize("seed", range(5))
def test_shared_runs_equal_those_of_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    stretches = [rng.integers(1, 4, rng.integers(3, 15)).astype(np.uint64) for _ in range(40)]
    page, pages, enough = rng.integers(0, 9, 40), rng.integers(1, 4, 40), np.full(40, int(rng.integers(2, 9)))
    runs = [[tuple(s[i : i + 4]) for i in range(len(s) - 3)] for s in stretches]

    def is_shared(run):
        having = [k for k in range(40) if run in runs[k]]
        return len({page[k] for k in having}) > 1 and sum(pages[having]) >= enough[0]

    for stretch, own, found in zip(stretches, runs, main_text.shared_words(stretches, page, page, pages, enough, least=4), strict=True):
        places = {i + j for i, run in enumerate(own) if is_shared(run) for j in range(4)}
        assert set(np.flatnonzero(found)) == places and len(found) == len(stretch)


def test_secrets_are_told_from_checksums_and_redacted(spark):
    # The strings are made up for this test and open nothing.
    secret = hashlib.sha1(b"made up").hexdigest()
    docs = spark.createDataFrame(
        [
            (1, f'the token = "{secret}" and more', "a"),
            (2, f"in commit {secret} we changed it", "b"),
            (3, None, "c"),
            (4, "plain words only", None),
            (5, f'token = "{secret}" twice token = "{secret}"', "e"),
        ],
        "doc_id long, text string, start string",
    )
    model = secrets.train_filter(secrets.seed_findings(spark))
    found = sorted((r["doc_id"], r["start"], r["is_secret"]) for r in secrets.find_secrets(docs, model).collect())
    assert found == [(1, 14, True), (2, 11, False), (5, 10, True), (5, 67, True)]
    redacted = secrets.redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    text = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert text == {1: 'the token = "[secret]" and more', 2: f"in commit {secret} we changed it", 3: None, 4: "plain words only", 5: 'token = "[secret]" twice token = "[secret]"'}


def test_short_and_punctuated_credentials_are_redacted(spark):
    # All credentials here are made up for this test and open nothing.
    texts = {
        'a password = "hunter2secret" here': 'a password = "[secret]" here',
        'api_key: "qWeRtYuIoPaSdFgHjKlZxCvB"': 'api_key: "[secret]"',
        "see postgres://admin:Sommer2024@host/db": "see postgres://admin:[secret]@host/db",
        "PASSWORD=a7$k!Q, then a7": "PASSWORD=[secret], then a7",
        "password: required": "password: required",
        "author: Smith wrote it": "author: Smith wrote it",
        "password = getpass()": "password = getpass()",
        "pwd=" + "x9!" * 20_000: "pwd=[secret]",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = secrets.redact_secrets(docs, secrets.train_filter(secrets.seed_findings(spark)))
    assert [r["text"] for r in redacted.orderBy("doc_id").collect()] == list(texts.values())


def test_forest_on_held_out_findings(spark):
    labelled = secrets.seed_findings(spark)
    held_out = "crc32(candidate) % 4 = 2"
    model = secrets.train_filter(labelled.where(f"not {held_out}"))
    scored = secrets._scored(labelled.where(held_out), model, 0.5)
    assert scored.selectExpr("avg(int(is_secret = (label = 1)))").first()[0] > 0.95
