"""Main text of web pages.

Pages are cut into blocks, without menus, forms, scripts and other parts that their
tags, roles or whole class names announce. Parts around the page's longest article are
never left out, and elements without an end tag end where HTML ends them. Where a page
marks its article, only the blocks inside can be text.

Then every page is compared with its whole host, and only blocks with words outside the
shared runs of six words are kept. On pages without a marked article, a run is shared if
two distinct pages have it. Articles often share passages with each other, so in marked
ones only runs that most articles of the host have count, as those of notices do; that
takes a host with ten distinct articles.

Equal runs always pick the same three words inside them as their anchor. So pages are
cut into short stretches, one anchor each, and equal anchors meet in one shard, where a
suffix array over the distinct stretches finds the shared runs. In marked articles each
block is a stretch, its anchor is one of its runs, and only blocks whose anchor most
articles have are sent. Shards hold no whole pages, which keeps them small however large
a host is.

Null and empty html gives an empty text. A page whose every word is shared keeps its
blocks. Pages of a host with equal blocks count as one page, and every row gives a
text; an empty table gives no rows. Only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.llm.bitmaps import build_bitmap, in_bitmap
from contactml.llm.fm_index import suffix_order
from contactml.llm.word_arrays import WordRule, covered, mix, signed, slices, sliding_minimum, split_words, text_buffers, window_rows, windows
from contactml.session import stored

# A "<" that no ">" follows before the next one is text, so a damaged page is read once.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^<>]*+>|<(?P<close>/?)(?P<name>[a-z][^\s<>/]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^<>"']++){0,1000}+)>""", re.I | re.S)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo br cite code data dfn del em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_UNSEEN = set("datalist head iframe noscript object select svg template".split())
_SKIPPED = _UNSEEN | set("aside button dialog footer form menu nav".split())
_SKIPPED_NAMES = set(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container ad-slot ad-wrapper banner-ad comment-form comment-list comments-area comments-section contentinfo cookie-banner cookie-consent cookie-notice disqus_thread footer-menu header-menu main-menu main-nav main-navigation nav-bar nav-menu newsletter-signup page-footer page-header"
    " related-articles related-posts search-form share-buttons sharing-buttons side-bar site-footer site-header site-nav site-navigation social-links social-media social-share top-bar user-comments widget-area".split()
)
_IN_HEAD = set("base link meta noscript script style template title".split())
_ENDS_P = set("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li dd dt main menu nav ol p pre section table ul".split())
_CELLS, _ROWS = {"td", "th"}, {"td", "th", "tr"}
_GROUPS = _ROWS | {"tbody", "thead", "tfoot"}
# Open elements that a start tag ends, up to the nearest list, table or the like.
_ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}, "optgroup": {"option", "optgroup"}, "td": _CELLS, "th": _CELLS, "tr": _ROWS, "tbody": _GROUPS, "thead": _GROUPS, "tfoot": _GROUPS}
_SCOPES = set("ul ol menu dl select table caption button object template".split())
# Other articles of a page are teasers or comments if they are shorter than this part of the longest one.
_PEER = 0.5
_SHARED_WORDS = 6
_ANCHOR_WORDS = 3
# Fewer distinct articles can't tell a host's notices from passages that its articles share.
_LEAST_ARTICLES = 10
_NOTICE_BITS = 26
_SHARD_WORDS = 1_000_000
_RULE = WordRule.spaced(lower=False)


def _element_ends(html: str, tags: list[re.Match]) -> dict[int, int]:
    """Where each element ends, by the place of its start tag; many end tags are optional."""
    ends: dict[int, int] = {}
    is_open: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    at = 0

    def end_from(k: int, place: int) -> None:
        for name, start in is_open[k:]:
            ends[start] = place
            count[name] -= 1
        del is_open[k:]

    for tag in tags:
        name, place = (tag["name"] or "").lower(), tag.start()
        if is_open and is_open[-1][0] == "head" and html[at:place].strip():
            end_from(len(is_open) - 1, at)
        at = tag.end()
        if not name:
            continue
        if tag["close"]:
            if count[name]:
                for k in range(len(is_open) - 1, -1, -1):
                    other = is_open[k][0]
                    if other == name:
                        end_from(k, place)
                        break
                    # An end tag inside a cell or an inline one inside a block ends nothing outside.
                    if name in _INLINE and other not in _INLINE or other in _CELLS and name not in _GROUPS and name not in ("table", "body", "html") or other == "table" and name in _GROUPS:
                        break
            continue
        if count["head"] and name not in _IN_HEAD and is_open[-1][0] == "head":
            end_from(len(is_open) - 1, place)
        if count["p"] and name in _ENDS_P:
            k = len(is_open) - 1
            while k > 0 and is_open[k][0] in _INLINE:
                k -= 1
            if is_open[k][0] == "p":
                end_from(k, place)
        ended = _ENDED_BY.get(name)
        if ended and any(count[n] for n in ended):
            last = len(is_open)
            for k in range(len(is_open) - 1, -1, -1):
                if is_open[k][0] in ended:
                    last = k
                elif is_open[k][0] in _SCOPES:
                    break
            end_from(last, place)
        if name not in _VOID:
            is_open.append((name, place))
            count[name] += 1
    if is_open and is_open[-1][0] == "head" and html[at:].strip():
        end_from(len(is_open) - 1, at)
    end_from(0, len(html))
    return ends


def page_blocks(html: str, by_class: bool = True) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether they come from a marked article.

    The article is the longest one within the page's main part, together with others
    nearly as long. Where classes would leave nothing of it, they don't count.
    """
    everywhere: list[str] = []
    article: list[str] = []
    words: list[str] = []
    inside = False

    def close_block() -> None:
        text = " ".join(markup.unescape("".join(words)).split())
        if text:
            everywhere.append(text)
            if inside:
                article.append(text)
        words.clear()

    tags = list(_TAG.finditer(html))
    ends = _element_ends(html, tags)
    starts = lambda kind: [t.start() for t in tags if not t["close"] and (t["name"] or "").lower() == kind]
    size = lambda start: ends[start] - start
    main = max(starts("main"), key=size, default=-1)
    marks = [start for start in starts("article") if main < 0 or main < start < ends[main]] or [main]
    longest = max(marks, key=lambda start: size(start) if start >= 0 else 0)
    peers = {start for start in marks if start >= 0 and size(start) >= _PEER * size(longest)}
    at = article_end = 0
    for tag in tags:
        start = tag.start()
        if start < at:
            continue
        words.append(html[at:start])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            words.append(" ")
        if name not in _INLINE:
            close_block()
            inside = start < article_end
        if tag["close"] or name in _VOID:
            continue
        if _is_skipped(name, tag["rest"] if by_class else "", inside) and (name in _UNSEEN or not start <= longest < ends[start]):
            at = ends[start]
        elif not inside and start in peers:
            inside, article_end = True, ends[start]
    words.append(html[at:])
    close_block()
    if by_class and peers and not article:
        return page_blocks(html, by_class=False)
    return (article, True) if article else (everywhere, False)


def _is_skipped(name: str, attributes: str, in_article: bool) -> bool:
    if name in _SKIPPED or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or name in _INLINE or "=" not in attributes:
        return False
    return any(not _SKIPPED_NAMES.isdisjoint("".join(hint).lower().split()) for hint in _HINT.findall(attributes))


def shared_words(stretches: list[np.ndarray], first: np.ndarray, last: np.ndarray, pages: np.ndarray, enough: np.ndarray, least: int = _SHARED_WORDS) -> list[np.ndarray]:
    """Which words of each stretch lie in a run of ``least`` words that enough distinct pages have.

    ``first`` and ``last`` are the smallest and largest page that has each stretch, and
    ``pages`` is their number. A run needs two different pages, and ``enough`` in all.
    """
    sizes = np.array([len(s) for s in stretches])
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    is_word = np.ones(len(text), bool)
    is_word[ends] = False
    text[is_word] = np.unique(np.concatenate(stretches), return_inverse=True)[1] + len(sizes)
    text[ends] = np.arange(len(sizes))
    order, _ = suffix_order(text)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[order]
    whole = order + least <= ends[owner]
    order, owner = order[whole], owner[whole]
    same = np.ones(max(len(order) - 1, 0), bool)
    for i in range(least):
        same &= text[order[1:] + i] == text[order[:-1] + i]
    begin = np.concatenate(([0], np.flatnonzero(~same) + 1))
    run = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(order))))
    # A stretch that has a run twice counts once.
    _, once = np.unique(run * len(sizes) + owner, return_index=True)
    shared = np.bincount(run[once], pages[owner[once]], len(begin)) >= enough[owner[begin]]
    shared &= np.minimum.reduceat(first[owner], begin) != np.maximum.reduceat(last[owner], begin)
    marked = covered(len(text), order[shared[run]], least)
    return [marked[e - n : e] for e, n in zip(ends, sizes, strict=True)]


_STRETCH = "page_key long, start long, anchor long, content binary"


def _stretches(pages: DataFrame) -> DataFrame:
    """Stretches of each page's words, hashed with the host, that hold each run of words once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(*text_buffers(part.column("text")), _RULE)
                owner, rows = words.owners(), window_rows(words, _SHARED_WORDS)
                if not len(rows):
                    continue
                hashes = mix(words.hashes ^ part.column("host_key").to_numpy().view(np.uint64)[owner])
                anchors = windows(hashes, _ANCHOR_WORDS)
                place = sliding_minimum(anchors, _SHARED_WORDS - _ANCHOR_WORDS + 1)[rows]
                begin = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (rows[1:] != rows[:-1] + 1))))
                size = np.diff(np.append(begin, len(rows))) + _SHARED_WORDS - 1
                at = rows[begin]
                content = [hashes[a : a + n].tobytes() for a, n in zip(at.tolist(), size.tolist(), strict=True)]
                columns = [part.column("page_key").take(pa.array(owner[at])), pa.array(at - words.bounds[owner[at]]), signed(anchors[place[begin]]), pa.array(content, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["page_key", "start", "anchor", "content"])

    return pages.select("page_key", "host_key", "text").mapInArrow(cut, _STRETCH).select("*", F.lit(1).alias("pages"), F.lit(2).cast("long").alias("enough"))


def _article_blocks(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of six words or more: their page's row, first word on the page, anchor and bounds among all ``hashes``."""
    data, offsets = text_buffers(part.column("text"))
    words = split_words(data, offsets, _RULE)
    owner = words.owners()
    hashes = mix(words.hashes ^ part.column("host_key").to_numpy().view(np.uint64)[owner])
    starts_page = np.diff(owner, prepend=-1) > 0
    begin = np.flatnonzero(starts_page | (data[np.maximum(words.start - 1, 0)] == ord("\n")))
    end = np.append(begin[1:], len(hashes)) if len(begin) else begin
    long = end - begin >= _SHARED_WORDS
    begin, end = begin[long], end[long]
    runs = windows(hashes, _SHARED_WORDS)
    # Between the runs of two blocks lie those that cross a border.
    borders = np.column_stack((begin, end - _SHARED_WORDS + 1)).ravel()
    anchors = np.minimum.reduceat(np.append(runs, np.uint64(0)), borders)[::2] if len(begin) else runs[:0]
    return owner[begin], begin - words.bounds[owner[begin]], anchors, np.column_stack((begin, end)), hashes


def _notice_stretches(articles: DataFrame) -> DataFrame:
    """Blocks of marked articles whose anchor most distinct articles of the host have."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, _, anchor, _, _ = _article_blocks(part)
                columns = [part.column(c).take(pa.array(row)) for c in ("host_key", "page_key")]
                yield pa.RecordBatch.from_arrays([*columns, signed(anchor)], ["host_key", "page_key", "anchor"])

    articles = articles.select("page_key", "host_key", "text")
    hosts = articles.groupBy("host_key").agg(F.count_distinct("page_key").alias("articles")).where(F.col("articles") >= _LEAST_ARTICLES)
    held = articles.mapInArrow(anchors, "host_key long, page_key long, anchor long").groupBy("host_key", "anchor").agg(F.count_distinct("page_key").alias("pages"))
    enough = F.floor(F.col("articles") / 2) + 1
    frequent = stored(held.where(F.col("pages") > _LEAST_ARTICLES // 2).join(hosts, "host_key").where(F.col("pages") >= enough).select("anchor", enough.alias("enough")), "notice-anchors")
    known = articles.sparkSession.sparkContext.broadcast(build_bitmap(frequent, "anchor", _NOTICE_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, start, anchor, bounds, hashes = _article_blocks(part)
                some = np.flatnonzero(in_bitmap(known.value, anchor))
                # A page counts once for each anchor.
                counted = np.zeros(len(some), np.int32)
                counted[np.unique(np.rec.fromarrays((row[some], anchor[some])), return_index=True)[1]] = 1
                # Hashed with the anchor, so that only blocks with the same one are compared.
                content = [mix(hashes[a:b] ^ key).tobytes() for (a, b), key in zip(bounds[some].tolist(), anchor[some], strict=True)]
                columns = [part.column("page_key").take(pa.array(row[some])), pa.array(start[some]), signed(anchor[some]), pa.array(content, pa.binary()), pa.array(counted)]
                yield pa.RecordBatch.from_arrays(columns, ["page_key", "start", "anchor", "content", "pages"])

    blocks = articles.mapInArrow(cut, f"{_STRETCH}, pages int").dropDuplicates(["page_key", "start"])
    return blocks.join(frequent, "anchor").select("page_key", "start", "anchor", "content", "pages", "enough")


def _search(stretches: DataFrame) -> DataFrame:
    """Rows ``content, shared`` for stretches with shared words: the places of these words."""
    distinct = stretches.groupBy("anchor", "content").agg(F.min("page_key").alias("first"), F.max("page_key").alias("last"), F.sum("pages").alias("pages"), F.max("enough").alias("enough"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, current = [], 0, None

        def report() -> pa.RecordBatch:
            content, *numbers = zip(*held, strict=True)
            marked = shared_words([np.frombuffer(c, np.uint64) for c in content], *map(np.array, numbers))
            found = [(c, np.flatnonzero(m)) for c, m in zip(content, marked, strict=True) if m.any()]
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.binary()), pa.array([m for _, m in found], pa.list_(pa.int64()))], ["content", "shared"])

        for batch in batches:
            for anchor, *stretch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current and words >= _SHARD_WORDS:
                    yield report()
                    held, words = [], 0
                current = anchor
                held.append(stretch)
                words += len(stretch[0]) // 8
        if held:
            yield report()

    return distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "content binary, shared array<long>")


def _unshared(text: str, shared: list[int]) -> str:
    """The blocks with words outside the shared ones, or all blocks if there are none."""
    gone, at, kept = set(shared), 0, []
    for block in text.split("\n"):
        n = block.count(" ") + 1
        if not gone.issuperset(range(at, at + n)):
            kept.append(block)
        at += n
    return "\n".join(kept) or text


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length of every page."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.xxhash64(host).alias("host_key"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), batch.column("host_key"), pa.array([f[1] for f in found], pa.bool_()), pa.array(["\n".join(f[0]) for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host_key", "marked", "text"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_unshared(t, s) if s else t for t, s in zip(batch.column("text").to_pylist(), batch.column("shared").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    parsed = stored(rows.mapInArrow(parse, "page_id long, url string, host_key long, marked boolean, text string"), "page-blocks")
    parsed = parsed.withColumn("page_key", F.xxhash64("host_key", "marked", "text"))
    places = [
        stretches.join(_search(stretches), "content").select("page_key", F.transform("shared", lambda i: i + F.col("start")).alias("places"))
        for stretches in (_stretches(parsed.where(~F.col("marked"))), _notice_stretches(parsed.where("marked")))
    ]
    # Written first, so that Spark knows its size: where few pages share words, the texts are not shuffled.
    shared = stored(places[0].union(places[1]).groupBy("page_key").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("shared")), "shared-words")
    compared = parsed.join(shared, "page_key", "left").select("page_id", "url", "text", "shared")
    return compared.mapInArrow(keep, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page of a folder of tables."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
