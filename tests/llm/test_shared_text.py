"""Passages, similar documents and benchmark spans against brute force."""

import re
import tracemalloc

import numpy as np
import pytest

from contactml.llm import components, decontamination, similarity_join, substring_dedup
from contactml.llm.fm_index import WindowIndex
from contactml.llm.signature_tree import link_sets
from tests.llm.corpus import SCHEMA, lower, rows, spaced, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("size", [5, 8, 50])
def test_index_names_the_smallest_owner_of_each_window(size):
    draw = np.random.default_rng(size)
    sequences = [draw.integers(0, 3, draw.integers(size, size + 30)).astype(np.uint32) for _ in range(40)]
    owners = draw.integers(0, 1000, len(sequences))
    first: dict[bytes, int] = {}
    for sequence, owner in zip(sequences, owners, strict=True):
        for i in range(len(sequence) - size + 1):
            key = sequence[i : i + size].tobytes()
            first[key] = min(first.get(key, 10_000), int(owner))
    for sequence, found in zip(sequences, WindowIndex(sequences, owners, size).first_owners(), strict=True):
        assert found.tolist() == [first[sequence[i : i + size].tobytes()] for i in range(len(sequence) - size + 1)]


def test_repeated_passages_stay_only_in_their_first_document(docs):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows():
        own = spaced(text)
        for i in range(len(own) - 49):
            first[tuple(own[i : i + 50])] = min(first.get(tuple(own[i : i + 50]), doc_id), doc_id)
    want = []
    for doc_id, text, *_ in rows():
        own = spaced(text)
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < doc_id for j in range(i, i + 50)}
        want.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = [tuple(r) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(n for _, _, n, _ in want)


def _shingles(text):
    own = spaced(lower(text))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_components_follow_all_links(docs):
    table = [(r[0], _shingles(r[1])) for r in rows()]
    linked = lambda a, b: bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)
    component = {i: i for i, _ in table if i is not None}
    for _ in table:
        for i, a in table:
            for j, b in table:
                if i is not None and j is not None and linked(a, b):
                    component[i] = min(component[i], component[j])
    want = [(i, len(s), component.get(i)) for i, s in table]
    got = [tuple(r) for r in similarity_join.similar_documents(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_small_blocks_find_the_same_components(docs):
    whole = similarity_join.similar_documents(docs).collect()
    cut = similarity_join.similar_documents(docs, block_shingles=200).collect()
    assert sorted(whole, key=repr) == sorted(cut, key=repr)


def test_one_document_of_each_group_stays(docs):
    kept = similarity_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    known = similarity_join.similar_documents(docs).where("doc_id is not null").collect()
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({r["component_id"] for r in known})


def test_signature_tree_connects_what_comparing_all_pairs_connects():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(30):
        base = draw.integers(0, 2**63, draw.integers(4, 80), dtype=np.uint64)
        for _ in range(draw.integers(1, 8)):
            other = base.copy()
            other[draw.random(len(base)) < draw.random() * 0.3] += np.uint64(1 + draw.integers(0, 9))
            sets.append(np.unique(other))

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    overlap = lambda a, b: len(np.intersect1d(sets[a], sets[b]))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * (o := overlap(a, b)) >= 75 * (len(sets[a]) + len(sets[b]) - o)]
    assert groups(link_sets(sets)) == groups(pairs)
    side = draw.integers(0, 2, len(sets))
    assert groups(link_sets(sets, side)) == groups([(a, b) for a, b in pairs if side[a] != side[b]])


@pytest.mark.parametrize("sides", [1, 2])
def test_many_short_near_copies_need_little_memory(sides):
    base = np.arange(1, 17, dtype=np.uint64) << np.uint64(40)
    alone = [base + np.uint64(7 << 20)]
    sets = alone + [np.append(base, base[-1] + np.uint64((i + 1) << 20)) for i in range(6000)]
    tracemalloc.start()
    links = link_sets(sets, np.arange(len(sets)) % 2 if sides == 2 else None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 5999
    assert {i for pair in links for i in pair} == set(range(1, 6001))
    assert peak < 150_000_000


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r["member"]: r["smallest"] for r in components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)}


def _tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text) or "")


def test_benchmark_spans(spark, docs):
    items = [(1, " ".join(words(1, 300)[40:60])), (2, " ".join(words(2, 70)[:11]).upper()), (3, "Two, THREE!"), (4, None), (5, "--"), (20, "two three"), (None, "one")]
    want = []
    for doc_id, text, *_ in rows():
        own, hit, found = _tokens(text), set(), set()
        for item_id, item in items:
            span = _tokens(item)
            size = min(10, len(span))
            known = {tuple(span[i : i + size]) for i in range(len(span) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in known:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        want.append((doc_id, len(own), len(hit), sorted(found - {"None"})))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in decontamination.contamination(docs, table).collect()]
    assert sorted(got, key=repr) == sorted({repr(w): w for w in want}.values(), key=repr)
    clean = {w[0] for w in want if not w[2]}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, table).collect()} == clean


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_id(spark):
    leak = " ".join(words(1, 12))
    docs = spark.createDataFrame([(None, leak), (None, "clean"), (None, None), (1, leak), (1, "clean too")], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, leak)], "item_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, "clean"), (None, None), (1, "clean too")], key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.remove_repeats(none).count() == 0
    assert similarity_join.similar_documents(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
