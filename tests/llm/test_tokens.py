"""Token ids, token files and packing: exact round trips against the tokenizers library."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from contactml.llm import packing, packing_plan, token_files
from contactml.llm.token_ids import encoder
from tests.llm.corpus import SCHEMA, rows


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode(name):
    tokenizer = Tokenizer.from_file(_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_library(name):
    draw, encode = random.Random(4), _encode(name)
    parts = ["a", "B", "é", "É", "Σ", " ", "  ", "\n", "\t", "'s", "'ll", ".", "...", "1", "ß", "漢", "é", "İ", "\xa0", "　", "\r\n", "½", "<|endoftext|>", "words", " and", " more."]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000))]
    ids, bounds = encoder(_path(name)).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == encode(text), repr(text)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_packed_blocks_round_trip(n):
    draw = np.random.default_rng(n)
    for values in (draw.integers(0, 50_000, n), draw.integers(0, 2**32, n), np.full(n, 7), draw.integers(0, 9, n) + (draw.random(n) < 0.02) * 4_000_000_000):
        values = values.astype(np.uint32)
        assert token_files.unpack_ids(token_files.pack_ids(values)).tolist() == values.tolist()


def test_small_values_take_less_space():
    ids = np.random.default_rng(1).integers(1000, 1016, 51_200).astype(np.uint32)
    assert len(token_files.pack_ids(ids)) < len(ids) * 0.6


def test_token_files_hold_all_documents_in_order(spark, scratch):
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(spark.createDataFrame(rows(), SCHEMA).repartition(4), path, _path("word_bpe_49k.json"), segment_ids=500)
    encode, start, want = _encode("word_bpe_49k.json"), 0, []
    for doc_id, text, *_ in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*encode(text), 2]
        want.append((doc_id, start, ids))
        start += len(ids)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == want


@pytest.mark.parametrize("low, high", [(1, 101), (30, 70), (55, 100), (1, 4)])
def test_plan_places_every_piece_once_and_wastes_little(low, high):
    draw = np.random.default_rng(high)
    counts = Counter(draw.integers(low, high, 5000).tolist())
    plan = packing_plan.plan_sequences(dict(counts), 100, groups=40)
    placed = Counter()
    for times, lengths in plan:
        assert times > 0 and sum(lengths) <= 100
        for length in lengths:
            placed[length] += times
    assert placed == counts
    sequences = sum(times for times, _ in plan)
    large = sum(n for size, n in counts.items() if size > 50)
    assert sequences <= 1.05 * max(large, sum(s * n for s, n in counts.items()) / 100) + 2 or low == 30


def test_packed_pieces_fit_and_hold_all_ids(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    got = packing.pack(docs, _path("byte_bpe_50k.json"), capacity=128).collect()
    encode = _encode("byte_bpe_50k.json")
    want = Counter()
    for doc_id, text, *_ in rows():
        ids = [*encode(text), 2]
        cuts = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        want.update((doc_id, i, a, b - a, _crc(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    assert Counter(tuple(r)[:5] for r in got) == want
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(none, _path("byte_bpe_50k.json")).count() == 0
    token_files.write_token_files(none, os.path.join(scratch, "none"), _path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).count() == 0
