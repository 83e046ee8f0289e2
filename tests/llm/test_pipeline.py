"""The whole corpus pipeline on made-up documents, and its stages that drop rows."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from contactml.llm import similarity_join
from tests.llm.corpus import SCHEMA, words


def _prose(seed: int, n: int = 200) -> str:
    """Lines of made-up words that end as sentences do."""
    own = words(seed, n, 3000)
    return "\n".join(" ".join(["The", *own[i : i + 12], "and", "so", "on."]) for i in range(0, n, 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    leak = " ".join(words(900, 15, 3000))
    # The token is made up for this test.
    secret = 'The key is token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" for now.'
    table = [(i, _prose(i)) for i in range(12)]
    table += [(20, _prose(3)), (21, _prose(4) + " More."), (5, _prose(50)), (None, _prose(51)), (None, _prose(51)), (None, _prose(52))]
    table += [(30, "too short"), (31, None), (32, _prose(60) + "\n" + leak), (33, _prose(61) + "\n" + secret), (34, _prose(62) + " <|endoftext|> and more.")]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in table]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), table


def test_all_stages_in_order(spark, folder):
    path, table = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).cache()
        assert docs.columns == columns
        kept[name] = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)
    good = [r for r in table if r[0] not in (30, 31)]
    assert kept["quality rules"] == sorted(good, key=repr)
    once = sorted({(i, t) for i, t in good if i not in (20, 21)}, key=repr)
    assert kept["near copies"] == once
    clean = [r for r in once if r[0] != 32]
    assert kept["benchmark leaks"] == clean
    assert [r for r in kept["secrets"] if r[0] != 33] == [r for r in clean if r[0] != 33]
    assert [t.count("9f86d0") for i, t in kept["secrets"] if i == 33] == [0]
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    whole = [np.array([*encode(t, add_special_tokens=False).ids, 2], "<u4") for _, t in kept["secrets"]]
    want = sorted((len(ids), zlib.crc32(ids.tobytes())) for ids in whole if len(ids) <= 1024)
    assert sorted((r["length"], r["ids_crc32"]) for r in corpus_pipeline.run(spark, path).collect() if r["length"] in {n for n, _ in want}) == want


def test_different_texts_of_one_id_stay_and_copies_without_an_id_go(spark):
    table = [(1, _prose(1), "a"), (1, _prose(2), "b"), (None, _prose(1), "c"), (None, _prose(3), "d"), (None, _prose(3), "e"), (2, None, "f"), (2, None, "g"), (0, _prose(2), "h")]
    kept = similarity_join.keep_one_of_each(spark.createDataFrame(table, "doc_id long, text string, _row string").repartition(4))
    assert kept.columns == ["doc_id", "text", "_row"]
    found = sorted((r["_row"] for r in kept.collect()))
    assert [x for x in found if x not in "de"] == ["a", "f", "g", "h"]
    assert len(found) == 5
