"""Prefix tries against a brute-force one that looks at all conversations for each node."""

import hashlib
import random
import zlib

import pytest

from contactml.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def _talks(seed: int, n: int) -> list[tuple]:
    """Made-up chat turns: few distinct texts, so that many conversations begin alike."""
    draw = random.Random(seed)
    table = []
    for conv_id in draw.sample(range(5 * n), n):
        for turn in range(draw.choice([1, 2, 3, 5, 12])):
            table.append((conv_id, turn, ("user", "assistant")[turn % 2], "né" * draw.choice([0, 1, 1, 1, 2]), "x"))
    hot = [(10_000 + i, turn, "user", "same", "") for i in range(n) for turn in range(3)]
    odd = [(7, None, None, None, None), (7, None, None, None, None), (8, 1, "", None, ""), (None, 1, "user", "lost", ""), (20_005, 3, "user", "late", "")]
    long = [(30_001, i, "user", str(i), "") for i in range(2500)] + [(30_006, i, "user", str(i), "") for i in range(2600)]
    table += hot + odd + long
    draw.shuffle(table)
    return table


def _originals(table):
    found = {}
    for conv_id, turn, role, text, _ in sorted((r for r in table if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def _branched(own):
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        out[c] = own.get(c - c % 5, [])[:h] + turns[h:]
    return out


def _brute_force(talks):
    members, children = {}, {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
            if d:
                children.setdefault(tuple(turns[: d - 1]), set()).add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[b] for b in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 7), (3, 40)])
def test_every_node_of_branched_conversations(spark, seed, shards):
    table = _talks(seed, 150)
    df = spark.createDataFrame(table, SCHEMA).repartition(6)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = [tuple(r) for r in prefix_trie.prefix_nodes(prefix_trie.branched_paths(df)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got, key=repr) == _brute_force(_branched(_originals(table)))


def test_every_node_of_plain_conversations(spark):
    table = [r for r in _talks(4, 80) if (r[0] or 0) < 30_000]
    got = prefix_trie.prefix_nodes(prefix_trie.conversation_paths(spark.createDataFrame(table, SCHEMA)))
    assert sorted(map(tuple, got.collect()), key=repr) == _brute_force(_originals(table))


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_nodes(prefix_trie.branched_paths(spark.createDataFrame([], SCHEMA))).count() == 0
