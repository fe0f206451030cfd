"""The shingle join against brute force over all pairs, on small texts with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tracelake.llm import shingle_join

SCHEMA = "doc_id bigint, text string, node int, size string, component string"  # the last three only clash by name


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "s", "c") for i, t in rows], SCHEMA).repartition(3)


def shingles(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def groups_by_hand(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)


def families(seed, count=25, copies=14):
    """Texts of many lengths, each with copies in which some words were changed, and a passage that half of them share."""
    chance = random.Random(seed)
    passage, rows = [f"p{i}" for i in range(30)], []
    for _ in range(count):
        base = [f"w{chance.randrange(3000)}" for _ in range(chance.choice([1, 2, 3, 8, 20, 60, 150, 400]))]
        for _ in range(chance.randint(1, copies)):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, len(base) // 25))):
                copy[chance.randrange(len(copy))] = f"W{chance.randrange(3000)}"
            rows.append((len(rows), " ".join(copy + passage * chance.randrange(2))))
    return rows


ODD = [(900, None), (901, ""), (902, " \n"), (903, "É a\x85b  C\t"), (904, "é a\x85b c"), (905, "É A\x85b c"), (906, "one"),
       (906, "one"), (907, "ONE "), (908, "one two"), (909, "one one"), (None, "one"), (None, "alone here"), (3, "one")]


@pytest.mark.parametrize("words, percent, block", [(3, 90, 8192), (5, 80, 8192), (2, 60, 4)])
def test_groups_equal_brute_force(spark, words, percent, block):
    rows = families(words) + ODD
    got = shingle_join.similar_groups(frame(spark, rows), words=words, percent=percent, block=block)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == groups_by_hand(rows, words, percent)


def test_pairs_that_only_look_similar(spark, monkeypatch):
    """With signatures that tell nothing apart, the exact comparison alone must find all links."""
    monkeypatch.setattr(shingle_join, "_near", lambda size, bits, at, among, percent: np.ones(len(among), dtype=bool))
    cloudpickle.register_pickle_by_value(shingle_join)  # the tasks get the module as it stands here
    rows = families(9, count=12)
    tile = shingle_join.tile_pairs(np.arange(5), np.full(5, 9), np.zeros((5, 8), np.uint64), np.array([1, 1, 2, 2, 3]), 90)
    assert len(tile) == 8
    try:
        got = shingle_join.similar_groups(frame(spark, rows), words=3, percent=90).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(shingle_join)
    assert sorted(map(tuple, got), key=str) == groups_by_hand(rows, 3, 90)


def test_signatures_bound_the_overlap():
    chance = np.random.default_rng(1)
    for n, apart in ((40, 3), (500, 60), (3000, 3000)):
        both = np.unique(chance.integers(0, 2**63, n + apart, dtype=np.uint64))
        a, b = shingle_join.signature(both[apart // 2:], 1024), shingle_join.signature(both[:len(both) - apart // 2], 1024)
        assert np.bitwise_count(a ^ b).sum() <= 2 * (apart // 2)


def test_sets_do_not_depend_on_the_batch():
    texts = ["a b c d", " a b", "", None, "A  b\tc d\n", "x " * 9]
    alone = [shingle_join.shingle_sets(pa.array([t], pa.string()), 3)[0].tolist() for t in texts]
    together = [s.tolist() for s in shingle_join.shingle_sets(pa.array(["zz " * 99, *texts]).slice(1), 3)]
    assert alone == together and [len(s) for s in alone] == [2, 1, 0, 0, 2, 1] and alone[0] == alone[4]


def test_empty_table(spark):
    assert shingle_join.similar_groups(frame(spark, [])).count() == 0
