"""Exact and near duplicates against brute force, on small texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tracelake.llm import exact_dedup, simhash
from tracelake.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, keep_id string, component_id string, h int"  # the last three only clash by name


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


ROWS = [(1, "a b c"), (2, None), (3, ""), (4, "a b c"), (4, "a b c"), (5, "A b c"), (6, "a b c "), (None, "a b c"), (None, "only")]


def test_exact_groups(spark):
    got = sorted(map(tuple, exact_dedup.duplicate_groups(frame(spark, ROWS)).drop("text_sha256").collect()), key=str)
    assert got == sorted([(1, 4, 4 + 0, False), (4, 4, 4, True), (4, 4, 4, True), (None, 4, 4, False), (2, 3, 2, False),
                          (3, 3, 2, True), (5, 5, 1, True), (6, 6, 1, True), (None, None, 1, True)], key=str)


def test_texts_that_share_a_hash_stay_apart(spark):
    """With a hash of almost no bits, only the comparison of the texts tells them apart."""
    got = exact_dedup.duplicate_groups(frame(spark, [(i, f"text {i % 7}") for i in range(50)]),
                                       hash_of=lambda c: F.substring(F.md5(c), 1, 0)).collect()
    assert len(got) == 50 and all(r.keep_id == max(i for i in range(50) if i % 7 == r.doc_id % 7) for r in got)


def test_one_row_of_each_text_stays(spark):
    kept = exact_dedup.keep_one(frame(spark, ROWS))
    assert kept.columns == ["doc_id", "text", "keep_id", "component_id", "h"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, ""), (4, "a b c"), (5, "A b c"), (6, "a b c "), (None, "only")], key=str)
    assert exact_dedup.keep_one(frame(spark, [])).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "É a\x85b C\td", "a b c d e f", "x " * 500, "A-B c d e f g " * 9])
def test_fingerprint_bits(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_masks_cover_every_pair_within_the_radius():
    chance = random.Random(3)
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            change = sum(1 << b for b in chance.sample(range(64), radius))
            assert any(change & m == 0 for m in masks)


def components_by_hand(values, linked):
    left, out = set(values), {}
    while left:
        start = min(left)
        group, todo = {start}, [start]
        while todo:
            near = {v for v in left - group if linked(todo[-1], v)}
            todo.pop()
            group |= near
            todo.extend(near)
        out |= dict.fromkeys(group, start)
        left -= group
    return out


@pytest.mark.parametrize("split_above", [4096, 3])
def test_links_give_the_components_of_all_near_pairs(spark, split_above):
    chance = random.Random(5)
    centres = [chance.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 6))) for c in centres for _ in range(25)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 4, split_above)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = components_by_hand(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {v: got.get(v, v) for v in signed} == want


def test_near_duplicate_groups(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(9, " ".join(words)), (4, " ".join([*words[:-1], "other"])), (7, "something else that stands alone here"),
            (3, None), (8, " "), (8, " "), (None, "")]
    got = defaultdict(set)
    for r in simhash.near_duplicates(frame(spark, rows)).collect():
        got[r.component_id].add(r.doc_id)
    near = (simhash.fingerprint(rows[0][1]) ^ simhash.fingerprint(rows[1][1])).bit_count() <= 4
    assert got == ({4: {4, 9}} if near else {4: {4}, 9: {9}}) | {7: {7}, 3: {3, 8, None}}
    kept = simhash.keep_one(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "keep_id", "component_id", "h"]
    assert {r.doc_id for r in kept.collect()} >= {3, 4, 7}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_buckets_are_never_broadcast(spark):
    """Buckets are many times as large as the fingerprints that Spark judges them by."""
    buckets = simhash._shared_buckets(spark.createDataFrame([(i,) for i in range(50)], "fp bigint"), simhash.covering_masks(4))
    assert {r.fp for r in buckets.collect()} == set(range(50))
    plan = buckets._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
