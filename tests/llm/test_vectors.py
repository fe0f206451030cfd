"""Hard negatives against brute force, and whitening against numpy, on small vectors with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.llm import negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, x int, anchor int"  # the last three only clash by name


def frame(spark, rows, parts=3):
    return spark.createDataFrame([(i, v, y, "r", 0, 1) for i, v, y in rows], SCHEMA).repartition(parts)


ODD = [(None, [1.0] * 6, 1), (900, None, 1), (901, [1.0] * 5 + [None], 1), (902, [math.nan] * 6, 1), (1000, [math.inf] * 6, 2),
       (903, [1.0] * 6, None), (904, [], 1), (905, [1.0], 1), (1100, [0.0] * 6, 2), (1200, [-1.0] * 6, 7)]


def vectors(n, seed, width=6, labels=3):
    chance = random.Random(seed)
    return [(i, [round(chance.gauss(0.1, 0.4), 1) for _ in range(width)], chance.randrange(labels)) for i in range(n)]


def mined_by_hand(rows, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * c) for c in v], y) for i, v, y in rows
              if i is not None and y is not None and v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for a, va, ya in usable:
        if a % 100:
            continue
        scored = sorted((-sum(p * q for p, q in zip(va, v)), i, y) for i, v, y in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == ya][:positives]:
            fits = [s for s in scored if s[2] != ya and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, i, r, j, -p, -s) for r, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [16384, 4])
def test_negatives_equal_brute_force(spark, at_once):
    """Coarse components give many equal scores; some rows come twice."""
    rows = [(i, [float(np.float32(c)) for c in v], y) for i, v, y in vectors(1500, 4)]
    rows = rows + rows[3:9] + ODD
    got = negatives.mine(frame(spark, rows), F.col("vec_id") % 100 == 0, at_once=at_once)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == mined_by_hand(rows)


def test_search_stops_before_the_end_of_the_lists():
    """With one strong dimension the best rows stand at the top of a list, and most rows are never scored."""
    n = 20000
    x = np.zeros((n, 2), dtype=np.int64)
    x[:, 0] = np.arange(n)
    anchors = {"id": np.array([-1]), "label": np.array([0]), "x": np.array([[3, 0]]), "low": np.array([[0]]), "high": np.array([[10**9]])}
    best, scored = negatives.Best(1, 1, 3), []
    add = best.add
    best.add = lambda rows, w, scores, ids: (scored.append(scores.shape[1]), add(rows, w, scores, ids))
    negatives.search(best, anchors, {"id": np.arange(n), "label": np.zeros(n, dtype=int), "x": x}, same_label=True)
    assert best.ids[0, 0].tolist() == [n - 1, n - 2, n - 3] and sum(scored) < 100


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [1e30, 1.0], 1), (1, [1e30, 1.0], 1), (2, [4e4, 1.0], 2), (3, [3e4, -1.0], 2)]
    got = negatives.mine(frame(spark, rows), F.col("vec_id") == 0).orderBy("rank").collect()
    top = 1 << 24
    assert [(r.negative_id, r.positive_score, r.negative_score) for r in got] == [
        (2, top * top + 65536, top * 256 * 40000 + 65536), (3, top * top + 65536, top * 256 * 30000 - 65536)]


def test_no_usable_vectors(spark):
    for rows in ([], ODD[:1], [(100, [1.0, 2.0], 1)]):
        assert negatives.mine(frame(spark, rows), F.col("vec_id") % 100 == 0).count() == 0
        assert whitening.whiten(frame(spark, rows).withColumn("embedding", F.lit(None).cast("array<bigint>"))).count() == 0


def test_jacobi_on_the_triangular_factor():
    chance = np.random.default_rng(2)
    for width, rank in ((1, 1), (5, 5), (12, 7)):
        a = chance.normal(size=(width, rank)) * 10.0 ** -np.arange(rank)
        values, columns = whitening.principal_components(a @ a.T)
        want = np.linalg.svd(a, compute_uv=False) ** 2
        assert len(values) <= rank and np.allclose(values[:5], want[:5], rtol=1e-6)
        assert np.allclose(columns.T @ columns, np.eye(len(values)), atol=1e-12)


def test_whitening_of_vectors_far_from_the_origin(spark):
    chance = np.random.default_rng(1)
    x = np.floor(chance.normal(size=(400, 6)) * [40, 20, 10, 8, 5, 3]).astype(int) + 1_000_000
    x[:, 5] = x[:, 0] + x[:, 1]  # one direction without variance
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(7, x[7].tolist(), 0), (None, x[0].tolist(), None), (8, None, 0), (9, [1] * 5 + [None], 0), (10, [3], 0)]
    given = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>, component int").repartition(3)
    got = whitening.whiten(given).toPandas()
    fitted = np.array([v for _, v, _ in rows if v and len(v) == 6 and None not in v])
    n = len(fitted)
    assert len(got) == 5 * n and set(got["n"]) == {n} and set(got["component"]) == {1, 2, 3, 4, 5}
    assert got["identity_error"].max() < 1e-9
    values, columns = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, columns = values[::-1], columns[:, ::-1]
    one = got[(got["vec_id"] == 11)].sort_values("component")
    assert np.allclose(np.abs(one["whitened"]), np.abs((x[11] - fitted.mean(0)) @ columns[:, :5] / np.sqrt(values[:5])), rtol=1e-7)
    assert np.allclose(one["explained"], values[:5] / values.sum(), rtol=1e-9)
    assert int(one["deviation"].iloc[0]) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[11], fitted.sum(0)))


def test_deviation_beyond_64_bits():
    assert list(whitening.squared_deviation(np.array([[3 * 10**9, 4 * 10**9, 1]]))) == [25 * 10**18 + 1]


def test_equal_vectors_have_no_components(spark):
    same = spark.createDataFrame([(i, [5, 5]) for i in range(4)], "vec_id bigint, embedding array<bigint>")
    assert whitening.whiten(same).count() == 0
