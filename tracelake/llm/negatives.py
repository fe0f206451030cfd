"""Hard-negative mining with the threshold algorithm.

For an anchor, the rows most like it with its own label are its positives. Hard negatives are rows of other labels
whose likeness lies within a window below that of a positive: close enough to teach something, not so close that the
label is in doubt. Likeness is the inner product of vectors rounded to whole numbers, so every comparison is exact.

Each Arrow batch of rows keeps one sorted list per dimension. Anchors go down these lists together, from the top where
their own component is positive and from the bottom where it is negative. Rows met on the way are scored in full. What
no list has shown yet can score at most the threshold, the anchor's product with the values last seen; an anchor stops
once this lies strictly below the last place of each of its windows. A task carries its best rows on from batch to
batch, so later batches stop sooner. The rows stay where they are; bounded groups of anchors travel to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import stored
from tracelake.llm.vectors import matrix, whole_vectors

LIMIT = 1 << 24  # scaled components are held within this size, so that scores fit 64 bits
NONE = np.iinfo(np.int64).min  # score of an empty place
FOUND = "anchor int, place int, score bigint, found_id bigint"


class Best:
    """The ``k`` best rows of each window of each anchor: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, windows: int, k: int):
        self.scores = np.full((anchors, windows, k), NONE)
        self.ids = np.zeros((anchors, windows, k), dtype=np.int64)

    def add(self, rows: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer columns of ``scores`` (NONE: not wanted), which stand in the order of their ``ids``."""
        k = self.scores.shape[2]
        if scores.shape[1] > k:
            last = np.partition(scores, -k, axis=1)[:, -k][:, None]
            above, level = scores > last, scores == last
            level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
            columns = np.nonzero(above | level)[1].reshape(-1, k)
            scores, ids = np.take_along_axis(scores, columns, axis=1), ids[columns]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate([self.scores[rows, window], scores], axis=1)
        ids = np.concatenate([self.ids[rows, window], ids], axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]  # ~s falls as s rises, without overflow
        self.scores[rows, window] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows, window] = np.take_along_axis(ids, order, axis=1)


def search(best: Best, anchors: dict, rows: dict, same_label: bool, at_once: int = 256, first: int = 32) -> None:
    """Take the rows of one batch into ``best``.

    ``anchors`` and ``rows`` hold id, label and x (a matrix of whole numbers); anchors also low and high, the scores
    that each of their windows allows.
    """
    order = np.argsort(rows["id"], kind="stable")
    ids, labels, x = rows["id"][order], rows["label"][order], rows["x"][order]
    lists = np.argsort(x, axis=0)[::-1]  # per dimension, the rows from the greatest component to the smallest
    ranked = np.take_along_axis(x, lists, axis=0)
    exact = np.abs(x).max(initial=0) * float(np.abs(anchors["x"]).sum(axis=1).max(initial=0)) < 2**53
    kind = np.float64 if exact else np.int64  # floating point is faster, and exact below 2^53
    x, n = x.astype(kind), len(ids)
    for start in range(0, len(anchors["id"]), at_once):
        active = np.arange(start, min(start + at_once, len(anchors["id"])))
        met, depth = np.zeros(n, dtype=bool), 0
        while len(active) and depth < n:
            a, end = anchors["x"][active], min(n, max(first, 2 * depth))
            seen = np.concatenate([lists[depth:end, (a > 0).any(axis=0)].ravel(),
                                   lists[n - end:n - depth, (a < 0).any(axis=0)].ravel()])
            fresh = np.zeros(n, dtype=bool)
            fresh[seen] = True
            fresh = np.flatnonzero(fresh & ~met if end < n else ~met)  # at the end also rows that no list had to show
            met[fresh], depth = True, end
            scores = (a.astype(kind) @ x[fresh].T).astype(np.int64)
            wanted = (labels[fresh] == anchors["label"][active, None]) == same_label
            wanted &= ids[fresh] != anchors["id"][active, None]
            threshold = np.maximum(a, 0) @ ranked[end - 1] + np.minimum(a, 0) @ ranked[n - end]
            going = np.zeros(len(active), dtype=bool)
            for w in range(best.scores.shape[1]):
                low, high = anchors["low"][active, w], anchors["high"][active, w]
                fits = wanted & (scores >= low[:, None]) & (scores <= high[:, None])
                best.add(active, w, np.where(fits, scores, NONE), ids[fresh])
                going |= (low <= high) & (threshold >= np.maximum(low, best.scores[active, w, -1]))
            active = active[going]


def _found(rows: DataFrame, anchors: dict, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of every window, as (anchor, place, score, found_id, rank); place is the window's number."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = shared.value
        best = Best(*given["low"].shape, k)
        for batch in batches:
            if len(batch):
                search(best, given, {"id": batch.column("id").to_numpy(), "label": batch.column("label").to_numpy(),
                                     "x": matrix(batch.column("x"))}, same_label)
        anchor, place, at = np.nonzero(best.scores != NONE)
        for i in range(0, len(anchor), 1 << 16):
            a, p, r = anchor[i:i + (1 << 16)], place[i:i + (1 << 16)], at[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(p.astype(np.int32)),
                                              pa.array(best.scores[a, p, r]), pa.array(best.ids[a, p, r])],
                                             names=["anchor", "place", "score", "found_id"])

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "found_id")
    return rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30,
         high: int = 90, at_once: int = 16384) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor`` holds.

    A component c counts as floor(scale * c), held within 2^24 either way. An anchor's positives are the ``positives``
    best other rows of its label; the negatives of a positive with score p are the ``negatives`` best rows of other
    labels that score from ``low`` to ``high`` percent of p. Equal scores go by the smaller id. Output: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part; nor do vectors
    of another length than most. Rows that repeat an id each count by themselves, but never for an anchor with that
    id. Positives without a negative give no row. ``at_once`` bounds how many anchors are sent to the tasks together.
    """
    kept = whole_vectors(rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col)
    scaled = F.transform(vector_col, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(
        F.greatest(F.lit(-2.0 * LIMIT), F.least(F.lit(2.0 * LIMIT), c.cast("double") * scale))))).cast("bigint"))
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), scaled.alias("x")]
    numbered = kept.select(*columns)
    chosen = kept.where(is_anchor).select(*columns).toLocalIterator()
    parts = []
    while group := list(islice(chosen, at_once)):
        parts.append(stored(_mine_group(numbered, group, positives, negatives, low, high)))
    if not parts:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, "
                                                     "negative_id bigint, positive_score bigint, negative_score bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _mine_group(rows: DataFrame, group: list, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    anchors = {"id": np.array([r.id for r in group]), "label": np.array([r.label for r in group]),
               "x": np.array([r.x for r in group], dtype=np.int64),
               "low": np.full((len(group), 1), NONE + 1), "high": np.full((len(group), 1), -(NONE + 1))}
    close = _found(rows, anchors, positives, same_label=True).select("anchor", "rank", "score", "found_id").toPandas()
    at = close["anchor"].to_numpy(), close["rank"].to_numpy() - 1
    score = close["score"].to_numpy(dtype=np.int64)
    windows = {"low": np.ones((len(group), positives), dtype=np.int64), "high": np.zeros((len(group), positives), dtype=np.int64)}
    windows["low"][at], windows["high"][at] = -(-low * score // 100), high * score // 100
    found = _found(rows, anchors | windows, negatives, same_label=False)
    close["anchor_id"] = anchors["id"][at[0]]
    close["place"] = at[1]
    pairs = rows.sparkSession.createDataFrame(close[["anchor", "place", "anchor_id", "found_id", "score"]].astype("int64"),
                                              "anchor int, place int, anchor_id bigint, positive_id bigint, positive_score bigint")
    return found.join(pairs, ["anchor", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
