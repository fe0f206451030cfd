"""Toxicity scores from a factorisation machine over hashed terms.

A text is the set of its terms: words, their beginnings and their ends, hashed to buckets. The machine gives
every term a weight and a short vector; a text's score adds the weights and the products of all pairs of
vectors, so that two terms which are harmless alone can count together (an insult beside the name of a group).
Terms whose share of toxic texts doesn't differ clearly from the rest are left out before training, which keeps
long texts from collecting noise.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import fold, held_out, map_batches, portions
from tracelake.llm.words import split_words

BUCKETS = 1 << 21
NONE: list[int] = []
_EDGES = ".,;:!?\"'()[]{}*#$%&|"
#: Labelled texts that a model learns from at most.
SAMPLE = 20_000


def word_terms(word: str) -> list[int]:
    """Buckets of a word: itself, its first four and five letters and its last five, with the word's ends marked."""
    word = word.lower().strip(_EDGES)
    if len(word) < 2:
        return NONE
    terms = {f"<{word}>", f"<{word[:4]}", f"<{word[:5]}", f"{word[-5:]}>"}
    return [zlib.crc32(t.encode()) % BUCKETS for t in terms]


def text_terms(texts: pa.Array, terms: Callable[[str], list[int]]) -> list[set[int]]:
    """For each text, the set of terms of its words; ``terms`` is asked once per distinct word."""
    words = split_words(texts)
    found = [terms(w) for w in words.distinct]
    flat, starts = words.lists(np.fromiter(chain.from_iterable(found), dtype=np.int64), np.array(list(map(len, found)), dtype=np.int64))
    return [set(flat[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:])]


@dataclass
class ToxicityModel:
    """``place`` maps the buckets in use to rows of ``weights`` and ``vectors``."""

    place: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def terms(self, word: str) -> list[int]:
        return [self.place[b] for b in word_terms(word) if b in self.place] or NONE

    def score(self, terms: set[int]) -> float:
        """Probability of label 1 for a text with these terms."""
        rows = list(terms)
        v = self.vectors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[rows].sum()) + pairs, -30, 30))))


def fit(texts: list[list[int]], labels: np.ndarray, n_terms: int, width: int = 8, steps: int = 600,
        penalty: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors of a factorisation machine with logistic loss, trained with Adam."""
    chance = np.random.default_rng(7)
    size = np.array([len(t) for t in texts])
    start, flat = np.concatenate([[0], np.cumsum(size)]), np.fromiter(chain.from_iterable(texts), dtype=np.int64)
    rate = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    table = np.zeros((n_terms + 1, width + 1))  # weight first, then the vector; the last row holds the bias
    table[:-1, 1:] = chance.normal(0, 0.05, (n_terms, width))
    table[-1, 0] = np.log(rate / (1 - rate))
    mean, square = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, steps + 1):
        rows = chance.integers(0, len(texts), 256)
        x = np.zeros((len(rows), n_terms + 1))
        x[:, -1] = 1
        for i, r in enumerate(rows):
            x[i, flat[start[r]:start[r + 1]]] = 1
        v, terms = table[:-1, 1:], x[:, :-1]
        summed = terms @ v
        y = x @ table[:, 0] + 0.5 * (summed ** 2 - terms @ v ** 2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(y, -30, 30))) - labels[rows]) / len(rows)
        slope = penalty * table
        slope[:, 0] += x.T @ error
        slope[:-1, 1:] += terms.T @ (error[:, None] * summed) - (terms.T @ error)[:, None] * v
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        table -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return float(table[-1, 0]), table[:-1, 0].copy(), table[:-1, 1:].copy()


def telling_terms(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int, most: int = 3000) -> np.ndarray:
    """Buckets whose presence differs between the classes by more than chance (likelihood ratio), strongest first.

    ``toxic`` and ``other`` count the texts of each class that have a term of the bucket.
    """
    seen = np.flatnonzero(toxic + other >= 3)
    a, b = toxic[seen].astype(float), other[seen].astype(float)
    share = (a + b) / (n_toxic + n_other)

    def part(count, expected):
        return np.where(count > 0, count * np.log(np.maximum(count, 1) / np.maximum(expected, 1e-12)), 0)

    ratio = 2 * (part(a, n_toxic * share) + part(b, n_other * share)
                 + part(n_toxic - a, n_toxic * (1 - share)) + part(n_other - b, n_other * (1 - share)))
    order = np.lexsort((seen, -ratio))
    return seen[order[ratio[order] > 12][:most]]  # 12: about one false term in 2,000


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled texts, none of them held out.

    Ids with several labels count as toxic if one of them says so. Without any labelled text every score is 0.
    """
    chosen = (labels.where((fold(id_col) != 1) & F.col(label_col).isNotNull())
                    .groupBy(F.col(id_col).alias("chosen_id")).agg(F.max(label_col).cast("int").alias("label"))
                    .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(sample))
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                 .join(F.broadcast(chosen), F.col("id") == F.col("chosen_id")).select("label", "text")
                 .coalesce(8).persist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros((2, BUCKETS), dtype=np.int32), [0, 0]
        for batch in (b.slice(*p) for b in batches for p in portions(b.column("text"))):
            for label, found in zip(batch.column("label").to_pylist(), text_terms(batch.column("text"), word_terms)):
                seen[label, list(found)] += 1
                n[label] += 1
        for label in (0, 1):
            used = np.flatnonzero(seen[label])
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([label], pa.int32()), "n": [n[label]], "buckets": [used.astype("<i4").tobytes()],
                "counts": [seen[label, used].astype("<i4").tobytes()]})

    seen, n = np.zeros((2, BUCKETS), dtype=np.int64), [0, 0]
    for part in texts.mapInArrow(count, "label int, n long, buckets binary, counts binary").toLocalIterator():
        seen[part.label, np.frombuffer(part.buckets, "<i4")] += np.frombuffer(part.counts, "<i4")
        n[part.label] += part.n
    if not n[0] or not n[1]:
        texts.unpersist()
        return ToxicityModel({}, 30.0 if n[1] else -30.0, np.zeros(0), np.zeros((0, 1)))
    model = ToxicityModel({int(b): i for i, b in enumerate(telling_terms(seen[1], seen[0], n[1], n[0]))}, 0.0,
                          np.zeros(0), np.zeros((0, 1)))

    def present(cols: dict) -> dict:
        return {"label": cols["label"], "terms": [sorted(t) for t in text_terms(cols["text"], model.terms)]}

    rows = map_batches(texts, "label int, terms array<int>", present).collect()
    texts.unpersist()
    model.bias, model.weights, model.vectors = fit([r.terms for r in rows], np.array([r.label for r in rows]),
                                                   len(model.place))
    return model


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from text to its score, 0 to 1; null counts as an empty text."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(*p) for p in portions(texts))
        return pa.array([model.score(t) for part in parts for t in text_terms(part, model.terms)], pa.float64())

    return scored


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every row; other columns are ignored."""
    return (docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"),
                        toxicity(model)(F.col(text_col)).alias("score"))
                .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
