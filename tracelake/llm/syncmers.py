"""Document fingerprints from closed syncmers.

A k-mer (k characters in a row) is chosen if the smallest of the hashed s-mers inside it stands at its start or at
its end. That depends on the k-mer alone, not on its surroundings, so a passage keeps its anchors wherever it
stands. A fingerprint holds the anchors with the smallest hashes, each with its position; two fingerprints are
compared by the anchors they share in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tracelake.llm.common import map_batches

K, S, ANCHORS = 24, 8, 64
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, hence invertible modulo 2^64
_powers: dict[bool, np.ndarray] = {}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2^64."""
    if len(_powers.get(inverse, ())) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` characters, from differences of one running sum."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * _power(len(codes)), out=total[1:])
    return _mix((total[width:] - total[:-width]) * _power(len(codes) - width + 1, inverse=True))


def anchors(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all closed syncmers of a text. A text shorter than k is one anchor; an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    if len(codes) < k:
        return np.zeros(1, dtype=np.int64), window_hashes(codes, len(codes))
    inner, width = window_hashes(codes, s), k - s + 1
    least, span = inner, 1
    while span * 2 <= width:  # minimum over windows of doubling width
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(inner) - width + 1
    least = np.minimum(least[:n], least[width - span:width - span + n])
    chosen = np.flatnonzero((inner[:n] == least) | (inner[width - 1:] == least))
    if not len(chosen):
        return np.zeros(1, dtype=np.int64), window_hashes(codes, len(codes))
    return chosen, window_hashes(codes, k)[chosen]


def fingerprint(text: str | None, size: int = ANCHORS) -> str:
    """The ``size`` anchors with the smallest hashes in order of position, 8 hex digits of each hash and position.

    A hash that occurs more than once counts at its first position. Null and empty texts have an empty fingerprint.
    """
    at, hashes = anchors(text or "")
    hashes = hashes >> np.uint64(32)
    if len(hashes) > 8 * size:  # only small hashes can end up in the fingerprint: sort no more than needed
        few = np.flatnonzero(hashes <= np.partition(hashes, 4 * size)[4 * size])
        if len(np.unique(hashes[few])) >= size:
            at, hashes = at[few], hashes[few]
    hashes, first = np.unique(hashes, return_index=True)
    first = first[:size]
    order = np.argsort(at[first], kind="stable")
    pairs = np.stack([hashes[:size][order], at[first][order].astype(np.uint64)], axis=1)
    return pairs.astype(">u4").tobytes().hex()


def likeness(a: str, b: str, size: int = ANCHORS) -> float:
    """Estimated share of common anchors among all anchors of two texts, 0 to 1; equal fingerprints give 1.

    Among the ``size`` smallest hashes of both, it counts those that both have in the same order.
    """
    if a == b:
        return 1.0
    one, two = ({f[i:i + 8]: int(f[i + 8:i + 16], 16) for i in range(0, len(f), 16)} for f in (a, b))
    if not one.keys() & two.keys():
        return 0.0
    both = sorted(one.keys() | two.keys())[:size]
    ends: list[int] = []
    for _, place in sorted((one[h], two[h]) for h in both if h in one and h in two):
        i = bisect_left(ends, place)
        ends[i:i + 1] = [place]
    return len(ends) / len(both)


def fingerprint_columns(df: DataFrame, columns: dict[str, str], likenesses: dict[str, tuple[str, str]],
                        keep: list[str]) -> DataFrame:
    """Fingerprints of text columns, and how alike they are.

    ``columns`` maps new fingerprint columns to text columns; ``likenesses`` maps new columns to pairs of fingerprint
    columns. The columns named by ``keep`` come first, unchanged; others are dropped. Null texts count as empty.
    """
    texts = list(dict.fromkeys(columns.values()))
    kept = df.select(*keep).schema.simpleString().removeprefix("struct<").removesuffix(">")
    schema = ", ".join([kept.replace(":", " "), *[f"{c} string" for c in columns], *[f"{c} double" for c in likenesses]])

    def work(cols: dict) -> dict:
        known = lru_cache(maxsize=None)(fingerprint)  # columns of a batch may hold the same texts
        out = {new: [known(t) for t in cols[text].to_pylist()] for new, text in columns.items()}
        scores = {new: [likeness(x, y) for x, y in zip(out[a], out[b])] for new, (a, b) in likenesses.items()}
        return {c: cols[c] for c in keep} | out | scores

    return map_batches(df.select(*dict.fromkeys([*keep, *texts])), schema, work)
