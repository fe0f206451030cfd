"""Merging adjacent symbols by rank, for many words at once.

Every word is a row of symbols. In each step the best-ranked pair of every row merges (the leftmost among equals), and
the two pairs it now forms with its neighbours get their ranks. Rows without a pair drop out. Very long words keep
their pairs on a heap instead.
"""

from __future__ import annotations

import heapq

import numpy as np

NO_PAIR = np.iinfo(np.int32).max
_DEAD = np.iinfo(np.int32).min
_LONG = 512


class PairTable:
    """Ranks and results of the pairs that may merge, in a hash table with open addresses."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]):
        """``pairs`` maps (left, right) to (rank, merged); the lowest rank merges first."""
        self.pairs = pairs
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.mask = (1 << self.bits) - 1
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        values = np.array(list(pairs.values()), dtype=np.int32).reshape(-1, 2)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        self.merged = np.zeros(1 << self.bits, dtype=np.int32)
        at, left = self._home(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] == -1]
            self.keys[at[free]] = keys[free]  # the last one wins a place that several want
            left = left[self.keys[at[left]] != keys[left]]
            at[left] = (at[left] + 1) & self.mask
        self.ranks[at], self.merged[at] = values[:, 0], values[:, 1]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in ``ranks`` and ``merged``; a pair that can't merge gets a place with rank NO_PAIR.

        Negative symbols never merge.
        """
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -1
        at = self._home(keys)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            open_ = open_[(self.keys[at[open_]] != keys[open_]) & (self.keys[at[open_]] != -1)]
        return at  # an absent key ends at an empty place


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge the words whose symbols stand one after another in ``symbols``; returns the same for the results."""
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros(len(lengths), dtype=np.int64)
    order, done = np.argsort(lengths, kind="stable"), []
    at = 0
    while at < len(order):  # words of about the same length together
        width = int(lengths[order[at]])
        if width > _LONG:
            word = order[at]
            found = merge_long(symbols[starts[word]:starts[word] + width].tolist(), table)
            counts[word] = len(found)
            done.append((order[at:at + 1], np.array(found, dtype=np.int32)))
            at += 1
            continue
        rows = order[at:at + max(1, min(32768, (1 << 21) // max(1, width)))]
        rows = rows[lengths[rows] <= min(_LONG, width + 2 + width // 4)]
        at += len(rows)
        width = max(1, int(lengths[rows].max()))
        column = np.arange(width)
        inside = column < lengths[rows][:, None]
        grid = np.full((len(rows), width), _DEAD, dtype=np.int32)
        grid[inside] = symbols[(starts[rows][:, None] + column)[inside]]
        _merge(grid, table)
        alive = grid != _DEAD
        counts[rows] = alive.sum(axis=1)
        done.append((rows, grid[alive]))
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
    for rows, found in done:
        n = counts[rows]
        out[np.repeat(ends[rows] - n - (np.cumsum(n) - n), n) + np.arange(len(found))] = found
    return out, counts


def merge_long(symbols: list[int], table: PairTable) -> list[int]:
    """Merge one word, its pairs on a heap by rank and place."""
    pairs, size = table.pairs, len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if (found := pairs.get((symbols[i], symbols[j]))):
            heapq.heappush(agenda, (found[0], i, symbols[i], symbols[j], found[1]))

    for i in range(size - 1):
        offer(i, i + 1)
    while agenda:
        _, i, left, right, merged = heapq.heappop(agenda)
        j = after[i]
        if symbols[i] != left or j >= size or symbols[j] != right:
            continue  # one of the two has merged with another neighbour since
        symbols[i], symbols[j] = merged, _DEAD
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            offer(i, k)
        if before[i] >= 0:
            offer(before[i], i)
    return [s for s in symbols if s != _DEAD]


def _merge(grid: np.ndarray, table: PairTable) -> None:
    """Merge every row of ``grid`` in place; symbols that were merged away become dead."""
    n, width = grid.shape
    if width < 2:
        return
    flat, column = grid.reshape(-1), np.arange(width, dtype=np.int32)
    after, before = np.tile(column + 1, n), np.tile(column - 1, n)
    place = table.find(flat[:-1], flat[1:])
    rank = np.full(n * width, NO_PAIR, dtype=np.int32)
    rank[:-1] = table.ranks[place]
    merged = np.zeros(n * width, dtype=np.int32)
    merged[:-1] = table.merged[place]
    rank = rank.reshape(n, width)
    rank[:, -1] = NO_PAIR
    rows = np.arange(n)
    while True:
        best = rank[rows].argmin(axis=1)
        base = rows * width
        i = base + best
        going = rank.reshape(-1)[i] != NO_PAIR
        rows, base, i = rows[going], base[going], i[going]
        if not len(rows):
            return
        ranks = rank.reshape(-1)
        j = base + after[i]
        flat[i], flat[j] = merged[i], _DEAD
        ranks[j] = NO_PAIR
        k = after[j]
        after[i] = k
        more = k < width
        right = (base + k)[more]
        before[right] = (i - base)[more]
        ranks[i] = NO_PAIR
        _rank(flat, ranks, merged, i[more], right, table)
        left = before[i]
        more = left >= 0
        _rank(flat, ranks, merged, (base + left)[more], i[more], table)


def _rank(flat, ranks, merged, left, right, table) -> None:
    place = table.find(flat[left], flat[right])
    ranks[left], merged[left] = table.ranks[place], table.merged[place]
