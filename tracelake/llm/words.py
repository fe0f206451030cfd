"""Texts of an Arrow batch as numbered words, so that each distinct word is worked on once per batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """``distinct`` words; the texts' words in order as ``numbers`` into them; text i has starts[i]:starts[i + 1]."""

    distinct: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of their rows, one row per distinct word."""
        total = np.zeros((len(self.starts) - 1, rows.shape[1]))
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            for column in range(rows.shape[1]):
                total[filled, column] = np.add.reduceat(rows[:, column][self.numbers], self.starts[filled])
        return total

    def lists(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the lists of each text's words; word i's list follows that of word i - 1 in ``flat`` and has sizes[i] items.

        Returns the items and the place where each text starts, closed by the total.
        """
        n = sizes[self.numbers]
        ends = np.concatenate([[0], np.cumsum(n)])
        first = (np.cumsum(sizes) - sizes)[self.numbers]
        return flat[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])], ends[self.starts]


def split_words(texts: pa.Array, blank: str | None = None) -> Words:
    """Words between white space, or between single ``blank`` characters; null texts have the words of an empty one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.utf8_split_whitespace(texts) if blank is None else pc.split_pattern(texts, blank)
    coded = lists.flatten().dictionary_encode()
    return Words(coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(),
                 lists.offsets.to_numpy().astype(np.int64))
