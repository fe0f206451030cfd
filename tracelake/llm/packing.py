"""Packing tokenised documents into training sequences with patterns fitted by non-negative least squares.

The histogram of the pieces' lengths is all that the plan needs. A pattern is a set of up to three size classes
(lengths rounded up) that fills a sequence. Non-negative least squares finds how often each pattern has to repeat so
that the patterns together use up the histogram; the repeats are rounded down and made of pieces that fill a sequence to the
last token, and what is left goes by best fit, with exact lengths, into the fullest sequence that has room. The plan says which ranks of a
length go to which sequences. Its size depends on the number of lengths, not on the number of documents, and every
document finds its place with one join.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import portions, stored
from tracelake.llm.merges import PairTable, merge_words
from tracelake.llm.words import Words, split_words

CAPACITY = 4096
#: Patterns round lengths up to multiples of a sequence's CLASSES-th part.
CLASSES = 256


class WordTokenizer:
    """Ids of whole texts from a byte-level tokenizer file whose tokens never span white space.

    Every distinct word of a batch is encoded once. Words of Latin letters, closed by punctuation or not, go through the
    vocabulary's merges side by side; the library encodes all others. A few test words decide whether that gives the
    library's ids, and whether words may be encoded one by one at all; if not, the library encodes everything.
    """

    _PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]*[!-&(-/:-@\[-`{-~]*$"
    _TESTS = ("Word", "naïve,", "Zürich.", "ÀÉÎõüß%%%", "it?", "ñandú;", "", "$$$", "tionthing###")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(tokenizer_file)
        parts = self._library(["Two  words\nand more", "Two", "words", "and", "more"])
        self.by_word = parts[0] == sum(parts[1:], [])
        self.pairs, self.symbols = self._merges() if self.by_word else (None, None)
        if self.pairs:
            ids, sizes = self._merged(pa.array(self._TESTS))
            if np.split(ids, np.cumsum(sizes)[:-1])[0].tolist() != self._library(self._TESTS[:1])[0] \
                    or ids.tolist() != sum(self._library(list(self._TESTS)), []):
                self.pairs = None

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _merges(self) -> tuple[PairTable | None, np.ndarray | None]:
        """The vocabulary's merges, and the symbol of each byte within a word (row 0) and at its end (row 1)."""
        model = json.loads(self.library.to_str())["model"]
        end = model.get("end_of_word_suffix") or ""
        ids, sign = model.get("vocab"), _byte_signs()
        if model.get("type") != "BPE" or any(s not in ids or s + end not in ids for s in sign):
            return None, None
        pairs = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs[ids[left], ids[right]] = (rank, ids[left + right])
        return PairTable(pairs), np.array([[ids[s] for s in sign], [ids[s + end] for s in sign]], dtype=np.int32)

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lower = pc.utf8_lower(words)
        sizes = pc.binary_length(lower).to_numpy().astype(np.int64)
        data = np.frombuffer("".join(lower.to_numpy(zero_copy_only=False)).encode(), dtype=np.uint8)
        letter = (data >= 128) | (data >= 97) & (data <= 122)
        last = np.append(letter[:-1] & ~letter[1:], True)[:len(data)]  # letters end where punctuation starts
        last[np.cumsum(sizes)[sizes > 0] - 1] = True
        return merge_words(self.symbols[last.astype(int), data], sizes, self.pairs)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids start, closed by the total."""
        if not self.by_word:
            ids = self._library(pc.fill_null(texts, "").to_pylist())
            return np.array(sum(ids, []), dtype=np.int32), np.cumsum([0, *map(len, ids)])
        # blanks and line ends only: other white space may be part of a token
        words = split_words(pc.replace_substring(texts, "\n", " "), " ")
        distinct = pa.array(words.distinct, pa.large_string())
        plain = pc.match_substring_regex(distinct, self._PLAIN).to_numpy(zero_copy_only=False) if self.pairs \
            else np.zeros(len(distinct), dtype=bool)
        others = self._library(words.distinct[~plain].tolist())
        ids, sizes = self._merged(distinct.filter(pa.array(plain))) if plain.any() else (np.zeros(0, np.int32), np.zeros(0, int))
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]), kind="stable")
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(others), dtype=np.int32)])
        sizes = np.concatenate([sizes, np.array(list(map(len, others)), dtype=np.int64)])
        moved = Words(words.distinct, order[words.numbers], words.starts)
        return moved.lists(ids, sizes)


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_of(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which serves many tasks."""
    if tokenizer_file not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_file] = WordTokenizer(tokenizer_file)
    return _TOKENIZERS[tokenizer_file]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Cut every tokenised document, closed by ``end_id``, into pieces of ``capacity`` tokens; the last may be shorter.

    Output: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32, part and
    nth (the piece is the nth of its length in input partition ``part``), and ids if asked for.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
              + ", ids array<int>" * with_ids)
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = tokenizer_of(tokenizer_file), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end, step = int(end_id).to_bytes(4, "little"), 4 * capacity
        for batch in (b.slice(*p) for b in batches for p in portions(b.column(1))):
            out, ids = [], []
            found, starts = tokenizer.encode(batch.column(1))
            for doc, first, last in zip(batch.column(0).to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                data = found[first:last].astype("<u4").tobytes() + end
                for number, at in enumerate(range(0, len(data), step)):
                    piece = data[at:at + step]
                    length = len(piece) // 4
                    out.append((doc, number, at // 4, length, zlib.crc32(piece), part, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(types), types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        if slope.max() <= 1e-7 * max(1.0, float(np.abs(b).max())):
            break
        used[int(slope.argmax())] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if best[used].min() > 0:
                x = best
                break
            low = used & (best <= 0)
            x += (x[low] / np.maximum(x[low] - best[low], 1e-300)).min() * (best - x)
            used &= x > 1e-9
            x[~used] = 0
            if not used.any():
                break
    return x


def patterns(classes: int) -> np.ndarray:
    """Every way to fill a sequence of ``classes`` units with one to three pieces, as columns of counts per size."""
    found = [(classes,), *((a, classes - a) for a in range(1, classes // 2 + 1))]
    found += [(a, b, classes - a - b) for a, b in combinations_with_replacement(range(1, classes), 2) if classes - a - b >= b]
    out = np.zeros((classes + 1, len(found)))
    for i, sizes in enumerate(found):
        for s in sizes:
            out[s, i] += 1
    return out


Pack = tuple[dict[int, int], int]  # {length: pieces of that length}, how many such sequences


def pattern_repeats(lengths: np.ndarray, classes: int) -> list[tuple[list[int], float]]:
    """Patterns, as the size classes of their pieces, with how often each has to repeat to use up ``lengths``."""
    capacity = len(lengths) - 1
    left = np.bincount(-(-np.arange(capacity + 1) * classes // capacity), weights=lengths, minlength=classes + 1)
    ways = patterns(classes)
    ways = ways[:, (ways[left == 0] == 0).all(axis=0)]
    if not ways.shape[1]:
        return []
    weight = np.sqrt(np.arange(classes + 1) / classes) / np.sqrt(np.maximum(left, 1))  # short pieces find room later
    repeats = non_negative_least_squares(ways * weight[:, None], left * weight)
    return [(np.repeat(np.arange(classes + 1), ways[:, i].astype(int)).tolist(), float(repeats[i]))
            for i in np.argsort(-repeats, kind="stable") if repeats[i] > 0]


def filling(left: np.ndarray, classes: int, sizes: list[int]) -> Counter[int] | None:
    """Lengths that are left, of these classes but for the last, which together fill a sequence to the last token."""
    capacity = len(left) - 1
    some = [[n for n in range(size * capacity // classes, (size - 1) * capacity // classes, -1) if left[n]] for size in sizes[:-1]]
    for chosen in product(*some):
        content = Counter([*chosen, capacity - sum(chosen)])
        if all(left[n] >= each for n, each in content.items()):
            return content
    return None


def repeated(lengths: np.ndarray, classes: int, wanted: list[tuple[list[int], float]], share: float) -> tuple[list[Pack], np.ndarray]:
    """Full sequences made by repeating each pattern up to ``share`` times its fitted number, and the lengths still left."""
    left, packs = lengths.copy(), []
    for sizes, repeats in wanted:
        times = int(share * repeats + 1e-6)
        while times > 0 and (content := filling(left, classes, sizes)):
            here = min(times, *(int(left[n]) // each for n, each in content.items()))
            for n, each in content.items():
                left[n] -= each * here
            packs.append((dict(content), here))
            times -= here
    return packs, left


def plan(lengths: np.ndarray, classes: int = CLASSES) -> list[Pack]:
    """Sequences that use up ``lengths`` (pieces per length, the last one being a whole sequence) exactly.

    Never more sequences than best fit alone needs: while patterns cost one, fewer of their repeats are used.
    """
    lengths = lengths.astype(np.int64)
    wanted = pattern_repeats(lengths, classes)
    alone = best_fit(lengths, [])
    for share in (1, 0.9, 0.75, 0.5, 0.25):
        packs, left = repeated(lengths, classes, wanted, share)
        packs = best_fit(left, packs)
        if sum(times for _, times in packs) <= sum(times for _, times in alone):
            return packs
    return alone


def best_fit(lengths: np.ndarray, packs: list[Pack]) -> list[Pack]:
    """``packs`` with all ``lengths`` added: longest first, each into the fullest sequence with room for it.

    Equal sequences are handled together.
    """
    capacity = len(lengths) - 1
    room: dict[int, list[Pack]] = {}
    gaps: list[int] = []  # the keys of ``room`` in order

    def put(gap: int, pack: Pack) -> None:
        if gap not in room:
            room[gap] = []
            insort(gaps, gap)
        room[gap].append(pack)

    for content, times in packs:
        put(capacity - sum(n * each for n, each in content.items()), (content, times))
    for length in np.flatnonzero(lengths)[::-1].tolist():
        n = int(lengths[length])
        while n:
            at = bisect_left(gaps, length)
            gap, content, times = capacity, {}, n
            if at < len(gaps):
                gap = gaps[at]
                content, times = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[at]
            each = min(gap // length, n)
            filled = min(times, n // each)
            if content and times > filled:
                put(gap, (content, times - filled))
            put(gap - each * length, (content | {length: content.get(length, 0) + each}, filled))
            n -= each * filled
    return [pack for gap in gaps for pack in room[gap]]


def places(packs: list[Pack]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end of ranks, first sequence, sequences): pieces of a length go to these sequences in turn."""
    next_rank: dict[int, int] = {}
    out, sequence = [], 0
    for content, times in packs:
        for length, each in content.items():
            first = next_rank.get(length, 0)
            next_rank[length] = first + each * times
            out.append((length, first, next_rank[length], sequence, times))
        sequence += times
    return out


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
         end_id: int = 1) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Output, one row per piece: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id, offset. Only documents longer than a sequence are cut. A null text counts as empty and has the closing
    id alone. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["n"]
    table = docs.sparkSession.createDataFrame(
        places(plan(histogram)), "place_length bigint, first bigint, last bigint, sequence bigint, sequences bigint")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(F.col("length").alias("count_length"), F.col("part").alias("count_part"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = (pieces.join(earlier, (F.col("length") == F.col("count_length")) & (F.col("part") == F.col("count_part")))
                    .withColumn("rank", F.col("earlier") + F.col("nth")))
    placed = ranked.join(F.broadcast(table), (F.col("length") == F.col("place_length"))  # a few rows per length
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    within = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "rank")
    return (placed.withColumn("sequence_id", F.col("sequence") + (F.col("rank") - F.col("first")) % F.col("sequences"))
                  .withColumn("offset", F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
                  .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def packed_sequences(docs: DataFrame, packed: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text", capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """The token ids of the sequences that ``pack`` has laid out: sequence_id, input_ids, starts (offset of each piece).

    Ids of ``docs`` must be unique here.
    """
    pieces = tokenized_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id, with_ids=True)
    rows = packed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"),
                                                                          ["doc_id", "piece"])
    filled = rows.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return filled.select("sequence_id", F.flatten("parts.ids").alias("input_ids"), F.col("parts.offset").alias("starts"))
