"""Encoding and decoding with merge-type SentencePiece vocabularies.

Text starts as single characters. All adjacent pairs whose concatenation is a piece wait on an agenda ordered by piece
score; the best pair merges, which puts its new neighbours on the agenda, until no pair is left. Characters without a
piece become byte pieces.

No piece holds white space after another character, so a text falls into independent segments, each of which starts
with its white space. Every distinct segment of an Arrow batch is encoded once, all of them side by side. The
sentencepiece library then encodes the same segments, and any difference ends the job.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import map_batches
from tracelake.llm.merges import PairTable, merge_words
from tracelake.llm.words import Words, split_words

SPACE = "▁"  # the vocabulary's sign for a blank


class MergeCodec:
    """Encoder over the pieces of one model file; the library decodes and checks."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError(f"{model_file}: only merge-type models that keep the text as it is are supported")
        if any(p.type == p.USER_DEFINED for p in model.pieces):
            raise ValueError(f"{model_file}: user-defined pieces are not supported")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError(f"{model_file}: pieces that go on after white space are not supported")
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        order = sorted(ids.values(), key=lambda i: -model.pieces[i].score)
        rank = {i: n for n, i in enumerate(order)}
        self.pairs = PairTable({(ids[p[:n]], ids[p[n:]]): (rank[i], i) for p, i in ids.items() for n in range(1, len(p))
                                if p[:n] in ids and p[n:] in ids})
        # a character's symbol is its piece, or -2 minus its code where it has none
        self.symbol = -2 - np.arange(0x110000, dtype=np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.decimals = pa.array([str(i) for i in range(len(model.pieces))])

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments, one after another, and how many each has. Segments are written with blanks."""
        sizes = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments))
        codes = np.frombuffer("".join(segments).replace(" ", SPACE).encode("utf-32-le"), dtype="<u4")
        ids, counts = merge_words(self.symbol[codes], sizes, self.pairs)
        return self._with_bytes(ids, counts)

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes."""
        bare = np.flatnonzero(ids < 0)
        if not len(bare):
            return ids, counts
        found, which = np.unique(ids[bare], return_inverse=True)
        spelt = [[self.bytes[b] for b in chr(-2 - s).encode()] if self.bytes else [self.unknown] for s in found.tolist()]
        n = np.ones(len(ids), dtype=np.int64)
        n[bare] = np.array([len(x) for x in spelt])[which]
        ends = np.cumsum(n)
        out = np.repeat(ids, n)
        for i, numbers in enumerate(spelt):
            at = (ends - n)[bare[which == i]]
            for shift, number in enumerate(numbers):
                out[at + shift] = number
        owner = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(owner, weights=n, minlength=len(counts)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids start, closed by the total."""
        words = split_words(texts, " ")
        segments, words = _segments(words)
        ids, counts = self.encode_segments(segments)
        flat = ids.tolist()
        ends = np.cumsum(counts).tolist()
        for segment, start, end, right in zip(segments, [0, *ends], ends, self.library.encode(
                [s[1:] for s in segments], num_threads=1)):  # the library adds the first blank itself
            if flat[start:end] != right and len(segment) > 1:
                raise ValueError(f"the library encodes {segment[:80]!r} differently")
        return words.lists(ids, counts)


def _segments(words: Words) -> tuple[list[str], Words]:
    """Distinct segments, each with its blanks in front, from words split at every blank.

    An empty word stands for one more blank before the next word; a text that is empty has no segment.
    """
    plain = [" " + w for w in words.distinct]
    empty = next((i for i, w in enumerate(words.distinct) if not w), None)
    if empty is None and not any(SPACE in w for w in words.distinct):
        return plain, words
    known = {s: i for i, s in enumerate(plain)}
    odd = np.array([not w or SPACE in w for w in words.distinct])[words.numbers]
    numbers, sizes = [], np.diff(words.starts)
    for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
        own = words.numbers[a:b]
        if odd[a:b].any():
            text = " ".join(words.distinct[own])
            own = np.array([known.setdefault(s, len(known)) for s in _cut(text)], dtype=np.int64)
            sizes[i] = len(own)
        numbers.append(own)
    used, numbers = np.unique(np.concatenate(numbers) if numbers else np.zeros(0, np.int64), return_inverse=True)
    every = list(known)
    return [every[i] for i in used.tolist()], Words(words.distinct, numbers, np.concatenate([[0], np.cumsum(sizes)]))


def _cut(text: str) -> list[str]:
    """Segments of a text with runs of blanks."""
    if not text:
        return []
    out, blanks = [], " "
    for i, word in enumerate(text.replace(SPACE, " ").split(" ")):
        if i and not word or not i and not word:
            blanks += " "
        else:
            out.append(blanks + word)
            blanks = " "
    return out + [blanks[:-1]] * (len(blanks) > 1)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                      with_ids: bool = True) -> DataFrame:
    """Encode every text without begin or end ids, then decode the ids again.

    Output: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the decoded
    text in UTF-8) and, unless ``with_ids`` is false, ids and decoded. A null text counts as empty and has no
    ids. Rows come out as they go in, repeated ones too; other columns are ignored. ``model_file`` must exist
    under the same path on every executor.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def work(cols: dict[str, pa.Array], codec: MergeCodec) -> dict:
        ids, starts = codec.encode(cols["text"])
        decimals = pc.binary_join(pa.ListArray.from_arrays(starts.astype(np.int32), codec.decimals.take(pa.array(ids))), ",")
        lists = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        decoded = [codec.library.decode(i) for i in lists]
        out = {"doc_id": cols["doc_id"], "n_tokens": np.diff(starts),
               "ids_sha256": [hashlib.sha256(d.as_buffer() or b"").hexdigest() for d in decimals],
               "decoded_sha256": [hashlib.sha256(d.encode()).hexdigest() for d in decoded]}
        return out | ({"ids": lists, "decoded": decoded} if with_ids else {})

    return map_batches(rows, schema + ", ids array<int>, decoded string" * with_ids, work,
                       setup=lambda: codec_of(model_file), most=4 << 20)


_CODECS: dict[str, MergeCodec] = {}


def codec_of(model_file: str) -> MergeCodec:
    """One codec for each Python worker, which serves many tasks."""
    if model_file not in _CODECS:
        _CODECS[model_file] = MergeCodec(model_file)
    return _CODECS[model_file]
