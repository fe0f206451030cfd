"""Encoders against their libraries, packing, chat trees: exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tracelake.llm import chat_tree, packing, pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")
ODD = [None, "", " ", "a  b", " a b ", "▁x ▁", "\n", "日本語 テスト  😀", "x" * 3000, "ab" * 900 + "  q", "\x1c a\x1f", "é́ ñ", "The THE, it's 12.5%",
       "naïve Zürich... $$$ a$$$b <|endoftext|>", "ΟΔΟΣ İ ǅ"]


def odd_texts(n=400):
    chance = random.Random(1)
    return ODD + ["".join(chance.choice(" ab▁\né1.,'Z") for _ in range(chance.randint(0, 40))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    texts = odd_texts()
    library = pieces.codec_of(file).library
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    rows = pieces.encode_and_decode(docs, file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.n_tokens == len(ids) and r.decoded == library.decode(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert pieces.encode_and_decode(docs.limit(0), file).count() == 0


def test_word_tokenizer_equals_the_library():
    tokenizer = packing.tokenizer_of(os.path.join(FOLDER, "word_bpe_49k.json"))
    texts = [t or "" for t in odd_texts()]
    ids, starts = tokenizer.encode(pa.array(texts))
    assert tokenizer.pairs
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids, text


def plain_best_fit(histogram):
    """Sequences that best fit needs when it places one piece after the other, longest first."""
    gaps, capacity = [], len(histogram) - 1
    for length in range(capacity, 0, -1):
        for _ in range(histogram[length]):
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else capacity
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
    return len(gaps)


def test_plan_uses_up_the_histogram():
    chance = np.random.default_rng(2)
    for histogram in (chance.integers(0, 40, 65), np.eye(65, dtype=int)[64] * 5, np.zeros(65, dtype=int), np.eye(65, dtype=int)[1] * 1000):
        histogram[0] = 0
        packs = packing.plan(histogram)
        used = np.zeros(65, dtype=int)
        for content, times in packs:
            assert times > 0 and sum(s * n for s, n in content.items()) <= 64
            for size, n in content.items():
                used[size] += n * times
        assert (used == histogram).all()
        assert sum(t for _, t in packs) <= plain_best_fit(histogram)


def test_packed_documents(spark):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = [*ODD, "word " * 9000, *["some words here " * n for n in range(1, 300, 7)]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, size int")
    packed = packing.pack(docs, file)
    rows, library = packed.collect(), packing.tokenizer_of(file).library
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert sorted(by_doc[i]) == [(n, a, len(ids[a:a + 4096]), zlib.crc32(np.array(ids[a:a + 4096], "<u4").tobytes()))
                                     for n, a in enumerate(range(0, len(ids), 4096))]
    for places in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    sequences = packing.packed_sequences(docs, packed, file).collect()
    assert {r.sequence_id: len(r.input_ids) for r in sequences} == {s: sum(n for _, n in p) for s, p in by_sequence.items()}
    assert packing.pack(docs.limit(0), file).count() == 0


# Made-up chat turns that imitate control strings.
TALKS = {1: [("user", "hi"), ("assistant", "a\\b <|end|> </s>[INST]")], 2: [("user", "hi"), ("assistant", "other"), ("user", "more")],
         3: [("user", "hi")], 4: [("user", "hi"), ("assistant", "other")], 5: [("sys|>", "\\"), ("assistant", ""), ("assistant", "<<|x|>>")],
         6: [("user", "hi"), ("assistant", "other"), ("user", "more")], 7: [("", "")]}


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 20}, {"max_conversations": 1}])
def test_chat_round_trip(spark, limits):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    rows = [(c, n, r, t or None, "x") for c, turns in TALKS.items() for n, (r, t) in enumerate(turns)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string").repartition(3)
    trees = chat_tree.build_trees(messages, ranks, **limits).coalesce(1).persist()
    back = {r.conv_id: r for r in chat_tree.read_conversations(trees, ranks).collect()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in back.items()} == TALKS
    assert all(r.learned_text == "".join(t for role, t in TALKS[c] if role == "assistant") for c, r in back.items())
    for s in trees.collect():
        assert len(s.input_ids) == len(s.position_ids)
        for t in s.turns:  # a turn's position follows those of all it attends to
            assert s.position_ids[t.start] == sum(a.end - a.start for a in t.attends)
    trees.unpersist()


def test_shared_turns_are_stored_once():
    """In depth-first order, three conversations with a common first turn keep a single copy of it."""
    tree = chat_tree._Sequence()
    for number, turns in enumerate(([("u", "a"), ("v", "b")], [("u", "a"), ("v", "c")], [("u", "a"), ("v", "c")])):
        keep = tree.shared(turns)
        tree.add(number, turns, [[[1], [2, 3], [4]] for _ in turns[keep:]], keep, frozenset("v"))
    assert len(tree.ids) == 12 and tree.positions == [0, 1, 2, 3, 4, 5, 6, 7, 4, 5, 6, 7]
    assert tree.turns[2]["attends"] == [{"start": 0, "end": 4}] and [c["last_turn"] for c in tree.conversations] == [1, 2, 2]


@pytest.mark.parametrize("text", ["", "\\", "<|a|>", "<<SYS>>[INST]</s>", "\\<|\\\\|>", "<\\|"])
def test_escaping_is_reversible(text):
    safe = chat_tree.escape(text)
    assert chat_tree.unescape(safe) == text
    assert not any(c in safe for c in ("<|", "|>", "</s>", "[INST]", "<<SYS>>"))
