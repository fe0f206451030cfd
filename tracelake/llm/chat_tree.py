"""Chat training data as prefix trees: turns that conversations share at their start are stored once.

Conversations are sorted by their turns, which puts those with a common beginning side by side in depth-first order.
Each one adds only the turns that its predecessor doesn't share. A token's position id counts the tokens of its own
conversation before it, and a turn attends to the token intervals of its ancestors and to itself, so that training
on the tree equals training on every conversation alone.

A sequence holds a limited number of tokens and conversations. When one is full, the next starts with the whole path
of its first conversation. So a beginning that a large share of all conversations has is spread over many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import map_batches

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The first character of the strings that steer a model: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = re.compile(r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])|\|(?=>))")
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.S)
SEQUENCE = """sequence_id bigint, input_ids array<int>, position_ids array<int>,
    turns array<struct<parent: int, start: int, end: int, loss_start: int, loss_end: int,
                       attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_turn: int>>"""


def escape(text: str) -> str:
    """Break up control strings with a backslash, and double the backslashes there are."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """A turn as opening, escaped text and closing."""
    return f"<|{escape(role)}|>", escape(text), "<|end|>"


def encoding(rank_file: str):
    """Byte-level encoder from a file of token ranks."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Sequence:
    """One sequence while it grows: a tree of turns in depth-first order."""

    def __init__(self):
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the turns of the last conversation, and their numbers

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], ids: list[list[list[int]]], keep: int,
            learned: frozenset[str]) -> None:
        """Append the turns after the first ``keep``, whose token ids (opening, text, closing) are ``ids``."""
        del self.path[keep:]
        for turn, (opening, text, closing) in zip(turns[keep:], ids):
            parent = self.path[-1][1] if self.path else -1
            attends, position = [], 0
            if parent >= 0:
                above = self.turns[parent]
                attends = [*above["attends"], {"start": above["start"], "end": above["end"]}]
                if len(attends) > 1 and attends[-2]["end"] == above["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "end": above["end"]}]
                position = self.positions[above["end"] - 1] + 1
            start = len(self.ids)
            self.ids += opening + text + closing
            self.positions += range(position, position + len(self.ids) - start)
            loss = start + len(opening)
            self.turns.append({"parent": parent, "start": start, "end": len(self.ids), "loss_start": loss,
                               "loss_end": loss + len(text) * (turn[0] in learned), "attends": attends})
            self.path.append((turn, len(self.turns) - 1))
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self, number: int) -> dict:
        return {"sequence_id": number, "input_ids": self.ids, "position_ids": self.positions, "turns": self.turns,
                "conversations": self.conversations}


def build_trees(messages: DataFrame, rank_file: str, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", learned: tuple[str, ...] = ("assistant",), max_tokens: int = 32_768,
                max_conversations: int = 1024) -> DataFrame:
    """Training sequences (columns as in ``SEQUENCE``) from one row per turn.

    Turns are ordered by number, then role, then text, so repeated turns stay repeated. Null roles and texts count as
    empty; rows without a conversation id form one conversation. The loss covers the texts of ``learned`` roles, without
    the marks around them. A conversation is never cut: one longer than ``max_tokens`` gets a sequence of its own.
    """
    learned = frozenset(learned)
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = (messages.groupBy(F.col(conv_col).cast("bigint").alias("conv_id"))
                     .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                     .withColumn("path", F.array_join(F.transform("turns", lambda t: F.hex(F.xxhash64(t.role, t.text))), " ")))

    def grow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number, current = encoding(rank_file), TaskContext.get().partitionId() << 33, _Sequence()
        for frame in frames:
            done = []
            for conv_id, given in zip(frame["conv_id"], frame["turns"]):
                turns = [(t["role"], t["text"]) for t in given]
                keep = current.shared(turns)
                ids = [[encoder.encode_ordinary(p) for p in render(*t)] for t in turns[keep:]]
                more = sum(len(p) for parts in ids for p in parts)
                if current.conversations and (len(current.ids) + more > max_tokens
                                              or len(current.conversations) >= max_conversations):
                    done.append(current.row(number))
                    number, current = number + 1, _Sequence()
                    ids = [[encoder.encode_ordinary(p) for p in render(*t)] for t in turns[:keep]] + ids
                    keep = 0
                current.add(None if conv_id is None else int(conv_id), turns, ids, keep, learned)
            yield pd.DataFrame(done, columns=list(_Sequence().row(0)))
        if current.conversations:
            yield pd.DataFrame([current.row(number)])

    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (talks.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                 .select(F.col("conv_id").cast("string"), "turns").mapInPandas(grow, SEQUENCE))


def read_conversations(sequences: DataFrame, rank_file: str) -> DataFrame:
    """Every conversation again, from nothing but the tokens that its last turn attends to.

    Output: conv_id, formatted (text with its marks), turns (role and text) and learned_text (all text under the loss).
    """
    def work(cols: dict, encoder) -> dict:
        out: dict = {"conv_id": [], "formatted": [], "turns": [], "learned_text": []}
        for ids, turns, talks in zip(*(cols[c].to_pylist() for c in ("input_ids", "turns", "conversations"))):
            for talk in talks:
                path, at = [], talk["last_turn"]
                while at >= 0:
                    path.append(turns[at])
                    at = turns[at]["parent"]
                path.reverse()
                spans = [*path[-1]["attends"], path[-1]] if path else []
                text = encoder.decode_bytes([i for s in spans for i in ids[s["start"]:s["end"]]]).decode()
                learned = [encoder.decode_bytes(ids[t["loss_start"]:t["loss_end"]]).decode() for t in path]
                out["conv_id"].append(talk["conv_id"])
                out["formatted"].append(text)
                out["turns"].append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)])
                out["learned_text"].append("".join(map(unescape, learned)))
        return out

    return map_batches(sequences.select("input_ids", "turns", "conversations"),
                       "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, learned_text string",
                       work, setup=lambda: encoding(rank_file))


def digests(conversations: DataFrame) -> DataFrame:
    """Checksums of conversations that were read back, to compare with their source.

    Output: conv_id, n_turns, turns_sha256 (of role, line end, text, line end per turn), loss_chars and loss_sha256 (of
    the text under the loss), formatted_chars.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return conversations.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned_text").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
