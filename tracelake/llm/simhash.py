"""SimHash near-deduplication with covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles. Pairs of
fingerprints within a radius r are found through 2^(r+1)-1 bit masks: bit i of the fingerprint gets a
non-zero vector m(i) of r+1 bits, and the mask of vector v keeps the bits with odd <m(i), v>. The at most
r differing bits give at most r linear equations in r+1 unknowns, which always have a solution v other
than zero, so every pair within the radius agrees on all bits of at least one mask: no pair is missed.

Only distinct fingerprints are compared, and copies never multiply. A bucket (fingerprints that agree
under a mask) is reduced to its connected components inside the task that holds it, so it emits at most
one link per member. Buckets above ``split_above`` members are dealt out again by masks over the bits
their members may still differ in; two levels leave 16 free bits, so a group can't exceed 2^16 members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import map_batches, stored
from tracelake.operators.components import connected_components


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 if it has no word."""
    import xxhash

    parts = (text or "").encode().lower().split()  # on bytes, both work on ASCII letters and white space only
    if not parts:
        return 0
    data = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]).tolist()
    n = max(1, len(parts) - words + 1)
    last = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    starts = [0, *ends]
    hashes = np.array([digest(data[a:b - 1], seed) for a, b in zip(starts[:n], ends[last:])], dtype="<u8")
    ones = _bit_counts(hashes)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, in blocks of bounded memory."""
    total = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i:i + 65536].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """doc_id, text_key (a hash that tells rows with a repeated id apart) and fp, the fingerprint as a signed number.

    Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       text.alias("text"))

    def work(cols: dict) -> dict:
        values = np.array([fingerprint(t, words) for t in cols["text"].to_pylist()], dtype=np.uint64)
        return {"doc_id": cols["doc_id"], "text_key": cols["text_key"], "fp": values.view(np.int64)}

    return map_batches(rows, "doc_id bigint, text_key bigint, fp bigint", work)


def covering_masks(radius: int, bits: list[int] | None = None) -> list[int]:
    """Bit masks such that any two numbers differing in at most ``radius`` of ``bits`` agree under one of them.

    The vectors are dealt to the bits in turn, which keeps the masks equally long.
    """
    bits = list(range(64)) if bits is None else bits
    size = 1 << (radius + 1)
    return [sum(1 << b for i, b in enumerate(bits) if ((i % (size - 1) + 1) & v).bit_count() % 2)
            for v in range(1, size)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _bucket_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(member, smallest member linked to it within the bucket), in blocks of bounded memory."""
    left, links, block = np.sort(values), [], 2048
    while len(left):
        root, frontier, left = int(left[0]), left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for i in range(0, len(left), 65536):
                part = left[i:i + 65536].view(np.uint64)
                for f in frontier[:block].view(np.uint64):
                    near[i:i + 65536] |= np.bitwise_count(part ^ f) <= radius
            frontier = np.concatenate([frontier[block:], left[near]])
            links.extend((v, root) for v in left[near].tolist())
            left = left[~near]
    return links


def _shared_buckets(fps: DataFrame, masks: list[int]) -> DataFrame:
    """mask, bucket, fp, n: every fingerprint under every mask where its bucket has others too, with the bucket's size.

    The buckets are many times as large as the fingerprints they are made from, by whose size Spark would choose to
    broadcast them; so the join is always a sorted one.
    """
    wide = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks]))
                      .alias("mask", "bucket"))
    size = wide.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return wide.join(size.hint("merge"), ["mask", "bucket"])


def near_links(fps: DataFrame, radius: int = 4, split_above: int = 4096) -> DataFrame:
    """Links (a, b) between distinct fingerprints whose components are those of all pairs within ``radius``."""
    masks = covering_masks(radius)
    full = stored(_shared_buckets(fps, masks))
    # the bits that members of a bucket may still differ in are those its mask leaves out
    finer = F.array(*[F.array(*[F.lit(_signed(m)) for m in covering_masks(
        radius, [b for b in range(64) if not mask >> b & 1])]) for mask in masks])
    again = F.transform(F.element_at(finer, F.col("mask") + 1), lambda m: F.col("fp").bitwiseAND(m))
    small = full.where(F.col("n") <= split_above).select("fp", "mask", "bucket", F.lit(-1).alias("finer"),
                                                         F.lit(0).cast("bigint").alias("part"))
    large = full.where(F.col("n") > split_above).select("fp", "mask", "bucket", F.posexplode(again)
                                                        .alias("finer", "part"))
    keys = ["mask", "bucket", "finer", "part"]

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            change = (frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)
            cuts = np.concatenate([[0], np.flatnonzero(change) + 1])
            rest = frame.iloc[cuts[-1]:]  # the last bucket may go on in the next batch
            yield links_of(frame["fp"].to_numpy(), cuts[:-1], cuts[1:])
        if rest is not None:
            yield links_of(rest["fp"].to_numpy(), [0], [len(rest)])

    def links_of(fp: np.ndarray, starts, ends) -> pd.DataFrame:
        found = [x for a, b in zip(starts, ends) if b - a > 1 for x in _bucket_links(fp[a:b], radius)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (small.unionByName(large).repartition(*keys).sortWithinPartitions(*keys)
                 .mapInPandas(link, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    radius: int = 4) -> DataFrame:
    """Every document with its fingerprint and the near-duplicate group it belongs to.

    Output: doc_id, fingerprint (16 lower-case hex digits), component_id (smallest id reachable over links
    of at most ``radius`` differing bits, its own included). Texts without a word have fingerprint zero and
    link like any other. text_key tells rows with a repeated id apart. Repeated rows give repeated rows; a null id never becomes a component_id unless its
    whole group has no other.
    """
    fps = stored(fingerprints(docs, id_col, text_col, words))
    least = fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
    root = connected_components(near_links(least.select("fp"), radius))
    labelled = least.join(root.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = labelled.join(smallest, "component").select(F.col("fp").alias("gfp"), "component_id")
    return (fps.join(groups, F.col("fp") == F.col("gfp"))
               .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
                       "text_key"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
             radius: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay: of each near-duplicate group the document with the smallest id."""
    groups = near_duplicates(docs, id_col, text_col, words, radius)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    text_key = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    return docs.join(gone, (docs[id_col] == gone["gone_id"]) & (text_key == gone["gone_key"]), "left_anti")
