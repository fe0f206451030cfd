"""Similarity join on word shingles: documents whose shingle sets have at least a given Jaccard similarity.

Two sets can only be similar if their sizes are, and if they share one of their first shingles in any fixed order (a set
of n shingles needs about a tenth of them for a similarity of 0.9). So each set goes to a tile for each of these
shingles and for its band of sizes. Frequent shingles come last in the order: a passage that a third of all documents
share makes no tile, unless they have little else. How frequent a shingle is comes from a table of fixed size that
counts all shingles of all documents; that table only affects the cost.

A tile compares signatures: bit i tells whether an odd number of the set's hashes fall on i, so two signatures differ in
no more bits than the sets have unshared shingles. That bounds the overlap from above. The pairs that pass are searched
breadth first, which leaves at most one pair per member; the texts of these pairs are then compared exactly, as sorted
arrays. Where a pair fails that comparison, all other pairs that connect its two groups are compared as well, so that no
link is lost. Tiles with very many members are dealt out in blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import portions, stored
from tracelake.operators.components import connected_components

SLOTS = 1 << 16  # size of the table of shingle counts
LEAST_BITS = 512
SEEN_BITS = 1 << 24


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Of each text the sorted distinct 64-bit hashes of its shingles of ``words`` words.

    A-Z count as lower case and only ASCII white space separates words. Texts with fewer words have one shingle, the whole
    sequence; null texts and those without a word have none.
    """
    import xxhash

    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(w.lower()) for w in distinct], dtype=np.uint64)  # of bytes: A-Z only
    numbers = coded.indices.to_numpy()
    real = np.array([w != b"" for w in distinct], dtype=bool)[numbers]  # white space at either end leaves an empty word
    starts = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    flat = hashes[numbers[real]]
    rolled = np.zeros(max(0, len(flat) - words + 1), dtype=np.uint64)
    for i in range(words):
        rolled = _mix(rolled + np.uint64(i + 1)) + flat[i:i + len(rolled)]
    rolled = _mix(rolled)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(rolled[a:b - words + 1]))
        else:
            short = np.zeros(min(1, b - a), dtype=np.uint64)
            for h in flat[a:b]:
                short = _mix(short + np.uint64(b - a + words)) + h
            out.append(short)
    return out


def signature(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` parity bits of a set: two sets differ in at most as many bits as they have unshared hashes."""
    odd = np.bincount((hashes >> np.uint64(16)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest shingles that a set of this size shares with any similar one."""
    return -(-size * percent // 100)


def similar(shared: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Is the similarity at least ``percent``, for sets that share so many shingles and have ``both`` in sum?"""
    return 100 * shared >= percent * (both - shared)


def _counts(texts: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of all texts fall on each slot of a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for start, length in portions(batch.column(0)):
                for s in shingle_sets(batch.column(0).slice(start, length), words):
                    total += np.bincount((s % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS) if len(s) > SLOTS else 0
                    if len(s) <= SLOTS:
                        np.add.at(total, (s % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    rows = texts.mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(SLOTS, dtype=np.int64)
    table[rows["slot"].to_numpy(dtype=np.int64)] = rows["n"]
    return table


def _described(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each (doc_id, text_key, text) with its set: size, two keys, signature and the shingles that lead to tiles."""
    table = texts.sparkSession.sparkContext.broadcast(_counts(texts.select("text"), words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = table.value
        for batch in batches:
            for start, length in portions(batch.column("text")):
                part = batch.slice(start, length)
                sizes, one, two, bits, first = [], [], [], [], []
                for s in shingle_sets(part.column("text"), words):
                    n = len(s)
                    order = np.lexsort((s, count[(s % np.uint64(SLOTS)).astype(np.int64)]))
                    top = 1 << int(n * 100 // percent).bit_length()  # bits enough for the band of its largest partner
                    sizes.append(n)
                    one.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                    two.append(int(_mix(s).sum(dtype=np.uint64).view(np.int64)))
                    bits.append(signature(s, max(LEAST_BITS, top)).tobytes())
                    first.append(s[order[:n - least_overlap(n, percent) + 1]].view(np.int64) if n else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()),
                     pa.array(two, pa.int64()), pa.array(bits, pa.binary()), pa.array(first, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "size", "key1", "key2", "bits", "first"])

    return texts.mapInArrow(run, "doc_id bigint, text_key binary, size bigint, key1 bigint, key2 bigint, bits binary, "
                                 "first array<bigint>")


def _tiles(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """(tile, part, band, node, size, bits) of all tiles with two members at least, without tiles of equal members.

    A band holds sizes from a power of two to the next; sets whose partners may lie in the next band go there as well.
    """
    band = F.length(F.bin("size")) - 1
    reach = F.length(F.bin(F.floor(F.col("size") * 100 / percent))) - 1
    dealt = (sets.where("size > 0").select("node", F.explode("first").alias("shingle"), band.alias("low"), reach.alias("high"))
                 .select("node", "shingle", F.explode(F.sequence("low", "high")).alias("band"))
                 .repartition("shingle", "band"))  # dealt once, for the counts and for the tiles
    groups = dealt.groupBy("shingle", "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("m1"),
        F.sum(F.hash("node", F.lit(1)).cast("bigint")).alias("m2")).where("n > 1")
    distinct = groups.groupBy("band", "n", "m1", "m2").agg(F.min("shingle").alias("shingle")).select("shingle", "band", "n")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    return (dealt.join(distinct, ["shingle", "band"]).withColumn("blocks", blocks).withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("shingle", "band", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "node")
                 .join(sets.select("node", "size", "bits", *{"component"} & set(sets.columns)), "node"))


def _near(size: np.ndarray, bits: np.ndarray, at: int, among: np.ndarray, percent: int) -> np.ndarray:
    """Which sets ``among`` may be similar to set ``at``, judged by the bits that differ."""
    both = size[among] + size[at]
    apart = np.bitwise_count(bits[among] ^ bits[at]).sum(axis=1, dtype=np.int64)
    return similar((both - apart) // 2, both, percent)


def tile_pairs(node: np.ndarray, size: np.ndarray, bits: np.ndarray, group: np.ndarray | None, percent: int) -> list:
    """Pairs of sets that may be similar.

    Without ``group``, as few as connect all sets that such pairs connect; with it, all pairs between different groups.
    """
    out = []
    if group is not None:
        for i in range(len(node) - 1):
            rest = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
            out += [(node[i], v) for v in node[rest[_near(size, bits, i, rest, percent)]]]
        return out
    left = np.argsort(node)
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = _near(size, bits, at, left, percent)
            out += [(node[at], v) for v in node[left[near]]]
            todo += left[near].tolist()
            left = left[~near]
    return out


def _candidates(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes to compare exactly; by groups if ``tiles`` has them."""
    keys, grouped = ["shingle", "band", "p", "q"], "component" in tiles.columns

    def pairs(rows: pd.DataFrame, cuts: list[int]) -> pd.DataFrame:
        node, size, band, bits = (rows[c].to_numpy() for c in ("node", "size", "band", "bits"))
        group, found = rows["component"].to_numpy() if grouped else None, []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                longs = max(LEAST_BITS, 2 << int(band[a])) // 64  # signatures made for the next band are folded
                signs = np.array([np.bitwise_xor.reduce(np.frombuffer(s, dtype=np.uint64).reshape(-1, longs), axis=0)
                                  for s in bits[a:b]])
                found += tile_pairs(node[a:b], size[a:b], signs, group[a:b] if grouped else None, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            values = frame[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
            rest = frame.iloc[cuts[-1]:]  # the last tile may go on in the next batch
            yield pairs(frame, cuts)
        if rest is not None:
            yield pairs(rest, [0, len(rest)])

    return (tiles.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "a bigint, b bigint")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _seen_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every key of ``keys``, and for few others unless there are very many keys.

    The keys set bits of a table of fixed size, so most other rows can be dropped before a shuffle.
    """
    slot = F.pmod(F.xxhash64(keys.columns[0]), F.lit(SEEN_BITS))
    bits = keys.select(slot.alias("s")).groupBy(F.shiftright("s", 5).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(s & 31 AS int))")).alias("b")).toPandas()
    table = np.zeros(SEEN_BITS // 32, dtype=np.int64)
    table[bits["w"].to_numpy(dtype=np.int64)] = bits["b"]
    shared = keys.sparkSession.sparkContext.broadcast(table.astype(np.uint32))

    @F.pandas_udf("boolean")
    def seen(slots: pd.Series) -> pd.Series:
        s = slots.to_numpy()
        return pd.Series(shared.value[s >> 5] >> (s & 31).astype(np.uint32) & np.uint32(1) == 1)

    return lambda key: seen(F.pmod(F.xxhash64(key), F.lit(SEEN_BITS)))


def _compared(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b, linked) for each pair, from the sorted shingle arrays of both texts."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(sets.select("text_key", "node").join(nodes, "node").select("text_key", "node"))
    read = stored(texts.select("text_key", "text").where(_seen_in(wanted)(F.col("text_key"))).join(wanted, "text_key")
                       .groupBy("node").agg(F.first("text").alias("text")))
    both = (pairs.join(read.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(read.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in portions(batch.column("text_a"), 1 << 20):
                part = batch.slice(start, length)
                texts_a = part.column("text_a").dictionary_encode()  # many pairs share one text
                sets_a = shingle_sets(texts_a.dictionary, words)
                shared, total = [], []
                for i, b in zip(texts_a.indices.to_pylist(), shingle_sets(part.column("text_b"), words)):
                    merged = np.sort(np.concatenate([sets_a[i], b]))
                    shared.append(int((merged[1:] == merged[:-1]).sum()))
                    total.append(len(merged))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"),
                                                  pa.array(similar(np.array(shared), np.array(total), percent))],
                                                 names=["a", "b", "linked"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint, linked boolean")


def _between(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The different groups (a, b) in which the nodes of each pair are."""
    groups = pairs.select("a", "b").join(parts.select(F.col("node").alias("a"), F.col("component").alias("group_a")), "a") \
                  .join(parts.select(F.col("node").alias("b"), F.col("component").alias("group_b")), "b")
    return groups.where("group_a != group_b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) after links (a, b) between components have joined these."""
    if links.isEmpty():
        return parts
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return parts.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                   block: int = 8192) -> DataFrame:
    """Every document with the size of its shingle set and the group that links of similarity connect it to.

    Sets are linked when their shared shingles are at least ``percent`` (over 50) of all shingles in both. Output:
    doc_id, n_shingles, component_id (smallest id reachable over links, its own included). Null and blank texts have an
    empty set and link to nothing, not even to each other. Repeated rows come out as often as they occur. A null id is no
    component_id unless its whole group has no other. Other columns of ``docs`` are ignored. Shingles are told apart by
    64-bit hashes, equal sets by two 64-bit sums over them. ``block`` bounds the members of a tile in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
                        text.alias("text"))
    described = stored(_described(texts, words, percent))
    sets = stored(described.where("size > 0").groupBy("size", "key1", "key2").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("text_key", "bits", "first")).alias("s"))
        .select(F.monotonically_increasing_id().alias("node"), "size", "key1", "key2", "least", "s.*"))
    pairs = stored(_candidates(_tiles(sets, percent, block), percent))
    compared = stored(_compared(pairs, sets, texts, words, percent))
    parts = stored(_joined(sets.select("node", F.col("node").alias("component")), compared.where("linked").select("a", "b")))
    apart = stored(_between(compared.where("not linked"), parts))
    if not apart.isEmpty():
        # a failed pair may have stood in for others: compare every pair between the groups that such pairs held together
        open_groups = apart.select(F.explode(F.array("a", "b")).alias("component")).distinct()
        members = parts.join(open_groups, "component", "left_semi")
        again = _candidates(_tiles(sets.join(members, "node"), percent, block), percent)
        rest = stored(again.join(compared.select("a", "b"), ["a", "b"], "left_anti"))
        found = _compared(rest, sets, texts, words, percent).where("linked")
        parts = _joined(parts, stored(_between(found, parts)))
    named = sets.join(parts, "node").select("size", "key1", "key2", "least", "component")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "component").select("size", "key1", "key2", "component_id")
    filled = described.where("size > 0").join(groups, ["size", "key1", "key2"]).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id")
    return filled.unionByName(described.where("size = 0").select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))
