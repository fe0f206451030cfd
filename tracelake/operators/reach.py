"""Closure of a directed graph by per-root search inside Spark tasks.

When the table graph is small enough to ship to every executor (its edge
count is checked against ``max_edges``), the closure is computed root by
root: the roots are spread over partitions, and each task walks the graph
from its roots with array operations on a compact adjacency (integer ids,
sorted edge arrays) shipped as a broadcast variable. Each round of a walk is
one vectorised step over the whole frontier, so no per-edge Python runs.

Per root r the task computes, for every node n reachable by one or more
edges: the shortest path length (breadth-first levels), whether some walk
from r to n passes through a node on a cycle (then the longest path is
unbounded and reported as null), and otherwise the longest path, from the
walk-length layers of the acyclic part of the graph. Nodes on cycles are
found in a first pass (a node is on a cycle when it reaches itself).

Above the bound the caller falls back to the distributed join loop, whose
cost grows with the closure size times the number of rounds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edges of the table graph that may be shipped to every executor (about 16 bytes each).
MAX_BROADCAST_EDGES = 5_000_000
# Roots handled per task, and per output batch of a task.
ROOTS_PER_PARTITION = 512
ROOTS_PER_OUTPUT_BATCH = 16


class Adjacency:
    """Compact adjacency of a directed graph: node names and CSR arrays of successors."""

    def __init__(self, names: np.ndarray, indptr: np.ndarray, indices: np.ndarray):
        self.names = names
        self.n = len(names)
        self.indptr = indptr
        self.indices = indices

    @classmethod
    def from_edges(cls, names: np.ndarray, src: np.ndarray, dst: np.ndarray) -> "Adjacency":
        order = np.lexsort((dst, src))
        indptr = np.zeros(len(names) + 1, dtype=np.int64)
        np.cumsum(np.bincount(src, minlength=len(names)), out=indptr[1:])
        return cls(names, indptr, dst[order].astype(np.int32))

    def arrays(self) -> tuple:
        """Plain arrays to ship to executors (rebuilt there with ``Adjacency(*arrays)``)."""
        return self.names, self.indptr, self.indices

    def successors(self, frontier: np.ndarray) -> np.ndarray:
        """All successors of the frontier nodes (with repeats)."""
        starts = self.indptr[frontier]
        lens = self.indptr[frontier + 1] - starts
        total = int(lens.sum())
        if total == 0:
            return np.empty(0, dtype=np.int32)
        shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lens)[:-1])), lens)
        return self.indices[shift + np.arange(total)]


def _levels(adj: Adjacency, root: int) -> np.ndarray:
    """Shortest path length from root to every node (-1 unreachable); dist[root] > 0 only on a cycle."""
    dist = np.full(adj.n, -1, dtype=np.int32)
    frontier = np.array([root], dtype=np.int32)
    k = 0
    while frontier.size:
        k += 1
        nxt = np.unique(adj.successors(frontier))
        nxt = nxt[dist[nxt] < 0]
        dist[nxt] = k
        frontier = nxt
    return dist


def _spread(adj: Adjacency, sources: np.ndarray) -> np.ndarray:
    """Nodes reachable from any source in zero or more steps."""
    seen = np.zeros(adj.n, dtype=bool)
    seen[sources] = True
    frontier = np.unique(sources)
    while frontier.size:
        nxt = np.unique(adj.successors(frontier))
        nxt = nxt[~seen[nxt]]
        seen[nxt] = True
        frontier = nxt
    return seen


def _longest(adj: Adjacency, root: int, blocked: np.ndarray) -> np.ndarray:
    """Longest path length from root to every node avoiding blocked nodes (acyclic part)."""
    longest = np.full(adj.n, -1, dtype=np.int32)
    layer = np.array([root], dtype=np.int32)
    k = 0
    while layer.size:
        k += 1
        nxt = np.unique(adj.successors(layer))
        nxt = nxt[~blocked[nxt]]
        longest[nxt] = k
        layer = nxt
    return longest


def cycle_flags(adj: Adjacency, roots: np.ndarray) -> np.ndarray:
    """For each root: does it reach itself (is it on a cycle)?"""
    return np.array([_levels(adj, int(r))[int(r)] > 0 for r in roots], dtype=bool)


def closure_rows(adj: Adjacency, on_cycle: np.ndarray, roots: np.ndarray) -> pd.DataFrame:
    """Closure rows (root, node, min_depth, max_depth) of the given roots, by name."""
    out_root, out_node, out_min, out_max = [], [], [], []
    for r in roots:
        r = int(r)
        dist = _levels(adj, r)
        reach = np.nonzero(dist > 0)[0]
        if reach.size == 0:
            continue
        cyc = reach[on_cycle[reach]]
        if on_cycle[r]:
            cyc = np.append(cyc, r)
        tainted = _spread(adj, cyc) if cyc.size else np.zeros(adj.n, dtype=bool)
        longest = np.full(adj.n, -1, dtype=np.int32) if on_cycle[r] else _longest(adj, r, on_cycle)
        mx = longest[reach].astype("float64")
        mx[tainted[reach] | (longest[reach] < 0)] = np.nan
        out_root.append(np.full(reach.size, r, dtype=np.int32))
        out_node.append(reach.astype(np.int32))
        out_min.append(dist[reach])
        out_max.append(mx)
    if not out_root:
        return pd.DataFrame({"root": pd.Series([], dtype=object), "node": pd.Series([], dtype=object),
                             "min_depth": pd.Series([], dtype="int32"),
                             "max_depth": pd.Series([], dtype="Int32")})
    roots_ix = np.concatenate(out_root)
    nodes_ix = np.concatenate(out_node)
    return pd.DataFrame({
        "root": adj.names[roots_ix], "node": adj.names[nodes_ix],
        "min_depth": np.concatenate(out_min).astype("int32"),
        "max_depth": pd.array(np.concatenate(out_max), dtype="Float64").astype("Int32"),
    })


def _adjacency(edges: DataFrame, max_edges: int) -> Adjacency | None:
    """Collect the edge list as integer arrays when it has at most ``max_edges`` rows, else None."""
    n = edges.count()
    if n > max_edges:
        return None
    names_df = (edges.select(F.col("src").alias("name"))
                     .unionByName(edges.select(F.col("dst").alias("name"))).distinct())
    indexed = names_df.orderBy("name").toPandas()["name"].to_numpy(dtype=object)
    pairs = edges.select("src", "dst").toPandas()
    pos = pd.Index(indexed)
    return Adjacency.from_edges(indexed, pos.get_indexer(pairs["src"]).astype(np.int64),
                                pos.get_indexer(pairs["dst"]).astype(np.int64))


def closure_by_search(edges: DataFrame, max_edges: int = MAX_BROADCAST_EDGES):
    """(closure, cycle_nodes) of the graph ``edges(src, dst)``, or None when it is too large to ship.

    closure: root, node, min_depth, max_depth. cycle_nodes: node.
    """
    spark = edges.sparkSession
    adj = _adjacency(edges, max_edges)
    if adj is None:
        return None
    if adj.n == 0:
        return None
    # the task functions below travel by value, so executors need no copy of this package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(adj.arrays())
    parts = min(4096, max(spark.sparkContext.defaultParallelism, -(-adj.n // ROOTS_PER_PARTITION)))
    roots = spark.range(0, adj.n, numPartitions=parts).withColumnRenamed("id", "root_ix")

    def flags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a = Adjacency(*shared.value)
        for b in batches:
            ix = b["root_ix"].to_numpy()
            yield pd.DataFrame({"root_ix": ix, "on_cycle": cycle_flags(a, ix)})

    on_cycle_ix = [r[0] for r in roots.mapInPandas(flags, "root_ix long, on_cycle boolean")
                                      .where("on_cycle").select("root_ix").collect()]
    on_cycle = np.zeros(adj.n, dtype=bool)
    on_cycle[np.array(on_cycle_ix, dtype=np.int64)] = True
    cyc_shared = spark.sparkContext.broadcast(on_cycle)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, c = Adjacency(*shared.value), cyc_shared.value
        for b in batches:
            # a few roots at a time, so one output batch stays bounded even inside a large cyclic group
            ix = b["root_ix"].to_numpy()
            for start in range(0, len(ix), ROOTS_PER_OUTPUT_BATCH):
                yield closure_rows(a, c, ix[start:start + ROOTS_PER_OUTPUT_BATCH])

    closure = roots.mapInPandas(rows, "root string, node string, min_depth int, max_depth int")
    cycle_names = adj.names[np.nonzero(on_cycle)[0]].tolist()
    cycle = spark.createDataFrame([(n,) for n in cycle_names], "node string")

    return closure, cycle
