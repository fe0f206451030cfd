"""Upstream lineage of every table: closure, summary, contributions, statistics, impact.

The table graph has an edge t -> i whenever a procedure writes t and reads i
(i <> t). The summary (depth, origins and cycles of every table) works on the
graph in which tables that depend on each other count as one, see ``cycles``.
The closure of all pairs is computed for all tables at once instead of one
recursive walk per table:

* Acyclic case (one loop): W_k = distinct pairs (root, node) joined by a walk
  of exactly k edges, W_{k+1} = W_k join E. On a DAG W_k empties after the
  longest path, and min/max k per pair give the shortest and longest path.
  Each W_k is bounded by the number of closure pairs.
* A cycle shows up as a pair (c, c) in some W_k. Then the closure is rebuilt by
  breadth-first search with an anti join on visited pairs (which terminates on
  any graph); the tables on cycles C are the pairs root = node; pairs that some
  walk routes through C are found by a second search seeded at (root, c); and
  longest paths come from the W_k loop on the graph without C. The result
  does not depend on visit order.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.cycles import condense, peel, strong_groups
from tracelake.operators.ids import assign_sequential_ids
from tracelake.operators.loops import materialize, placed, round_frame, store_packed, union_all
from tracelake.operators.reach import MAX_BROADCAST_EDGES, closure_by_search
from tracelake.functions.stats import one_row_join, top_k

BITS = [f"bits_{i}" for i in range(8)]  # columns of 64 bits each
BLOCK = 64 * len(BITS)


def table_graph(knowledge: DataFrame) -> DataFrame:
    """Distinct edges (src = written table, dst = read table) of current knowledge, self-reads left out."""
    return (knowledge.select(F.explode("outputs").alias("src"), "inputs")
                     .select("src", F.explode("inputs").alias("dst"))
                     .where(F.col("src") != F.col("dst"))
                     .distinct())


def _step(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend (root, node) pairs by one edge: distinct (root, next)."""
    return (pairs.join(edges.withColumnRenamed("src", "node"), "node")
                 .select("root", F.col("dst").alias("node")).distinct())


def _walk_layers(edges: DataFrame, max_rounds: int | None = None, stop_on_cycle: bool = True):
    """Layers W_1, W_2, .. of distinct (root, node) pairs at walk length k.

    Returns (layers, cyclic). Stops when a layer is empty, or (when
    ``stop_on_cycle``) as soon as a layer holds a pair root = node.
    """
    layer = materialize(edges.select(F.col("src").alias("root"), F.col("dst").alias("node")).distinct())
    layers = []
    k = 1
    while True:
        flags = layer.agg(F.count(F.lit(1)).alias("n"),
                          F.max((F.col("root") == F.col("node")).cast("int")).alias("loop")).first()
        if flags["n"] == 0:
            return layers, False
        if stop_on_cycle and flags["loop"] == 1:
            return layers, True
        layers.append(layer.withColumn("depth", F.lit(k)))
        if max_rounds is not None and k >= max_rounds:
            return layers, False
        layer = round_frame(_step(layer, edges), k)
        k += 1


def _bfs_pairs(seeds: DataFrame, edges: DataFrame, with_depth: bool = True) -> DataFrame:
    """All pairs (root, node) reachable from seed pairs; depth = first round reached."""
    frontier = materialize(seeds.select("root", "node").distinct().withColumn("depth", F.lit(1)))
    found = [frontier]
    k = 1
    while True:
        k += 1
        # visited pairs are the union of the earlier frontiers, which are disjoint and kept
        visited = union_all([f.select("root", "node") for f in found])
        nxt = _step(frontier.select("root", "node"), edges).join(visited, ["root", "node"], "left_anti")
        frontier = round_frame(nxt.withColumn("depth", F.lit(k)), k)
        if frontier.count() == 0:
            break
        found.append(frontier)
    out = union_all(found)
    return out if with_depth else out.select("root", "node")


def walk_from(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(root, node, depth): every node that one of ``roots(root)`` leads to by one or more edges, with the fewest edges.

    Roots that aren't nodes of the graph give no rows.
    """
    edges = placed(edges.select("src", "dst"), "src")
    seeds = edges.join(roots, F.col("src") == F.col("root"))
    found = _bfs_pairs(seeds.select("root", F.col("dst").alias("node")), edges)
    edges.unpersist()
    return found


class Lineage:
    """Compiled lineage over one knowledge snapshot; each part is computed when it is first used."""

    def __init__(self, knowledge: DataFrame):
        self.knowledge = knowledge

    @cached_property
    def edges(self) -> DataFrame:
        return materialize(table_graph(self.knowledge))

    @cached_property
    def closure(self) -> DataFrame:
        """root, node, min_depth, max_depth."""
        # persisted, not checkpointed: the search path recomputes from one task per lost partition, and the
        # join loop's closure reads rounds that are already checkpointed
        return materialize(lineage_closure(self.knowledge)[0], reliable=False)

    @cached_property
    def _peeled(self) -> tuple[DataFrame, DataFrame]:
        return peel(self.edges)

    @cached_property
    def cycle_groups(self) -> DataFrame:
        """node, component: tables that depend on each other."""
        return strong_groups(self._peeled[1])

    @property
    def cycle_nodes(self) -> DataFrame:
        return self.cycle_groups.select("node")

    @cached_property
    def depths(self) -> DataFrame:
        """The summary without the names of what lies upstream, which takes far less work."""
        return materialize(table_depths(self.knowledge, *self._peeled))

    def summary_of(self, names: Iterable[str] | DataFrame) -> DataFrame:
        return chosen_summary(self.edges, self.depths, names)

    @cached_property
    def summary(self) -> DataFrame:
        """Not stored: its lists of names are much larger than all that leads to them."""
        return lineage_summary(self.knowledge, self.edges, self._peeled[0], self.cycle_groups)


def lineage_closure(knowledge: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Closure rows (root, node, min_depth, max_depth), the table graph and the cyclic tables.

    A table graph within the broadcast bound is searched root by root inside
    tasks (``reach.closure_by_search``); a larger one goes through the
    distributed join loops below.
    """
    edges = materialize(table_graph(knowledge))
    spark = knowledge.sparkSession
    searched = closure_by_search(edges, max_broadcast_edges)
    if searched is not None:
        closure, cycle = searched
        return closure, edges, cycle
    layers, cyclic = _walk_layers(edges)
    if not cyclic:
        if not layers:
            empty = spark.createDataFrame([], "root string, node string, min_depth int, max_depth int")
            return empty, edges, spark.createDataFrame([], "node string")
        closure = (union_all(layers).groupBy("root", "node")
                   .agg(F.min("depth").cast("int").alias("min_depth"),
                        F.max("depth").cast("int").alias("max_depth")))
        return closure, edges, spark.createDataFrame([], "node string")
    # cyclic graph: reachability by BFS, then taint and longest paths off the cycles
    seeds = edges.select(F.col("src").alias("root"), F.col("dst").alias("node"))
    reach = materialize(_bfs_pairs(seeds, edges).groupBy("root", "node")
                        .agg(F.min("depth").cast("int").alias("min_depth")))
    cycle = materialize(reach.where(F.col("root") == F.col("node")).select("node").distinct())
    through = reach.join(cycle, "node", "left_semi").select("root", "node")
    tainted = _bfs_pairs(through, edges, with_depth=False).unionByName(through).distinct()
    c_src = cycle.withColumnRenamed("node", "src")
    c_dst = cycle.withColumnRenamed("node", "dst")
    dag = materialize(edges.join(c_src, "src", "left_anti").join(c_dst, "dst", "left_anti"))
    dag_layers, _ = _walk_layers(dag, stop_on_cycle=False)
    if dag_layers:
        longest = union_all(dag_layers).groupBy("root", "node").agg(
            F.max("depth").cast("int").alias("_max"))
    else:
        longest = spark.createDataFrame([], "root string, node string, _max int")
    closure = (reach.join(longest, ["root", "node"], "left")
                    .join(tainted.withColumn("_t", F.lit(True)), ["root", "node"], "left")
                    .select("root", "node", "min_depth",
                            F.when(F.col("_t"), F.lit(None)).otherwise(F.col("_max"))
                             .cast("int").alias("max_depth")))
    return closure, edges, cycle


def generator_counts(knowledge: DataFrame) -> DataFrame:
    """Every table named in knowledge with its number of generators (writers)."""
    named = knowledge.select(F.explode(F.array_union("inputs", "outputs")).alias("table_name"),
                             "outputs")
    return named.groupBy("table_name").agg(
        F.count_if(F.array_contains("outputs", F.col("table_name"))).alias("n_generators"))


def table_depths(knowledge: DataFrame, depths: DataFrame, cyclic: DataFrame) -> DataFrame:
    """table_name, is_origin, max_depth, has_cycle of every table; ``depths`` and ``cyclic`` are what ``cycles.peel`` returns."""
    leads = cyclic.select(F.col("src").alias("table_name"), F.lit(True).alias("has_cycle")).distinct()
    return (generator_counts(knowledge).join(leads, "table_name", "left")
            .join(depths.withColumnRenamed("node", "table_name"), "table_name", "left")
            .select("table_name", (F.col("n_generators") == 0).alias("is_origin"),
                    F.when(F.col("has_cycle").isNull(), F.coalesce("depth", F.lit(0))).cast("int").alias("max_depth"),
                    F.coalesce("has_cycle", F.lit(False)).alias("has_cycle")))


def chosen_summary(edges: DataFrame, depths: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """``depths`` of the chosen tables with n_origins and origins; only what lies upstream of them is searched."""
    from tracelake.operators.graph import chosen_names
    chosen = chosen_names(edges.sparkSession, names, "table_name")
    upstream = walk_from(edges, chosen.select(F.col("table_name").alias("root"))).join(
        depths.where("is_origin").select(F.col("table_name").alias("node")), "node", "left_semi")
    origins = upstream.groupBy(F.col("root").alias("table_name")).agg(F.array_sort(F.collect_list("node")).alias("origins"))
    found = F.coalesce("origins", F.array().cast("array<string>"))
    return (depths.join(chosen, "table_name", "left_semi").join(origins, "table_name", "left")
                  .select("table_name", "is_origin", F.size(found).cast("bigint").alias("n_origins"), found.alias("origins"),
                          "max_depth", "has_cycle"))


def upstream_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """(node, block, bits_0, ..): which of ``targets(node, number)`` each node of a graph leads to or is itself.

    A row holds one bit for each of the ``BLOCK`` targets of a block, and all of them travel at once: each round a node
    takes in what is new with its successors, until nothing is. That needs as many rounds as the longest of the shortest
    paths.
    """
    names = targets.select("node").unionByName(edges.select(F.explode(F.array("src", "dst")).alias("node"))).distinct()
    names = materialize(names.withColumn("id", F.monotonically_increasing_id()))
    ends = [names.select(F.col("node").alias(e), F.col("id").alias(i)) for e, i in (("dst", "at"), ("src", "to"))]
    hears = materialize(edges.join(ends[0], "dst").join(ends[1], "src").select("at", "to", F.lit(False).alias("own")).unionByName(
        names.select(F.col("id").alias("at"), F.col("id").alias("to"), F.lit(True).alias("own"))))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bit = F.expr("shiftleft(1L, cast(number & 63 AS int))")
    state = materialize(targets.join(names, "node").groupBy("id", F.floor(F.col("number") / BLOCK).alias("block")).agg(*(
        F.bit_or(F.when(F.floor(F.col("number") / 64) % len(BITS) == i, bit).otherwise(F.lit(0))).alias(b) for i, b in enumerate(BITS)))
                        .withColumn("news", F.lit(True)))
    while not state.where("news").isEmpty():
        for _ in range(3):
            # dealt out by node alone, the rows are in place for the next round too
            told = (hears.join(state.hint("shuffle_hash"), F.col("at") == F.col("id")).where("own or news")
                         .select(F.col("to").alias("id"), "block", "own", *BITS).repartition(parts, "id"))
            state = (told.groupBy("id", "block").agg(*(F.bit_or(b).alias(b) for b in BITS), F.max(F.when(F.col("own"), _bit_count())).alias("before"))
                         .select("id", "block", *BITS, (~F.col("before").eqNullSafe(_bit_count())).alias("news")))
        state = materialize(state)
    return state.join(names, "id").drop("id", "news")


def _bit_count():
    return sum((F.bit_count(b).cast("bigint") for b in BITS), F.lit(0))


def _by_number(targets: DataFrame, value: str) -> DataFrame:
    """One row with the ``value`` of all ``targets(number, value)``, 64 to an array; numbers count from 0 without gaps."""
    words = targets.groupBy(F.floor(F.col("number") / 64).alias("word")).agg(
        F.array_sort(F.collect_list(F.struct("number", value)))[value].alias("values"))
    return words.agg(F.array_sort(F.collect_list(F.struct("word", "values")))["values"].alias(value))


def _chosen(blocks: str, values: str):
    """Those of the ``values`` of ``_by_number`` whose bits are set in ``blocks``, in order of their numbers."""
    def of_word(block, bits, i):
        return F.when(bits != 0, F.filter(F.get(values, (block * len(BITS) + i).cast("int")), lambda _, k: F.getbit(bits, k) == 1))
    return F.flatten(F.flatten(F.transform(blocks, lambda b: F.filter(
        F.transform(b["bits"], lambda bits, i: of_word(b["block"], bits, i)), lambda x: x.isNotNull()))))


def lineage_summary(knowledge: DataFrame, edges: DataFrame, depths: DataFrame, groups: DataFrame) -> DataFrame:
    """Per table: class, generators, origin tables upstream, depth and cycle information.

    ``depths`` are those of ``cycles.peel`` and ``groups`` the tables on common cycles. No pairs of tables are formed:
    each group of tables on cycles counts as one node, and tables only learn which origins and groups lie upstream, a
    bit for each. The lists of names are a thousand times as large. They are written out last, where nothing has to be
    sorted or sent any more, and not at all for a query that only counts them. For that every task has the names of all
    origins and of all tables on cycles, which is what a single row of the result can hold.
    """
    tables = generator_counts(knowledge)
    origins = materialize(assign_sequential_ids(tables.where("n_generators = 0"), "table_name", "number")
                          .select("table_name", (F.col("number") - 1).alias("number")))
    rings = groups.groupBy("component").agg(F.array_sort(F.collect_list("node")).alias("ring"))
    rings = materialize(assign_sequential_ids(rings, "component", "number").join(rings, "component")
                        .select("component", (F.col("number") - 1).alias("number"), "ring"))
    first = -(-origins.count() // BLOCK)  # groups have blocks of their own, after those of the origins
    targets = origins.select(F.col("table_name").alias("node"), "number").unionByName(
        rings.select(F.col("component").alias("node"), (F.col("number") + first * BLOCK).alias("number")))
    is_ring = F.col("block") >= first
    block = F.struct((F.col("block") - F.when(is_ring, first).otherwise(0)).alias("block"), F.array(*BITS).alias("bits"))
    found = upstream_targets(condense(edges, groups), targets).groupBy("node").agg(
        F.sum(F.when(~is_ring, _bit_count())).alias("n_origins"), F.max(is_ring).alias("has_cycle"),
        F.array_sort(F.collect_list(F.when(~is_ring, block))).alias("origin_blocks"),
        F.array_sort(F.collect_list(F.when(is_ring, block))).alias("ring_blocks"))
    j = (tables.join(groups.withColumnRenamed("node", "table_name"), "table_name", "left")
               .join(found, F.coalesce("component", "table_name") == F.col("node"), "left").drop("node")
               .join(depths.withColumnRenamed("node", "table_name"), "table_name", "left"))
    # tables of one group came together in one task, which would write all their lists
    j = j.repartition(int(j.sparkSession.conf.get("spark.sql.shuffle.partitions")), "table_name")
    j = one_row_join(one_row_join(j, _by_number(origins.withColumnRenamed("table_name", "name"), "name")), _by_number(rings, "ring"))
    j = j.withColumn("rings", _chosen("ring_blocks", "ring"))
    none = F.array().cast("array<string>")
    is_origin, has_cycle = F.col("n_generators") == 0, F.coalesce("has_cycle", F.lit(False))
    return j.select(
        "table_name", is_origin.alias("is_origin"), F.col("n_generators").cast("bigint").alias("n_generators"),
        F.when(is_origin, 0).otherwise(F.coalesce("n_origins", F.lit(0))).cast("bigint").alias("n_origins"),
        F.when(is_origin | F.col("n_origins").isNull(), none).otherwise(_chosen("origin_blocks", "name")).alias("origins"),
        F.when(~has_cycle, F.coalesce("depth", F.lit(0))).cast("int").alias("max_depth"), has_cycle.alias("has_cycle"),
        F.when(~has_cycle, none).when(F.size("rings") == 1, F.get("rings", F.lit(0))).otherwise(F.array_sort(F.flatten("rings"))).alias("cycle_nodes"))


def process_contribution(generators: DataFrame, summary: DataFrame) -> DataFrame:
    """Depth each generator contributes: 1 + deepest input, 0 without inputs, null via a cycle."""
    g = generators.select("table_name", "object_id", "process_name",
                          F.array_remove("inputs", F.col("table_name")).alias("_in"))
    ex = g.select("table_name", "object_id", F.explode("_in").alias("node"))
    depths = summary.select(F.col("table_name").alias("node"), F.col("max_depth").alias("_d"))
    per = (ex.join(depths, "node", "left").groupBy("table_name", "object_id")
             .agg(F.max("_d").alias("_m"), F.count_if(F.col("_d").isNull()).alias("_nulls")))
    return (g.join(per, ["table_name", "object_id"], "left")
             .select("table_name", "object_id", "process_name",
                     F.when(F.size("_in") == 0, F.lit(0))
                      .when(F.col("_nulls") > 0, F.lit(None))
                      .otherwise(F.col("_m") + 1).cast("int").alias("contribution_depth")))


def lineage_stats(summary: DataFrame, generators: DataFrame) -> DataFrame:
    s = summary.agg(F.count(F.lit(1)).alias("n_tables"),
                    F.count_if("is_origin").alias("n_origins"),
                    F.count_if(~F.col("is_origin")).alias("n_generated"),
                    F.coalesce(F.max("max_depth"), F.lit(0)).cast("int").alias("max_depth"),
                    F.count_if("has_cycle").alias("n_cyclic"))
    g = generators.agg(F.count(F.lit(1)).alias("n_generator_relations"))
    return one_row_join(s, g).select("n_tables", "n_origins", "n_generated",
                                     "n_generator_relations", "max_depth", "n_cyclic")


def top_origin_fanin(summary: DataFrame, k: int = 5) -> DataFrame:
    return top_k(summary.where(~F.col("is_origin")),
                 [F.col("n_origins").desc(), F.col("table_name").asc()], k) \
        .select("rank", "table_name", "n_origins", "max_depth")


def lineage_of(summary: DataFrame, contribution: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """Summary of the chosen tables plus one row per generator with its contribution depth."""
    from tracelake.operators.graph import chosen_names
    chosen = chosen_names(summary.sparkSession, names, "table_name")
    s = summary.join(chosen, "table_name", "left_semi")
    return (s.join(contribution.select("table_name", "object_id", "contribution_depth"),
                   "table_name", "left")
             .select("table_name", "is_origin", "n_origins", "origins", "max_depth", "has_cycle",
                     "object_id", "contribution_depth"))


def impact_closure(edges: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """Tables downstream of the chosen ones (they depend on them), with the shortest distance."""
    from tracelake.operators.graph import chosen_names
    chosen = chosen_names(edges.sparkSession, names, "root")
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return walk_from(reverse, chosen).select(
        F.col("root").alias("name"), F.col("node").alias("affected"), F.col("depth").alias("min_depth"))


def lineage_qa(knowledge: DataFrame, objects: DataFrame, cycle: DataFrame) -> DataFrame:
    """Quality findings: unknown inputs, procedures without knowledge, orphan knowledge,
    self-reads and tables on cycles."""
    from tracelake.functions.names import norm, object_type_is
    gens = generator_counts(knowledge).where(F.col("n_generators") > 0).select("table_name")
    catalog_tables = objects.where(object_type_is("type", "U")).select(norm("name").alias("table_name"))
    inputs = knowledge.select(F.explode("inputs").alias("table_name")).distinct()
    unknown = (inputs.join(gens, "table_name", "left_anti")
                     .join(catalog_tables, "table_name", "left_anti")
                     .select(F.lit("unknown_input").alias("check"), F.col("table_name").alias("name"),
                             F.lit("").alias("ref")))
    procs = objects.where(object_type_is("type", "P")).select("object_id", "name")
    no_k = (procs.join(knowledge.select("object_id"), "object_id", "left_anti")
                 .select(F.lit("no_knowledge").alias("check"), "name",
                         F.col("object_id").cast("string").alias("ref")))
    orphan = (knowledge.join(objects.select("object_id"), "object_id", "left_anti")
                       .select(F.lit("orphan_knowledge").alias("check"), F.col("process_name").alias("name"),
                               F.col("object_id").cast("string").alias("ref")))
    selfr = (knowledge.select("object_id", F.explode(F.array_intersect("inputs", "outputs")).alias("name"))
                      .select(F.lit("self_reading").alias("check"), "name",
                              F.col("object_id").cast("string").alias("ref")))
    cyc = cycle.select(F.lit("on_cycle").alias("check"), F.col("node").alias("name"), F.lit("").alias("ref"))
    return union_all([unknown, no_k, orphan, selfr, cyc]).distinct()


def _branch_steps(generators: DataFrame, summary: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """(table_name, ways): how many rows follow a table on a branch, and (last, steps): the first ``most`` of them in path order.

    A step is a generator with one of its inputs, or without any. Equal ones are kept once with their number, ``times``.
    """
    gens = generators.select("table_name", "process_name", F.array_remove("inputs", F.col("table_name")).alias("_in"))
    ways = gens.groupBy("table_name").agg(F.sum(F.greatest(F.size("_in"), F.lit(1))).alias("ways"))
    one = gens.select("table_name", "process_name", F.explode(F.when(F.size("_in") > 0, F.col("_in")).otherwise(
        F.array(F.lit(None).cast("string")))).alias("next"))
    first = (one.groupBy("table_name", "process_name", "next").agg(F.least(F.count(F.lit(1)), F.lit(most)).alias("times"))
                .withColumn("place", F.row_number().over(Window.partitionBy("table_name").orderBy("process_name", "next")))
                .where(F.col("place") <= most))
    known = (summary.select(F.col("table_name").alias("next"), "is_origin")
                    .join(ways.withColumnRenamed("table_name", "next"), "next", "left"))
    step = F.struct("place", "process_name", "next", "times", F.coalesce("is_origin", F.lit(True)).alias("is_origin"),
                    F.least(F.coalesce("ways", F.lit(0)), F.lit(most)).alias("ways"))
    return ways, (first.join(known, "next", "left").groupBy(F.col("table_name").alias("last"))
                       .agg(F.sort_array(F.collect_list(step)).alias("steps")))


def lineage_branches(generators: DataFrame, summary: DataFrame, max_depth: int = 10,
                     per_root: int = 20) -> DataFrame:
    """Compact branches per table: generator -> input table -> ... down to an origin.

    A branch ends at an origin table ('origin'), at a generator that reads
    nothing ('no_inputs'), at a table already on the branch ('cycle') or at
    ``max_depth`` generator steps ('depth_limit', truncated). Each table keeps
    its first ``per_root`` branches in path order.

    Every open branch ends in at least as many complete ones as its last table has steps, and all of them sort right
    after it. So each branch knows beforehand how many steps it can use. Only its last table and that number travel to
    the steps, and branches that ended are put aside. Output: root, rank, branch, path, depth, end, truncated.
    """
    ways, steps = _branch_steps(generators, summary, per_root)
    steps = materialize(steps)
    count = F.lit(1).cast("bigint")
    start = F.struct(F.array().cast("array<string>").alias("path"), F.lit(0).alias("depth"),
                     F.when(F.col("is_origin"), "origin").alias("end"), F.when(~F.col("is_origin"), F.col("root")).alias("last"),
                     count.alias("times"), F.least(F.coalesce("ways", count), F.lit(per_root)).alias("ways"))
    def part(stored):
        """The branches that ended now, and the tables with open ones, where ended branches only count."""
        kept = stored.select("root", F.explode(F.filter("found", lambda x: x["last"].isNull() & x["path"].isNotNull())).alias("x"))
        going = stored.where(F.exists("found", lambda x: x["last"].isNotNull())).select("root", F.transform(
            "found", lambda x: x.withField("path", F.when(x["last"].isNotNull(), x["path"]))).alias("found"))
        return kept, going

    kept, state = part(store_packed(summary.join(ways, "table_name", "left").withColumnRenamed("table_name", "root")
                                .select("root", F.array(start).alias("found"))))
    ended = [kept]

    def room(i):
        """How many rows are left for a branch after those before it."""
        return F.lit(per_root) - F.aggregate(F.slice("found", F.lit(1), i), F.lit(0).cast("bigint"),
                                             lambda n, x: n + x["times"] * x["ways"])

    for depth in range(1, max_depth + 1):
        asked = (state.select("root", F.posexplode(F.transform("found", lambda x, i: F.struct(
                            x["last"].alias("last"), F.when(x["last"].isNotNull(), room(i)).alias("room")))).alias("at", "x"))
                      .where("x.room > 0").select("root", "at", "x.last", "x.room"))
        told = (asked.join(steps, "last").select("root", F.struct("at", F.slice("steps", F.lit(1), F.col("room").cast("int")).alias("steps")).alias("x"))
                     .groupBy("root").agg(F.map_from_entries(F.collect_list("x")).alias("told")))

        def follow(x, step):
            seen = F.array_contains(x["path"], step["next"]) | (step["next"] == F.col("root"))
            end = (F.when(step["next"].isNull(), "no_inputs").when(seen, "cycle").when(step["is_origin"], "origin")
                    .when(F.lit(depth) >= max_depth, "depth_limit"))
            names = F.when(step["next"].isNull(), F.array(step["process_name"])).otherwise(F.array(step["process_name"], step["next"]))
            return F.struct(F.concat(x["path"], names).alias("path"), F.lit(depth).alias("depth"), end.alias("end"),
                            F.when(end.isNull(), step["next"]).alias("last"),
                            F.least(x["times"] * step["times"], F.lit(per_root)).alias("times"),
                            F.when(end.isNull(), step["ways"]).otherwise(count).alias("ways"))

        def grown(x, i):
            return F.when(x["last"].isNull(), F.array(x)).otherwise(
                F.transform(F.coalesce(F.col("told")[i], F.array().cast(steps.schema["steps"].dataType)), lambda step: follow(x, step)))

        kept, state = part(store_packed(state.join(told, "root", "left").select("root", F.flatten(F.transform("found", grown)).alias("found"))))
        ended.append(kept)
        if state.isEmpty():
            break
    rows = (union_all(ended).select("root", F.explode(F.array_repeat("x", F.col("x.times").cast("int"))).alias("x")).select("root", "x.*")
                            .withColumn("rank", F.row_number().over(Window.partitionBy("root").orderBy("path")))
                            .where(F.col("rank") <= per_root))
    names = F.when(F.size("path") == 0, F.concat(F.lit("T:"), F.col("root"))).otherwise(
        F.array_join(F.transform("path", lambda x, i: F.when(i % 2 == 0, F.concat(F.lit("SP:"), x))
                                 .otherwise(F.concat(F.lit("T:"), x))), " → "))
    return rows.select(
        "root", "rank", names.alias("branch"), "path", "depth", "end", F.col("end").isin("cycle", "depth_limit").alias("truncated"))


def procedure_impact(knowledge: DataFrame, impact: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """Procedures a change of the chosen tables can break: readers of each chosen or downstream table.

    ``impact`` is the output of ``impact_closure`` for the same names. A
    procedure reading a chosen table is at distance 0; one reading a table
    that lies d steps downstream is at distance d. One row per (name,
    procedure) with the smallest distance. Output: name, object_id,
    process_name, min_depth.
    """
    from tracelake.operators.graph import chosen_names
    chosen = chosen_names(knowledge.sparkSession, names, "name")
    present = chosen.join(
        knowledge.select(F.explode(F.array_union("inputs", "outputs")).alias("name")), "name", "left_semi")
    reach = (present.select("name", F.col("name").alias("affected"), F.lit(0).alias("min_depth"))
                    .unionByName(impact.select("name", "affected", "min_depth")))
    readers = knowledge.select("object_id", "process_name", F.explode("inputs").alias("affected"))
    return (reach.join(readers, "affected")
                 .groupBy("name", "object_id")
                 .agg(F.first("process_name").alias("process_name"), F.min("min_depth").cast("int").alias("min_depth")))
