"""The read/write graph of procedures and tables, and direct-neighbourhood queries.

Edges: 'USA' (declared use, procedure -> table), 'LEE' (table -> procedure, a
read known from knowledge) and 'ESCRIBE' (procedure -> table, a write). One
edge per ordered pair keeps the strongest relation (ESCRIBE > LEE > USA); the
choice is an aggregation over (src, dst), independent of input order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import norm

USA, LEE, ESCRIBE = "USA", "LEE", "ESCRIBE"
_PRIORITY = {USA: 1, LEE: 2, ESCRIBE: 3}


def declared_edges(deps: DataFrame) -> DataFrame:
    """Declared use edges, procedure -> table."""
    return deps.select(norm("process").alias("src"), norm("table_name").alias("dst"),
                       F.lit(USA).alias("relation"))


def knowledge_edges(knowledge: DataFrame, objects: DataFrame) -> DataFrame:
    """Reads (table -> procedure) and writes (procedure -> table) of knowledge rows whose
    procedure exists in the catalog; the procedure is named by its catalog name."""
    procs = objects.select("object_id", norm("name").alias("_p"))
    k = knowledge.select("object_id", "inputs", "outputs").join(procs, "object_id")
    reads = k.select(F.explode("inputs").alias("src"), F.col("_p").alias("dst"), F.lit(LEE).alias("relation"))
    writes = k.select(F.col("_p").alias("src"), F.explode("outputs").alias("dst"),
                      F.lit(ESCRIBE).alias("relation"))
    return reads.unionByName(writes)


def merge_edges(*edge_frames: DataFrame) -> DataFrame:
    """One edge per (src, dst) with the strongest relation among the candidates."""
    allc = edge_frames[0]
    for e in edge_frames[1:]:
        allc = allc.unionByName(e)
    prio = F.when(F.col("relation") == ESCRIBE, 3).when(F.col("relation") == LEE, 2).otherwise(1)
    best = (allc.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                .groupBy("src", "dst").agg(F.max(prio).alias("_p")))
    return best.select("src", "dst", F.when(F.col("_p") == 3, F.lit(ESCRIBE))
                                      .when(F.col("_p") == 2, F.lit(LEE))
                                      .otherwise(F.lit(USA)).alias("relation"))


def graph_edges(deps: DataFrame, knowledge: DataFrame, objects: DataFrame) -> DataFrame:
    return merge_edges(declared_edges(deps), knowledge_edges(knowledge, objects))


def graph_nodes(edges: DataFrame, temp_marker: str = "xtmp") -> DataFrame:
    """Typed nodes: 'StoredProcedure' when the procedure end of some edge, else
    'Temporal' when the name contains the temp marker, else 'Tabla'."""
    ends = edges.select(F.col("src").alias("name"),
                        F.col("relation").isin(USA, ESCRIBE).alias("_proc")).unionByName(
           edges.select(F.col("dst").alias("name"), (F.col("relation") == LEE).alias("_proc")))
    typed = ends.groupBy("name").agg(F.max("_proc").alias("_proc"))
    return typed.select("name", F.when(F.col("_proc"), F.lit("StoredProcedure"))
                                 .when(F.col("name").contains(temp_marker), F.lit("Temporal"))
                                 .otherwise(F.lit("Tabla")).alias("node_type"))


def chosen_names(spark, names: Iterable[str] | DataFrame, col: str = "name") -> DataFrame:
    """Normalised distinct names from a list (or a one-column DataFrame)."""
    if isinstance(names, DataFrame):
        df = names.select(F.col(names.columns[0]).alias(col))
    else:
        df = spark.createDataFrame([(n,) for n in names], f"{col} string")
    return df.select(norm(col).alias(col)).where(F.col(col).isNotNull()).distinct()


def neighbors(edges: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """Direct predecessors ('in') and successors ('out') of the chosen nodes, with
    root/leaf flags of each chosen node. Absent names give no rows."""
    chosen = chosen_names(edges.sparkSession, names)
    ins = edges.join(chosen.withColumnRenamed("name", "dst"), "dst", "left_semi").select(
        F.col("dst").alias("name"), F.lit("in").alias("direction"),
        F.col("src").alias("neighbor"), "relation")
    outs = edges.join(chosen.withColumnRenamed("name", "src"), "src", "left_semi").select(
        F.col("src").alias("name"), F.lit("out").alias("direction"),
        F.col("dst").alias("neighbor"), "relation")
    rows = ins.unionByName(outs)
    flags = rows.groupBy("name").agg((F.count_if(F.col("direction") == "in") == 0).alias("is_root"),
                                     (F.count_if(F.col("direction") == "out") == 0).alias("is_leaf"))
    return rows.join(flags, "name")


def incident_edges(edges: DataFrame, name: str) -> DataFrame:
    """Edges entering the node, then edges leaving it, as a bag (a self-loop twice)."""
    n = name.strip().lower()
    ins = edges.where(F.col("dst") == n).select(F.lit("in").alias("side"), "src", "dst", "relation")
    outs = edges.where(F.col("src") == n).select(F.lit("out").alias("side"), "src", "dst", "relation")
    return ins.unionAll(outs)


def ego_subgraph(edges: DataFrame, name: str) -> DataFrame:
    """Induced subgraph on the node and its direct neighbours (edges among neighbours included)."""
    n = name.strip().lower()
    v = (edges.where(F.col("dst") == n).select(F.col("src").alias("v"))
              .unionByName(edges.where(F.col("src") == n).select(F.col("dst").alias("v")))
              .unionByName(edges.sparkSession.createDataFrame([(n,)], "v string"))
              .distinct())
    present = edges.where((F.col("src") == n) | (F.col("dst") == n)).select(F.lit(1).alias("_x")).limit(1)
    inside = (edges.join(v.withColumnRenamed("v", "src"), "src", "left_semi")
                   .join(v.withColumnRenamed("v", "dst"), "dst", "left_semi"))
    # An absent node has no edges and yields nothing; the semi join with
    # ``present`` (at most one row) keeps that explicit.
    return (inside.withColumn("_x", F.lit(1)).join(F.broadcast(present), "_x", "left_semi")
                  .select("src", "dst", "relation"))


def graph_roots(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes no edge enters."""
    return nodes.join(edges.select(F.col("dst").alias("name")), "name", "left_anti") \
        .select("name", "node_type")


def graph_leaves(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes no edge leaves."""
    return nodes.join(edges.select(F.col("src").alias("name")), "name", "left_anti") \
        .select("name", "node_type")


def graph_counts(edges: DataFrame, nodes: DataFrame, deps: DataFrame) -> DataFrame:
    """Nodes, edges by relation, declared rows read and distinct declared pairs."""
    e = edges.agg(F.count(F.lit(1)).alias("n_edges"),
                  F.count_if(F.col("relation") == USA).alias("n_usa"),
                  F.count_if(F.col("relation") == LEE).alias("n_lee"),
                  F.count_if(F.col("relation") == ESCRIBE).alias("n_escribe"))
    n = nodes.agg(F.count(F.lit(1)).alias("n_nodes"))
    d = deps.agg(F.count(F.lit(1)).alias("n_declared_rows"))
    p = (deps.select(norm("process").alias("p"), norm("table_name").alias("t")).distinct()
             .agg(F.count(F.lit(1)).alias("n_declared_pairs")))
    from tracelake.functions.stats import one_row_join
    out = one_row_join(one_row_join(one_row_join(n, e), d), p)
    return out.select("n_nodes", "n_edges", "n_usa", "n_lee", "n_escribe", "n_declared_rows",
                      "n_declared_pairs")
