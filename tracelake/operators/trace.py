"""Breadth-first upstream trees of chosen tables over declared formers and knowledge inputs.

A former of table t is a procedure whose declared dependencies name t (the
catalog records no direction, so every declaring procedure counts). The tree
grows one level per round: formers of the level-L tables, then their
knowledge inputs become level L+1 unless already reached. The first visit is
deterministic: among several parents the smallest path wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import norm, object_type_is
from tracelake.operators.graph import chosen_names
from tracelake.operators.loops import materialize, placed, union_all


def declared_formers(deps: DataFrame, objects: DataFrame) -> DataFrame:
    """(table_name, object_id, process_name): procedures whose declarations name the table."""
    d = deps.select(norm("process").alias("process_name"), norm("table_name").alias("table_name")).distinct()
    procs = objects.where(object_type_is("type", "P")).select("object_id", norm("name").alias("process_name"))
    return d.join(procs, "process_name").select("table_name", "object_id", "process_name")


def upstream_levels(roots: Iterable[str] | DataFrame, formers: DataFrame, knowledge: DataFrame,
                    max_depth: int = 10, with_path: bool = True) -> DataFrame:
    """(root, table_name, level, path) of every table reached, with its smallest level.

    The root row (level 0) is always present, also for names found nowhere. A path runs from the root to
    the table itself, procedures and tables in turn; without ``with_path`` it is left out, which takes less work.
    """
    chosen = chosen_names(formers.sparkSession, roots, "root")
    start = [F.array(F.concat(F.lit("T:"), F.col("root"))).alias("path")] if with_path else []
    frontier = materialize(chosen.select("root", F.col("root").alias("table_name"), F.lit(0).alias("level"), *start))
    levels = [frontier]
    visited = frontier.select("root", "table_name")
    # what feeds each table, dealt out once for all rounds
    feeds = placed(formers.join(knowledge.select("object_id", "inputs"), "object_id")
                   .select("table_name", *(["process_name"] if with_path else []), F.explode("inputs").alias("next")), "table_name")
    longer = [F.concat("path", F.array(F.concat(F.lit("SP:"), F.col("process_name")),
                                       F.concat(F.lit("T:"), F.col("next")))).alias("path")] if with_path else []
    for level in range(1, max_depth + 1):
        step = feeds.join(frontier, "table_name").select("root", F.col("next").alias("table_name"), *longer)
        new = (step if with_path else step.distinct()).join(visited, ["root", "table_name"], "left_anti")
        best = new.groupBy("root", "table_name").agg(F.min("path").alias("path")) if with_path else new
        frontier = materialize(best.withColumn("level", F.lit(level)).select(frontier.columns))
        if frontier.isEmpty():
            break
        levels.append(frontier)
        visited = union_all([x.select("root", "table_name") for x in levels])
    feeds.unpersist()
    return union_all(levels)


def _tree_formers(levels: DataFrame, formers: DataFrame, max_depth: int) -> DataFrame:
    """(root, table_name, level, object_id, process_name) for tree tables below the depth limit."""
    return levels.where(F.col("level") < max_depth).join(formers, "table_name")


def tree_summary(levels: DataFrame, formers: DataFrame, knowledge: DataFrame,
                 max_depth: int = 10) -> DataFrame:
    """Per root: depth, tables, levels, forming procedures, origin tables, formers without knowledge."""
    base = levels.groupBy("root").agg(F.max("level").cast("int").alias("max_level"),
                                      F.count(F.lit(1)).alias("n_tables"),
                                      F.count_distinct("level").alias("n_levels"))
    has_former = formers.select("table_name").distinct()
    origins = (levels.join(has_former, "table_name", "left_anti").groupBy("root")
                     .agg(F.count(F.lit(1)).alias("n_origins")))
    tf = _tree_formers(levels, formers, max_depth).select("root", "object_id").distinct()
    known = knowledge.select("object_id", F.lit(True).alias("_k"))
    procs = (tf.join(known, "object_id", "left").groupBy("root")
               .agg(F.count(F.lit(1)).alias("n_processes"),
                    F.count_if(F.col("_k").isNull()).alias("n_without_knowledge")))
    return (base.join(origins, "root", "left").join(procs, "root", "left")
                .select("root", "max_level", "n_tables", "n_levels",
                        F.coalesce("n_processes", F.lit(0)).cast("bigint").alias("n_processes"),
                        F.coalesce("n_origins", F.lit(0)).cast("bigint").alias("n_origins"),
                        F.coalesce("n_without_knowledge", F.lit(0)).cast("bigint").alias("n_without_knowledge")))


def critical_points(levels: DataFrame, formers: DataFrame, knowledge: DataFrame,
                    max_depth: int = 10) -> DataFrame:
    """External loaders, table creators (formers with those flags) and origin tables, with levels."""
    tf = _tree_formers(levels, formers, max_depth)
    flags = knowledge.select("object_id", "external_sources", "creates_tables")
    fl = tf.join(flags, "object_id")
    ext = fl.where(F.col("external_sources")).select("root", F.lit("external").alias("kind"),
                                                     F.col("process_name").alias("name"), "level")
    cre = fl.where(F.col("creates_tables")).select("root", F.lit("creator").alias("kind"),
                                                   F.col("process_name").alias("name"), "level")
    has_former = formers.select("table_name").distinct()
    org = levels.join(has_former, "table_name", "left_anti").select(
        "root", F.lit("origin").alias("kind"), F.col("table_name").alias("name"), "level")
    return (ext.unionByName(cre).unionByName(org).groupBy("root", "kind", "name")
               .agg(F.min("level").cast("int").alias("level")))


def upstream_trace(levels: DataFrame, formers: DataFrame, knowledge: DataFrame,
                   max_depth: int = 10) -> DataFrame:
    """Tree nodes: origin tables ('TABLA_ORIGEN'), formers with knowledge ('SP_FORMADOR', with
    inputs, output and flags) and formers without knowledge ('SP_SIN_METADATA'), each with path."""
    has_former = formers.select("table_name").distinct()
    null_arr = F.lit(None).cast("array<string>")
    origins = levels.join(has_former, "table_name", "left_anti").select(
        "root", "level", F.lit("TABLA_ORIGEN").alias("node_kind"), F.col("table_name").alias("name"),
        F.lit(None).cast("bigint").alias("object_id"), F.lit(None).cast("string").alias("output"),
        null_arr.alias("inputs"), F.lit(None).cast("boolean").alias("external_sources"),
        F.lit(None).cast("boolean").alias("creates_tables"), "path")
    k = knowledge.select("object_id", "inputs", "external_sources", "creates_tables", F.lit(True).alias("_k"))
    tf = _tree_formers(levels, formers, max_depth).join(k, "object_id", "left")
    procs = tf.select(
        "root", "level",
        F.when(F.col("_k"), F.lit("SP_FORMADOR")).otherwise(F.lit("SP_SIN_METADATA")).alias("node_kind"),
        F.col("process_name").alias("name"), "object_id", F.col("table_name").alias("output"), "inputs",
        "external_sources", "creates_tables",
        F.concat("path", F.array(F.concat(F.lit("SP:"), F.col("process_name")))).alias("path"))
    return origins.unionByName(procs)
