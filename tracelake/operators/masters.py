"""Procedure and table masters with stable sequential ids, and the keyed dependency fact."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import norm, norm_list
from tracelake.operators.ids import assign_sequential_ids, format_id

MISSING_CODE = "CÓDIGO NO DISPONIBLE"


def table_master(deps: DataFrame, prefix: str = "tb_") -> DataFrame:
    """Ids 'tb_00001'.. over the sorted distinct table names of declared dependencies.

    Names differing only in case are different rows. Output: table_id, table_name, seq.
    """
    ids = assign_sequential_ids(deps.select("table_name"), "table_name")
    return ids.select(format_id("seq", prefix).alias("table_id"), "table_name", "seq")


def process_master(deps: DataFrame, code: DataFrame, prefix: str = "SP_") -> DataFrame:
    """Ids 'SP_00001'.. over sorted distinct procedure names, with latest code and its length.

    ``code`` is the procedure-code layer (object_id, object_name, body). When
    several objects share a name the one with the greatest object_id gives the
    body. Output: process_id, process_name, body, body_length, has_code.
    """
    ids = assign_sequential_ids(deps.select(F.col("process").alias("process_name")), "process_name")
    bodies = (code.groupBy(F.col("object_name").alias("process_name"))
                  .agg(F.max_by("body", "object_id").alias("_body")))
    return (ids.join(bodies, "process_name", "left")
               .select(format_id("seq", prefix).alias("process_id"), "process_name",
                       F.coalesce(F.col("_body"), F.lit(MISSING_CODE)).alias("body"),
                       F.char_length(F.coalesce(F.col("_body"), F.lit(MISSING_CODE)))
                        .cast("int").alias("body_length"),
                       F.col("_body").isNotNull().alias("has_code")))


def deps_normalized(deps: DataFrame, processes: DataFrame, tables: DataFrame) -> DataFrame:
    """Declared dependencies keyed by both master ids (exact name match, bag semantics)."""
    return (deps.join(processes.select("process_id", F.col("process_name").alias("process")), "process")
                .join(tables.select("table_id", "table_name"), "table_name")
                .select("process_id", F.col("process").alias("process_name"), "table_id",
                        "table_name", "object_type", "action"))


def master_name_index(tables: DataFrame) -> DataFrame:
    """Normalised master table name -> its smallest id (numerically)."""
    return (tables.groupBy(norm("table_name").alias("table_name"))
                  .agg(F.min_by("table_id", "seq").alias("table_id")))


def with_table_id(names: DataFrame, tables: DataFrame, name_col: str = "table_name",
                  fallback_prefix: str = "T_", fallback_chars: int = 10) -> DataFrame:
    """Attach the master id of each (normalised) name, or 'T_' + its first ten characters."""
    index = master_name_index(tables).withColumnRenamed("table_name", name_col)
    fallback = F.concat(F.lit(fallback_prefix), F.substring(F.col(name_col), 1, fallback_chars))
    return (names.join(index, name_col, "left")
                 .withColumn("in_master", F.col("table_id").isNotNull())
                 .withColumn("table_id", F.coalesce(F.col("table_id"), fallback)))


def knowledge_table_names(current: DataFrame) -> DataFrame:
    """Distinct table names used in the lists of current knowledge."""
    return (current.select(F.explode(F.array_union("inputs", "outputs")).alias("table_name"))
                   .distinct())


def table_id_lookup(current: DataFrame, tables: DataFrame) -> DataFrame:
    """Master id (or fallback id) of every table name used in knowledge."""
    return with_table_id(knowledge_table_names(current), tables).select(
        "table_name", "table_id", "in_master")


def knowledge_decoded(current: DataFrame, tables: DataFrame, prefix: str = "tb_") -> DataFrame:
    """Knowledge with list items that are master table ids replaced by the table names.

    Only rows with an id-shaped item (``<prefix><digits>``, any case) go through
    the explode / join / regroup; all other rows pass through untouched.
    """
    id_shape = rf"(?i)^{prefix}[0-9]+$"
    has_id = F.exists(F.array_union("inputs", "outputs"), lambda x: x.rlike(id_shape))
    cols = ["object_id", "process_name", "external_sources", "creates_tables", "reviewed"]
    order = ["object_id", "process_name", "inputs", "outputs", "external_sources", "creates_tables",
             "reviewed"]
    plain = current.where(~has_id).select(*order)
    coded = current.where(has_id)
    items = (coded.select("object_id", F.explode(F.array(
                 F.struct(F.lit("in").alias("side"), F.col("inputs").alias("l")),
                 F.struct(F.lit("out").alias("side"), F.col("outputs").alias("l")))).alias("s"))
                  .select("object_id", F.col("s.side").alias("side"),
                          F.explode_outer("s.l").alias("item")))
    index = tables.select(F.lower("table_id").alias("item"), norm("table_name").alias("_name"))
    decoded = (items.join(index, "item", "left")
                    .select("object_id", "side", F.coalesce("_name", "item").alias("item")))
    regrouped = decoded.groupBy("object_id").agg(
        norm_list(F.collect_list(F.when(F.col("side") == "in", F.col("item")))).alias("inputs"),
        norm_list(F.collect_list(F.when(F.col("side") == "out", F.col("item")))).alias("outputs"))
    fixed = coded.select(*cols).join(regrouped, "object_id")
    return plain.unionByName(fixed.select(*order))


def process_lookup(master: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Procedures of the master by id, ignoring case and surrounding blanks; one row per id as it was asked."""
    asked = master.sparkSession.createDataFrame([(i,) for i in ids], "asked string").where("asked is not null").distinct()
    return (asked.withColumn("_k", norm("asked")).join(master.withColumn("_k", norm("process_id")), "_k")
                 .select("asked", "process_id", "process_name", "body", "has_code"))
