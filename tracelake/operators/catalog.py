"""Catalog extraction operators: column dictionary, declared dependencies, module text.

These are the three catalog queries of the ingestion layer, written as joins
and filters so that Spark pushes the type and name predicates to the scans.
The type list (``sys_types``) has a fixed size and is broadcast; the object,
column and dependency tables grow with the estate and are joined by shuffle
(or by AQE's runtime broadcast when one side turns out small).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.names import (CREATE_NAME_WORDS, EXTERNAL_NAME_WORDS, business_name,
                                       contains_any, norm, object_type_is, table_category)


def catalog_columns(objects: DataFrame, columns: DataFrame, types: DataFrame) -> DataFrame:
    """Column dictionary of business tables (user tables named od*/xtmp*), one row per column.

    Columns whose type id is unknown to the type list are left out (inner join).
    Output: object_id, table_name, column_id, column_name, data_type, max_length, is_nullable.
    """
    tables = (objects.where(object_type_is("type", "U") & business_name("name"))
                     .select("object_id", F.col("name").alias("table_name")))
    type_names = F.broadcast(types.select("user_type_id", F.col("name").alias("data_type")))
    return (columns.select("object_id", "column_id", F.col("name").alias("column_name"),
                           "user_type_id", "max_length", "is_nullable")
                   .join(tables, "object_id")
                   .join(type_names, "user_type_id")
                   .select("object_id", "table_name", "column_id", "column_name", "data_type",
                           "max_length", "is_nullable"))


def declared_deps(objects: DataFrame, dependencies: DataFrame, object_type: str = "P") -> DataFrame:
    """Declared dependencies of stored procedures on business entities (bag semantics).

    Output: process, table_name, object_type, action ('DEPENDENCY').
    """
    procs = (objects.where(object_type_is("type", object_type))
                    .select(F.col("object_id").alias("referencing_id"),
                            F.col("name").alias("process"), F.col("type_desc").alias("object_type")))
    deps = (dependencies.where(business_name("referenced_entity_name"))
                        .select("referencing_id", F.col("referenced_entity_name").alias("table_name")))
    return (deps.join(procs, "referencing_id")
                .select("process", "table_name", "object_type", F.lit("DEPENDENCY").alias("action")))


def latest_module_text(modules: DataFrame) -> DataFrame:
    """Latest capture of every module; repeated exports of one capture count once.

    Output: object_id, definition, captured_at, n_captures. The definition is
    that of the latest capture even when it is null. ``max_by`` aggregates
    partially on the map side, so hot objects don't concentrate rows.
    """
    return (modules.groupBy("object_id")
                   .agg(F.max_by(F.struct("definition", "captured_at"), "captured_at").alias("m"),
                        F.count_distinct("captured_at").alias("n_captures"))
                   .select("object_id", F.col("m.definition").alias("definition"),
                           F.col("m.captured_at").alias("captured_at"), "n_captures"))


def procedure_code(objects: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest source text of procedures that mention business tables or insert data.

    The filter is ``LIKE '%od_%' OR '%XTMP_%' OR '%INSERT INTO%'`` of a
    case-insensitive collation. Output: object_id, object_name, object_type, body.
    """
    procs = (objects.where(object_type_is("type", "P"))
                    .select("object_id", F.col("name").alias("object_name"),
                            F.col("type_desc").alias("object_type")))
    body = F.col("definition")
    keep = body.isNotNull() & F.lower(body).rlike(r"(?s)od.|xtmp.|insert into")
    return (latest.where(keep).select("object_id", F.col("definition").alias("body"))
                  .join(procs, "object_id")
                  .select("object_id", "object_name", "object_type", "body"))


def name_flags(objects: DataFrame) -> DataFrame:
    """Flags guessed from procedure names: external loads ('cargar', 'importar'), creation ('crear', 'generar')."""
    lname = F.lower(F.col("name"))
    return (objects.where(object_type_is("type", "P"))
                   .select("object_id", F.col("name").alias("process_name"),
                           contains_any(lname, EXTERNAL_NAME_WORDS).alias("external_sources"),
                           contains_any(lname, CREATE_NAME_WORDS).alias("creates_tables")))


def knowledge_seed(objects: DataFrame) -> DataFrame:
    """One unreviewed knowledge row per procedure with empty lists and name-guessed flags."""
    empty = F.array().cast("array<string>")
    return name_flags(objects).select("object_id", "process_name", empty.alias("inputs"),
                                      empty.alias("outputs"), "external_sources", "creates_tables",
                                      F.lit(False).alias("reviewed"))


def object_lookup(objects: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """Catalog objects whose name matches an asked name, ignoring case and surrounding blanks.

    ``names`` is a list of strings or a one-column DataFrame of asked names.
    Output: asked, object_id, name, schema_name, type.
    """
    if isinstance(names, DataFrame):
        asked = names.select(F.col(names.columns[0]).alias("asked"))
    else:
        asked = objects.sparkSession.createDataFrame([(n,) for n in names], "asked string")
    asked = asked.where(F.col("asked").isNotNull()).distinct().withColumn("_k", norm("asked"))
    found = objects.select("object_id", "name", "schema_name", "type").withColumn("_k", norm("name"))
    return asked.join(found, "_k").select("asked", "object_id", "name", "schema_name", "type")


def table_category_counts(objects: DataFrame) -> DataFrame:
    """Count of user tables per name category (temporary, operational, dimension, fact, other)."""
    return (objects.where(object_type_is("type", "U"))
                   .select(table_category("name").alias("category"))
                   .groupBy("category").agg(F.count(F.lit(1)).alias("n")))
