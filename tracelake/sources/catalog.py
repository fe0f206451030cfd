"""Explicit schemas of the catalog extract and a reader for a folder of Parquet tables.

The extract is what a catalog pull of a SQL Server estate yields: objects,
columns, types, declared dependencies, module source text, knowledge rows kept
per procedure and raw replies of the semantic extractor. Every table is read
with its schema stated here (no inference), so a file with a drifted type fails
loudly instead of silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SYS_TYPES = T.StructType([
    T.StructField("user_type_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("system_type_id", T.IntegerType()),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("precision", T.IntegerType()),
    T.StructField("scale", T.IntegerType()),
    T.StructField("is_user_defined", T.BooleanType()),
])

SYS_OBJECTS = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("type_desc", T.StringType()),
    T.StructField("create_date", T.TimestampType()),
    T.StructField("modify_date", T.TimestampType()),
    T.StructField("is_ms_shipped", T.BooleanType()),
])

SYS_COLUMNS = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("column_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("user_type_id", T.IntegerType()),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("precision", T.IntegerType()),
    T.StructField("scale", T.IntegerType()),
    T.StructField("is_nullable", T.BooleanType()),
])

SYS_DEPENDENCIES = T.StructType([
    T.StructField("referencing_id", T.LongType()),
    T.StructField("referenced_schema_name", T.StringType()),
    T.StructField("referenced_entity_name", T.StringType()),
    T.StructField("referenced_id", T.LongType()),
    T.StructField("is_caller_dependent", T.BooleanType()),
])

SYS_MODULES = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("definition", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("uses_quoted_identifier", T.BooleanType()),
])

PROC_KNOWLEDGE = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("inputs", T.ArrayType(T.StringType())),
    T.StructField("outputs", T.ArrayType(T.StringType())),
    T.StructField("external_sources", T.BooleanType()),
    T.StructField("creates_tables", T.BooleanType()),
    T.StructField("reviewed", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

EXTRACT_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("object_id", T.LongType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
])

SCHEMAS = {
    "sys_types": SYS_TYPES,
    "sys_objects": SYS_OBJECTS,
    "sys_columns": SYS_COLUMNS,
    "sys_dependencies": SYS_DEPENDENCIES,
    "sys_modules": SYS_MODULES,
    "proc_knowledge": PROC_KNOWLEDGE,
    "extract_replies": EXTRACT_REPLIES,
}


def table_path(base: str, name: str) -> str:
    """Location of one extract table under ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Read a catalog query straight from the database (the query runs on the server)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
