"""Batch jobs that publish layers: ingestion, masters, graph, knowledge refresh, lineage.

Each job reads the extract under ``base``, writes its layers as new committed
versions under ``out`` (default: ``tracelake.output.dir`` or the warehouse)
and returns a DataFrame read back from what it wrote, so the returned rows
are exactly the published ones. Reruns publish identical new versions; a
failed run leaves the previous versions readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import graph as g
from tracelake.operators import knowledge as kn
from tracelake.operators import lineage as lin
from tracelake.operators.loops import union_all
from tracelake.plans.estate import Estate
from tracelake.sources.layers import default_output_root, latest_version, write_layer

ROUND_OUTCOME = "round int, object_id bigint, process_name string, outcome string, reply_id bigint"


def _root(spark: SparkSession, job: str, out: str | None) -> str:
    return out or default_output_root(spark, job)


def _counts(spark: SparkSession, label_col: str, written: list[tuple[str, str]]) -> DataFrame:
    """Rows held by each written version, as (label, n_rows)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(label).alias(label_col), "n_rows") for label, path in written]
    return union_all(parts)


def catalog_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raw layers: column dictionary, declared procedure dependencies, procedure code."""
    e = Estate(spark, base)
    root = _root(spark, "raw", out)
    written = [("columns", write_layer(e.catalog_columns, root, "columns")),
               ("dependencies", write_layer(e.declared_deps, root, "dependencies")),
               ("code", write_layer(e.procedure_code, root, "code"))]
    return _counts(spark, "layer", written)


def masters_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Processed layers: procedure master (full and light), table master, keyed dependencies."""
    e = Estate(spark, base)
    root = _root(spark, "processed", out)
    pm = e.process_master.select("process_id", "process_name", "body", "body_length", "has_code")
    pm_path = write_layer(pm, root, "process_master")
    light_path = write_layer(pm.drop("body"), root, "process_master_light")
    tm_path = write_layer(e.table_master.select("table_id", "table_name"), root, "table_master")
    dn_path = write_layer(e.deps_normalized, root, "deps_normalized")
    with_code = (spark.read.parquet(light_path).agg(F.count_if("has_code").alias("n_rows"))
                      .select(F.lit("processes_with_code").alias("master"), "n_rows"))
    rest = _counts(spark, "master", [("processes", pm_path), ("tables", tm_path), ("dependencies", dn_path)])
    return rest.unionByName(with_code)


def graph_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Graph layers: edge table, typed node table, graph counts; returns the written edges."""
    e = Estate(spark, base)
    root = _root(spark, "graph", out)
    edges_path = write_layer(e.graph_edges, root, "edges")
    edges = spark.read.parquet(edges_path)
    nodes_path = write_layer(g.graph_nodes(edges), root, "nodes")
    write_layer(g.graph_counts(edges, spark.read.parquet(nodes_path), e.declared_deps), root, "graph_counts")
    return edges


def knowledge_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Knowledge layers after one incremental round: snapshot, error rows, round summary."""
    e = Estate(spark, base)
    root = _root(spark, "knowledge", out)
    r = e.refresh
    snap_path = write_layer(r["knowledge"], root, "knowledge")
    write_layer(r["errors"], root, "extraction_errors")
    snapshot = spark.read.parquet(snap_path)
    write_layer(kn.incremental_summary(r["outcome"], snapshot), root, "round_summary")
    return snapshot


def extraction_rounds(spark: SparkSession, base: str, out: str | None = None, sizes: Sequence[int | None] = (5, None),
                      resume: bool = False) -> DataFrame:
    """Knowledge layers after rounds of chosen sizes (None: all that is pending), each from the last saved snapshot.

    A round takes the first procedures without reviewed knowledge, upserts their replies and publishes, in this
    order, its outcome per procedure, its failed replies, its counts and the new snapshot, which completes it. With
    ``resume`` the first round goes on from the newest snapshot under ``out``, so a run that was stopped loses no
    completed round and repeats only the one it was in; otherwise it starts from the extract's own knowledge.
    Output, one row per round and procedure taken: round, object_id, process_name, outcome (done, failed or
    no_reply), reply_id (the reply used).
    """
    e = Estate(spark, base)
    root = _root(spark, "rounds", out)
    saved = latest_version(spark, root, "knowledge") if resume else None
    current, written = spark.read.parquet(saved) if saved else e.knowledge, []
    for number, size in enumerate(sizes, 1):
        taken = spark.read.parquet(write_layer(kn.next_pending(e.objects, current, size), root, "taken"))
        replies = e.replies.join(taken.select("object_id"), "object_id", "left_semi")  # parse only what the round needs
        r = kn.refresh_round(e.objects, current, taken, kn.reply_parse(replies))
        outcome = r["outcome"].select(
            F.lit(number).alias("round"), "object_id", "process_name",
            F.when(F.col("status") == "without_reply", "no_reply").otherwise(F.col("status")).alias("outcome"), "reply_id")
        written.append(write_layer(outcome, root, "round_outcome"))
        write_layer(r["errors"], root, "extraction_errors")
        write_layer(kn.round_counts(spark.read.parquet(written[-1])), root, "round_counts")
        current = spark.read.parquet(write_layer(r["knowledge"], root, "knowledge"))
    return spark.read.schema(ROUND_OUTCOME).parquet(*written) if written else spark.createDataFrame([], ROUND_OUTCOME)


def lineage_compile(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Gold layers: lineage summary, closure, process contribution and statistics."""
    e = Estate(spark, base)
    root = _root(spark, "gold", out)
    lineage = e.lineage
    summary_path = write_layer(lineage.summary, root, "lineage_summary")
    summary = spark.read.parquet(summary_path)
    write_layer(lineage.closure, root, "lineage_closure")
    write_layer(lin.process_contribution(e.generators, summary), root, "process_contribution")
    write_layer(lin.lineage_stats(summary, e.generators), root, "lineage_stats")
    return summary


def reply_stream_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the streaming reply upsert over the replies under ``base`` to completion."""
    from tracelake.sources.catalog import table_path
    from tracelake.streaming.replies import final_knowledge, start_reply_stream, state_root
    e = Estate(spark, base)
    root = out or state_root(spark, base)
    glob = table_path(base, "extract_replies")[:-len(".parquet")] + "*.parquet"
    query = start_reply_stream(spark, glob, root, e.knowledge)
    query.awaitTermination()
    return final_knowledge(spark, root)
