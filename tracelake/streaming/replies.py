"""Streaming upsert of extractor replies into the knowledge table.

Replies arrive as files; a Structured Streaming query reads them with an
explicit schema and, per micro-batch (``foreachBatch``), parses them and adds
them to a log beside the knowledge snapshot, so a batch writes as much as it
brings, however large the table is. Readers see the snapshot with the log
merged in; every ``merge_every`` batches the merged table becomes the next
snapshot. The merge is order independent: a reply replaces a row only when it
is later (received_at, then reply_id) than what produced the row, so any split
of the input into batches, replays after a restart, late deliveries and
replies merged twice all end in the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.names import strip_ws
from tracelake.operators.knowledge import KNOWLEDGE_COLUMNS, latest_valid_reply, reply_parse
from tracelake.sources.catalog import EXTRACT_REPLIES
from tracelake.sources.layers import default_output_root, file_states, latest_version, layer_dir, read_layer, write_layer

KNOWLEDGE_LAYER = "knowledge"
REPLY_LOG = "replies"


def merge_batch(snapshot: DataFrame, parsed: DataFrame) -> DataFrame:
    """Snapshot merged with the latest valid reply per procedure of one batch.

    The snapshot has ``_reply_id``, the reply that produced a row (null for original rows), and ``_added``, true
    where a reply added the row. Such a row carries the name of its winning reply; an original row keeps its own.
    """
    u = latest_valid_reply(parsed).select(
        "object_id", F.col("received_at").alias("_at"), F.col("reply_id").alias("_rid"),
        F.col("inputs").alias("_in"), F.col("outputs").alias("_out"),
        F.col("external_sources").alias("_ext"), F.col("creates_tables").alias("_cre"),
        strip_ws("reply_process_name").alias("_rname"))
    j = snapshot.join(u, "object_id", "full_outer")
    later = (F.col("_at") > F.col("updated_at")) | (
        F.col("_reply_id").isNotNull() & (F.col("_at") == F.col("updated_at")) & (F.col("_rid") > F.col("_reply_id")))
    take = F.col("_at").isNotNull() & (F.col("updated_at").isNull() | later)
    added = F.coalesce(F.col("_added"), F.lit(True))
    return j.select(
        "object_id",
        F.when(take & added, F.col("_rname")).otherwise(F.col("process_name")).alias("process_name"),
        F.when(take, F.col("_in")).otherwise(F.col("inputs")).alias("inputs"),
        F.when(take, F.col("_out")).otherwise(F.col("outputs")).alias("outputs"),
        F.when(take, F.col("_ext")).otherwise(F.col("external_sources")).alias("external_sources"),
        F.when(take, F.col("_cre")).otherwise(F.col("creates_tables")).alias("creates_tables"),
        F.when(take, F.lit(True)).otherwise(F.col("reviewed")).alias("reviewed"),
        F.when(take, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(take, F.col("_rid")).otherwise(F.col("_reply_id")).alias("_reply_id"), added.alias("_added"))


def start_reply_stream(spark: SparkSession, replies_glob: str, root: str, initial: DataFrame,
                       trigger_available_now: bool = True, max_files_per_trigger: int | None = None, merge_every: int = 50):
    """Start the streaming upsert; ``root`` holds the knowledge snapshots, the log of parsed replies and the checkpoint.

    The initial snapshot is published once; a restart continues from what is
    stored and the stream's own checkpoint.
    """
    if latest_version(spark, root, KNOWLEDGE_LAYER) is None:
        write_layer(initial.withColumn("_reply_id", F.lit(None).cast("bigint")).withColumn("_added", F.lit(False))
                           .withColumn("_through", F.lit(-1)), root, KNOWLEDGE_LAYER)
    reader = spark.readStream.schema(EXTRACT_REPLIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(replies_glob)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_layer(reply_parse(batch), root, f"{REPLY_LOG}/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            write_layer(merged_knowledge(spark, root).withColumn("_through", F.lit(batch_id)), root, KNOWLEDGE_LAYER)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def reply_log(spark: SparkSession, root: str) -> DataFrame | None:
    """Parsed replies of all batches with their ``batch`` number, or None before the first one."""
    path = layer_dir(root, REPLY_LOG)
    return spark.read.parquet(path).drop("v") if file_states(spark, path) else None


def merged_knowledge(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot with the replies that came after it; columns as in ``merge_batch``."""
    snapshot, log = read_layer(spark, root, KNOWLEDGE_LAYER), reply_log(spark, root)
    if log is None:
        return snapshot.drop("_through")
    through = snapshot.agg(F.coalesce(F.max("_through"), F.lit(-1))).first()[0]
    return merge_batch(snapshot.drop("_through"), log.where(F.col("batch") > through))


def final_knowledge(spark: SparkSession, root: str) -> DataFrame:
    """Current knowledge with all replies so far, in the knowledge schema."""
    return merged_knowledge(spark, root).select(*KNOWLEDGE_COLUMNS)


def failed_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every reply that failed so far, once each, whatever batch it came in."""
    log = reply_log(spark, root)
    if log is None:
        return spark.createDataFrame([], "reply_id bigint, object_id bigint, received_at timestamp, error string")
    return log.where(F.col("error").isNotNull()).select("reply_id", "object_id", "received_at", "error").dropDuplicates(["reply_id"])


def state_root(spark: SparkSession, base: str) -> str:
    """Default folder of the stream's layers and checkpoint for one state of an input folder.

    A changed extract gets a folder of its own, so that the result always starts from the extract's own rows.
    """
    files = [f for name in ("proc_knowledge", "extract_replies") for f in file_states(spark, f"{base}/{name}.parquet")]
    token = hashlib.sha1("\n".join([base, *files]).encode("utf-8")).hexdigest()[:12]
    return f"{default_output_root(spark, 'reply_stream')}/{token}"
