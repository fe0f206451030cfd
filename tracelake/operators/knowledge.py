"""Knowledge rows per procedure: current snapshot, extractor replies, incremental upsert.

The knowledge table holds, per procedure, the tables it reads (inputs) and
writes (outputs) plus two flags. Rows arrive as a history (several rows per
procedure, later ones win) and are refreshed from the replies of a semantic
extractor. Everything here is keyed by ``object_id``; picking the latest row
is an aggregation (``max`` of a struct led by the timestamp), which combines
partially on the map side and needs no sort of whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.names import norm_list, object_type_is, strip_ws

KNOWLEDGE_COLUMNS = ["object_id", "process_name", "inputs", "outputs", "external_sources",
                     "creates_tables", "reviewed", "updated_at"]


def knowledge_current(raw: DataFrame) -> DataFrame:
    """Latest knowledge row per procedure with cleaned lists (distinct, sorted, normalised).

    Ties on ``updated_at`` are copies; taking the max of the whole struct keeps
    the choice deterministic anyway.
    """
    latest = raw.groupBy("object_id").agg(
        F.max(F.struct("updated_at", "process_name", "inputs", "outputs", "external_sources",
                       "creates_tables", "reviewed")).alias("k"))
    return latest.select(
        "object_id", F.col("k.process_name").alias("process_name"),
        norm_list("k.inputs").alias("inputs"), norm_list("k.outputs").alias("outputs"),
        F.col("k.external_sources").alias("external_sources"),
        F.col("k.creates_tables").alias("creates_tables"),
        F.col("k.reviewed").alias("reviewed"), F.col("k.updated_at").alias("updated_at"))


# --- extractor replies --------------------------------------------------------------

_FENCED = r"(?s)```[^\n]*\n(.*?)(?:```|$)"


def reply_payload(reply) -> "F.Column":
    """The JSON text of a reply: the inside of the first fenced block, else the whole reply."""
    r = F.col(reply) if isinstance(reply, str) else reply
    return F.when(r.contains("```"), F.regexp_extract(r, _FENCED, 1)).otherwise(r)


def reply_parse(replies: DataFrame) -> DataFrame:
    """Parse raw extractor replies into lists and flags with an error class.

    error is 'empty' for a null or blank reply, 'malformed' when the trimmed
    payload is not exactly one JSON object (cut-off text included), else null.
    The variant parser (``try_parse_json``) ignores text after a value, so the
    payload is also parsed inside an array and inside an object: only a single
    whole value fits both. A reply delivered twice (same reply_id) is one row.
    Output: reply_id, object_id, received_at, inputs, outputs,
    external_sources, creates_tables, error (plus process_name for upserts).
    """
    r = replies.dropDuplicates(["reply_id"])
    payload = strip_ws(reply_payload("reply"))
    parsed = r.select("reply_id", "object_id", "process_name", "received_at",
                      F.col("reply").alias("_reply"), payload.alias("_p"))
    parsed = parsed.withColumn("_v", F.try_parse_json("_p"))
    alone = (F.try_parse_json(F.concat(F.lit("["), "_p", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "_p", F.lit("}"))).isNotNull())
    is_obj = F.col("_p").rlike(r"(?s)^\{.*\}$") & F.col("_v").isNotNull() & alone
    blank = F.col("_reply").isNull() | (strip_ws("_reply") == F.lit(""))
    error = F.when(blank, F.lit("empty")).when(~is_obj, F.lit("malformed"))
    ok = error.isNull()

    def lst(path):
        return F.when(ok, norm_list(F.try_variant_get("_v", path, "array<string>"))) \
                .otherwise(F.array().cast("array<string>"))

    def flag(path):
        return F.when(ok, F.coalesce(F.try_variant_get("_v", path, "boolean"), F.lit(False))) \
                .otherwise(F.lit(False))

    return parsed.select("reply_id", "object_id", "received_at",
                         lst("$.inputs").alias("inputs"), lst("$.outputs").alias("outputs"),
                         flag("$.external_sources").alias("external_sources"),
                         flag("$.creates_tables").alias("creates_tables"),
                         error.alias("error"), "process_name")


def latest_valid_reply(parsed: DataFrame) -> DataFrame:
    """Per object_id the parsed reply without error that arrived last (ties: greatest reply_id)."""
    best = (parsed.where(F.col("error").isNull())
                  .groupBy("object_id")
                  .agg(F.max(F.struct("received_at", "reply_id", "inputs", "outputs",
                                      "external_sources", "creates_tables", "process_name")).alias("u")))
    return best.select("object_id", "u.received_at", "u.reply_id", "u.inputs", "u.outputs",
                       "u.external_sources", "u.creates_tables",
                       F.col("u.process_name").alias("reply_process_name"))


def apply_updates(current: DataFrame, updates: DataFrame, name_col=None) -> DataFrame:
    """Replace or add knowledge rows from per-procedure updates (one full outer join).

    ``updates`` has object_id, received_at, inputs, outputs, flags and
    reply_process_name. The replaced row keeps its old process_name unless
    ``name_col`` (a column of ``updates``) is given; new rows take the trimmed
    reply name.
    """
    u = updates.select("object_id", F.col("received_at").alias("_at"), F.col("inputs").alias("_in"),
                       F.col("outputs").alias("_out"), F.col("external_sources").alias("_ext"),
                       F.col("creates_tables").alias("_cre"),
                       (F.col(name_col) if name_col else F.lit(None).cast("string")).alias("_name"),
                       strip_ws("reply_process_name").alias("_rname"))
    j = current.join(u, "object_id", "full_outer")
    take = F.col("_at").isNotNull()
    return j.select(
        "object_id",
        F.when(take, F.coalesce(F.col("_name"), F.col("process_name"), F.col("_rname")))
         .otherwise(F.col("process_name")).alias("process_name"),
        F.when(take, F.col("_in")).otherwise(F.col("inputs")).alias("inputs"),
        F.when(take, F.col("_out")).otherwise(F.col("outputs")).alias("outputs"),
        F.when(take, F.col("_ext")).otherwise(F.col("external_sources")).alias("external_sources"),
        F.when(take, F.col("_cre")).otherwise(F.col("creates_tables")).alias("creates_tables"),
        F.when(take, F.lit(True)).otherwise(F.col("reviewed")).alias("reviewed"),
        F.when(take, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def knowledge_upsert(current: DataFrame, parsed: DataFrame) -> DataFrame:
    """Current knowledge with the latest valid reply of every procedure upserted."""
    return apply_updates(current, latest_valid_reply(parsed))


# --- incremental round ---------------------------------------------------------------

def pending_processes(objects: DataFrame, latest_text: DataFrame, current: DataFrame) -> DataFrame:
    """Procedures without a reviewed current knowledge row, with their latest source text."""
    reviewed = current.where(F.col("reviewed")).select("object_id")
    procs = (objects.where(object_type_is("type", "P"))
                    .select("object_id", F.col("name").alias("process_name")))
    return (procs.join(reviewed, "object_id", "left_anti")
                 .join(latest_text.select("object_id", F.col("definition").alias("body")),
                       "object_id", "left"))


def next_pending(objects: DataFrame, current: DataFrame, size: int | None = None) -> DataFrame:
    """The first ``size`` procedures (all, if None) without a reviewed knowledge row, by name, then id."""
    reviewed = current.where(F.col("reviewed")).select("object_id")
    procs = (objects.where(object_type_is("type", "P")).select("object_id", F.col("name").alias("process_name"))
                    .join(reviewed, "object_id", "left_anti"))
    return procs if size is None else procs.orderBy("process_name", "object_id").limit(size)


REQUEST_TEMPLATE = (
    "Analyse the stored procedure {name} and answer with one JSON object with the keys "
    "inputs (tables read: FROM, JOIN, subqueries), outputs (tables written: INSERT, UPDATE, "
    "CREATE, DELETE, MERGE targets), external_sources and creates_tables (booleans).\n"
    "Code:\n{code}")


def request_table(pending: DataFrame, template: str = REQUEST_TEMPLATE,
                  max_chars: int = 12000) -> DataFrame:
    """One extraction request per pending procedure; code cut to ``max_chars`` characters."""
    code = F.coalesce(F.substring("body", 1, max_chars), F.lit(""))
    before, rest = template.split("{name}", 1)
    middle, after = rest.split("{code}", 1)
    return pending.select(
        "object_id", "process_name", code.alias("code"),
        F.coalesce(F.char_length("body") > max_chars, F.lit(False)).alias("truncated"),
        F.concat(F.lit(before), F.coalesce("process_name", F.lit("")), F.lit(middle), code,
                 F.lit(after)).alias("request"))


def refresh_round(objects: DataFrame, current: DataFrame, pending: DataFrame,
                  parsed: DataFrame) -> dict[str, DataFrame]:
    """One incremental round: upsert the latest valid reply of every pending procedure.

    Returns ``knowledge`` (the new snapshot), ``errors`` (failed replies of
    pending procedures that got no valid reply) and ``outcome`` (one row per
    pending procedure with its status: done, failed or without_reply, and the
    id of the reply used).
    A second round over the new snapshot finds those procedures reviewed and
    changes nothing.
    """
    pend = pending.select("object_id", F.col("process_name").alias("_pname"))
    mine = parsed.join(pend.select("object_id"), "object_id", "left_semi")
    updates = latest_valid_reply(mine).join(pend, "object_id")
    knowledge = apply_updates(current, updates, name_col="_pname")
    per_proc = mine.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("error").isNull()).alias("n_valid"),
        F.max(F.when(F.col("error").isNull(), F.struct("received_at", "reply_id"))).alias("_used"))
    outcome = (pend.join(per_proc, "object_id", "left")
                   .select("object_id", F.col("_pname").alias("process_name"), F.col("_used.reply_id").alias("reply_id"),
                           F.when(F.col("n_valid") > 0, F.lit("done"))
                            .when(F.col("n_replies") > 0, F.lit("failed"))
                            .otherwise(F.lit("without_reply")).alias("status")))
    failed = outcome.where(F.col("status") == "failed").select("object_id")
    errors = (mine.join(failed, "object_id", "left_semi")
                  .select("reply_id", "object_id", "received_at", "error"))
    return {"knowledge": knowledge, "errors": errors, "outcome": outcome}


def incremental_summary(outcome: DataFrame, knowledge: DataFrame) -> DataFrame:
    """One-row summary of a round: pending, done, failed, without reply, knowledge rows."""
    counts = outcome.agg(F.count(F.lit(1)).alias("n_pending"),
                         F.count_if(F.col("status") == "done").alias("n_done"),
                         F.count_if(F.col("status") == "failed").alias("n_failed"),
                         F.count_if(F.col("status") == "without_reply").alias("n_without_reply"))
    total = knowledge.agg(F.count(F.lit(1)).alias("n_knowledge"))
    return counts.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def round_counts(outcome: DataFrame) -> DataFrame:
    """One row for a round of chosen size: round, n_taken, n_done, n_failed, n_no_reply; none if it took nothing."""
    return outcome.groupBy("round").agg(
        F.count(F.lit(1)).alias("n_taken"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("done", "failed", "no_reply")])


# --- question context ------------------------------------------------------------------

def retrieval_context(current: DataFrame, latest_text: DataFrame, max_sources: int = 5,
                      min_chars: int = 50, max_chars: int = 15000) -> DataFrame:
    """Question context per written table: code of up to ``max_sources`` writers, joined and cut.

    Candidates are writers whose latest text is longer than ``min_chars``;
    the first ``max_sources`` by (process_name, object_id) are kept. The
    ``row_number() <= k`` filter is planned with a map-side group limit, so a
    table written by a third of all procedures still ships at most k rows per
    map task. Bodies are attached only to the kept sources.
    Output: table_name, n_sources, sources, context.
    """
    writers = current.select("object_id", "process_name", F.explode("outputs").alias("table_name"))
    lengths = latest_text.select("object_id", F.char_length("definition").alias("_len"))
    cand = writers.join(lengths.where(F.col("_len") > min_chars), "object_id")
    w = Window.partitionBy("table_name").orderBy("process_name", "object_id")
    top = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_sources)
    top = top.join(latest_text.select("object_id", F.col("definition").alias("_body")), "object_id")
    per = top.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("_r", "process_name", "_body"))).alias("_s"))
    tables = writers.select("table_name").distinct()
    text = F.concat_ws("", F.transform(
        "_s", lambda s: F.concat(F.lit("-- procedure "), s["process_name"], F.lit("\n"),
                                 s["_body"], F.lit("\n"))))
    return (tables.join(per, "table_name", "left")
                  .select("table_name",
                          F.when(F.col("_s").isNull(), F.lit(0)).otherwise(F.size("_s")).cast("int").alias("n_sources"),
                          F.coalesce(F.transform("_s", lambda s: s["process_name"]),
                                     F.array().cast("array<string>")).alias("sources"),
                          F.coalesce(F.substring(text, 1, max_chars), F.lit("")).alias("context")))


# --- freshness -----------------------------------------------------------------------

def stale_knowledge(current: DataFrame, latest_text: DataFrame, objects: DataFrame) -> DataFrame:
    """Procedures whose latest captured code is newer than their current knowledge row.

    Their read/write lists were taken from an older version of the code, so
    they belong in the next extraction round. Output: object_id,
    process_name, reviewed, updated_at, captured_at, n_captures.
    """
    procs = objects.where(object_type_is("type", "P")).select("object_id")
    return (current.join(procs, "object_id", "left_semi")
                   .join(latest_text.select("object_id", "captured_at", "n_captures"), "object_id")
                   .where(F.col("captured_at") > F.col("updated_at"))
                   .select("object_id", "process_name", "reviewed", "updated_at", "captured_at", "n_captures"))


def process_context(objects: DataFrame, code: DataFrame, max_chars: int = 15000,
                    missing: str = "-- No hay código disponible") -> DataFrame:
    """Question context per procedure: its own source text, cut to ``max_chars`` characters."""
    procs = objects.where(object_type_is("type", "P")).select("object_id", F.col("name").alias("process_name"))
    body = F.col("body")
    return procs.join(code.select("object_id", "body"), "object_id", "left").select(
        "object_id", "process_name", body.isNotNull().alias("has_code"),
        F.coalesce(F.length(body) > max_chars, F.lit(False)).alias("truncated"),
        F.coalesce(F.substring(body, 1, max_chars), F.lit(missing)).alias("context"))
