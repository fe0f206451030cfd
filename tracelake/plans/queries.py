"""Named queries over a catalog extract folder: each takes (spark, base) and returns a DataFrame.

``base`` is the folder holding the extract tables (``sys_objects.parquet`` ...).
Queries with parameters take them as keyword arguments; without them they
choose their probe nodes from the data itself (see ``probes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import catalog as cat
from tracelake.operators import classify as cls
from tracelake.operators import code as code_ops
from tracelake.operators import coverage as cov
from tracelake.operators import graph as g
from tracelake.operators import knowledge as kn
from tracelake.operators import lineage as lin
from tracelake.operators import masters as ms
from tracelake.operators import structure as st
from tracelake.plans.estate import Estate


# --- catalog ---------------------------------------------------------------------------

def catalog_columns(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).catalog_columns


def declared_deps(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).declared_deps


def procedure_code(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).procedure_code


def latest_module_text(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).latest_module_text


def name_flags(spark: SparkSession, base: str) -> DataFrame:
    return cat.name_flags(Estate(spark, base).objects)


def knowledge_seed(spark: SparkSession, base: str) -> DataFrame:
    return cat.knowledge_seed(Estate(spark, base).objects)


def table_category(spark: SparkSession, base: str) -> DataFrame:
    return cat.table_category_counts(Estate(spark, base).objects)


# --- masters ---------------------------------------------------------------------------

def process_master(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).process_master.select("process_id", "process_name", "body",
                                                     "body_length", "has_code")


def table_master(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).table_master.select("table_id", "table_name")


def deps_normalized(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).deps_normalized


def table_id_lookup(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).table_id_lookup


def knowledge_decoded(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).knowledge_decoded


# --- knowledge ---------------------------------------------------------------------------

def knowledge_current(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).knowledge


def pending_processes(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).pending


def reply_parse(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).parsed_replies.drop("process_name")


def knowledge_upsert(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return kn.knowledge_upsert(e.knowledge, e.parsed_replies)


def request_table(spark: SparkSession, base: str) -> DataFrame:
    return kn.request_table(Estate(spark, base).pending)


def incremental_summary(spark: SparkSession, base: str) -> DataFrame:
    r = Estate(spark, base).refresh
    return kn.incremental_summary(r["outcome"], r["knowledge"])


def retrieval_context(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return kn.retrieval_context(e.knowledge, e.latest_module_text)


# --- classification ------------------------------------------------------------------------

def process_class(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).process_class


def generators_by_table(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).generators


def table_process_roles(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).roles.select("table_name", "object_id", "role")


def table_class(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).table_class


def system_stats(spark: SparkSession, base: str, generated_at=None) -> DataFrame:
    e = Estate(spark, base)
    stamp = F.current_timestamp() if generated_at is None else F.lit(generated_at)
    return cls.system_stats(e.table_class, e.process_class, stamp)


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return cls.class_counts(e.table_counts, e.process_class, e.graph_nodes)


def process_complexity(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return cls.process_complexity(e.process_class, e.roles)


def risk_flags(spark: SparkSession, base: str, max_users: int = 20, max_inputs: int = 8) -> DataFrame:
    e = Estate(spark, base)
    return cls.risk_flags(e.table_counts, e.process_class, max_users, max_inputs)


def top_used_tables(spark: SparkSession, base: str) -> DataFrame:
    return cls.top_used_tables(Estate(spark, base).table_counts)


def top_generated_tables(spark: SparkSession, base: str) -> DataFrame:
    return cls.top_generated_tables(Estate(spark, base).table_counts)


def top_complex_processes(spark: SparkSession, base: str) -> DataFrame:
    return cls.top_complex_processes(Estate(spark, base).process_class)


def top_origin_tables(spark: SparkSession, base: str) -> DataFrame:
    return cls.top_origin_tables(Estate(spark, base).table_counts)


def external_processes(spark: SparkSession, base: str) -> DataFrame:
    return cls.external_processes(Estate(spark, base).process_class)


def histogram_users(spark: SparkSession, base: str) -> DataFrame:
    return cls.users_histogram(Estate(spark, base).table_counts)


def prefix_counts(spark: SparkSession, base: str) -> DataFrame:
    return cls.prefix_counts(Estate(spark, base).table_counts)


def domain_counts(spark: SparkSession, base: str) -> DataFrame:
    return cls.domain_counts(Estate(spark, base).table_counts)


def label_shorten(spark: SparkSession, base: str) -> DataFrame:
    return cls.label_shorten(Estate(spark, base).table_counts)


# --- code audit ------------------------------------------------------------------------------

def code_metrics(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).code_metrics


def code_risks(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.code_risks(Estate(spark, base).code_metrics)


def crud_profile(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.crud_profile(Estate(spark, base).code_metrics)


def god_objects(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.god_objects(Estate(spark, base).code_metrics)


def complexity_outliers(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.complexity_outliers(Estate(spark, base).code_metrics)


def code_totals(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.code_totals(Estate(spark, base).code_metrics)


def term_frequency(spark: SparkSession, base: str, stop_words=code_ops.SQL_STOP_WORDS) -> DataFrame:
    return code_ops.term_frequency(Estate(spark, base).procedure_code, stop_words)


def histogram_code_length(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.code_length_histogram(Estate(spark, base).code_metrics)


def code_flags(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.code_flags(Estate(spark, base).procedure_code)


def extract_edges(spark: SparkSession, base: str) -> DataFrame:
    return code_ops.extract_edges(Estate(spark, base).procedure_code)


# --- structure -------------------------------------------------------------------------------

def table_profile(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).table_profile


def type_counts(spark: SparkSession, base: str) -> DataFrame:
    return st.type_counts(Estate(spark, base).catalog_columns)


def type_counts_topn(spark: SparkSession, base: str) -> DataFrame:
    return st.type_counts_topn(st.type_counts(Estate(spark, base).catalog_columns))


def type_shares(spark: SparkSession, base: str) -> DataFrame:
    return st.type_shares(Estate(spark, base).catalog_columns)


def wide_tables(spark: SparkSession, base: str) -> DataFrame:
    return st.wide_tables(Estate(spark, base).table_profile)


def histogram_width(spark: SparkSession, base: str) -> DataFrame:
    return st.width_histogram(Estate(spark, base).table_profile)


# --- coverage --------------------------------------------------------------------------------

def pairs_declared(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).pairs_declared


def pairs_inferred(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).pairs_inferred


def coverage_pairs(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).coverage_pairs


def coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    return cov.coverage_summary(Estate(spark, base).coverage_pairs)


def coverage_novelty(spark: SparkSession, base: str) -> DataFrame:
    return cov.coverage_novelty(Estate(spark, base).coverage_pairs)


# --- read/write graph ------------------------------------------------------------------------

def graph_edges(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).graph_edges


def graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).graph_nodes


def graph_roots(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return g.graph_roots(e.graph_edges, e.graph_nodes)


def graph_leaves(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return g.graph_leaves(e.graph_edges, e.graph_nodes)


def graph_counts(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return g.graph_counts(e.graph_edges, e.graph_nodes, e.declared_deps)


# --- lineage ---------------------------------------------------------------------------------

def lineage_closure(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).lineage.closure


def lineage_summary(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).lineage.summary


def process_contribution(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return lin.process_contribution(e.generators, e.lineage.depths)


def lineage_stats(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return lin.lineage_stats(e.lineage.depths, e.generators)


def top_origin_fanin(spark: SparkSession, base: str) -> DataFrame:
    return lin.top_origin_fanin(Estate(spark, base).lineage.summary)


def lineage_qa(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    return lin.lineage_qa(e.knowledge, e.objects, e.lineage.cycle_nodes)


def lineage_branches(spark: SparkSession, base: str) -> DataFrame:
    e = Estate(spark, base)
    # branches need only which tables are origins (no generator), not the compiled closure
    origins = lin.generator_counts(e.knowledge).select(
        "table_name", (F.col("n_generators") == 0).alias("is_origin"))
    return lin.lineage_branches(e.generators, origins)


# --- upstream trees ----------------------------------------------------------------------------

def _formers(e: Estate) -> DataFrame:
    from tracelake.operators import trace
    return trace.declared_formers(e.declared_deps, e.objects)


# --- analysis network --------------------------------------------------------------------------

def dependency_edges(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).dependency_edges


def node_degree(spark: SparkSession, base: str) -> DataFrame:
    return Estate(spark, base).node_degree


def degree_centrality(spark: SparkSession, base: str) -> DataFrame:
    from tracelake.operators import network
    return network.degree_centrality(Estate(spark, base).node_degree)


def histogram_degree(spark: SparkSession, base: str) -> DataFrame:
    from tracelake.operators import network
    return network.degree_histogram(Estate(spark, base).node_degree)


def components(spark: SparkSession, base: str) -> DataFrame:
    from tracelake.operators import network
    e = Estate(spark, base)
    return network.components(e.dependency_edges, e.network_nodes)


def component_sizes(spark: SparkSession, base: str) -> DataFrame:
    from tracelake.operators import network
    e = Estate(spark, base)
    return network.component_sizes(network.components(e.dependency_edges, e.network_nodes), e.table_counts)


def metric_summary(spark: SparkSession, base: str) -> DataFrame:
    from tracelake.operators import network
    e = Estate(spark, base)
    return network.metric_summary([
        ("users_per_table", e.table_counts, "n_users"),
        ("degree", e.node_degree, "degree"),
        ("table_name_length", e.table_counts.select(F.char_length("table_name").alias("x")), "x"),
        ("columns_per_table", e.table_profile, "n_columns"),
        ("lines_per_procedure", e.code_metrics, "n_lines"),
    ])


# --- paths on the read/write graph ------------------------------------------------------------


# --- freshness and extractor quality ----------------------------------------------------------

def stale_knowledge(spark: SparkSession, base: str) -> DataFrame:
    """Procedures whose code was captured again after their knowledge row was written."""
    e = Estate(spark, base)
    return kn.stale_knowledge(e.knowledge, e.latest_module_text, e.objects)


def extract_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the text extractor against reviewed knowledge, per procedure."""
    e = Estate(spark, base)
    return code_ops.extraction_accuracy(code_ops.extract_edges(e.procedure_code), e.knowledge)


# --- data flow and run order ------------------------------------------------------------------


# --- single procedures --------------------------------------------------------------------------

def process_lookup(spark: SparkSession, base: str, ids=None) -> DataFrame:
    """Name and source text of procedures by their master id."""
    e = Estate(spark, base)
    return ms.process_lookup(e.process_master, ["SP_00001", "sp_00002", " SP_00003 ", "SP_1", "SP_99999999"] if ids is None else ids)


def process_context(spark: SparkSession, base: str) -> DataFrame:
    """Question context of every procedure: its own source text."""
    e = Estate(spark, base)
    return kn.process_context(e.objects, e.procedure_code)
