"""One catalog extract and every derived frame the queries share.

``Estate(spark, base)`` reads the extract tables under ``base`` lazily with
their explicit schemas and derives shared frames (current knowledge, roles,
classes, graph, lineage) once per object, so a report that needs several of
them plans one DataFrame DAG in which Spark reuses common exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import catalog as cat
from tracelake.operators import classify as cls
from tracelake.operators import knowledge as kn
from tracelake.operators import masters as ms
from tracelake.operators.loops import materialize
from tracelake.sources.catalog import read_table


class Estate:
    """Lazily derived frames over the catalog extract stored under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def keep(self, *names: str) -> None:
        """Compute the named frames now and store them, for queries that read them more than once."""
        for name in names:
            setattr(self, name, materialize(getattr(self, name)))

    # raw tables ----------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def objects(self) -> DataFrame:
        return self.table("sys_objects")

    @cached_property
    def columns(self) -> DataFrame:
        return self.table("sys_columns")

    @cached_property
    def types(self) -> DataFrame:
        return self.table("sys_types")

    @cached_property
    def dependencies(self) -> DataFrame:
        return self.table("sys_dependencies")

    @cached_property
    def modules(self) -> DataFrame:
        return self.table("sys_modules")

    @cached_property
    def knowledge_raw(self) -> DataFrame:
        return self.table("proc_knowledge")

    @cached_property
    def replies(self) -> DataFrame:
        return self.table("extract_replies")

    # catalog layer -------------------------------------------------------------------
    @cached_property
    def catalog_columns(self) -> DataFrame:
        return cat.catalog_columns(self.objects, self.columns, self.types)

    @cached_property
    def declared_deps(self) -> DataFrame:
        return cat.declared_deps(self.objects, self.dependencies)

    @cached_property
    def latest_module_text(self) -> DataFrame:
        return cat.latest_module_text(self.modules)

    @cached_property
    def procedure_code(self) -> DataFrame:
        return cat.procedure_code(self.objects, self.latest_module_text)

    # masters -------------------------------------------------------------------------
    @cached_property
    def table_master(self) -> DataFrame:
        return ms.table_master(self.declared_deps)

    @cached_property
    def process_master(self) -> DataFrame:
        return ms.process_master(self.declared_deps, self.procedure_code)

    @cached_property
    def deps_normalized(self) -> DataFrame:
        return ms.deps_normalized(self.declared_deps, self.process_master, self.table_master)

    # knowledge -----------------------------------------------------------------------
    @cached_property
    def knowledge(self) -> DataFrame:
        """Current knowledge (latest row per procedure, cleaned lists)."""
        return kn.knowledge_current(self.knowledge_raw)

    @cached_property
    def table_id_lookup(self) -> DataFrame:
        return ms.table_id_lookup(self.knowledge, self.table_master)

    @cached_property
    def knowledge_decoded(self) -> DataFrame:
        return ms.knowledge_decoded(self.knowledge, self.table_master)

    @cached_property
    def parsed_replies(self) -> DataFrame:
        return kn.reply_parse(self.replies)

    @cached_property
    def pending(self) -> DataFrame:
        return kn.pending_processes(self.objects, self.latest_module_text, self.knowledge)

    @cached_property
    def refresh(self) -> dict:
        return kn.refresh_round(self.objects, self.knowledge, kn.next_pending(self.objects, self.knowledge), self.parsed_replies)

    # classification -----------------------------------------------------------------
    @cached_property
    def process_class(self) -> DataFrame:
        return cls.process_class(self.knowledge)

    @cached_property
    def roles(self) -> DataFrame:
        return cls.table_process_roles(self.knowledge, with_flags=True)

    @cached_property
    def table_counts(self) -> DataFrame:
        return cls.table_counts(self.roles)

    @cached_property
    def table_class(self) -> DataFrame:
        ids = ms.with_table_id(self.table_counts.select("table_name"), self.table_master)
        return cls.table_class(self.table_counts, ids)

    @cached_property
    def generators(self) -> DataFrame:
        return cls.generators_by_table(self.knowledge)

    # graph, lineage, network (imported lazily to keep module import light) ------------
    @cached_property
    def graph_edges(self) -> DataFrame:
        from tracelake.operators import graph
        return graph.graph_edges(self.declared_deps, self.knowledge, self.objects)

    @cached_property
    def graph_nodes(self) -> DataFrame:
        from tracelake.operators import graph
        return graph.graph_nodes(self.graph_edges)

    @cached_property
    def lineage(self):
        from tracelake.operators import lineage
        return lineage.Lineage(self.knowledge)

    @cached_property
    def dependency_edges(self) -> DataFrame:
        from tracelake.operators import network
        return network.dependency_edges(self.roles, self.knowledge)

    @cached_property
    def network_nodes(self) -> DataFrame:
        from tracelake.operators import network
        return network.network_nodes(self.dependency_edges, self.table_counts)

    @cached_property
    def node_degree(self) -> DataFrame:
        from tracelake.operators import network
        return network.node_degree(self.dependency_edges, self.network_nodes)

    @cached_property
    def code_metrics(self) -> DataFrame:
        from tracelake.operators import code
        return code.code_metrics(self.procedure_code)

    @cached_property
    def table_profile(self) -> DataFrame:
        from tracelake.operators import structure
        return structure.table_profile(self.catalog_columns)

    @cached_property
    def coverage_pairs(self) -> DataFrame:
        from tracelake.operators import coverage
        return coverage.coverage_pairs(self.pairs_declared, self.pairs_inferred)

    @cached_property
    def pairs_declared(self) -> DataFrame:
        from tracelake.operators import coverage
        return coverage.pairs_declared(self.declared_deps)

    @cached_property
    def pairs_inferred(self) -> DataFrame:
        from tracelake.operators import coverage
        return coverage.pairs_inferred(self.knowledge_decoded)

    def now(self):
        return F.current_timestamp()
