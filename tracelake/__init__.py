"""tracelake: data-lineage and catalog-audit analytics on Spark.

The package turns a database catalog extract (objects, columns, types, declared
dependencies, module source text), a table of per-procedure knowledge rows and
the raw replies of a semantic extractor into lineage, graph, code and coverage
analytics. Every operator is a function from DataFrames to DataFrames built on
Spark SQL functions; iterative graph work runs as driver-side loops of joins
whose only driver traffic is one emptiness bit per round.

Layout:
  sources/    explicit schemas, catalog readers, versioned layer writer
  functions/  column-expression helpers (name normalisation, rules, text)
  operators/  DataFrame -> DataFrame operators, grouped by domain
  plans/      named queries over a catalog folder and the batch jobs
  streaming/  the streaming upsert of extractor replies
"""

__version__ = "0.1.0"
