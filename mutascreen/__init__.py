"""Cohort contrasts over drug-screen data on Spark.

The package turns four raw inputs -- dose-response curves, damaging-mutation
matrix lines, ligand interaction records and approved-therapy pages -- into
enriched responses, a long mutation table, per-level response statistics and
the level-2 minus level-0 contrast per screen, gene, tissue and compound.

Layout:

* ``functions`` -- column expressions (text splitting, CSV fields, levels).
* ``sources`` -- readers, schema checks and stage writers.
* ``operators`` -- reusable DataFrame operators (joins, roll-ups, statistics,
  sections, version merges).
* ``plans`` -- the domain jobs composed from the operators.
* ``streaming`` -- incremental versions of the jobs on Structured Streaming.
* ``jobs`` -- one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["columns", "session"]
