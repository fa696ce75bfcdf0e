"""starloom: Spark jobs that turn raw listening logs, a track catalogue and climate files
into checked, query-ready star schemas, lookup tables and reports.

Sub-packages:

* ``sources``   readers for the raw inputs (Parquet, JSON lines, concatenated JSON, CSV).
* ``sinks``     writers: plain and partitioned Parquet, quoted CSV, JSON, key-laid-out tables, JDBC.
* ``functions`` column expressions: typing raw fields, epoch time parts, weekday numberings, ids.
* ``operators`` reusable DataFrame operators: keyed merges, gap-free keys, catalogue matching,
  ordered transitions and data-quality checks.
* ``plans``     the models: music star profiles, query-shaped lookups, the climate star, reports.
* ``streaming`` restartable incremental loads over arriving log files.
* ``queries``   one function per named job, ``(spark, source_dir) -> DataFrame``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
