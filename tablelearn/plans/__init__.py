"""End-to-end jobs and named queries built from the sources and operators.

A named query is a function that takes a Spark session and a data directory and is listed in its
module's ``__all__``. Queries that write output also accept an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. Functions prefixed with ``run_`` are end-to-end jobs
that take each input as a separate argument.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding Spark module. The
tests compare their results.
"""
