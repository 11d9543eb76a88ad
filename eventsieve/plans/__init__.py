"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. To choose the output path, call the underlying function in ``jobs`` or ``models``.

Each ``<QUERY>_SQL`` constant is a DuckDB reference implementation, written for clarity rather than
scale. The tests compare each query's output against its reference.
"""
