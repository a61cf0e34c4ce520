"""Predefined queries that take ``(spark, data_dir)``, where ``data_dir`` contains the standard tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain
SQL, the equivalent DuckDB statement is defined below it as ``<NAME>_SQL`` and the tests compare their results.
"""
