"""Predefined queries that take `(spark, data_dir)`, defined in each subpackage's `queries` module.

A query composes sources, operators and jobs over the input tables in `data_dir`. Any data it writes
goes to a new directory under `spark.checkpoint.dir`. Where the result can be expressed in SQL, an
equivalent DuckDB SQL file is kept next to the query, and the tests compare the two.
"""
