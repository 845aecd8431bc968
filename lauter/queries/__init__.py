"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)`.

Queries that write data create their own lake under `spark.checkpoint.dir` and return the result
read back from it. Where a query can be expressed in SQL, the constant that follows it holds the
equivalent DuckDB query, and the tests compare the two results.
"""
