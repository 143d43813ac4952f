"""Built-in queries over a directory of Parquet tables.

Each query is a function that takes `(spark, tables)` and returns a DataFrame; any other arguments are optional.
Queries that also write files accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory has a DuckDB reference implementation of each exact query, and the tests compare the results.
"""
