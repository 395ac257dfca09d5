"""Predefined queries. Each public function takes `(spark, data_dir)` and returns a DataFrame.

A query runs the library's jobs and analyses on the input tables in a data directory. Queries that write output use
a new directory under `spark.checkpoint.dir` and return the data read back from it. Where the result can be expressed
in SQL, an adjacent `<NAME>_SQL` constant holds the DuckDB reference query, and the tests compare the two.
"""
