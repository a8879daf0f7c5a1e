"""Predefined queries over a feed folder. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write output use a new folder under `spark.checkpoint.dir`; call the job in `formline.jobs`
or `formline.streaming` to choose the output path. The `_SQL` constant next to a query is its reference
implementation in DuckDB SQL over the same tables, and the tests check that their results match.
"""
