"""Job entry points, each a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the tables defined in `tallybook.sources.tables` and is read-only. Jobs that write use a working
copy under `spark.checkpoint.dir`. Each `<name>_sql` module defines the expected results of `<name>` in DuckDB SQL.
"""
