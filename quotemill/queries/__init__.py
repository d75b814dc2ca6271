"""Entry points for every job and analysis, with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the landed inputs and the stored tables, each as ``<name>.parquet``; for the
stored tables it may also be a warehouse. It is treated as read-only. Queries that write use a new
folder in shared scratch space, so they act as dry runs that show what the job would do.

Each module has a ``<module>_sql`` counterpart with reference implementations in plain DuckDB SQL.
The tests compare their results.
"""
