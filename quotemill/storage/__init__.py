"""Storage sinks: keyed Parquet tables, the warehouse built on them, and published CSV folders."""
