"""Column expressions built on native Spark functions, independent of time zone and ANSI mode."""
