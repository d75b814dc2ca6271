"""Market and macro time-series warehousing and analysis on Spark."""

__version__ = "0.1.0"
