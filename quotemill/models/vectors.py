"""Per-stock return vectors, partitioned into blocks small enough for a single task."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.operators.joins import lookup_join
from quotemill.operators.returns import is_ordinary_return, compute_stock_returns
from quotemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def build_return_vectors(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Collect each stock's ordinary ``returns`` and their epoch ``days`` into parallel arrays."""
    returns = compute_stock_returns(bars, benchmark).where(is_ordinary_return())
    history = F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret"))
    by_stock = returns.groupBy("code")
    return by_stock.agg(history["day"].alias("days"), history["ret"].alias("returns"))


def assign_blocks(stocks: DataFrame, block_size: int) -> DataFrame:
    """Hash each industry's stocks into ``n_blocks`` blocks of up to roughly ``block_size``."""
    block_counts = stocks.groupBy("industry").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    joined = lookup_join(stocks, block_counts, ["industry"], spread_by="code")
    return joined.withColumn("block", F.pmod(F.xxhash64("code"), "n_blocks"))


def to_matrix(
    vectors: pd.DataFrame, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a matrix with a row per vector and a column per day."""
    col_indices, days = pd.factorize(
        np.concatenate(vectors["days"].to_numpy()), sort=True
    )
    row_indices = np.repeat(np.arange(len(vectors)), vectors["days"].map(len))
    matrix = np.full((len(vectors), len(days)), fill_value)
    matrix[row_indices, col_indices] = np.concatenate(vectors["returns"].to_numpy())
    return days, matrix
