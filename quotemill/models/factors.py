"""The first principal component of each industry's returns.

An industry's matrix has an unbounded number of rows (stocks) but only one column per trading day.
Replacing a block of rows with the R factor of its QR decomposition, which has at most one row per
day, preserves the leading right singular vector. Large industries are therefore reduced block by
block (tall-and-skinny QR; Demmel et al., 2012) until each fits in one task, with no loss of accuracy.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.models.vectors import build_return_vectors, to_matrix, assign_blocks
from quotemill.operators.joins import lookup_join
from quotemill.operators.returns import with_industry
from quotemill.runtime import register_pickle_by_value, materialize

register_pickle_by_value(__name__)


def principal_factor(
    bars: DataFrame,
    profiles: DataFrame,
    benchmark: str = BENCHMARK,
    block_size: int = 5_000,
) -> DataFrame:
    """Compute each stock's loading on its industry's first principal component.

    Also returns the share of variance that the component explains. Returns are not centred, and
    missing ones are treated as 0. Each industry's loadings have unit norm and a non-negative sum.
    """
    has_nonzero_return = F.exists("returns", lambda ret: ret != 0)
    vectors = materialize(
        with_industry(
            build_return_vectors(bars, benchmark).where(has_nonzero_return), profiles
        )
    )
    factors = materialize(
        _reduce_vectors(vectors, block_size)
        .groupBy("industry")
        .applyInPandas(
            _compute_first_component,
            "industry string, days int, weight double, share double",
        )
    )
    exposures = materialize(
        vectors.select("code", "industry", F.inline(F.arrays_zip("days", "returns")))
        .join(factors, ["industry", "days"])
        .groupBy("code", "industry")
        .agg(
            F.sum(F.col("returns") * F.col("weight")).alias("exposure"),
            F.max("share").alias("explained_share"),
        )
    )
    exposure = F.col("exposure")
    sign = F.when(F.sum(exposure) < 0, -1).otherwise(1)
    scales = exposures.groupBy("industry").agg(
        (sign * F.sqrt(F.sum(exposure**2))).alias("scale")
    )
    return lookup_join(exposures, scales, ["industry"], spread_by="code").select(
        "code",
        "industry",
        (exposure / F.col("scale")).alias("loading"),
        "explained_share",
    )


def _reduce_vectors(vectors: DataFrame, block_size: int) -> DataFrame:
    """Reduce each industry's vectors until they fit in one task, preserving the first component."""

    def get_max_industry_size(df: DataFrame) -> int:
        return df.groupBy("industry").count().agg(F.max("count")).first()[0] or 0

    max_size = get_max_industry_size(vectors)
    if max_size > block_size:
        # QR only shrinks a block that has more rows than there are days.
        block_size = max(
            block_size, 4 * vectors.select(F.explode("days")).distinct().count()
        )
    while max_size > block_size:
        blocks = assign_blocks(vectors, block_size).groupBy("industry", "block")
        vectors = materialize(
            blocks.applyInPandas(_compute_qr_r_factor, vectors.schema)
        )
        max_size = get_max_industry_size(vectors)
    return vectors


def _compute_qr_r_factor(block: pd.DataFrame) -> pd.DataFrame:
    """Return the rows of the R factor of the block's QR decomposition as vectors.

    The rows reuse the block's stock codes, which serve as partition keys in the next round.
    """
    days, matrix = to_matrix(block, 0.0)
    reduced = block[["code", "industry", "days", "returns"]].head(len(days))
    if len(reduced) == len(block):
        return reduced
    r_factor = np.linalg.qr(matrix, mode="r")
    return reduced.assign(
        days=pd.Series([days[i:] for i in range(len(days))], dtype=object),
        returns=pd.Series([row[i:] for i, row in enumerate(r_factor)], dtype=object),
    )


def _compute_first_component(vectors: pd.DataFrame) -> pd.DataFrame:
    days, matrix = to_matrix(vectors, 0.0)
    is_wide = len(matrix) < len(days)
    gram = matrix @ matrix.T if is_wide else matrix.T @ matrix
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return pd.DataFrame(
        {
            "industry": vectors["industry"].iloc[0],
            "days": days,
            "weight": eigenvectors[:, -1] @ matrix if is_wide else eigenvectors[:, -1],
            "share": min(eigenvalues[-1] / gram.trace(), 1.0),
        }
    )
