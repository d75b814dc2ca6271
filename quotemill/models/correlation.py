"""Pairwise return correlations between stocks in the same industry.

Each pair is correlated over its own common dates, so no sketch or index can prune pairs exactly.
All pairs are therefore computed, but never materialised as rows. Each industry is partitioned into
blocks by trading date range, and every pair of blocks that overlap in time forms a tile. A task
correlates a tile by matrix multiplication, one small submatrix (patch) at a time, and keeps only
the top peers or one edge per stock. It therefore holds its stocks' returns in memory, but never
their full correlation matrix. A larger industry produces more tiles of the same size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.models.vectors import build_return_vectors, to_matrix
from quotemill.operators.components import connected_components
from quotemill.operators.joins import lookup_join, with_size_stats
from quotemill.operators.returns import select_known_industries, filter_stocks
from quotemill.runtime import register_pickle_by_value, materialize

register_pickle_by_value(__name__)

MIN_COMMON_DAYS = 60
BLOCK_SIZE = 2_000

_STRIP_ROWS = 256
_PAIR_BATCH_SIZE = 256
_COHORT_DAYS = 30
# A variance this small relative to the sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Patch(NamedTuple):
    """The correlation submatrix for two strips of a tile's stocks (-inf if not comparable).

    ``left`` and ``right`` hold ascending indices into the tile's sorted stock codes.
    """

    left: np.ndarray
    right: np.ndarray
    correlation: np.ndarray
    n_days: np.ndarray

    def sides(self) -> list["_Patch"]:
        """Return the patch and its transpose."""
        return [self, _Patch(self.right, self.left, self.correlation.T, self.n_days.T)]


def correlation_peers(
    bars: DataFrame,
    profiles: DataFrame,
    benchmark: str = BENCHMARK,
    places: int = 5,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each stock's top ``places`` peers in its industry, ranked by correlation."""
    candidates = _correlate_tiles(
        _build_tiles(bars, profiles, benchmark, min_days, block_size),
        min_days,
        lambda codes, patches: _find_top_peers(codes, patches, places),
        "code string, peer string, correlation double, n_days bigint",
    )
    rank_window = Window.partitionBy("code").orderBy(F.desc("correlation"), "peer")
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("code", "place", "peer", "correlation", "n_days")
    )


def comovement_groups(
    bars: DataFrame,
    profiles: DataFrame,
    benchmark: str = BENCHMARK,
    threshold: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group stocks into connected components, linking pairs with correlation >= ``threshold``."""
    edges = _correlate_tiles(
        _build_tiles(bars, profiles, benchmark, min_days, block_size),
        min_days,
        lambda codes, patches: _find_spanning_edges(codes, patches, threshold),
        "code string, peer string",
    )
    members = connected_components(edges).toDF("code", "group_code")
    group_sizes = members.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    stocks = filter_stocks(bars, benchmark).select("code").distinct()
    roots = group_sizes.withColumn("code", F.col("group_code"))
    grouped = lookup_join(
        members, group_sizes, ["group_code"], spread_by="code"
    ).unionByName(roots)
    return stocks.join(grouped, "code", "left").select(
        "code",
        F.coalesce("group_code", "code").alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_tiles(
    bars: DataFrame, profiles: DataFrame, benchmark: str, min_days: int, block_size: int
) -> DataFrame:
    """Replicate each stock's vector to every tile ``(low, high)`` in which it may have a peer."""
    has_variance = F.array_min("returns") < F.array_max("returns")
    vectors = materialize(
        build_return_vectors(bars, benchmark)
        .where(has_variance & (F.array_size("days") >= min_days))
        .join(select_known_industries(profiles), "code")
        .withColumns({"first": F.array_min("days"), "last": F.array_max("days")})
    )
    stocks = _assign_blocks_by_date_range(vectors, block_size)
    block_spans = stocks.groupBy("industry", "block").agg(
        F.struct(
            "block", F.min("first").alias("first"), F.max("last").alias("last")
        ).alias("span")
    )
    industry_spans = with_size_stats(
        block_spans.groupBy("industry").agg(F.collect_list("span").alias("spans"))
    )
    overlap_days = (
        F.least("last", "other.last") - F.greatest("first", "other.first") + 1
    )
    tile_cols = {
        "low": F.least("block", "other.block"),
        "high": F.greatest("block", "other.block"),
    }
    return (
        lookup_join(stocks, industry_spans, ["industry"], spread_by="code")
        .withColumn("other", F.explode("spans"))
        .where(overlap_days >= min_days)
        .withColumns(tile_cols)
        .select("industry", *tile_cols, "block", "code", "days", "returns")
    )


def _assign_blocks_by_date_range(stocks: DataFrame, block_size: int) -> DataFrame:
    """Partition each industry's stocks into blocks, ordered by first and last trading month."""
    cohort_cols = {
        f"{bound}_month": F.floor(F.col(bound) / _COHORT_DAYS)
        for bound in ("first", "last")
    }
    stocks = stocks.withColumns(cohort_cols)
    join_keys = ["industry", *cohort_cols]
    running_count = F.sum("count").over(
        Window.partitionBy("industry").orderBy(*cohort_cols)
    )
    cohorts = with_size_stats(
        stocks.groupBy(join_keys)
        .count()
        .withColumn("ahead", running_count - F.col("count"))
    )
    position = F.col("ahead") + F.pmod(F.xxhash64("code"), "count")
    with_offsets = lookup_join(stocks, cohorts, join_keys, spread_by="code")
    return with_offsets.withColumn("block", F.floor(position / block_size))


def _correlate_tiles(
    tiles: DataFrame,
    min_days: int,
    summarise: Callable[[np.ndarray, Iterable[_Patch]], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Correlate each tile in one task and reduce its patches to rows with ``summarise``."""

    def process_tile(stocks: pd.DataFrame) -> pd.DataFrame:
        stocks = stocks.sort_values("code", ignore_index=True)
        return summarise(
            stocks["code"].to_numpy(), _iter_correlation_patches(stocks, min_days)
        )

    return tiles.groupBy("industry", "low", "high").applyInPandas(process_tile, schema)


def _iter_correlation_patches(stocks: pd.DataFrame, min_days: int) -> Iterator[_Patch]:
    """Yield patches covering each pair in a tile once, using only days common to both strips."""
    is_diagonal_tile = stocks["low"].equals(stocks["high"])
    stocks = stocks.assign(
        first=stocks["days"].map(np.min), level=stocks["returns"].map(np.median)
    )
    left_strips, right_strips = (
        _split_into_strips(stocks[stocks["block"] == stocks[side]])
        for side in ("low", "high")
    )
    for i, left in enumerate(left_strips):
        left_days, x = _build_centred_matrix(left)
        for right in left_strips[i:] if is_diagonal_tile else right_strips:
            right_days, y = _build_centred_matrix(right)
            common_days, x_idx, y_idx = np.intersect1d(
                left_days, right_days, return_indices=True
            )
            if len(common_days) < min_days:
                continue
            correlation, n_days = _pairwise_pearson(x[:, x_idx], y[:, y_idx], min_days)
            if right is left:
                # Keep only the upper triangle, so each pair has one value and self-pairs are excluded.
                correlation[np.tril_indices(len(left))] = -np.inf
            yield _Patch(
                left.index.to_numpy(), right.index.to_numpy(), correlation, n_days
            )


def _split_into_strips(block: pd.DataFrame) -> list[pd.DataFrame]:
    """Split a block into strips of stocks with similar first trading dates."""
    block, starts = block.sort_values("first", kind="stable"), range(
        0, len(block), _STRIP_ROWS
    )
    return [block.iloc[start : start + _STRIP_ROWS].sort_index() for start in starts]


def _build_centred_matrix(strip: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a strip's days and its returns minus each stock's ``level``, with NaN if missing."""
    days, returns = to_matrix(strip, np.nan)
    returns -= strip["level"].to_numpy()[:, None]
    return days, returns


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each pair's Pearson correlation and common-day count from masked sums.

    The rare pair that is nearly constant on its common days, but far from zero, suffers
    catastrophic cancellation and is recomputed from mean-centred values.
    """
    mask_x = (~np.isnan(left)).astype(float)
    mask_y = (~np.isnan(right)).astype(float).T
    x = np.where(mask_x, left, 0)
    y = np.where(mask_y, right.T, 0)
    n = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    sum_sq_x = (x * x) @ mask_y
    sum_sq_y = mask_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    is_comparable = (n >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation = np.where(is_comparable, correlation.clip(-1, 1), -np.inf)

    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    unstable_pairs = np.argwhere(is_comparable & is_unstable)
    for start in range(0, len(unstable_pairs), _PAIR_BATCH_SIZE):
        i, j = unstable_pairs[start : start + _PAIR_BATCH_SIZE].T
        correlation[i, j] = _centred_pearson(np.stack([left[i], right[j]]))
    return correlation, n


def _centred_pearson(pairs: np.ndarray) -> np.ndarray:
    """Correlate ``pairs[0]`` and ``pairs[1]`` row by row, returning -inf if either is constant."""
    pairs = np.where(np.isnan(pairs).any(axis=0), np.nan, pairs)
    has_variance = (np.nanmin(pairs, axis=2) < np.nanmax(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(
        has_variance,
        ((x * y).sum(axis=1) / np.where(has_variance, scale, 1)).clip(-1, 1),
        -np.inf,
    )


def _find_top_peers(
    codes: np.ndarray, patches: Iterable[_Patch], places: int
) -> pd.DataFrame:
    """Return each stock's top ``places`` peers within the tile."""
    # Correlation, peer index and common-day count for each stock and rank.
    top_k = np.full((3, len(codes), places), -np.inf)
    for side in (side for patch in patches for side in patch.sides()):
        remaining = side.correlation.copy()
        rows = np.arange(len(side.left))
        patch_top_k = []
        for _ in range(places):
            # Codes are sorted, so argmax breaks ties in favour of the smallest code.
            best_idx = remaining.argmax(axis=1)
            patch_top_k.append(
                (
                    remaining[rows, best_idx],
                    side.right[best_idx],
                    side.n_days[rows, best_idx],
                )
            )
            remaining[rows, best_idx] = -np.inf
        candidates = np.dstack([top_k[:, side.left], *patch_top_k])
        order = np.lexsort((candidates[1], -candidates[0]))
        top_k[:, side.left] = candidates[:, rows[:, None], order[:, :places]]
    stock_idx, rank = np.nonzero(top_k[0] > -np.inf)
    correlation, (peer_idx, n_days) = top_k[0, stock_idx, rank], top_k[
        1:, stock_idx, rank
    ].astype(np.int64)
    return pd.DataFrame(
        {
            "code": codes[stock_idx],
            "peer": codes[peer_idx],
            "correlation": correlation,
            "n_days": n_days,
        }
    )


def _find_spanning_edges(
    codes: np.ndarray, patches: Iterable[_Patch], threshold: float
) -> pd.DataFrame:
    """Link each stock to the smallest code in its component within the tile, using union-find."""
    codes, node_ids = np.unique(codes, return_inverse=True)
    root = np.arange(len(codes))
    for patch in patches:
        rows, columns = np.nonzero(patch.correlation >= threshold)
        src = root[node_ids[patch.left]][rows]
        dst = root[node_ids[patch.right]][columns]
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
            is_unmerged = root[src] != root[dst]
            src = root[src[is_unmerged]]
            dst = root[dst[is_unmerged]]
    has_parent = root != np.arange(len(codes))
    return pd.DataFrame({"code": codes[has_parent], "peer": codes[root[has_parent]]})
