"""Hodrick-Prescott trend estimation for macro series, with support for missing months."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.models.histories import map_histories
from quotemill.operators.monthly import with_missing_months
from quotemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The standard smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600.0


def compute_smooth_trend(
    macro: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Return the value and trend for each month from a series' first value through its last.

    Series with fewer than three values are dropped. The trend minimizes the squared residuals plus
    ``smoothing`` times its squared second differences.
    """
    observed = macro.dropna(subset=["value"])
    with_counts = observed.withColumn(
        "n", F.count("*").over(Window.partitionBy("series_id"))
    )
    months = with_missing_months(with_counts.filter(F.col("n") >= 3).drop("n"))
    return map_histories(
        months,
        "value",
        ["trend"],
        lambda values, lengths: [_solve_trends(values, lengths, smoothing)],
    )


def _solve_trends(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Solve the pentadiagonal normal equations, vectorized across all series."""
    month = np.arange(len(values))[:, None]
    is_observed = ~np.isnan(values)

    # The filter preserves linear trends, so subtract the least-squares line to reduce rounding error.
    centered_month = month - np.average(
        np.broadcast_to(month, values.shape), axis=0, weights=is_observed
    )
    slope = np.nansum(centered_month * values, axis=0) / (
        centered_month**2 * is_observed
    ).sum(axis=0)
    linear_fit = np.nanmean(values, axis=0) + slope * centered_month

    # Row t of the second-difference matrix has coefficients 1, -2, 1 at months t, t + 1, t + 2.
    def penalty(shift: int) -> np.ndarray:
        return smoothing * ((month >= shift) & (month - shift < lengths - 2))

    main_diag = (
        (is_observed | (month >= lengths)) + penalty(0) + 4 * penalty(1) + penalty(2)
    )
    first_diag = -2 * (penalty(0) + penalty(1))
    second_diag = penalty(0)
    return linear_fit + _solve_banded(
        main_diag,
        first_diag,
        second_diag,
        np.where(is_observed, values - linear_fit, 0),
    )


def _solve_banded(
    main_diag: np.ndarray,
    first_diag: np.ndarray,
    second_diag: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve symmetric positive definite pentadiagonal systems by Gaussian elimination."""
    size = len(main_diag)
    main_diag, first_diag, x = (
        np.pad(band, ((0, 2), (0, 0))) for band in (main_diag, first_diag, rhs)
    )
    for t in range(size):
        first_factor = first_diag[t] / main_diag[t]
        second_factor = second_diag[t] / main_diag[t]
        main_diag[t + 1] -= first_factor * first_diag[t]
        first_diag[t + 1] -= first_factor * second_diag[t]
        main_diag[t + 2] -= second_factor * second_diag[t]
        x[t + 1] -= first_factor * x[t]
        x[t + 2] -= second_factor * x[t]
    for t in reversed(range(size)):
        x[t] = (
            x[t] - first_diag[t] * x[t + 1] - second_diag[t] * x[t + 2]
        ) / main_diag[t]
    return x[:size]
