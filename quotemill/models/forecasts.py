"""Forecasts of stock volatility, of macro series, and of short yields from the yield curve.

The pooled models are fitted from sums over all samples, so each training step is one aggregation
and only a few numbers are collected to the driver.
"""

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.errors import ConvergenceError
from quotemill.functions.aggregates import EPSILON
from quotemill.functions.dates import month_label, shift_month_end
from quotemill.operators.returns import is_ordinary_return, compute_stock_returns
from quotemill.operators.windows import month_window, value_at_month_offset, with_month
from quotemill.runtime import materialize

logger = logging.getLogger(__name__)

# The volatility model's features and prior weights, which it falls back on without training data.
_VOLATILITY_PRIOR = {
    "base": 0.0,
    "previous": 0.4,
    "late": 0.0,
    "quarter": 0.2,
    "year": 0.4,
}
# Scale the intercept feature like a daily volatility, so that one ridge penalty suits all weights.
_BASE_VOLATILITY = 0.02
_PRIOR_STRENGTH = 1e-3
_DAILY_RECENCY_GAIN = 1.1

_MAX_NEWTON_STEPS = 100


def volatility_forecast(
    bars: DataFrame, test_from: date, benchmark: str = BENCHMARK, min_returns: int = 10
) -> DataFrame:
    """Return actual, previous and predicted volatility per stock and month from ``test_from``.

    A pooled linear model, trained on earlier months, combines the volatility of the last month,
    quarter and year (Corsi, 2009) with recency-weighted absolute returns. Its mean squared error is
    logged alongside that of a naive baseline that repeats the previous month.
    """
    samples = materialize(_build_volatility_features(bars, benchmark, min_returns))
    features = [F.col(name) for name in _VOLATILITY_PRIOR]
    prior = np.array(list(_VOLATILITY_PRIOR.values()))
    weights = _fit_ridge(
        samples.filter(F.col("date") < test_from), features, F.col("actual"), prior
    )
    forecast = samples.filter(F.col("date") >= test_from).select(
        "code",
        month_label(F.col("date")).alias("ym"),
        "actual",
        "previous",
        F.greatest(_weighted_sum(features, weights), F.lit(0.0)).alias("predicted"),
    )
    mse_exprs = (
        F.avg((F.col(name) - F.col("actual")) ** 2)
        for name in ("predicted", "previous")
    )
    logger.info(
        "Mean squared error of the volatility model: %s; of repeating the previous month: %s.",
        *forecast.agg(*mse_exprs).first(),
    )
    return forecast


def next_month_forecast(macro: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Fit an AR(1) model to each series' monthly changes and forecast next month's value."""
    changes = (
        with_month(macro.dropna(subset=["value"]))
        .withColumn(
            "change", F.col("value") - value_at_month_offset("value", -1, "series_id")
        )
        .withColumn("change_before", value_at_month_offset("change", -1, "series_id"))
    )
    x = F.when(F.col("change").isNotNull(), F.col("change_before"))
    y = F.when(F.col("change_before").isNotNull(), F.col("change"))
    ols_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    slope = F.when(F.stddev_pop(x) < EPSILON, 0.0).otherwise(ols_slope)
    intercept = F.avg(y) - slope * F.avg(x)
    forecast = (
        F.max_by("value", "date") + intercept + slope * F.max_by("change", "date")
    )
    fits = changes.groupBy("series_id").agg(
        F.count(x).alias("n_pairs"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        shift_month_end(F.max("date"), 1).alias("forecast_date"),
        forecast.alias("forecast"),
    )
    return fits.filter((F.col("n_pairs") >= min_pairs) & F.col("forecast").isNotNull())


def inversion_signal(
    curves: DataFrame, train_before: date, score_from: date, horizon_months: int = 12
) -> DataFrame:
    """Predict from the spread the probability that the short yield is lower after the horizon.

    ``curves`` comes from ``operators.pairs``. One logistic regression is trained across all curves.
    Keep the two dates at least a horizon apart, so that no training label leaks from the scoring
    period.
    """
    yield_fell = value_at_month_offset("b", horizon_months, "pair_id") < F.col("b")
    samples = materialize(
        with_month(curves)
        .select(
            "pair_id",
            "date",
            (F.col("a") - F.col("b")).alias("spread"),
            yield_fell.alias("fell"),
        )
        .dropna(subset=["spread"])
    )
    train_samples = samples.filter(
        (F.col("date") < train_before) & F.col("fell").isNotNull()
    )
    weights = fit_logistic(train_samples, F.col("spread"), F.col("fell"))
    if weights is None:
        logger.warning(
            "No inversion model: the training cases lack one of the two outcomes."
        )
        probability = F.lit(None).cast("double")
    else:
        logger.info("Inversion model: intercept %.6f, slope %.6f.", *weights)
        probability = _sigmoid(_weighted_sum([F.lit(1.0), F.col("spread")], weights))
    return samples.filter(F.col("date") >= score_from).withColumn(
        "probability", probability
    )


def fit_logistic(samples: DataFrame, x: Column, label: Column) -> np.ndarray | None:
    """Fit an L2-regularised logistic regression and return its intercept and slope.

    Maximises the log-likelihood minus half the squared slope. Newton's method reaches full precision
    in a few aggregations; a step that overshoots is halved. Returns None unless both classes occur.
    """
    y = label.cast("double")
    penalty = np.diag([0.0, 1.0])
    positive_rate = samples.agg(F.avg(y)).first()[0]
    if positive_rate is None or positive_rate in (0, 1):
        return None

    def compute_objective_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the objective and the Newton step at ``weights`` in one pass."""
        z = _weighted_sum([F.lit(1.0), x], weights)
        p = _sigmoid(z)
        log_prob = y * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z)))
        residual, curvature = y - p, p * (1 - p)
        terms = (
            log_prob,
            residual,
            residual * x,
            curvature,
            curvature * x,
            curvature * x * x,
        )
        log_likelihood, g0, g1, h00, h01, h11 = samples.agg(*map(F.sum, terms)).first()
        gradient = np.array([g0, g1]) - penalty @ weights
        step = np.linalg.solve(np.array([[h00, h01], [h01, h11]]) + penalty, gradient)
        return log_likelihood - weights[1] ** 2 / 2, step

    weights = np.array([np.log(positive_rate / (1 - positive_rate)), 0.0])
    objective, step = compute_objective_and_step(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        if np.abs(step).max() < 1e-7:
            return weights + step
        next_objective, next_step = compute_objective_and_step(weights + step)
        if next_objective >= objective or np.isclose(
            next_objective, objective, rtol=1e-12
        ):
            weights, objective, step = weights + step, next_objective, next_step
        else:
            step = step / 2
    raise ConvergenceError(
        f"The logistic fit did not settle in {_MAX_NEWTON_STEPS} steps."
    )


def _build_volatility_features(
    bars: DataFrame, benchmark: str, min_returns: int
) -> DataFrame:
    """Compute ``actual`` volatility per stock and month, with features from earlier months only."""
    recency_weight = F.pow(_DAILY_RECENCY_GAIN, F.dayofmonth("date"))
    monthly_stats = (
        compute_stock_returns(bars, benchmark)
        .filter(is_ordinary_return())
        .groupBy("code", F.last_day("date").alias("date"))
        .agg(
            F.stddev_pop("ret").alias("actual"),
            (F.sum(F.abs("ret") * recency_weight) / F.sum(recency_weight)).alias(
                "late_moves"
            ),
            F.count("*").alias("n_returns"),
        )
        .filter(F.col("n_returns") >= min_returns)
    )
    samples = with_month(monthly_stats).select(
        "code",
        "date",
        "actual",
        F.lit(_BASE_VOLATILITY).alias("base"),
        value_at_month_offset("actual", -1, "code").alias("previous"),
        value_at_month_offset("late_moves", -1, "code").alias("late"),
        F.avg("actual")
        .over(month_window("code").rangeBetween(-3, -1))
        .alias("quarter"),
        F.avg("actual").over(month_window("code").rangeBetween(-12, -1)).alias("year"),
    )
    return samples.dropna(subset=["previous"])


def _fit_ridge(
    samples: DataFrame, features: Sequence[Column], target: Column, prior: np.ndarray
) -> np.ndarray:
    """Fit ridge regression weights, shrunk towards ``prior`` more strongly with fewer samples."""
    products = (F.sum(a * b) for a in features for b in (*features, target))
    sums = np.array([total or 0.0 for total in samples.agg(*products).first()])
    gram, moments = np.hsplit(sums.reshape(len(features), -1), [-1])
    penalty = _PRIOR_STRENGTH * np.eye(len(features))
    return np.linalg.solve(gram + penalty, moments.ravel() + penalty @ prior)


def _weighted_sum(features: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(feature * weight for feature, weight in zip(features, weights.tolist()))


def _sigmoid(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))
