"""Per-stock statistical outlier detection that complements the rule-based quality checks."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, PRICE_TICK
from quotemill.operators.quality import (
    is_one_price_bar,
    is_price_anomaly,
    is_zero_volume,
)
from quotemill.operators.returns import (
    compute_stock_returns,
    filter_stocks,
    with_daily_return,
)
from quotemill.operators.windows import date_window
from quotemill.runtime import register_pickle_by_value, materialize

register_pickle_by_value(__name__)

OUTLIER_FEATURES = ("price_move", "opening_gap", "day_range", "volume_surge")
INVALID_PRICES = "unsound_prices"

_QUARTILES = [0.25, 0.5, 0.75]
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Number of bars at which a stock's own statistics get the same weight as the market prior.
_MARKET_PRIOR_WEIGHT = 20
_MIN_SCALE = 1e-4
# Z-scores are clipped to this when estimating the covariance, so that anomalies do not bias it.
_TRAINING_Z_SCORE_CAP = 4.0
_VOLUME_LOOKBACK = 20


def compute_clipped_return_bands(
    bars: DataFrame, benchmark: str = BENCHMARK, deviations: float = 3.5
) -> DataFrame:
    """Return each stock's return mean and standard deviation after iterative sigma clipping."""

    @F.pandas_udf("n_outliers bigint, n_rounds int, center double, spread double")
    def sigma_clip_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(returns, deviations) for returns in histories])

    by_stock = compute_stock_returns(bars, benchmark).groupBy("code")
    histories = by_stock.agg(
        F.count("*").alias("n_returns"), F.collect_list("ret").alias("returns")
    )
    return histories.withColumn("band", sigma_clip_udf("returns")).select(
        "code", "n_returns", "band.*"
    )


def _sigma_clip(
    returns: np.ndarray, deviations: float
) -> tuple[int, int, float, float]:
    inliers, n_rounds = np.sort(returns), 0
    while True:
        mean, std = inliers.mean(), inliers.std()
        in_band = np.abs(inliers - mean) <= deviations * std
        if inliers[0] == inliers[-1] or in_band.all() or not in_band.any():
            return len(returns) - len(inliers), n_rounds, mean, std
        inliers, n_rounds = inliers[in_band], n_rounds + 1


def score_bar_anomalies(
    bars: DataFrame,
    benchmark: str = BENCHMARK,
    threshold: float = 8.0,
    tick: float = PRICE_TICK,
) -> DataFrame:
    """Compute an anomaly score for every stock bar that passes the rule-based checks.

    Four features are standardized using the stock's own median and quartiles. ``score`` is their
    Mahalanobis distance under the market-wide covariance, so a large move scores lower on a
    wide-range day than on a narrow-range one. ``reason`` is the feature with the largest absolute
    z-score. Bars with null, zero or inconsistent prices are flagged regardless of score. The scale
    of each price feature is floored at one ``tick``, a large fraction of a low-priced stock's price.
    """
    z_scores = _compute_robust_z_scores(
        materialize(_with_baseline_stats(_build_features(bars, benchmark, tick)))
    )
    clipped = [
        F.greatest(
            F.least(f, F.lit(_TRAINING_Z_SCORE_CAP)), F.lit(-_TRAINING_Z_SCORE_CAP)
        )
        for f in OUTLIER_FEATURES
    ]
    second_moments = z_scores.agg(
        *(F.avg(a * b) for a, b in product(clipped, repeat=2))
    ).first()
    covariance = np.array([value or 0.0 for value in second_moments]).reshape(
        len(OUTLIER_FEATURES), -1
    )
    precision = np.linalg.inv(0.95 * covariance + 0.05 * np.eye(len(OUTLIER_FEATURES)))

    terms = zip(product(OUTLIER_FEATURES, repeat=2), precision.ravel().tolist())
    score = F.sqrt(sum(F.col(a) * F.col(b) * weight for (a, b), weight in terms))
    magnitudes = (
        F.struct(F.abs(feature).alias("size"), F.lit(feature).alias("name"))
        for feature in OUTLIER_FEATURES
    )
    reason = F.when(F.col("is_sound"), F.greatest(*magnitudes)["name"]).otherwise(
        INVALID_PRICES
    )
    return z_scores.withColumn("score", score).select(
        "code",
        "date",
        "score",
        reason.alias("reason"),
        (~F.col("is_sound") | (F.col("score") > threshold)).alias("is_anomaly"),
    )


def _build_features(bars: DataFrame, benchmark: str, tick: float) -> DataFrame:
    """Compute the four log-scale features for stock bars that pass the rule-based checks."""
    window = date_window("code")
    log_open, log_high, log_low, log_close = (
        F.log(name) for name in ("open", "high", "low", "close")
    )
    prev_log_close = F.lag(log_close).over(window)
    log_volume = F.log("volume")
    features = {
        "price_move": log_close - prev_log_close,
        "opening_gap": log_open - prev_log_close,
        "day_range": F.sqrt(F.abs(log_high - log_low)),
        "volume_surge": log_volume
        - F.avg(log_volume).over(window.rowsBetween(-_VOLUME_LOOKBACK, -1)),
        "tick": F.log1p(tick / F.exp(F.coalesce(prev_log_close, log_close))),
        "is_sound": (
            log_open.between(log_low, log_high) & log_close.between(log_low, log_high)
        ).eqNullSafe(True),
    }
    return (
        with_daily_return(filter_stocks(bars, benchmark))
        .withColumns({**features, "one_price": is_one_price_bar()})
        .where(~is_price_anomaly().eqNullSafe(True) & ~is_zero_volume())
        .select("code", "date", *features)
    )


def _with_baseline_stats(features: DataFrame) -> DataFrame:
    """Add ``usual_<feature>`` with the per-stock count, median and scale, without a shuffle."""
    stock_window = date_window("code").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_baseline(feature: str) -> Column:
        q1, median, q3 = (F.col(f"usual_{feature}")[i] for i in range(3))
        scale = (q3 - q1) / _NORMAL_IQR
        return F.struct(
            F.col(f"n_{feature}").alias("n"), median.alias("mid"), scale.alias("scale")
        )

    with_quartiles = features.select(
        "*",
        *(
            F.percentile_approx(f, _QUARTILES).over(stock_window).alias(f"usual_{f}")
            for f in OUTLIER_FEATURES
        ),
        *(F.count(f).over(stock_window).alias(f"n_{f}") for f in OUTLIER_FEATURES),
        (F.col("date") == F.min("date").over(stock_window)).alias("is_first"),
    )
    baselines = (
        build_baseline(feature).alias(f"usual_{feature}")
        for feature in OUTLIER_FEATURES
    )
    return with_quartiles.select(*features.columns, *baselines, "is_first")


def _compute_robust_z_scores(features: DataFrame) -> DataFrame:
    """Convert features to robust z-scores (0 if null). Short histories shrink toward the market."""
    stat_cols = [
        f"usual_{feature}.{stat}"
        for feature in OUTLIER_FEATURES
        for stat in ("mid", "scale")
    ]
    medians = features.where("is_first").agg(
        *(F.percentile_approx(c, 0.5) for c in stat_cols)
    )
    market_prior = dict(zip(stat_cols, medians.first()))

    def shrink_to_market(feature: str, stat: str) -> Column:
        name = f"usual_{feature}.{stat}"
        n = F.col(f"usual_{feature}.n")
        return (
            n * F.col(name) + _MARKET_PRIOR_WEIGHT * (market_prior[name] or 0.0)
        ) / (n + _MARKET_PRIOR_WEIGHT)

    tick = F.col("tick")
    median_range = shrink_to_market("day_range", "mid")
    scale_floors = {
        "price_move": tick,
        "opening_gap": tick,
        "day_range": F.sqrt(median_range**2 + tick) - median_range,
        "volume_surge": F.lit(0.0),
    }

    def z_score(feature: str) -> Column:
        scale = F.greatest(
            shrink_to_market(feature, "scale"), scale_floors[feature], F.lit(_MIN_SCALE)
        )
        return F.coalesce(
            (F.col(feature) - shrink_to_market(feature, "mid")) / scale, F.lit(0.0)
        )

    return features.withColumns(
        {feature: z_score(feature) for feature in OUTLIER_FEATURES}
    )
