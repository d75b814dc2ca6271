"""Exchange rate response to policy rate hiking and cutting cycles.

``aligned`` DataFrames come from ``operators.pairs``: ``a`` is the policy rate and ``b`` is the
response series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.aggregates import EPSILON, correlation
from quotemill.functions.changes import FLAT, pct_change, rate_direction
from quotemill.operators.windows import (
    date_window,
    month_window,
    value_at_month_offset,
    with_run_id,
    with_month,
)


def common_date_changes(aligned: DataFrame) -> DataFrame:
    """Compute both series' changes between consecutive common dates, spanning missing months."""
    pair_window = date_window("pair_id")
    return aligned.filter("both").select(
        "pair_id",
        "date",
        F.col("a").alias("rate"),
        F.col("b").alias("fx"),
        (F.col("a") - F.lag("a").over(pair_window)).alias("rate_diff"),
        pct_change(F.col("b"), F.lag("b").over(pair_window)).alias("fx_change"),
    )


def cycle_detail(aligned: DataFrame) -> DataFrame:
    """Label each month as hike, cut or flat, and number runs of the same label in ``group_key``."""
    labelled = common_date_changes(aligned).withColumn(
        "cycle_type", rate_direction(F.col("rate_diff"))
    )
    return with_run_id(labelled, ["pair_id"], "cycle_type", "group_key")


def cycle_runs(detail: DataFrame) -> DataFrame:
    """Return the date range and mean exchange rate change of each hiking or cutting run."""
    return (
        detail.filter(F.col("cycle_type") != FLAT)
        .groupBy("pair_id", "group_key", "cycle_type")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.avg("fx_change").alias("avg_fx_change"),
            F.count("*").alias("n_obs"),
        )
    )


def cycle_summary(detail: DataFrame) -> DataFrame:
    """Average the run means per pair and direction, weighting runs equally regardless of length."""
    by_direction = cycle_runs(detail).groupBy("pair_id", "cycle_type")
    return by_direction.agg(
        F.count("*").alias("n_runs"), F.avg("avg_fx_change").alias("avg_fx_change")
    )


def response_regression(aligned: DataFrame, min_obs: int = 12) -> DataFrame:
    """Regress ``fx_change`` on ``rate_diff`` per pair (OLS), with the slope's standard error.

    Squared residuals are summed directly, because a difference of sums suffers from catastrophic
    cancellation when the fit is close.
    """
    x = F.col("rate_diff")
    y = F.col("fx_change")
    pair_window = Window.partitionBy("pair_id")
    slope = F.try_divide(
        F.covar_pop(x, y).over(pair_window), F.var_pop(x).over(pair_window)
    )
    fitted = (
        common_date_changes(aligned)
        .dropna(subset=["rate_diff", "fx_change"])
        .withColumn("slope", slope)
        .withColumn("intercept", F.avg(y - F.col("slope") * x).over(pair_window))
    )
    n = F.count("*")
    residual = y - F.col("intercept") - F.col("slope") * x
    slope_variance = F.try_divide(
        F.sum(residual * residual), (n - 2) * n * F.var_pop(x)
    )
    fits = fitted.groupBy("pair_id").agg(
        n.alias("n_obs"),
        F.first("intercept").alias("intercept"),
        F.first("slope").alias("slope"),
        F.sqrt(slope_variance).alias("slope_error"),
        ((n >= min_obs) & (F.stddev_pop(x) > EPSILON)).alias("is_defined"),
    )
    return fits.filter("is_defined").drop("is_defined")


def lead_lag(
    aligned: DataFrame, pairs: DataFrame, max_lag: int = 12, min_obs: int = 12
) -> DataFrame:
    """Cross-correlate monthly rate changes with the response 0 to ``max_lag`` months later.

    The result has a row for every lag of every pair in ``pairs``, even if there is no data.
    """
    changes = with_month(aligned).select(
        "pair_id",
        "month",
        (F.col("a") - value_at_month_offset("a", -1, "pair_id")).alias("x"),
        pct_change(F.col("b"), value_at_month_offset("b", -1, "pair_id")).alias("y"),
    )
    response = F.when(
        F.col("y").isNotNull(), F.struct(F.col("month").alias("later"), "y")
    )
    future_responses = F.collect_list("response").over(
        month_window("pair_id").rangeBetween(0, max_lag)
    )
    lagged = (
        changes.withColumn("response", response)
        .withColumn("responses", future_responses)
        .filter(F.col("x").isNotNull())
        .select("pair_id", "month", "x", F.inline("responses"))
    )
    both_vary = F.least(F.stddev_pop("x"), F.stddev_pop("y")) >= EPSILON
    lag_stats = lagged.groupBy(
        "pair_id", (F.col("later") - F.col("month")).alias("lag_months")
    ).agg(
        F.count("*").alias("n_obs"),
        F.when((F.count("*") >= min_obs) & both_vary, correlation("x", "y")).alias(
            "correlation"
        ),
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_months")
    result = pairs.select("pair_id", lags).join(
        lag_stats, ["pair_id", "lag_months"], "left"
    )
    return result.fillna({"n_obs": 0})
