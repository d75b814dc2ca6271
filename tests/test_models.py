"""Test fitted models against optimality conditions, synthetic ground truth and held-out months."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.models import clusters, forecasts, outliers, regimes, trend
from quotemill.operators.windows import date_window
from quotemill.queries import models
from quotemill.queries.macro_sql import PAIRED_VALUES
from quotemill.queries.market_sql import STOCK_RETURNS
from quotemill.queries.quality_sql import QUALITY_TABLE_REFRESH
from quotemill.queries.workspace import read_table
from tests.helpers import (
    assert_rows,
    make_df,
    make_monthly_rows,
    make_bars_from_returns,
    collect_sorted_rows,
    run_sql,
)

FEATURE_SCHEMA = "code string, volatility double, log_volume double"


def test_trend_matches_least_squares_solution(spark, data_dir):
    result = models.macro_smooth_trend(spark, data_dir).toArrow().to_pandas()
    stored = run_sql(data_dir, "FROM macro_data WHERE value IS NOT NULL").to_pandas()
    expected = {
        name: rows for name, rows in stored.groupby("series_id") if len(rows) >= 3
    }
    assert set(result["series_id"]) == set(expected)
    for name, rows in result.sort_values("date").groupby("series_id"):
        observed = expected[name].set_index("date")["value"]
        months = pd.date_range(min(observed.index), max(observed.index), freq="ME").date
        values = observed.reindex(months).to_numpy()
        assert list(rows["date"]) == list(months)
        assert np.array_equal(rows["value"], values, equal_nan=True)
        mask = ~np.isnan(values)
        identity = np.eye(len(values))
        system = np.vstack([identity[mask], 360 * np.diff(identity, 2, axis=0)])
        solution = np.linalg.lstsq(
            system, np.r_[values[mask], np.zeros(len(values) - 2)]
        )[0]
        assert np.abs(rows["trend"] - solution).max() <= 1e-7 * np.abs(observed).max()


def test_trend_reproduces_linear_series_across_long_gap(spark):
    line = [5 - 0.1 * n for n in range(600)]
    rows = make_monthly_rows(
        "S", [v if n in (0, 1, 599) else None for n, v in enumerate(line)], 1970
    )
    result = trend.compute_smooth_trend(
        make_df(spark, "macro_data", rows + make_monthly_rows("short", [1.0, 2.0]))
    )
    assert_rows(
        result.select("date", "series_id", "trend"), make_monthly_rows("S", line, 1970)
    )


def test_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, large_sample_dir
):
    result = models.stock_risk_clusters(spark, large_sample_dir).toArrow()
    sql = f"""SELECT code, stddev_pop(ret), (SELECT ln(1 + avg(greatest(volume, 0)))
                                              FROM stock_price p WHERE p.code = r.code)
              FROM ({STOCK_RETURNS}) r WHERE abs(ret) <= 0.2 GROUP BY code HAVING count(*) >= 20"""
    assert_rows(
        result.drop_columns("cluster"),
        collect_sorted_rows(run_sql(large_sample_dir, sql)),
    )

    points, labels = (
        np.c_[result["volatility"], result["log_volume"]],
        result["cluster"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()

    repartitioned = make_df(
        spark, FEATURE_SCHEMA, collect_sorted_rows(result.drop_columns("cluster"))
    ).repartition(7)
    assert_rows(clusters.risk_clusters(repartitioned), collect_sorted_rows(result))


@pytest.mark.parametrize(
    ("volatilities", "n_clusters"),
    [
        ([], 0),
        ([0.1] * 3, 1),
        ([0.1, 0.1, 0.2], 2),
        ([0.1] * 50 + [0.100001, 0.100002, 9.0], 4),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, volatilities, n_clusters):
    features = make_df(
        spark, FEATURE_SCHEMA, [(str(n), v, 3.0) for n, v in enumerate(volatilities)]
    )
    labels = [row.cluster for row in clusters.risk_clusters(features).collect()]
    assert len(labels) == len(volatilities) and set(labels) == set(range(n_clusters))


def test_volatility_forecast_beats_naive_baseline(spark, large_sample_dir, caplog):
    with caplog.at_level(logging.INFO, "quotemill"):
        result = models.volatility_forecast(spark, large_sample_dir).toArrow()
    sql = f"""WITH months AS (
                  SELECT code, date_trunc('month', date) AS month, stddev_pop(ret) AS volatility
                  FROM ({STOCK_RETURNS}) WHERE abs(ret) <= 0.2 GROUP BY ALL HAVING count(*) >= 10)
              SELECT a.code, strftime(a.month, '%Y-%m'), a.volatility, b.volatility AS previous
              FROM months a JOIN months b
                ON a.code = b.code AND a.month = b.month + INTERVAL 1 MONTH
              WHERE a.month >= DATE '2024-07-01'"""
    assert_rows(
        result.drop_columns("predicted"),
        collect_sorted_rows(run_sql(large_sample_dir, sql)),
    )
    actual, previous, predicted = (column.to_numpy() for column in result.columns[2:])
    assert (predicted >= 0).all()
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((previous - actual) ** 2)
    assert "Mean squared error" in caplog.text


def test_volatility_forecast_beats_naive_baseline_on_small_sample(spark, sample_dir):
    result = models.volatility_forecast(spark, sample_dir).toArrow()
    actual, previous, predicted = (column.to_numpy() for column in result.columns[2:])
    assert np.mean((predicted - actual) ** 2) < np.mean((previous - actual) ** 2)


def test_volatility_forecast_has_no_lookahead_bias(spark, sample_dir):
    bars = read_table(spark, sample_dir, "stock_price")
    noise = F.when(
        F.col("date") >= date(2024, 9, 1), F.dayofmonth("date") / 300
    ).otherwise(0)
    baseline, perturbed = (
        forecasts.volatility_forecast(df, date(2024, 7, 1)).where("ym <= '2024-09'")
        for df in (bars, bars.withColumn("adj_close", F.col("adj_close") * (1 + noise)))
    )
    assert_rows(perturbed.drop("actual"), collect_sorted_rows(baseline.drop("actual")))


INVERSION_CASES_SQL = f"""
SELECT pair_id, v.date, value_a - value_b AS spread, later.value < value_b AS fell
FROM ({PAIRED_VALUES}) v JOIN series_pairs p USING (pair_id)
LEFT JOIN macro_data later
       ON later.series_id = series_b AND later.date = last_day(v.date + INTERVAL 12 MONTH)
WHERE p.kind = 'spread' AND spread IS NOT NULL
"""


def gradient(
    intercept: float, slope: float, x: np.ndarray, y: np.ndarray
) -> list[float]:
    residuals = y - np.exp(-np.logaddexp(0, -intercept - slope * x))
    return [residuals.sum(), residuals @ x - slope]


def test_inversion_model_maximizes_penalized_likelihood(spark, data_dir):
    result = models.inversion_signal_model(spark, data_dir).toArrow()
    scored = run_sql(data_dir, f"FROM ({INVERSION_CASES_SQL}) WHERE year(date) >= 2022")
    assert_rows(result.drop_columns("probability"), collect_sorted_rows(scored))
    probability = result["probability"].to_numpy()
    slope, intercept = np.polyfit(
        result["spread"], np.log(probability / (1 - probability)), 1
    )
    training = run_sql(
        data_dir, f"FROM ({INVERSION_CASES_SQL}) WHERE year(date) < 2021"
    ).drop_null()
    x = training["spread"].to_numpy()
    y = training["fell"].to_numpy()
    assert gradient(intercept, slope, x, y) == pytest.approx([0, 0], abs=1e-7)


def test_logistic_fit_handles_separable_data_and_requires_both_classes(spark):
    x = np.array([-900.0, -2.0, *range(1, 40)])
    training_df = make_df(spark, "x double", [(value,) for value in x])
    weights = forecasts.fit_logistic(training_df, F.col("x"), F.col("x") < 0)
    assert gradient(*weights, x, x < 0) == pytest.approx([0, 0], abs=1e-7)
    assert forecasts.fit_logistic(training_df, F.col("x"), F.lit(True)) is None


def test_regime_persists_through_pauses_and_noise(spark):
    holding = [0.0, 0.01, -0.01, 0.0] * 3
    steps = (
        holding
        + [0.25, 0.25, 0.0, 0.5, 0.25, 0.0, 0.25]
        + holding
        + [-0.5, -0.25, 0.0, -0.25]
    )
    rows = make_monthly_rows("rate", np.cumsum([1.0, *steps]).tolist())
    rows += make_monthly_rows("pegged", [2.0] * 60 + [None]) + make_monthly_rows(
        "new", [1.0]
    )
    result = regimes.infer_hidden_regimes(make_df(spark, "macro_data", rows))
    spells = [
        (1, "holding", 13),
        (2, "tightening", 7),
        (3, "holding", 12),
        (4, "easing", 4),
    ]
    expected = [("rate", *spell) for spell in spells]
    expected += [("pegged", 1, "holding", 60), ("new", 1, "holding", 1)]
    assert_rows(result.groupBy("series_id", "spell", "regime").count(), expected)


@pytest.mark.parametrize("spoiled", [[5], [18], [30], [30, 31], [56]])
def test_spurious_zero_does_not_affect_regimes_of_other_months(spark, spoiled):
    steps = [0.0] * 12 + [0.25] * 12 + [0.0] * 12 + [-0.25] * 8 + [0.0] * 12
    clean_rates = np.cumsum([5.0, *steps]).tolist()
    rates = [
        0.0 if month in spoiled else rate for month, rate in enumerate(clean_rates)
    ]
    result = regimes.infer_hidden_regimes(
        make_df(spark, "macro_data", make_monthly_rows("R", rates))
    ).orderBy("date")
    inferred = [regimes.REGIMES.index(row.regime) - 1 for row in result.collect()]
    assert (
        np.delete(inferred, spoiled).tolist()
        == np.delete(np.sign([0, *steps]), spoiled).tolist()
    )


def test_no_series_has_most_large_rate_changes_classified_as_holding(
    spark, large_sample_dir
):
    large_moves = models.hidden_rate_regimes(spark, large_sample_dir).where(
        "abs(rate_diff) >= 0.2"
    )
    holding_share = F.avg((F.col("regime") == "holding").cast("int")).alias("held")
    series_stats = large_moves.groupBy("series_id").agg(
        holding_share, F.count("*").alias("n")
    )
    assert series_stats.where("n >= 20 AND held > 0.5").collect() == []


def test_fit_raises_when_max_iterations_exceeded(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 0)
    monkeypatch.setattr(forecasts, "_MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(regimes, "_MAX_EM_STEPS", 1)
    with pytest.raises(ConvergenceError):
        models.stock_risk_clusters(spark, sample_dir)
    with pytest.raises(ConvergenceError):
        forecasts.fit_logistic(
            spark.range(20), F.col("id").cast("double"), F.col("id") > 12
        )
    with pytest.raises(PySparkException, match="did not settle"):
        models.hidden_rate_regimes(spark, sample_dir).collect()


def test_regime_inference_beats_sign_of_change_baseline(spark):
    rng = np.random.default_rng(0)
    true_regimes = np.repeat(rng.choice([-1, 0, 1], size=(20, 15)), 14, axis=1)
    noise = rng.choice([-0.01, 0, 0, 0, 0.01], true_regimes.shape)
    steps = true_regimes * rng.choice([0, 0.25, 0.25, 0.5], true_regimes.shape) + noise
    rows = [
        row
        for n, s in enumerate(steps)
        for row in make_monthly_rows(f"{n:02d}", s.cumsum().tolist())
    ]
    result = regimes.infer_hidden_regimes(make_df(spark, "macro_data", rows)).orderBy(
        "series_id", "date"
    )
    inferred = [regimes.REGIMES.index(row.regime) - 1 for row in result.collect()]
    assert (
        np.mean(inferred == true_regimes.ravel())
        > 0.93
        > 0.8
        > np.mean(np.sign(steps) == true_regimes)
    )


def test_iterative_clipping_removes_masked_outliers(spark):
    rows = make_bars_from_returns(
        "A", [0.01, -0.01] * 20 + [0.1, 5.0]
    ) + make_bars_from_returns("B", [0.0] * 3)
    bands = outliers.compute_clipped_return_bands(make_df(spark, "stock_price", rows))
    assert_rows(bands, [("A", 42, 2, 2, 0.0, 0.01), ("B", 3, 0, 0, 0.0, 0.0)])


def test_scored_bars_are_exactly_those_passing_rule_based_checks(spark, awkward_dir):
    result = models.learned_bar_anomalies(spark, awkward_dir).toArrow()
    sql = f"""SELECT code, date FROM stock_price WHERE code <> 'sh.000300'
              EXCEPT SELECT code, date FROM ({QUALITY_TABLE_REFRESH})"""
    assert_rows(
        result.select(["code", "date"]), collect_sorted_rows(run_sql(awkward_dir, sql))
    )
    assert np.isfinite(result["score"].to_numpy()).all()


def test_injected_anomalies_are_detected_and_labeled_with_few_false_positives(
    spark, sample_dir
):
    # Corrupt three days of sample bars in ways that the rule-based quality checks do not detect.
    anomalies = {
        "volume_surge": (date(2024, 9, 10), "volume", 1_000),
        "day_range": (date(2024, 10, 15), "high", 1.5),
        "unsound_prices": (date(2024, 11, 12), "low", 2),
    }
    bars = read_table(spark, sample_dir, "stock_price")
    for dt, column, factor in anomalies.values():
        bars = bars.withColumn(
            column, bars[column] * F.when(bars.date == dt, factor).otherwise(1)
        )
    scored = outliers.score_bar_anomalies(bars).toArrow().to_pandas()
    for reason, (dt, *_) in anomalies.items():
        injected = scored[scored["date"] == dt]
        assert (injected["is_anomaly"] & (injected["reason"] == reason)).mean() > 0.9
    assert scored[scored["date"] < date(2024, 9, 1)]["is_anomaly"].mean() < 0.01


def test_one_tick_opening_gap_is_not_flagged_even_for_low_priced_stocks(
    spark, large_sample_dir
):
    bars = read_table(spark, large_sample_dir, "stock_price")
    gaps = bars.withColumn(
        "gap", F.abs(bars.open - F.lag("close").over(date_window("code")))
    )
    scored = outliers.score_bar_anomalies(bars).where(
        F.col("reason") != outliers.INVALID_PRICES
    )
    scored = scored.join(gaps, ["code", "date"]).toArrow().to_pandas()
    flagged = scored[scored["is_anomaly"]]
    assert not ((flagged["reason"] == "opening_gap") & (flagged["gap"] < 0.0101)).any()
    stock_stats = scored.groupby("code")["is_anomaly"].agg(["mean", "size"])
    assert stock_stats[stock_stats["size"] >= 100]["mean"].max() < 0.05
