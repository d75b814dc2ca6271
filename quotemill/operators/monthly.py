"""Month-end resampling, bounded forward fill and wide/long reshaping of macro series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import FILL_LIMIT
from quotemill.functions.aggregates import value_of_series
from quotemill.functions.dates import month_number, shift_month_end
from quotemill.operators.windows import date_window, forward_fill

SERIES_KEY = ("series_id",)


def aggregate_monthly_values(
    observations: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate observations to one row per series and observed month, dated at the month end.

    ``value`` is the month's latest non-null observation, with ties broken by the newest payload
    and then its last entry. ``observed_on, payload_id, entry_no`` identify that observation, and
    ``last_seen`` is the month's latest observation date, including null values.
    """
    candidate = F.struct(
        F.col("date").alias("observed_on"), "payload_id", "entry_no", "value"
    )
    monthly_df = observations.groupBy(*keys, F.last_day("date").alias("month_end")).agg(
        F.max(F.when(F.col("value").isNotNull(), candidate)).alias("winner"),
        F.max("date").alias("last_seen"),
    )
    return monthly_df.select(
        *keys, F.col("month_end").alias("date"), "winner.*", "last_seen"
    )


def with_missing_months(
    monthly_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add a row with null values for each month missing between a series' first and last month."""
    value_columns = [c for c in monthly_df.columns if c not in (*keys, "date")]
    month = month_number("date")
    gap_months = F.coalesce(
        F.lead(month).over(date_window(*keys)) - month - 1, F.lit(0)
    )
    return (
        monthly_df.withColumn("skipped", gap_months)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "skipped")))
        .select(
            *keys,
            shift_month_end("date", "offset").alias("date"),
            *(
                F.when(F.col("offset") == 0, F.col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def resample_month_end(observations: DataFrame) -> DataFrame:
    """Resample each series to month ends over its date range, with nulls for missing values."""
    monthly_df = aggregate_monthly_values(observations).select(
        "series_id", "date", "value", "observed_on"
    )
    return with_missing_months(monthly_df)


def forward_fill_within_span(
    monthly_df: DataFrame, keys: Sequence[str] = SERIES_KEY, limit: int = FILL_LIMIT
) -> DataFrame:
    """Forward-fill up to ``limit`` months within each series' date range; drop remaining nulls."""
    dense_df = with_missing_months(monthly_df.select(*keys, "date", "value"), keys)
    return dense_df.withColumn("value", forward_fill("value", limit, *keys)).dropna(
        subset=["value"]
    )


def build_month_grid(observations: DataFrame) -> DataFrame:
    """Return the month ends covered by the date range of at least one series."""
    spans = observations.groupBy("series_id").agg(
        F.last_day(F.min("date")).alias("first"),
        (month_number(F.max("date")) - month_number(F.min("date"))).alias("length"),
    )
    offsets = spans.select(
        "first", F.explode(F.sequence(F.lit(0), "length")).alias("offset")
    )
    return offsets.select(shift_month_end("first", "offset").alias("date")).distinct()


def build_macro_panel(observations: DataFrame, limit: int = FILL_LIMIT) -> DataFrame:
    """Align all series to a shared month grid, forward-filling up to ``limit`` grid dates.

    A series can be filled past its own last month, but not past the end of the grid. Each value is
    exploded to only the dates it can fill, which avoids a cross join of series and dates. The grid
    has just twelve rows per year, so it is broadcast.
    """
    fill_dates = F.collect_list("date").over(date_window().rowsBetween(0, limit))
    grid = build_month_grid(observations).withColumn("reach", fill_dates)
    candidates = (
        aggregate_monthly_values(observations)
        .filter(F.col("value").isNotNull())
        .withColumn("next_value_on", F.lead("date").over(date_window("series_id")))
        .join(F.broadcast(grid), "date")
        .withColumn("target", F.explode("reach"))
    )
    is_before_next_value = F.col("next_value_on").isNull() | (
        F.col("target") < F.col("next_value_on")
    )
    return candidates.filter(is_before_next_value).select(
        F.col("target").alias("date"),
        "series_id",
        "value",
        (F.col("target") > F.col("date")).alias("filled"),
    )


def to_wide(long_df: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and one column per series. Intended for exporting a few series."""
    return long_df.groupBy("date").agg(
        *(value_of_series(name).alias(name) for name in series_ids)
    )


def forward_fill_wide(wide_df: DataFrame, limit: int = FILL_LIMIT) -> DataFrame:
    """Forward-fill every series column of a wide panel by up to ``limit`` rows."""
    return wide_df.withColumns(
        {
            name: forward_fill(_quote_identifier(name), limit)
            for name in wide_df.columns
            if name != "date"
        }
    )


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide panel to ``date, series_id, value``, dropping null values."""
    return wide_df.unpivot("date", None, "series_id", "value").dropna(subset=["value"])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
