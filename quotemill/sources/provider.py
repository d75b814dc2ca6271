"""Transform raw market data provider responses into bars, profiles and a download log."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.defaults import BARS_START, BENCHMARK, MAX_ATTEMPTS
from quotemill.errors import InputError
from quotemill.operators.dedupe import keep_first
from quotemill.operators.increments import get_high_water_marks, new_bars, past_marks
from quotemill.operators.joins import fits_broadcast, lookup_join, with_size_stats
from quotemill.operators.normalize import (
    records_to_bars,
    keyed_records,
    get_latest_records,
    cast_quotes,
)
from quotemill.schemas import BAR_FIELDS
from quotemill.sources.inputs import Inputs
from quotemill.sources.records import explode_records, cell

SUCCESS_CODE = "0"

# Uniquely identifies a request within a request kind.
_REQUEST_KEY = ["run_id", "code"]


def succeeded() -> Column:
    """Return whether an attempt succeeded. A null error code indicates a client-side failure."""
    return F.col("error_code").eqNullSafe(SUCCESS_CODE)


def record_count() -> Column:
    return F.coalesce(F.array_size("records"), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class ProviderFeed:
    """Raw request attempts from all download runs, filtered by a watchlist.

    A request is identified by run, code and kind. Its response is the first successful attempt
    within ``max_attempts``, if any. Runs with no successful benchmark bar request are skipped,
    because without the benchmark there is no trading calendar to validate the stocks against.

    The data can be heavily skewed by run, code or repeated attempt, so attempts are first reduced
    to one row per request, and requests are joined to runs and the watchlist only via lookup joins.
    """

    responses: DataFrame
    watchlist: DataFrame
    benchmark: str = BENCHMARK
    max_attempts: int = MAX_ATTEMPTS

    @classmethod
    def from_inputs(
        cls, spark: SparkSession, inputs: Inputs, benchmark: str = BENCHMARK
    ) -> Self:
        responses_df = inputs.read(spark, "provider_responses")
        return cls(responses_df, inputs.read(spark, "watchlist"), benchmark)

    def require_usable_run(self) -> None:
        if self._benchmark_answers().isEmpty():
            raise InputError(
                f"No download run has bars of the benchmark {self.benchmark}."
            )

    def bar_records(self, end: date, start: date = BARS_START) -> DataFrame:
        """Return typed records from ``start`` through ``end``, with duplicates and provenance."""
        return cast_quotes(self.keyed_records(end, start)).drop("seq")

    def bars(self, end: date, start: date = BARS_START) -> DataFrame:
        """Return one bar per code and date, taken from the latest run that contains it."""
        return records_to_bars(get_latest_records(self.keyed_records(end, start)))

    def keyed_records(self, end: date, start: date = BARS_START) -> DataFrame:
        """Return ``bar_records`` with numbers still as strings and ``seq`` to order by recency."""
        successful_df = self._attempts("bars").filter(succeeded())
        # Run the lookup joins on the keys alone so that the records are shuffled only once.
        request_keys_df = self._counted(
            successful_df.select(_REQUEST_KEY).distinct(), with_benchmark=True
        )
        responses_df = keep_first(successful_df, _REQUEST_KEY, "attempt").join(
            request_keys_df, _REQUEST_KEY
        )
        return _extract_bar_records(responses_df, start, end).drop("attempt")

    def new_bars(
        self, stored_df: DataFrame, end: date, start: date = BARS_START
    ) -> DataFrame:
        """Return the ``bars`` dated after their code's latest date in ``stored_df``.

        Each download contains the full history. If the high-water marks can be broadcast, that
        history is filtered out during the scan and only new records are joined to their requests.
        """
        marks_df = with_size_stats(get_high_water_marks(stored_df, "code"))
        if not fits_broadcast(marks_df):
            return new_bars(self.keyed_records(end, start), stored_df)
        successful_df = self._attempts("bars").filter(succeeded())
        first_success_df = successful_df.groupBy(_REQUEST_KEY).agg(
            F.min("attempt").alias("attempt")
        )
        requests_df = self._counted(first_success_df, with_benchmark=True)
        requests_df = requests_df.withColumnRenamed("code", "request_code")
        new_df = past_marks(
            _extract_bar_records(successful_df, start, end), F.broadcast(marks_df)
        )
        # Deduplicate redelivered rows first so that no request becomes a hot key in the join.
        return records_to_bars(
            get_latest_records(new_df.distinct().join(requests_df, requests_df.columns))
        )

    def download_log(self) -> DataFrame:
        """Return the status, attempt count and record count of each stock's bar request."""
        attempts_df = self._attempts("bars").filter(F.col("code") != self.benchmark)
        successful_attempt = F.when(succeeded(), F.col("attempt"))
        error = F.concat_ws(": ", "error_code", F.coalesce("error_msg", F.lit("")))
        requests_df = attempts_df.groupBy(_REQUEST_KEY).agg(
            F.min(successful_attempt).alias("answered_at"),
            F.min_by(record_count(), successful_attempt).alias("n_records"),
            F.max("attempt").alias("last_attempt"),
            F.max_by(error, "attempt").alias("last_error"),
        )
        success = F.when(F.col("answered_at").isNotNull(), "success")
        return self._counted(requests_df).select(
            "run_id",
            "code",
            success.otherwise("failed").alias("status"),
            F.coalesce("answered_at", "last_attempt").alias("attempts"),
            F.coalesce("n_records", F.lit(0)).alias("n_rows"),
            success.otherwise(F.col("last_error")).alias("message"),
        )

    def lookups(self) -> DataFrame:
        """Return the 'basic' and 'industry' responses, with fields from their first record."""
        fields = ("code_name", "ipoDate", "industry")
        successful_df = (
            self._attempts("basic", "industry")
            .filter(succeeded())
            .withColumns({field: cell(F.get("records", 0), field) for field in fields})
            .select(
                *_REQUEST_KEY,
                "kind",
                "attempt",
                record_count().alias("n_records"),
                *fields,
            )
        )
        return self._in_usable_runs(
            keep_first(successful_df, [*_REQUEST_KEY, "kind"], "attempt")
        )

    def profiles(self) -> DataFrame:
        """Return a raw profile per watchlist code.

        Values come from the first record of the code's latest 'basic' and 'industry' responses.
        """

        def get_latest_value(kind: str, field: str) -> Column:
            return F.max_by(field, F.when(F.col("kind") == kind, F.col("run_id")))

        by_code = self.lookups().groupBy("code")
        latest_df = by_code.agg(
            get_latest_value("basic", "code_name").alias("code_name"),
            get_latest_value("basic", "ipoDate").alias("ipo_date"),
            get_latest_value("industry", "industry").alias("industry"),
        )
        profiles_df = (
            self.watchlist.select("code").distinct().join(latest_df, "code", "left")
        )
        # The provider does not supply a reliable market value.
        return profiles_df.withColumn(
            "latest_total_market_value", F.lit(None).cast("string")
        )

    def _attempts(self, *kinds: str) -> DataFrame:
        is_within_limit = F.col("attempt") <= self.max_attempts
        return self.responses.filter(is_within_limit & F.col("kind").isin(*kinds))

    def _benchmark_answers(self) -> DataFrame:
        return self._attempts("bars").filter(
            succeeded() & (F.col("code") == self.benchmark)
        )

    def _in_usable_runs(self, requests_df: DataFrame) -> DataFrame:
        usable_runs_df = with_size_stats(
            self._benchmark_answers().select("run_id").distinct()
        )
        return lookup_join(requests_df, usable_runs_df, ["run_id"], spread_by="code")

    def _counted(
        self, requests_df: DataFrame, with_benchmark: bool = False
    ) -> DataFrame:
        """Filter requests to usable runs and watchlist codes."""
        codes_df = self.watchlist.select("code")
        if with_benchmark:
            codes_df = codes_df.union(self._benchmark_answers().select("code"))
        usable_df = self._in_usable_runs(requests_df)
        return lookup_join(
            usable_df,
            with_size_stats(codes_df.distinct()),
            ["code"],
            spread_by="run_id",
        )


def _extract_bar_records(attempts_df: DataFrame, start: date, end: date) -> DataFrame:
    request_code = F.col("code").alias("request_code")
    record_sets_df = attempts_df.select(
        "run_id", request_code, "attempt", "field_names", "records"
    )
    return (
        keyed_records(explode_records(record_sets_df, BAR_FIELDS))
        .filter(F.col("date").between(start, end))
        .withColumn("seq", F.struct("run_id", "request_code", "record_no"))
    )
