"""CSV caches of the downloads, from which a warehouse can be rebuilt offline."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BARS_START, DEFAULT_MACRO_SERIES, MACRO_START
from quotemill.errors import InputError
from quotemill.operators.monthly import forward_fill_wide, resample_month_end, to_wide
from quotemill.runtime import materialize, staging_scope
from quotemill.schemas import BAR_FIELDS
from quotemill.sources import cache_bundles as bundles
from quotemill.sources.payloads import require_observations, validate_payloads
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.csv_folder import CsvTarget

logger = logging.getLogger(__name__)

MARKET_CACHES = {
    "index_bars": bundles.INDEX_FILE,
    "stock_bars": bundles.STOCK_FILE,
    "profiles": bundles.PROFILE_FILE,
    "download_log": bundles.LOG_FILE,
}
MACRO_CACHES = {"raw": bundles.RAW_MACRO_FILE, "clean": bundles.MACRO_FILE}


@staging_scope()
def build_macro_caches(
    payloads: DataFrame,
    folder: CsvTarget,
    series_ids: Sequence[str] = DEFAULT_MACRO_SERIES,
    start: date = MACRO_START,
    end: date | None = None,
) -> None:
    """Overwrite the raw and forward-filled monthly panels, with one column per listed series."""
    parsed_payloads = validate_payloads(
        payloads.filter(F.col("series_id").isin(*series_ids))
    )
    monthly_df = resample_month_end(require_observations(parsed_payloads, start, end))
    raw_panel = materialize(to_wide(monthly_df, series_ids))
    panels = {"raw": raw_panel, "clean": forward_fill_wide(raw_panel)}
    folder.publish(
        {MACRO_CACHES[name]: df.orderBy("date") for name, df in panels.items()}
    )


@staging_scope()
def build_market_caches(
    feed: ProviderFeed, folder: CsvTarget, end: date, start: date = BARS_START
) -> bool:
    """Overwrite the four market caches and return True. Bars are written in download order.

    If no run contains the benchmark, leave the existing caches unchanged and return False.
    """
    try:
        feed.require_usable_run()
    except InputError as error:
        logger.warning("The market caches are left as they are. %s", error)
        return False
    records = materialize(feed.bar_records(end, start)).orderBy(
        "run_id", "request_code", "record_no"
    )
    is_index = F.col("request_code") == feed.benchmark
    folder.publish(
        {
            bundles.INDEX_FILE: records.filter(is_index).select(*BAR_FIELDS),
            bundles.STOCK_FILE: records.filter(~is_index).select(*BAR_FIELDS),
            bundles.PROFILE_FILE: feed.profiles().toDF(*bundles.PROFILE_FIELDS),
            bundles.LOG_FILE: feed.download_log()
            .drop("run_id")
            .toDF(*bundles.LOG_FIELDS),
        }
    )
    return True


def summarize_market_caches(folder: CsvTarget) -> DataFrame:
    """Read each market cache and return its row, column and distinct code counts.

    Raises an error if a cache has never been written.
    """

    def summarize_cache(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("cache_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count_distinct("code").alias("n_codes"),
        )

    summaries = (
        summarize_cache(name, folder.read(file)) for name, file in MARKET_CACHES.items()
    )
    return reduce(DataFrame.unionByName, summaries)
