"""The standard report: five analyses and the rate-cycle study, written as CSV."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from quotemill.analytics.industries import seasoned_in_industry
from quotemill.analytics.macro import yield_spread
from quotemill.analytics.performance import annual_excess_return
from quotemill.analytics.prices import annual_price_volume
from quotemill.analytics.rate_cycles import cycle_detail, cycle_summary
from quotemill.analytics.risk import monthly_return_volatility
from quotemill.defaults import BENCHMARK, EXCHANGE_RATE, POLICY_RATE
from quotemill.functions.changes import CUT, HIKE
from quotemill.operators.pairs import align_single_pair
from quotemill.storage.csv_folder import CsvTarget

logger = logging.getLogger(__name__)


def write_analysis_report(
    bars_df: DataFrame,
    profiles_df: DataFrame,
    macro_df: DataFrame,
    folder: CsvTarget,
    as_of: date,
    benchmark: str = BENCHMARK,
) -> dict[str, float | None]:
    """Write all seven result sets in full and return summary metrics.

    The metrics are the row counts of the five analyses (numbered in the order below), the number
    of months in the rate-cycle study, and its mean exchange rate change per direction.
    """
    analyses = {
        "yield_spread": yield_spread(macro_df),
        "annual_price_volume": annual_price_volume(bars_df),
        "seasoned_in_industry": seasoned_in_industry(profiles_df, as_of),
        "monthly_return_volatility": monthly_return_volatility(bars_df, benchmark),
        "annual_excess_return": annual_excess_return(bars_df, profiles_df, benchmark),
    }
    detail_df = cycle_detail(align_single_pair(macro_df, POLICY_RATE, EXCHANGE_RATE))
    cycle_results = {
        "cycle_detail": detail_df.drop("pair_id").orderBy("date"),
        "cycle_summary": cycle_summary(detail_df).drop("pair_id").orderBy("cycle_type"),
    }
    row_counts = folder.publish(analyses | cycle_results)

    avg_fx_changes = dict(
        folder.read("cycle_summary").select("cycle_type", "avg_fx_change").collect()
    )
    metrics = {
        f"query{i}_rows": row_counts[name] for i, name in enumerate(analyses, start=1)
    }
    metrics["cycle_months"] = row_counts["cycle_detail"]
    metrics |= {
        f"{direction}_avg_fx_change": avg_fx_changes.get(direction)
        for direction in (HIKE, CUT)
    }
    logger.info("The report is in %s: %s.", folder.location(), metrics)
    return metrics
