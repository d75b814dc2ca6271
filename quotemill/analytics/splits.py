"""Stock splits, inferred from unadjusted prices because no corporate actions are loaded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, JUMP_THRESHOLD
from quotemill.functions.changes import simple_return
from quotemill.operators.quality import is_one_price_bar
from quotemill.operators.windows import date_window, cumulative_window

# New shares per old share: reverse splits, then common bonus issues and forward splits.
SPLIT_RATIOS = (
    0.1,
    0.2,
    0.25,
    1 / 3,
    0.5,
    1.3,
    1.4,
    1.5,
    1.6,
    1.8,
    2.0,
    2.5,
    3.0,
    4.0,
    5.0,
    10.0,
)


def split_adjusted_prices(
    bars: DataFrame,
    benchmark: str = BENCHMARK,
    tolerance: float = 0.015,
    threshold: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Back-adjust closes to the current share basis, and set ``split_ratio`` on each split date.

    A jump in a stock's close is classified as a split if the open or close is within ``tolerance``
    of the price implied by a common split ratio, and the price is stable before and after. Bad
    ticks that revert the next day and days locked at the price limit are not treated as splits.
    """
    code_window = date_window("code")
    price = F.col("price")
    prev_price = F.col("before")
    adjacent_prices = {
        "before": F.expr("lag(price) IGNORE NULLS").over(code_window),
        "earlier": F.expr("lag(price, 2) IGNORE NULLS").over(code_window),
        "after": F.expr("lead(price) IGNORE NULLS").over(code_window),
    }

    def is_jump(start_price: Column, end_price: Column) -> Column:
        return (F.abs(simple_return(end_price, start_price)) > threshold).eqNullSafe(
            True
        )

    is_split_candidate = (
        (F.col("code") != benchmark)
        & is_jump(prev_price, price)
        & ~is_jump(F.col("earlier"), prev_price)
        & ~is_jump(price, F.col("after"))
        & ~is_one_price_bar().eqNullSafe(True)
    )
    # For an overnight jump, the open estimates the ratio best because it excludes intraday moves.
    quotes = [price, F.when(is_jump(prev_price, F.col("open")), F.col("open"))]
    ratio_errors = (
        F.struct(
            F.least(
                *(F.abs(F.log(quote * ratio / prev_price)) for quote in quotes)
            ).alias("miss"),
            F.lit(ratio).alias("ratio"),
        )
        for ratio in SPLIT_RATIOS
    )
    split_ratio = F.when(F.col("nearest.miss") <= tolerance, F.col("nearest.ratio"))
    ratio_product = F.product(F.coalesce("split_ratio", F.lit(1.0)))
    full_window = code_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bars.withColumn("price", F.when(F.col("close") > 0, F.col("close")))
        .withColumns(adjacent_prices)
        .withColumn("nearest", F.when(is_split_candidate, F.least(*ratio_errors)))
        .withColumn("split_ratio", split_ratio)
        .withColumn(
            "factor",
            ratio_product.over(cumulative_window("code"))
            / ratio_product.over(full_window),
        )
        .withColumn("adjusted_close", F.col("close") * F.col("factor"))
        .select("code", "date", "close", "split_ratio", "factor", "adjusted_close")
    )
