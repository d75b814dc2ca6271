"""Recursive time-series computations, vectorised across many series."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_MATRIX_CELLS = 1 << 19

Kernel = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def map_histories(
    df: DataFrame, column: str, output_cols: Sequence[str], kernel: Kernel
) -> DataFrame:
    """Add the double columns ``output_cols``, computed from each series' history of ``column``.

    ``df`` must be unique on ``series_id`` and ``date``. The kernel receives a NaN-padded matrix
    with one column per series, in date order, and the length of each series. It returns one matrix
    of the same shape per output. A Python loop over time therefore advances many series per step.
    """

    @F.pandas_udf(", ".join(f"{name} array<double>" for name in output_cols))
    def kernel_udf(histories: pd.Series) -> pd.DataFrame:
        results = (
            _apply_kernel(kernel, batch, output_cols)
            for batch in _bucket_by_length(histories)
        )
        return pd.concat(results).sort_index()

    value_cols = [name for name in df.columns if name not in ("series_id", "date")]
    grouped = df.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("date", *value_cols))).alias("row")
    )
    computed = grouped.withColumn("result", kernel_udf(F.col("row")[column])).select(
        "*", "result.*"
    )
    exploded = computed.select("series_id", F.inline(F.arrays_zip("row", *output_cols)))
    return exploded.select("series_id", "row.*", *output_cols)


def _bucket_by_length(histories: pd.Series) -> Iterator[pd.Series]:
    """Yield batches of similar-length series whose padded matrix has a bounded size.

    This stops one very long series from inflating the padding of the others.
    """
    for length_bits, bucket in histories.groupby(
        histories.map(lambda h: len(h).bit_length())
    ):
        batch_size = max(1, _MAX_MATRIX_CELLS >> length_bits)
        for start in range(0, len(bucket), batch_size):
            yield bucket.iloc[start : start + batch_size]


def _apply_kernel(
    kernel: Kernel, histories: pd.Series, output_cols: Sequence[str]
) -> pd.DataFrame:
    lengths = histories.map(len).to_numpy()
    matrix = np.full((lengths.max(), len(lengths)), np.nan)
    for i, history in enumerate(histories):
        matrix[: len(history), i] = history
    results = {
        name: [result[:length, i] for i, length in enumerate(lengths)]
        for name, result in zip(output_cols, kernel(matrix, lengths))
    }
    return pd.DataFrame(results, index=histories.index)
