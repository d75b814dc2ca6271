"""Spark session setup, shared scratch storage and concurrent actions."""

import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.files import TemporaryFolder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state can exceed executor memory when lateness is unbounded.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load generates more classes than the default cache holds, so every batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope: ContextVar[ExitStack | None] = ContextVar("staging scope", default=None)


def session_builder(app_name: str = "quotemill") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not root:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
        root = spark_context.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are retained for inspection."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for intermediate files.

    It is deleted when the enclosing ``staging_scope`` exits, or at application exit without one.
    """
    return f"{_get_temp_folder(spark).location}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This avoids recomputation, truncates the lineage and lets the data survive executor loss.
    The files have the same lifetime as a path from ``new_temp_path``.
    """
    return _materialize_in(_get_temp_folder(rows.sparkSession), rows)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` repeatedly until the ``until`` predicate is true.

    Each iteration is materialized, and its files are deleted as soon as the next one is written.
    """
    folder = _get_temp_folder(rows.sparkSession)
    rows = _materialize_in(folder, rows)
    while not until(rows):
        previous_folder = folder
        folder = _get_temp_folder(rows.sparkSession)
        rows = _materialize_in(folder, step(rows))
        previous_folder.remove()
    return rows


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the temporary files of a block or decorated job when it exits.

    This keeps them from accumulating in a long-running session.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on its source files. No job is triggered."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(df: DataFrame, bytes_per_core: int = 256 << 20) -> DataFrame:
    """Repartition a small scan across all cores. A large scan is returned unchanged.

    Payloads and files compress so well that one Parquet row group can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) <= num_cores * bytes_per_core
    return df.repartition(num_cores) if is_small else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _get_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


def _materialize_in(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.location}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
