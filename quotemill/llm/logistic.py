"""Sparse logistic regression in a single shuffle, by averaging models fitted on random partitions.

Nearly separable data needs hundreds of optimiser iterations, and running each as a Spark job would
be dominated by scheduling latency. Instead, each task fits a bounded-size partition to convergence
and the weights are averaged (Mann et al., "Efficient Large-Scale Distributed Training of
Conditional Maximum Entropy Models", 2009).
"""

from collections import deque
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.llm.arrays import lengths_to_segment_ids
from quotemill.runtime import register_pickle_by_value

register_pickle_by_value(ConvergenceError.__module__)

ENTRIES_PER_PARTITION = 1_000_000

_LBFGS_HISTORY_SIZE = 10
# A fit has converged when the relative loss decrease over the L-BFGS history is below this value.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 5_000


def fit_logistic(
    examples: DataFrame,
    size: int,
    l2_penalty: float,
    entries_per_partition: int = ENTRIES_PER_PARTITION,
) -> np.ndarray:
    """Fit on rows of ``label, columns, values``; return ``size`` weights followed by the intercept.

    ``l2_penalty`` scales half the squared L2 norm of the weights, which is added to each
    partition's summed loss. Rows are partitioned by ``draw``, a hash column of type long.
    """

    def fit_partition(partition: pa.Table) -> pa.Table:
        weights = _minimise_lbfgs(
            _make_loss_fn(partition, size, l2_penalty), np.zeros(size + 1)
        )
        return pa.table({"column": np.arange(size + 1), "weight": weights})

    n_entries = examples.agg(F.sum(F.size("columns") + 1)).first()[0]
    n_partitions = ceil(n_entries / entries_per_partition)
    assigned = examples.withColumn(
        "part", F.pmod("draw", F.lit(n_partitions)).cast("int")
    )
    grouped = assigned.repartitionById(n_partitions, "part").groupBy("part")
    partition_weights = grouped.applyInArrow(
        fit_partition, "column long, weight double"
    )
    mean_weights = partition_weights.groupBy("column").agg(
        F.avg("weight").alias("weight")
    )
    return mean_weights.toArrow().sort_by("column")["weight"].to_numpy()


def _make_loss_fn(partition: pa.Table, size: int, l2_penalty: float) -> Callable:
    """Return a function that computes the L2-regularised log loss and its gradient."""
    partition = partition.sort_by("draw")
    columns, values = (
        partition[name].combine_chunks() for name in ("columns", "values")
    )
    row = lengths_to_segment_ids(columns.value_lengths().to_numpy())
    label = partition["label"].to_numpy()
    column = columns.flatten().to_numpy().astype(np.intp)
    value = values.flatten().to_numpy()

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = (
            np.bincount(row, value * weights.take(column), len(label)) + weights[-1]
        )
        error = 0.5 + 0.5 * np.tanh(margin / 2) - label
        grad = np.append(
            np.bincount(column, value * error.take(row), size), error.sum()
        )
        log_loss = (np.logaddexp(0, margin) - label * margin).sum()
        return (
            log_loss + l2_penalty / 2 * weights @ weights,
            grad + l2_penalty * weights,
        )

    return loss_fn


def _minimise_lbfgs(loss_fn: Callable, weights: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_fn(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if recent_losses[0] - loss < _TOLERANCE * loss or grad @ grad < 1e-12:
            return weights
        recent_losses.append(loss)
        step = -_apply_inverse_hessian(grad, history)
        while (trial := loss_fn(weights + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        history.append((step, trial[1] - grad))
        weights, (loss, grad) = weights + step, trial
    raise ConvergenceError(f"The regression did not settle in {_MAX_ITERATIONS} steps.")


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / np.linalg.norm(grad)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad += (alpha - grad_diff @ grad / (step @ grad_diff)) * step
    return grad
