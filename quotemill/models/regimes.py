"""Infer persistent policy regimes with a hidden Markov model of each rate's monthly changes.

Classifying by the sign of the change alone lets a one-month pause end a hiking cycle and one basis
point of noise start one. Here each month's move (down, flat or up) is an observation emitted by a
persistent hidden regime. Transition and emission probabilities are fitted separately for each rate.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.models.histories import map_histories
from quotemill.operators.pairs import CYCLE, filter_pairs_by_kind
from quotemill.operators.windows import date_window, with_run_id
from quotemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(ConvergenceError.__module__)

REGIMES = ("easing", "holding", "tightening")

# Pseudocounts (in months) added to every series. They identify the regimes and regularize short
# series. Rows are regimes; columns are the next regime, or the observed move: down, flat, up.
_TRANSITION_PRIOR = np.array([[18.0, 1.5, 0.5], [1.0, 18.0, 1.0], [0.5, 1.5, 18.0]])
_MOVE_PRIOR = np.array([[12.0, 7.8, 0.2], [0.5, 39.0, 0.5], [0.2, 7.8, 12.0]])
_FIRST_REGIME = np.array([0.25, 0.5, 0.25])

# Changes below this fraction of a rate's typical step are treated as flat.
_DEAD_BAND = 0.25
# Winsorize this many of a rate's largest changes to the next largest, as they may be bad data.
_DISTRUSTED = 2
# A fit has converged when no expected count changes by more than this many months.
_TOLERANCE = 1e-4
_MAX_EM_STEPS = 5_000


def select_policy_rates(macro: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows of every series that is ``series_a`` in a pair of kind 'cycle'."""
    policy_series_ids = (
        filter_pairs_by_kind(pairs, CYCLE)
        .select(F.col("series_a").alias("series_id"))
        .distinct()
    )
    return macro.join(policy_series_ids, "series_id", "left_semi")


def infer_hidden_regimes(rates: DataFrame) -> DataFrame:
    """Return the most likely ``regime``, its probability and run ID per rate and non-null month.

    Run IDs (``spell``) start at 1. Each month's estimate uses the full history, so the result is
    retrospective and is not a forecast.
    """
    rate = F.col("value")
    changes = rates.dropna(subset=["value"]).select(
        "series_id",
        "date",
        rate.alias("rate"),
        (rate - F.lag(rate).over(date_window("series_id"))).alias("rate_diff"),
    )
    decoded = map_histories(
        changes, "rate_diff", ["regime", "probability"], _fit_and_decode
    )
    labeled = decoded.withColumn(
        "regime", F.get(F.lit(list(REGIMES)), F.col("regime").cast("int"))
    )
    return with_run_id(labeled, ["series_id"], "regime", "spell")


def _smooth_spikes(changes: np.ndarray) -> np.ndarray:
    """Where the next month mostly reverses a change, split the net change evenly between the two."""
    changes = changes.copy()
    for current, following in zip(changes, changes[1:]):
        net = current + following
        is_spike = 2 * np.abs(net) < np.minimum(np.abs(current), np.abs(following))
        current[is_spike] = following[is_spike] = net[is_spike] / 2
    return changes


def _one_hot_encode_changes(changes: np.ndarray) -> np.ndarray:
    """One-hot encode changes with shape (month, series, direction). NaN encodes as all zeros."""
    changes = _smooth_spikes(changes)
    magnitudes = np.sort(np.nan_to_num(np.abs(changes)), axis=0)
    magnitudes = np.minimum(
        magnitudes, magnitudes[max(len(magnitudes) - 1 - _DISTRUSTED, 0)]
    )
    # The typical step is the magnitude-weighted median, which is robust to many tiny changes.
    cumulative = magnitudes.cumsum(axis=0)
    typical_step = magnitudes[
        (cumulative >= cumulative[-1] / 2).argmax(axis=0),
        np.arange(magnitudes.shape[1]),
    ]
    direction = np.sign(changes) * (np.abs(changes) > _DEAD_BAND * typical_step)
    return (direction[..., None] == np.array([-1, 0, 1])).astype(float)


def _fit_and_decode(changes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Fit with Baum-Welch and return each month's most likely regime and its probability.

    Each series stops updating once it converges, so its result does not depend on the others.
    """
    observations = _one_hot_encode_changes(changes)
    valid_mask = (np.arange(len(changes))[:, None] < lengths)[..., None]
    posterior = np.empty_like(observations)
    counts = np.zeros((2, len(lengths), 3, 3))
    active = np.arange(len(lengths))
    for _ in range(_MAX_EM_STEPS):
        prev_counts = counts[:, active]
        step_result = _em_step(
            observations[:, active], valid_mask[:, active], *prev_counts
        )
        posterior[:, active], counts[:, active] = step_result
        active = active[
            np.abs(counts[:, active] - prev_counts).max(axis=(0, 2, 3)) > _TOLERANCE
        ]
        if not len(active):
            return [posterior.argmax(axis=2).astype(float), posterior.max(axis=2)]
    raise ConvergenceError(
        f"{len(active)} regime models did not settle in {_MAX_EM_STEPS} steps."
    )


def _em_step(
    observations: np.ndarray,
    valid_mask: np.ndarray,
    transition_counts: np.ndarray,
    emission_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the monthly regime posteriors and the new expected transition and emission counts."""
    transition = _normalize_weights(transition_counts + _TRANSITION_PRIOR)
    unobserved = 1 - observations.sum(axis=2, keepdims=True)
    likelihood = (
        np.einsum(
            "tsm,srm->tsr",
            observations,
            _normalize_weights(emission_counts + _MOVE_PRIOR),
        )
        + unobserved
    )
    alpha, beta = _forward_backward(transition, likelihood)
    posterior = _normalize_weights(alpha * beta)
    weighted_beta = (likelihood * beta)[1:]
    scale = np.einsum("tsr,srq,tsq->ts", alpha[:-1], transition, weighted_beta)[
        ..., None
    ]
    transition_counts = (
        np.einsum("tsr,tsq->srq", alpha[:-1], weighted_beta * valid_mask[1:] / scale)
        * transition
    )
    return posterior, np.stack(
        [transition_counts, np.einsum("tsr,tsm->srm", posterior, observations)]
    )


def _forward_backward(
    transition: np.ndarray, likelihood: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled forward and backward probabilities for each month and regime."""
    alpha = _normalize_weights(likelihood * _FIRST_REGIME)
    beta = np.ones_like(likelihood)
    for t in range(1, len(likelihood)):
        alpha[t] = _normalize_weights(
            np.einsum("sr,srq->sq", alpha[t - 1], transition) * likelihood[t]
        )
    for t in range(len(likelihood) - 1, 0, -1):
        beta[t - 1] = _normalize_weights(
            np.einsum("srq,sq->sr", transition, likelihood[t] * beta[t])
        )
    return alpha, beta


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
