"""Outlier-robust linear regression using Huber loss with a fixed threshold.

MLlib's Huber loss estimates a scale along with the weights, which changes the effective threshold.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ladderflow.functions.literals import sql_double
from ladderflow.functions.measures import MEDIUM_ERROR_THRESHOLD
from ladderflow.models.linear import (
    FACTOR_SCALE,
    EMPTY_FACTOR,
    LinearModel,
    factors_by,
    fit_linear,
    solve,
)
from ladderflow.operators.frames import with_derived_columns
from ladderflow.schema import FEATURES
from ladderflow.session import run_concurrently


@dataclass(frozen=True)
class RobustFit:
    """The fitted model, its mean loss over ``row_count`` rows, and the number of passes over the data."""

    model: LinearModel
    mean_loss: float
    row_count: int
    passes: int


@dataclass(frozen=True)
class _IterationStats:
    """Statistics from one pass at the given weights: the loss and the R factors of the reweighted rows."""

    weights: np.ndarray
    row_count: int
    loss: float
    inliers: np.ndarray
    outliers: np.ndarray

    @property
    def descent(self) -> np.ndarray:
        """The negative gradient of the loss."""
        stacked_factors = np.vstack([self.inliers, self.outliers]) / FACTOR_SCALE
        return stacked_factors[:, :-1].T @ self._misses(stacked_factors)

    def step(self, damping: float) -> np.ndarray:
        """Compute the update: near a Newton step at low damping, and an IRLS step (guaranteed descent) at 1."""
        design_matrix = np.vstack([self.inliers, self.outliers * damping**0.5])[:, :-1]
        return solve(
            design_matrix,
            self._misses(np.vstack([self.inliers, self.outliers / damping**0.5])),
        )

    def _misses(self, factor: np.ndarray) -> np.ndarray:
        return factor[:, -1] - factor[:, :-1] @ self.weights


def fit_huber(
    df: DataFrame,
    target: str,
    threshold: float = float(MEDIUM_ERROR_THRESHOLD),
    tolerance: float = 1e-12,
    max_passes: int = 200,
) -> RobustFit | None:
    """Minimize the Huber loss, quadratic up to ``threshold`` and linear beyond; return None for empty input.

    Starts from the least-squares fit and computes one damped Newton step per pass over the data.
    Converges when the next step is predicted to reduce the mean loss by less than ``tolerance``.
    """
    train_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in (*FEATURES, target))
    )
    initial_model = fit_linear(train_df, target)
    if initial_model is None:
        return None
    best = _compute_iteration_stats(
        train_df, target, np.array(list(initial_model.weights.values())), threshold
    )
    damping = 0.01
    for num_passes in range(2, max_passes + 1):
        step = best.step(damping)
        if step @ best.descent <= tolerance * best.row_count:
            return RobustFit(
                LinearModel.from_weights(best.weights),
                best.loss / best.row_count,
                best.row_count,
                num_passes,
            )
        candidate = _compute_iteration_stats(
            train_df, target, best.weights + step, threshold
        )
        if candidate.loss < best.loss or damping == 1:
            best, damping = candidate, damping / 4
        else:
            damping = min(1, damping * 10)
    raise ArithmeticError(f"the robust fit did not converge in {max_passes} passes")


def _compute_iteration_stats(
    train_df: DataFrame, target: str, weights: np.ndarray, threshold: float
) -> _IterationStats:
    threshold_sql = sql_double(threshold)
    weighted = with_derived_columns(
        train_df,
        {"miss": f"abs({target} - {LinearModel.from_weights(weights).formula()})"},
        {
            "is_outlier": f"miss > {threshold_sql}",
            "weight": f"{threshold_sql} / greatest(miss, {threshold_sql})",
            "loss": f"if(miss > {threshold_sql}, {threshold_sql} * (miss - {threshold_sql} / 2), miss * miss / 2)",
        },
    )
    (row_count, loss), factors = run_concurrently(
        train_df.sparkSession,
        weighted.agg(count("*"), F.sum("loss")).first,
        partial(factors_by, weighted, target, "int(is_outlier)", "weight"),
    )
    return _IterationStats(
        weights,
        row_count,
        loss,
        inliers=factors.get(0, EMPTY_FACTOR),
        outliers=factors.get(1, EMPTY_FACTOR),
    )
