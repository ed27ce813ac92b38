"""Spark SQL expressions for the error bands and named aggregates shared by reports and streaming queries."""

from decimal import Decimal

from ladderflow.functions.numbers import (
    AVERAGE_TYPE,
    safe_divide,
    rounded_mean,
    score_sum,
    has_multiple_values,
)
from ladderflow.schema import SCORE_COLUMNS, VALID

# Error band labels, and the inclusive upper bounds of the low and medium bands.
LOW_ERROR_BAND = "Low error"
MEDIUM_ERROR_BAND = "Medium error"
HIGH_ERROR_BAND = "High error"
LOW_ERROR_THRESHOLD = Decimal("0.25")
MEDIUM_ERROR_THRESHOLD = Decimal("0.75")


def absolute_error(actual: str, predicted: str) -> str:
    """Compute the absolute difference between the actual and predicted scores."""
    return f"abs({actual} - {predicted})"


def error_band(error: str) -> str:
    """Bucket a stored prediction error into the low, medium or high band."""
    return (
        f"CASE WHEN {error} <= {LOW_ERROR_THRESHOLD} THEN '{LOW_ERROR_BAND}'"
        f" WHEN {error} <= {MEDIUM_ERROR_THRESHOLD} THEN '{MEDIUM_ERROR_BAND}' ELSE '{HIGH_ERROR_BAND}' END"
    )


def has_status(status: str) -> str:
    """Check whether an event's processing status equals ``status``."""
    return f"(processing_status = '{status}')"


def count_status(status: str) -> str:
    """Count the events in a group that have the given processing status."""
    return f"count_if({has_status(status)})"


def regression_metrics(actual: str, error: str) -> dict[str, str]:
    """Build ``mae``, ``rmse`` and ``r2`` aggregates from each row's actual value and signed error.

    ``r2`` uses the mean of the same rows as its baseline and is null if all actual values are equal.
    """
    mse = f"avg(({error}) * ({error}))"
    return {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt({mse})",
        "r2": f"if({has_multiple_values(actual)}, 1 - try_divide({mse}, var_pop({actual})), NULL)",
    }


PREDICTION_COUNT = {"total_predictions": "count(*)"}
AVERAGES = {f"avg_{score}": rounded_mean(score_sum(score)) for score in SCORE_COLUMNS}
AVERAGE_ERROR = {"avg_prediction_error": AVERAGES["avg_prediction_error"]}
ERROR_MIN_MAX = {
    "min_prediction_error": f"cast(min(prediction_error) AS {AVERAGE_TYPE})",
    "max_prediction_error": f"cast(max(prediction_error) AS {AVERAGE_TYPE})",
}
VALID_EVENT_RATE = {"valid_event_rate": safe_divide(count_status(VALID))}
