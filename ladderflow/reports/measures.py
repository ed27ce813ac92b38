"""Unrounded dashboard measures for any combination of slicers.

Measures are derived from additive aggregates, so fine-grained results can be rolled up without
rescanning the predictions.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ladderflow.functions.measures import (
    HIGH_ERROR_BAND,
    LOW_ERROR_BAND,
    MEDIUM_ERROR_BAND,
    VALID_EVENT_RATE,
    PREDICTION_COUNT,
    count_status,
)
from ladderflow.functions.numbers import safe_divide, score_sum
from ladderflow.operators.frames import aliased_columns, combine_aggregates
from ladderflow.reports.views import predictions_detail
from ladderflow.schema import RAW, SCORE_COLUMNS, VALID
from ladderflow.sources.warehouse import StarSchema

_BAND_COUNTS = {
    "low_error_predictions": f"count_if(error_band = '{LOW_ERROR_BAND}')",
    "medium_error_predictions": f"count_if(error_band = '{MEDIUM_ERROR_BAND}')",
    "high_error_predictions": f"count_if(error_band = '{HIGH_ERROR_BAND}')",
}
_ADDITIVE_AGGREGATES = (
    PREDICTION_COUNT
    | {f"sum_{score}": score_sum(score) for score in SCORE_COLUMNS}
    | _BAND_COUNTS
)


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters, given as the allowed values per column. ``None`` leaves a column unfiltered."""

    source_year: Collection[int] | None = None
    country_name: Collection[str] | None = None
    error_band: Collection[str] | None = None
    processing_status: Collection[str] | None = None

    def apply(self, detail: DataFrame) -> DataFrame:
        """Return the rows that match every slicer."""
        for column, values in vars(self).items():
            if values is not None:
                detail = detail.filter(col(column).isin(list(values)))
        return detail


def compute_prediction_measures(
    detail: DataFrame, slicers: Slicers = Slicers(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, means, bias and error band counts of the filtered predictions, overall or per group."""
    return _derive_measures(
        slicers.apply(detail).groupBy(*by).agg(*aliased_columns(_ADDITIVE_AGGREGATES)),
        by,
    )


def compute_measures_cube(detail: DataFrame) -> DataFrame:
    """Compute the prediction measures for every combination of slicer values. Null means all values.

    Rows are pre-aggregated at the finest grain because the cube expands its input into 16 grouping sets.
    """
    dimensions = [slicer.name for slicer in fields(Slicers)]
    pre_aggregated = detail.groupBy(*dimensions).agg(
        *aliased_columns(_ADDITIVE_AGGREGATES)
    )
    return _derive_measures(
        pre_aggregated.cube(*dimensions).agg(
            *aliased_columns({name: f"sum({name})" for name in _ADDITIVE_AGGREGATES})
        ),
        dimensions,
    )


def compute_event_measures(raw: DataFrame) -> DataFrame:
    """Return one row with the valid and invalid event counts and the valid rate. Unfinished events count as invalid."""
    counts = {
        "valid_events": count_status(VALID),
        "invalid_events": f"count(*) - {count_status(VALID)}",
    }
    return raw.agg(*aliased_columns(counts | VALID_EVENT_RATE))


def compute_dashboard_measures(star: StarSchema) -> DataFrame:
    """Return one row with all eleven model quality and event quality measures."""
    return combine_aggregates(
        compute_prediction_measures(predictions_detail(star)),
        compute_event_measures(star[RAW]),
    )


def _derive_measures(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the measures from additive totals. A positive ``prediction_bias`` means the model overpredicts."""
    numerators = {
        "avg_prediction_error": "sum_prediction_error",
        "avg_actual_score": "sum_actual_score",
        "avg_predicted_score": "sum_predicted_score",
        "prediction_bias": "sum_predicted_score - sum_actual_score",
    }
    mean_exprs = (
        f"{safe_divide(numerator, 'total_predictions')} AS {name}"
        for name, numerator in numerators.items()
    )
    return totals.selectExpr(*keys, "total_predictions", *mean_exprs, *_BAND_COUNTS)
