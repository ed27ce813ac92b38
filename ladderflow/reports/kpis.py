"""Model quality KPIs and rankings.

``facts`` is the fact table and ``detail`` is the output of :func:`ladderflow.reports.views.predictions_detail`.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from ladderflow.functions.measures import (
    AVERAGE_ERROR,
    AVERAGES,
    ERROR_MIN_MAX,
    PREDICTION_COUNT,
)
from ladderflow.operators.frames import aliased_columns
from ladderflow.reports.views import event_quality, joined_predictions, get_top_k_rows
from ladderflow.schema import SCORE_COLUMNS
from ladderflow.sources.warehouse import StarSchema


def compute_average_error(facts: DataFrame) -> DataFrame:
    """Return one row with the mean stored prediction error across all facts."""
    return facts.agg(
        *aliased_columns({"average_prediction_error": AVERAGES["avg_prediction_error"]})
    )


def summarize_volume_by_country(detail: DataFrame) -> DataFrame:
    """Return the prediction count, mean scores and mean error per country, by descending count and then error."""
    summary = detail.groupBy("country_name").agg(
        *aliased_columns(PREDICTION_COUNT | AVERAGES)
    )
    return summary.orderBy(
        desc("total_predictions"), desc("avg_prediction_error"), "country_name"
    )


def get_predicted_vs_actual(detail: DataFrame) -> DataFrame:
    """Return the predicted and actual score of every prediction, newest first."""
    scores = detail.selectExpr(
        "prediction_id",
        "country_name",
        "source_year",
        *SCORE_COLUMNS,
        "prediction_timestamp",
    )
    return scores.orderBy(desc("prediction_timestamp"), desc("prediction_id"))


def processing_status(raw: DataFrame) -> DataFrame:
    """Return the event count and percentage per processing status, most frequent first."""
    return event_quality(raw).orderBy(desc("total_events"), "processing_status")


def error_by_year(facts: DataFrame) -> DataFrame:
    """Return the prediction count and the mean, min and max error per source year, ordered by year."""
    return (
        facts.groupBy("source_year")
        .agg(*aliased_columns(PREDICTION_COUNT | AVERAGE_ERROR | ERROR_MIN_MAX))
        .orderBy("source_year")
    )


def top_errors(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the ``k`` predictions with the largest error, breaking ties by lowest prediction id."""
    top_rows = get_top_k_rows(
        star, joined_predictions, [desc("prediction_error"), asc("prediction_id")], k
    )
    return top_rows.selectExpr(
        "prediction_id",
        "raw_event_id",
        "country_name",
        "source_year",
        *SCORE_COLUMNS,
        "prediction_timestamp",
    )


def get_top_errors_per_country(detail: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` predictions with the largest error in each country.

    Spark also applies the rank limit before the shuffle, so even a skewed country shuffles only
    ``k`` rows per task.
    """
    error_window = Window.partitionBy("country_name").orderBy(
        desc("prediction_error"), "prediction_id"
    )
    ranked = detail.withColumn("error_rank", row_number().over(error_window)).filter(
        f"error_rank <= {k}"
    )
    return ranked.selectExpr(
        "country_name", "error_rank", "prediction_id", "source_year", *SCORE_COLUMNS
    )


def get_top_countries(detail: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` countries with the most predictions, breaking ties by name."""
    country_counts = detail.groupBy("country_name").agg(
        *aliased_columns(PREDICTION_COUNT)
    )
    return country_counts.orderBy(desc("total_predictions"), "country_name").limit(k)


def get_top_countries_with_error(detail: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` countries by prediction count with their mean error, breaking ties by highest error."""
    return (
        summarize_volume_by_country(detail)
        .limit(k)
        .select("country_name", "total_predictions", "avg_prediction_error")
    )


def get_latest_predictions(star: StarSchema, k: int = 15) -> DataFrame:
    """Return the ``k`` most recently loaded predictions with their raw event id and status."""
    latest = get_top_k_rows(star, joined_predictions, [desc("prediction_id")], k)
    return latest.selectExpr(
        "prediction_id",
        "raw_event_id",
        "country_name",
        "source_year",
        "processing_status",
        "prediction_error",
    )


def count_by_error_band(detail: DataFrame) -> DataFrame:
    """Count predictions per error band, ordered by descending count."""
    return (
        detail.groupBy("error_band")
        .agg(*aliased_columns(PREDICTION_COUNT))
        .orderBy(desc("total_predictions"), "error_band")
    )


def compute_score_extent(detail: DataFrame) -> DataFrame:
    """Return one row with the min and max across actual and predicted scores, for the scatter plot's diagonal."""
    return detail.selectExpr(
        "min(least(actual_score, predicted_score)) AS min_score",
        "max(greatest(actual_score, predicted_score)) AS max_score",
    )


def compute_score_density(
    detail: DataFrame, bin_width: Decimal = Decimal("0.1")
) -> DataFrame:
    """Bin actual and predicted scores into a 2D grid and count predictions per cell and error band."""
    if bin_width <= 0:
        raise ValueError(f"the cell width must be positive, not {bin_width}")
    scale = max(0, -bin_width.as_tuple().exponent)

    def floor_to_bin(column: str) -> str:
        return f"cast({column} - pmod({column}, {bin_width:f}) AS decimal({4 + scale},{scale}))"

    bin_columns = aliased_columns(
        {
            "actual_cell": floor_to_bin("actual_score"),
            "predicted_cell": floor_to_bin("predicted_score"),
        }
    )
    return detail.groupBy(*bin_columns, "error_band").agg(
        *aliased_columns(PREDICTION_COUNT)
    )
