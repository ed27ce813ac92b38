"""Warehouse views as DataFrames: joined predictions and dashboard summaries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from ladderflow.functions.measures import (
    AVERAGES,
    ERROR_MIN_MAX,
    PREDICTION_COUNT,
    absolute_error,
    error_band,
)
from ladderflow.functions.times import truncate_to_minute
from ladderflow.operators.frames import with_derived_columns, aliased_columns
from ladderflow.operators.lookup import join_dimension
from ladderflow.reports.view_definitions import PREDICTION_COLUMNS, RAW_EVENT_COLUMNS
from ladderflow.schema import COUNTRIES, DATES, FACTS, RAW
from ladderflow.sources.warehouse import StarSchema

_EXTRA_CANDIDATE_FACTS = 30


def build_raw_event_view(raw: DataFrame) -> DataFrame:
    """Return all raw events, with the status columns first and the large payload columns last."""
    return raw.select(*RAW_EVENT_COLUMNS)


def joined_predictions(star: StarSchema) -> DataFrame:
    """Join each fact to its country, date, and raw event status and payload. Orphaned facts are dropped.

    The only large join runs first, while rows are still narrow.
    """
    joined = join_dimension(
        star[FACTS].join(star[RAW], "raw_event_id"), star[COUNTRIES], "country_id"
    )
    joined = join_dimension(
        joined, star[DATES].withColumnRenamed("year_no", "prediction_year"), "date_id"
    )
    return joined.selectExpr(
        *PREDICTION_COLUMNS,
        "prediction_timestamp",
        "processing_status",
        "event_payload",
    )


def predictions_detail(star: StarSchema) -> DataFrame:
    """Return the joined predictions without the payload, adding the absolute error and error band.

    ``absolute_error`` can differ by 0.001 from the stored error, which was computed before rounding.
    """
    return joined_predictions(star).selectExpr(
        *PREDICTION_COLUMNS,
        f"{absolute_error('actual_score', 'predicted_score')} AS absolute_error",
        f"{error_band('prediction_error')} AS error_band",
        "prediction_timestamp",
        "processing_status",
    )


def get_top_k_rows(
    star: StarSchema,
    build_view: Callable[[StarSchema], DataFrame],
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of a view that joins facts to their raw events, ordered by fact columns.

    A single scan collects a few candidate facts, which are joined to raw events pruned by Parquet
    statistics, so neither large table is shuffled. Falls back to joining all facts if orphaned
    candidates leave fewer than ``k`` rows.
    """
    spark = star[FACTS].sparkSession
    candidate_limit = k + _EXTRA_CANDIDATE_FACTS
    candidates = star[FACTS].orderBy(*order_by).limit(candidate_limit).toArrow()
    candidate_events = star[RAW].filter(
        col("raw_event_id").isin(candidates["raw_event_id"].to_pylist())
    )
    joined = build_view(
        {
            **star,
            FACTS: broadcast(spark.createDataFrame(candidates, star[FACTS].schema)),
            RAW: candidate_events,
        }
    )
    top_rows = joined.orderBy(*order_by).limit(k).toArrow()
    if top_rows.num_rows == k or candidates.num_rows < candidate_limit:
        return spark.createDataFrame(top_rows, joined.schema)
    return build_view(star).orderBy(*order_by).limit(k)


def with_country_and_date(star: StarSchema) -> DataFrame:
    """Add ``country_name`` and ``full_date`` to every fact, with nulls where the dimension row is missing."""
    facts = join_dimension(
        star[FACTS],
        star[COUNTRIES].select("country_id", "country_name"),
        "country_id",
        "left",
    )
    return join_dimension(
        facts, star[DATES].select("date_id", "full_date"), "date_id", "left"
    )


def get_event_outcomes(star: StarSchema) -> DataFrame:
    """Left join every raw event to its fact, country and date, with nulls for events that have no fact."""
    return star[RAW].join(with_country_and_date(star), "raw_event_id", "left")


def event_quality(raw: DataFrame) -> DataFrame:
    """Return the event count and percentage of all events per processing status."""
    counts = raw.groupBy("processing_status").agg(
        *aliased_columns({"total_events": "count(*)"})
    )
    return counts.withColumn(
        "all_events", counts.selectExpr("sum(total_events)").scalar()
    ).selectExpr(
        "processing_status",
        "total_events",
        "cast(try_divide(100.0 * total_events, all_events) AS decimal(5,2)) AS percentage",
    )


def summarize_by_country(detail: DataFrame) -> DataFrame:
    """Return the prediction count, mean scores, and mean, min and max error per country."""
    return detail.groupBy("country_name").agg(
        *aliased_columns(PREDICTION_COUNT | AVERAGES | ERROR_MIN_MAX)
    )


def summarize_by_year(facts: DataFrame) -> DataFrame:
    """Return the prediction count, mean scores and mean error per source year."""
    return facts.groupBy("source_year").agg(
        *aliased_columns(PREDICTION_COUNT | AVERAGES)
    )


def compute_prediction_trend(
    predictions: DataFrame, timestamp_column: str = "prediction_timestamp"
) -> DataFrame:
    """Return the count, mean scores and mean error for each minute with predictions. Supports streaming input."""
    by_minute = with_derived_columns(
        predictions, {"prediction_minute": truncate_to_minute(timestamp_column)}
    ).groupBy("prediction_minute")
    return by_minute.agg(*aliased_columns(PREDICTION_COUNT | AVERAGES))


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Return one row with the overall prediction count, mean scores, and mean, min and max error."""
    return facts.agg(*aliased_columns(PREDICTION_COUNT | AVERAGES | ERROR_MIN_MAX))


def build_dashboard_views(star: StarSchema) -> dict[str, DataFrame]:
    """Return the six views that the dashboard imports, keyed by SQL view name."""
    detail = predictions_detail(star)
    return {
        "pbi_predictions_detail": detail,
        "pbi_country_summary": summarize_by_country(detail),
        "pbi_year_summary": summarize_by_year(star[FACTS]),
        "pbi_prediction_trend": compute_prediction_trend(star[FACTS]),
        "pbi_event_quality": event_quality(star[RAW]),
        "pbi_kpi_summary": kpi_summary(star[FACTS]),
    }
