"""Streaming aggregations that upsert their updated rows into a stored table.

There is no watermark, because late data must count no matter how late it arrives. State is one small
row per minute, hour or country, never per event. Read a result with ``LiveTable(spark, output).rows()``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, window
from pyspark.sql.streaming import StreamingQuery

from ladderflow.functions.measures import (
    AVERAGE_ERROR,
    ERROR_MIN_MAX,
    MEDIUM_ERROR_THRESHOLD,
    PREDICTION_COUNT,
)
from ladderflow.functions.numbers import rounded_mean, score_sum
from ladderflow.models.base import Model
from ladderflow.models.linear import (
    EMPTY_FACTOR,
    factors_by,
    fit_from_factor,
    merge_factors,
    factor_row_count,
)
from ladderflow.models.registry import ModelRegistry
from ladderflow.operators.frames import aliased_columns
from ladderflow.operators.scoring import get_valid_messages
from ladderflow.reports.traffic import summarize_quality_by_hour
from ladderflow.reports.views import compute_prediction_trend
from ladderflow.schema import FEATURES, POSITION_COLUMNS, SCORE_COLUMNS
from ladderflow.session import session_setting
from ladderflow.streaming.live_tables import WITHDRAWN, LiveTable
from ladderflow.streaming.queries import start_query


def track_prediction_trend(
    messages: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Score messages and maintain prediction counts and averages per minute of Kafka timestamp."""
    trend_df = compute_prediction_trend(
        get_valid_messages(messages, model), "kafka_timestamp"
    )
    return _start_aggregate_upsert(trend_df, ["prediction_minute"], output, every)


def track_event_quality(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Validate messages and maintain a summary of the results per hour of Kafka timestamp."""
    return _start_aggregate_upsert(
        summarize_quality_by_hour(messages), ["event_hour"], output, every
    )


def track_latest_scores(
    messages: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest prediction per country and year. An older message never overwrites it."""
    keys = ["country", "source_year"]
    latest_record = F.max(
        struct("kafka_timestamp", *POSITION_COLUMNS, *SCORE_COLUMNS)
    ).alias("newest")
    latest_df = (
        get_valid_messages(messages, model)
        .groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "newest.*")
    )
    return _start_aggregate_upsert(
        latest_df.selectExpr(
            *keys, *POSITION_COLUMNS, "kafka_timestamp", *SCORE_COLUMNS
        ),
        keys,
        output,
        every,
    )


def track_error_alerts(
    facts: DataFrame,
    output: str,
    every: str | None = None,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain alerts for the sliding windows whose mean error exceeds ``MEDIUM_ERROR_THRESHOLD``.

    An alert is retracted when later facts bring its window's mean back within the threshold.
    """
    agg_exprs = {
        **PREDICTION_COUNT,
        "high_error_predictions": f"count_if(prediction_error > {MEDIUM_ERROR_THRESHOLD})",
        **AVERAGE_ERROR,
        WITHDRAWN: f"{score_sum('prediction_error')} <= {MEDIUM_ERROR_THRESHOLD} * count(*)",
    }
    windowed_df = facts.groupBy(window("prediction_timestamp", length, slide)).agg(
        *aliased_columns(agg_exprs)
    )
    alerts_df = windowed_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *agg_exprs
    )
    return _start_aggregate_upsert(alerts_df, ["window_start"], output, every)


def start_country_summary_stream(
    facts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per country id. Read them with :func:`read_country_summary`."""
    sum_exprs = {f"sum_{score}": score_sum(score) for score in SCORE_COLUMNS}
    totals_df = facts.groupBy("country_id").agg(
        *aliased_columns(PREDICTION_COUNT | sum_exprs | ERROR_MIN_MAX)
    )
    return _start_aggregate_upsert(totals_df, ["country_id"], output, every)


def read_country_summary(countries: DataFrame, output: str) -> DataFrame:
    """Return the prediction count, mean scores and mean, min and max error per country name.

    The country dimension is joined at read time to support late-arriving dimension rows.
    """
    agg_exprs = {
        "total_predictions": "sum(total_predictions)",
        **{
            f"avg_{score}": rounded_mean(f"sum(sum_{score})", "sum(total_predictions)")
            for score in SCORE_COLUMNS
        },
        "min_prediction_error": "min(min_prediction_error)",
        "max_prediction_error": "max(max_prediction_error)",
    }
    joined_df = (
        LiveTable(countries.sparkSession, output).rows().join(countries, "country_id")
    )
    return joined_df.groupBy("country_name").agg(*aliased_columns(agg_exprs))


def start_linear_fit_stream(
    facts: DataFrame, model_location: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally fit a least-squares model to all facts so far, saving it after each micro-batch.

    The only state is the 8 x 8 factor matrix of those facts, which is saved with each model.
    """
    registry = ModelRegistry(facts.sparkSession, model_location)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        saved_state = registry.snapshot().state
        if saved_state.get("batch_id") == batch_id:
            return
        factor = merge_factors(
            saved_state.get("factor", EMPTY_FACTOR),
            *factors_by(batch_df, "actual_score").values(),
        )
        if model := fit_from_factor(factor):
            registry.save(
                model,
                factor_row_count(factor),
                factor=factor.tolist(),
                batch_id=batch_id,
            )

    return start_query(
        facts.select(*FEATURES, "actual_score"),
        update_model,
        f"{model_location}/_progress",
        every,
    )


def _start_aggregate_upsert(
    aggregate_df: DataFrame, keys: Sequence[str], output: str, every: str | None
) -> StreamingQuery:
    spark = aggregate_df.sparkSession
    table = LiveTable(spark, output)
    table.create_if_absent(dict(aggregate_df.dtypes), keys)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    # Cap shuffle partitions: each one writes state files in every micro-batch, and this state is small.
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism
    )
    with session_setting(spark, conf_key, str(num_partitions)):
        return start_query(
            aggregate_df, upsert_batch, f"{output}/_progress", every, "update"
        )
