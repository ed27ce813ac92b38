"""Streaming plans. Each one processes all of its input and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.models.evaluation import load_model_weights
from ladderflow.models.registry import ModelRegistry
from ladderflow.operators.frames import aliased_columns
from ladderflow.plans.inputs import load_current_model
from ladderflow.schema import (
    COUNTRIES,
    FACTS,
    LINES,
    MESSAGES,
    POSITION_COLUMNS,
    RAW,
    TARGET,
)
from ladderflow.session import new_scratch_path
from ladderflow.sources import tables
from ladderflow.streaming import aggregates
from ladderflow.streaming.dead_letters import read_dead_letters, route_messages
from ladderflow.streaming.live_tables import LiveTable
from ladderflow.streaming.queries import await_termination
from ladderflow.streaming.unmatched import read_unmatched, start_unmatched_events_stream
from ladderflow.streaming.yearly_files import GrowingDataset, start_yearly_files_stream


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into accepted and rejected messages and return the dead letters."""
    output_path = new_scratch_path(spark, "routed")
    await_termination(
        route_messages(
            tables.replay_table(spark, data_dir, MESSAGES),
            load_current_model(spark, data_dir),
            output_path,
        )
    )
    error_columns = ("processing_status", "error_code", "error_field")
    dead_letters_df = read_dead_letters(spark, output_path)
    return dead_letters_df.selectExpr(
        *POSITION_COLUMNS,
        "kafka_timestamp",
        *error_columns,
        "length(message_value) AS value_bytes",
    )


def stream_prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic and return per-minute prediction counts and averages for the live trend chart."""
    output_path = new_scratch_path(spark, "trend")
    messages_df = tables.replay_messages(spark, data_dir)
    await_termination(
        aggregates.track_prediction_trend(
            messages_df, load_current_model(spark, data_dir), output_path
        )
    )
    return LiveTable(spark, output_path).rows()


def stream_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data quality metrics: counts by validation status and the valid event rate."""
    output_path = new_scratch_path(spark, "quality")
    await_termination(
        aggregates.track_event_quality(
            tables.replay_messages(spark, data_dir), output_path
        )
    )
    return LiveTable(spark, output_path).rows()


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each country and year."""
    output_path = new_scratch_path(spark, "latest")
    messages_df = tables.replay_messages(spark, data_dir)
    await_termination(
        aggregates.track_latest_scores(
            messages_df, load_current_model(spark, data_dir), output_path
        )
    )
    return LiveTable(spark, output_path).rows()


def stream_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-country summary, updated incrementally as facts are appended."""
    output_path = new_scratch_path(spark, "countries")
    facts_df = tables.replay_table(spark, data_dir, FACTS)
    await_termination(aggregates.start_country_summary_stream(facts_df, output_path))
    return aggregates.read_country_summary(
        tables.read_table(spark, data_dir, COUNTRIES), output_path
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute sliding windows whose mean prediction error is in the high error band."""
    output_path = new_scratch_path(spark, "alerts")
    await_termination(
        aggregates.track_error_alerts(
            tables.replay_table(spark, data_dir, FACTS), output_path
        )
    )
    return LiveTable(spark, output_path).rows()


def stream_unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VALID events with no matching prediction within one minute."""
    output_path = new_scratch_path(spark, "unmatched")
    raw_df, facts_df = (
        tables.replay_table(spark, data_dir, table) for table in (RAW, FACTS)
    )
    await_termination(start_unmatched_events_stream(raw_df, facts_df, output_path))
    return read_unmatched(spark, output_path)


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a linear model after each micro-batch of facts and return its final weights."""
    registry_path = new_scratch_path(spark, "model")
    input_path, files_per_batch = tables.prepare_micro_batches(
        spark, data_dir, FACTS, 2
    )
    await_termination(
        aggregates.start_linear_fit_stream(
            tables.stream_folder(spark, input_path, FACTS, files_per_batch),
            registry_path,
        )
    )
    return load_model_weights(ModelRegistry(spark, registry_path)).drop("term_no")


def stream_new_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly files in two batches and return the row count and mean score per year and country."""
    base_path = new_scratch_path(spark, "arrivals")
    input_path = tables.get_table_path(base_path, LINES)
    dataset = GrowingDataset(spark, f"{base_path}/dataset")
    for batch_df in tables.split_into_two_deliveries(
        tables.read_table(spark, data_dir, LINES), ["file_path"]
    ):
        tables.deliver_batch(batch_df, input_path)
        await_termination(start_yearly_files_stream(input_path, dataset))
    agg_exprs = {"observations": "count(*)", "avg_actual_score": f"avg({TARGET})"}
    return (
        dataset.observations()
        .groupBy("year", "country")
        .agg(*aliased_columns(agg_exprs))
    )
