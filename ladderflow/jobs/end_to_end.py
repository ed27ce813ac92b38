"""End-to-end pipelines that chain the other jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderflow.functions.measures import PREDICTION_COUNT
from ladderflow.functions.numbers import safe_divide, score_sum
from ladderflow.jobs.publish import publish_observations
from ladderflow.jobs.serve import apply_schema
from ladderflow.jobs.train import TrainingOutputs, train_model
from ladderflow.models.base import Model
from ladderflow.models.registry import ModelRegistry
from ladderflow.operators.frames import aliased_columns, combine_aggregates
from ladderflow.reports.audits import check_load_completeness
from ladderflow.reports.views import kpi_summary
from ladderflow.schema import FACTS, RAW, SCORE_COLUMNS
from ladderflow.session import new_scratch_path
from ladderflow.sources.database import Database
from ladderflow.sources.topics import FolderTopic
from ladderflow.sources.warehouse import Warehouse
from ladderflow.streaming.consumer import consume_topic
from ladderflow.streaming.queries import await_termination


def populate_dashboard(
    curated_paths: Sequence[str],
    model: Model,
    warehouse: Warehouse,
    mirror: Warehouse | Database,
) -> DataFrame:
    """Reload the warehouse and its mirror from the curated file, using a new temporary topic.

    Returns a single row of counts and KPIs. If there are fewer facts than published messages,
    ``is_complete`` is false but the run does not fail.
    """
    spark = warehouse.spark
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    # Publish first so that invalid input fails before the warehouse is truncated.
    published_count = publish_observations(spark, topic, curated_paths)
    warehouse.reset()
    await_termination(consume_topic(topic, model, warehouse, start="earliest"))
    apply_schema(warehouse)
    tables = warehouse.tables()
    mirror.replace_tables(tables)

    completeness_df = check_load_completeness(
        tables[RAW], tables[FACTS], published_count
    )
    kpis_df = kpi_summary(tables[FACTS])
    mirror_count_df = mirror.table(FACTS).selectExpr("count(*) AS mirrored_predictions")
    return combine_aggregates(completeness_df, kpis_df, mirror_count_df).selectExpr(
        "published_events",
        "raw_events",
        "rejected_events",
        *kpis_df.columns,
        "is_complete",
        "mirrored_predictions",
    )


def train_and_serve(
    source_path: str,
    outputs: TrainingOutputs,
    warehouse: Warehouse,
    model_type: str = "linear",
) -> DataFrame:
    """Train on the yearly files, score the cleaned dataset as a stream with the saved model, and aggregate by year.

    The warehouse is truncated before loading. If there are no training rows, nothing is scored, even if a
    previous model version exists.
    """
    spark = warehouse.spark
    registry = ModelRegistry(warehouse.spark, outputs.model)
    previous_version = registry.latest_version()
    train_model(spark, source_path, outputs, model_type)
    warehouse.reset()
    if registry.latest_version() > previous_version:
        topic = FolderTopic(new_scratch_path(spark, "topic"))
        publish_observations(spark, topic, [outputs.dataset])
        await_termination(
            consume_topic(topic, registry.load(), warehouse, start="earliest")
        )
    avg_exprs = {
        f"avg_{score}": safe_divide(score_sum(score)) for score in SCORE_COLUMNS
    }
    return (
        warehouse.table(FACTS)
        .groupBy("source_year")
        .agg(*aliased_columns(PREDICTION_COUNT | avg_exprs))
    )
