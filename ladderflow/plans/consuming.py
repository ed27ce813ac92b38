"""The consumer at work: from empty, across a restart, after a reset, and while things change."""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.measures import has_status
from ladderflow.functions.numbers import score_sum
from ladderflow.functions.times import message_clock
from ladderflow.jobs.train import train_forest
from ladderflow.models.registry import LatestModel, ModelRegistry
from ladderflow.operators.frames import aliased_columns, union_by_name
from ladderflow.operators.validation import extract_error_code
from ladderflow.plans.inputs import (
    load_current_model,
    create_empty_warehouse,
    load_ordered_split,
    copy_warehouse,
)
from ladderflow.reports.monitoring import summarize_by_model_version
from ladderflow.reports.views import get_event_outcomes
from ladderflow.schema import (
    FACTS,
    LINES,
    MESSAGES,
    POSITION_COLUMNS,
    PREDICTION_ERROR,
    RAW,
    SCORE_COLUMNS,
    TABLE_ID_COLUMNS,
    VALID,
)
from ladderflow.session import new_scratch_path
from ladderflow.sources.store import Snapshot
from ladderflow.sources.tables import (
    prepare_micro_batches,
    deliver_batch,
    split_into_two_deliveries,
    read_table,
    get_table_path,
)
from ladderflow.sources.topics import FolderTopic
from ladderflow.streaming.consumer import consume_topic, follow_commits
from ladderflow.streaming.live_cards import compute_kpi_cards_per_commit
from ladderflow.streaming.queries import (
    process_available_data,
    await_termination,
    running,
)
from ladderflow.streaming.yearly_files import GrowingDataset, retrain_on_new_files

# Plans consume from the beginning with each message's own time as the clock, so that runs agree.
_consume = partial(consume_topic, start="earliest", clock=message_clock)


class _Interruption(Exception):
    """Ends the consumer at the worst moment: a batch is written, but its progress isn't recorded."""


def consume_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's status and fact after streaming the whole topic into an empty warehouse."""
    warehouse = create_empty_warehouse(spark)
    await_termination(
        _consume(
            _open_backlog_topic(data_dir),
            load_current_model(spark, data_dir),
            warehouse,
        )
    )
    return get_event_outcomes(warehouse.tables()).selectExpr(
        *POSITION_COLUMNS,
        "processing_status",
        f"{extract_error_code('error_message')} AS error_code",
        "country_name",
        "full_date",
        *SCORE_COLUMNS,
        "prediction_timestamp",
    )


def consume_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's status and scores when the consumer serves a freshly trained and saved forest."""
    split = load_ordered_split(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "model"))
    if forest := train_forest(split):
        registry.save(forest, split.train_count)
    warehouse = create_empty_warehouse(spark)
    await_termination(
        _consume(_open_backlog_topic(data_dir), registry.load(), warehouse)
    )
    validation_status = f"if({has_status(PREDICTION_ERROR)}, '{VALID}', processing_status) AS validation_status"
    return get_event_outcomes(warehouse.tables()).selectExpr(
        *POSITION_COLUMNS, validation_status, "processing_status", *SCORE_COLUMNS
    )


def consume_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: events and facts per partition and status after a crash and a restart."""

    def interrupt(_loaded: Snapshot) -> None:
        raise _Interruption

    warehouse = copy_warehouse(spark, data_dir)
    model = load_current_model(spark, data_dir)
    is_new = warehouse.added_from_now_on(RAW)
    topic = _open_two_batch_backlog_topic(spark, data_dir)
    try:
        await_termination(_consume(topic, model, warehouse, after_batch=interrupt))
    except StreamingQueryException as error:
        if _Interruption.__name__ not in str(error):
            raise
    await_termination(_consume(topic, model, warehouse))

    tally = {
        "raw_events": "count(DISTINCT raw_event_id)",
        "new_events": f"count_if({is_new})",
        "predictions": "count(prediction_id)",
        "countries": "count(DISTINCT country_id)",
        "error_sum": f"cast(coalesce({score_sum('prediction_error')}, 0) AS decimal(20,3))",
    }
    outcomes = warehouse.table(RAW).join(warehouse.table(FACTS), "raw_event_id", "left")
    return outcomes.groupBy("kafka_topic", "kafka_partition", "processing_status").agg(
        *aliased_columns(tally)
    )


def warehouse_reset_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's size before a reset, after it and after streaming the topic in again."""
    warehouse = copy_warehouse(spark, data_dir)
    before = warehouse.snapshot()
    emptied = warehouse.reset()
    await_termination(
        _consume(
            _open_backlog_topic(data_dir),
            load_current_model(spark, data_dir),
            warehouse,
        )
    )
    return union_by_name(
        rows.selectExpr(
            f"'{table}' AS table_name",
            f"{before.row_count(table)}L AS rows_before",
            f"{emptied.row_count(table)}L AS rows_after_reset",
            "count(*) AS rows_after_replay",
            f"min({TABLE_ID_COLUMNS[table]}) AS min_id",
            f"max({TABLE_ID_COLUMNS[table]}) AS max_id",
        )
        for table, rows in warehouse.tables().items()
    )


def live_dashboard_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's cards, read at every commit while the consumer is writing.

    ``events_in_flight`` have landed but are still hidden. ``half_loaded_events`` counts visible new
    events that are unfinished or VALID without a complete prediction, and must always be 0.
    """
    warehouse = copy_warehouse(spark, data_dir)
    topic = _open_two_batch_backlog_topic(spark, data_dir)
    first_version = warehouse.latest_version()
    with running(
        _consume(topic, load_current_model(spark, data_dir), warehouse)
    ) as consumer:
        return compute_kpi_cards_per_commit(
            warehouse, follow_commits(warehouse, consumer, first_version)
        )


def retrain_and_swap_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each forest version served, as files and messages arrive in two deliveries.

    The first forest serves the early messages. The consumer stays up while the second is trained,
    and moves to it at the first batch after it is saved.
    """
    folder = new_scratch_path(spark, "rollout")
    inbox = get_table_path(folder, LINES)
    topic = FolderTopic(f"{folder}/topic")
    dataset = GrowingDataset(spark, f"{folder}/dataset")
    registry = ModelRegistry(spark, f"{folder}/model")
    warehouse = create_empty_warehouse(spark)
    file_deliveries = list(
        split_into_two_deliveries(read_table(spark, data_dir, LINES), ["file_path"])
    )
    early_messages, late_messages = split_into_two_deliveries(
        read_table(spark, data_dir, MESSAGES), POSITION_COLUMNS
    )

    def retrain_on_next_delivery() -> None:
        deliver_batch(file_deliveries.pop(0), inbox)
        retrain_on_new_files(inbox, dataset, registry)

    while file_deliveries and not registry.latest_version():
        retrain_on_next_delivery()
    with running(
        _consume(topic, LatestModel(registry), warehouse, every="200 milliseconds")
    ) as consumer:
        deliver_batch(early_messages, topic.path)
        process_available_data(consumer)
        if file_deliveries:
            retrain_on_next_delivery()
        deliver_batch(late_messages, topic.path)
        process_available_data(consumer)
    return summarize_by_model_version(warehouse)


def _open_backlog_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(get_table_path(data_dir, MESSAGES))


def _open_two_batch_backlog_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    path, files_per_batch = prepare_micro_batches(spark, data_dir, MESSAGES, 2)
    return FolderTopic(path, files_per_batch=files_per_batch)
