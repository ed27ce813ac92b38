"""Tests for the streaming consumer across batches, crashes, restarts, resets and model changes."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ladderflow.functions.times import message_clock
from ladderflow.jobs import compaction
from ladderflow.jobs.load import land_messages, load_messages
from ladderflow.models.linear import LinearModel
from ladderflow.models.registry import LatestModel, ModelRegistry
from ladderflow.plans import consuming, consuming_sql, messages_sql
from ladderflow.plans.inputs import copy_warehouse
from ladderflow.plans.inputs_sql import SCORED_CTE
from ladderflow.reports.audits import audit_integrity, count_valid_without_prediction
from ladderflow.reports.monitoring import summarize_by_model_version
from ladderflow.reports.views import get_event_outcomes, predictions_detail
from ladderflow.schema import COUNTRIES, FACTS, MESSAGES, POSITION_COLUMNS, RAW
from ladderflow.sources.topics import FolderTopic
from ladderflow.sources.warehouse import LANDED, OUTCOMES, PAYLOADS, Warehouse
from ladderflow.streaming import live_cards
from ladderflow.streaming.consumer import consume_topic
from ladderflow.streaming.queries import await_termination, running
from tests.building import MODEL, make_event_json, make_table_df, message, write_parquet
from tests.comparing import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_rows,
)


class FailingModel:
    def predict(self, df):
        raise RuntimeError("made-up failure")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def publish_messages(topic, batch_name, *messages):
    write_parquet(f"{topic.path}/{batch_name}.parquet", MESSAGES, messages)


def consume(topic, warehouse, model=MODEL, start="earliest"):
    await_termination(
        consume_topic(topic, model, warehouse, start=start, clock=message_clock)
    )


def outcomes(warehouse, *columns):
    return collect_rows(
        get_event_outcomes(warehouse.tables()).orderBy("raw_event_id"), *columns
    )


def test_each_offset_is_loaded_once_across_batches_with_stable_ids(
    topic, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_SMALL_FOLDERS", 1)
    other_country_event = make_event_json(country='"Brenn"')
    publish_messages(
        topic,
        "first",
        message(9),
        message(5, other_country_event),
        message(7, "{"),
        message(9),
    )
    consume(topic, warehouse)
    publish_messages(
        topic,
        "second",
        message(9),
        message(12, other_country_event),
        message(6, make_event_json(country='"Coris"', gdp="50")),
    )
    consume(topic, warehouse)
    assert outcomes(
        warehouse,
        "raw_event_id",
        "kafka_offset",
        "processing_status",
        "prediction_id",
        "country_id",
    ) == [
        (1, 5, "VALID", 1, 1),
        (2, 7, "INVALID_SCHEMA", None, None),
        (3, 9, "VALID", 2, 2),
        (4, 6, "PREDICTION_ERROR", None, None),
        (5, 12, "VALID", 3, 1),
    ]
    assert warehouse.table(COUNTRIES).count() == 2
    assert [
        len(warehouse.snapshot().folders(table)) for table in (OUTCOMES, PAYLOADS)
    ] == [1, 1]
    assert audit_integrity(warehouse.tables()).filter("violations > 0").isEmpty()


def test_crash_after_landing_causes_no_data_loss_or_partial_results(topic, warehouse):
    publish_messages(topic, "first", message(1), message(2, "17"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        consume(topic, warehouse, FailingModel())
    assert (
        collect_rows(warehouse.table(RAW), "processing_status", "processed_at")
        == [("RECEIVED", None)] * 2
    )
    assert warehouse.table(RAW, warehouse.snapshot().without(LANDED)).isEmpty()

    consume(topic, warehouse)
    assert outcomes(warehouse, "raw_event_id", "processing_status") == [
        (1, "VALID"),
        (2, "INVALID_SCHEMA"),
    ]
    assert collect_rows(
        count_valid_without_prediction(warehouse.table(RAW), warehouse.table(FACTS))
    ) == [(0,)]


def test_latest_starting_offset_applies_only_to_first_run(topic, warehouse):
    publish_messages(topic, "before", message(1), message(2))
    consume(topic, warehouse, start="latest")
    publish_messages(topic, "while stopped", message(3), message(0, partition=1))
    consume(topic, warehouse, start="latest")
    assert outcomes(warehouse, "kafka_partition", "kafka_offset") == [(0, 3), (1, 0)]


def test_reset_restarts_ids_and_clears_checkpoint(topic, warehouse):
    publish_messages(topic, "first", message(1), message(2))
    consume(topic, warehouse)
    warehouse.reset()
    assert all(df.isEmpty() for df in warehouse.tables().values())
    consume(topic, warehouse)
    assert outcomes(
        warehouse, "raw_event_id", "prediction_id", "country_id", "date_id"
    ) == [(1, 1, 1, 1), (2, 2, 1, 1)]


def test_load_messages_is_idempotent(spark, warehouse):
    messages_df = make_table_df(spark, MESSAGES, [message(1), message(2, None)])
    first_result = load_messages(warehouse, messages_df, MODEL)
    assert load_messages(warehouse, messages_df, MODEL) == first_result
    now = datetime.now(UTC).replace(tzinfo=None)
    for received_at, processed_at in outcomes(warehouse, "received_at", "processed_at"):
        assert now - timedelta(minutes=20) < received_at <= processed_at <= now


def test_landing_preserves_raw_text_and_nulls_invalid_json_payloads(spark, warehouse):
    # Synthetic values, two of which are intentionally malformed.
    values = [b' {"a": 1e999}\n', b'"caf\xe9"', b"{", None, b"null"]
    land_messages(
        warehouse,
        make_table_df(
            spark,
            MESSAGES,
            [message(*offset_and_value) for offset_and_value in enumerate(values)],
        ),
    )
    assert collect_rows(
        warehouse.table(RAW).orderBy("raw_event_id"),
        "event_payload_text",
        "event_payload",
    ) == [
        (' {"a": 1e999}\n', ' {"a": 1e999}\n'),
        ('"caf\ufffd"', None),
        ("{", None),
        ("", None),
        ("null", "null"),
    ]


def test_payload_is_shuffled_and_written_once_without_leaking_checkpoints(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    physical_plans = {}
    original_write = Warehouse.write

    def write_and_capture_plan(self, table, df):
        physical_plans[table] = get_physical_plan(df, "formatted")
        return original_write(self, table, df)

    monkeypatch.setattr(Warehouse, "write", write_and_capture_plan)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    for offsets in (range(100), [*range(50, 30_000), *range(2000)]):
        batch_path = write_parquet(
            tmp_path / f"{len(offsets)}.parquet", MESSAGES, list(map(message, offsets))
        )
        load_messages(warehouse, session.read.parquet(batch_path), MODEL)

    shuffle_inputs = [
        columns
        for plan in physical_plans.values()
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]
    assert (
        sum(
            bool(re.search("message_value|event_payload", columns))
            for columns in shuffle_inputs
        )
        == 1
    )
    files = map(pq.ParquetFile, (tmp_path / "warehouse").rglob("*.parquet"))
    assert (
        sum(
            file.metadata.num_rows
            for file in files
            for name in file.schema.names
            if "payload" in name
        )
        == 30_000
    )
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    assert (
        outcomes(
            warehouse, "raw_event_id - kafka_offset", "prediction_id - kafka_offset"
        )
        == [(1, 1)] * 30_000
    )
    assert "is_json" not in get_physical_plan(predictions_detail(warehouse.tables()))
    assert get_physical_plan(predictions_detail(warehouse.tables())).count("Join") == 3


def test_running_consumer_picks_up_new_model_version(spark, tmp_path, topic, warehouse):
    registry = ModelRegistry(spark, str(tmp_path / "model"))
    registry.save(MODEL, train_rows=1)
    message_df = make_table_df(spark, MESSAGES, [message(0)])
    with running(
        consume_topic(topic, LatestModel(registry), warehouse, every="100 milliseconds")
    ) as consumer:
        topic.publish(message_df)
        consumer.processAllAvailable()
        registry.save(LinearModel(3.0, MODEL.coefficients), train_rows=2)
        topic.publish(message_df)
        consumer.processAllAvailable()
    assert outcomes(warehouse, "predicted_score") == [(5.25,), (6.25,)]
    assert dict(
        collect_rows(
            summarize_by_model_version(warehouse),
            "model_version",
            "avg_predicted_score",
        )
    ) == {1: 5.25, 2: 6.25}


def test_random_forest_scores_all_valid_messages_within_training_range(
    spark, awkward_dir
):
    scored_df = consuming.consume_with_forest(spark, awkward_dir)
    expected_status_sql = f"SELECT DISTINCT {', '.join(POSITION_COLUMNS)}, processing_status FROM ({messages_sql.EVENT_VERDICTS})"
    assert_same_rows(
        collect_rows(scored_df, *POSITION_COLUMNS, "validation_status"),
        run_duckdb_query(awkward_dir, expected_status_sql)[1],
    )
    is_valid_prediction = "predicted_score BETWEEN 1 AND 7 AND abs(abs(actual_score - predicted_score) - prediction_error) <= 0.001"
    assert set(
        collect_rows(scored_df, "processing_status = 'VALID'", is_valid_prediction)
    ) == {(True, True), (False, None)}


def test_dashboard_reads_during_load_see_only_complete_batches(spark, awkward_dir):
    dashboard_reads = (
        consuming.live_dashboard_reads(spark, awkward_dir)
        .orderBy("commit_no")
        .collect()
    )
    ((expected_event_count,),) = run_duckdb_query(
        awkward_dir,
        f"SELECT sum(raw_events) FROM ({consuming_sql.CONSUME_AFTER_RESTART})",
    )[1]
    assert {row.half_loaded_events for row in dashboard_reads} == {0}
    assert any(row.events_in_flight for row in dashboard_reads)
    assert len({row.total_events for row in dashboard_reads}) >= 3
    assert dashboard_reads[-1].total_events == expected_event_count


def test_live_cards_update_incrementally_after_one_full_join(
    spark, awkward_dir, monkeypatch
):
    warehouse = copy_warehouse(spark, awkward_dir)
    joined_fact_counts = []
    for offset in range(100, 110):
        load_messages(
            warehouse,
            make_table_df(spark, MESSAGES, [message(offset), message(-offset, "{")]),
            MODEL,
        )
    snapshots = list(map(warehouse.snapshot, range(1, warehouse.latest_version() + 1)))
    full_recompute = live_cards.compute_kpi_cards_per_commit(
        warehouse, snapshots[-1:]
    ).first()

    def spy_predictions_detail(tables):
        joined_fact_counts.append(tables[FACTS].count())
        return predictions_detail(tables)

    monkeypatch.setattr(live_cards, "predictions_detail", spy_predictions_detail)
    assert (
        live_cards.compute_kpi_cards_per_commit(warehouse, snapshots).collect()[-1]
        == full_recompute
    )
    assert joined_fact_counts == [snapshots[0].row_count(FACTS), *[1] * 10]


def test_swapping_random_forest_model_loses_no_messages(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    old_stats, new_stats = (
        consuming.retrain_and_swap_forest(spark, data_dir)
        .orderBy("model_version")
        .collect()
    )
    is_storable = "processing_status = 'VALID' OR error_field = 'predicted_score'"
    ((expected,),) = run_duckdb_query(
        data_dir,
        f"WITH {SCORED_CTE} SELECT count(*) FROM scored_once WHERE {is_storable}",
    )[1]
    assert (
        old_stats.model_version,
        new_stats.model_version,
        old_stats.total_predictions + new_stats.total_predictions,
    ) == (1, 2, expected)
    assert old_stats.last_prediction_id + 1 == new_stats.first_prediction_id
