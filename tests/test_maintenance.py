"""Tests for the warehouse state after maintenance jobs. The jobs' reports are compared with SQL elsewhere."""

import pytest

from ladderflow.jobs import compaction, maintain
from ladderflow.jobs.load import land_messages, load_messages
from ladderflow.models.linear import LinearModel
from ladderflow.plans.inputs import create_empty_warehouse, copy_warehouse
from ladderflow.reports.views import joined_predictions
from ladderflow.schema import FACTS, MESSAGES, POSITION_COLUMNS, RAW
from ladderflow.sources.warehouse import RAW_TABLE_COMPONENTS
from tests.building import (
    MODEL,
    make_event_json,
    make_fact_row,
    make_table_df,
    message,
    make_raw_row,
    write_tables,
)
from tests.comparing import collect_rows


@pytest.fixture
def warehouse(spark, awkward_dir):
    return copy_warehouse(spark, awkward_dir)


def collect_tables(warehouse):
    return {
        table: {row[0]: row for row in df.collect()}
        for table, df in warehouse.tables().items()
    }


def test_finish_received_updates_only_received_rows_and_is_idempotent(warehouse):
    before = collect_tables(warehouse)
    is_new = warehouse.added_from_now_on(FACTS)
    event_ids_with_new_fact = {
        row.raw_event_id
        for row in maintain.finish_received(warehouse, MODEL).collect()
        if row.fact_added
    }
    after = collect_tables(warehouse)

    assert warehouse.table(RAW).count() == len(before[RAW])
    for key, old_row in before[RAW].items():
        new_row = after[RAW][key]
        if old_row.processing_status == "RECEIVED":
            assert (
                new_row.processing_status != "RECEIVED"
                and new_row.processed_at
                and new_row[:3] == old_row[:3]
            )
            assert (new_row.error_message is None) == (
                new_row.processing_status == "VALID"
            )
        else:
            assert new_row == old_row
    assert before[FACTS].items() <= after[FACTS].items()
    new_facts = joined_predictions(warehouse.tables()).filter(is_new).collect()
    assert {row.raw_event_id for row in new_facts} == event_ids_with_new_fact
    assert maintain.finish_received(warehouse, MODEL).isEmpty()


def test_new_dimension_rows_do_not_reuse_ids_referenced_by_facts(spark, warehouse):
    is_new = warehouse.added_from_now_on(FACTS)
    load_messages(
        warehouse,
        make_table_df(
            spark,
            MESSAGES,
            [message(99, make_event_json(country='"New"', year="2019"))],
        ),
        MODEL,
    )
    ids = collect_rows(
        warehouse.table(FACTS).filter(is_new),
        "prediction_id",
        "raw_event_id",
        "country_id",
        "date_id",
    )
    assert ids == [(2**40 + 1, 2**41 + 1, 901, 71)]


def test_finish_received_processes_landed_batch_without_rewriting_other_folders(spark):
    warehouse = create_empty_warehouse(spark)
    initial_snapshot = load_messages(
        warehouse, make_table_df(spark, MESSAGES, [message(1)]), MODEL
    )
    land_messages(warehouse, make_table_df(spark, MESSAGES, [message(2)]))
    assert collect_rows(
        maintain.finish_received(warehouse, MODEL), "raw_event_id", "fact_added"
    ) == [(2, True)]
    assert (
        {}.items()
        < initial_snapshot.folders(*RAW_TABLE_COMPONENTS).items()
        < warehouse.snapshot().folders(*RAW_TABLE_COMPONENTS).items()
    )
    assert collect_rows(warehouse.table(RAW), "processing_status") == [("VALID",)] * 2


def test_retry_with_better_model_inserts_missing_fact(spark):
    warehouse = create_empty_warehouse(spark)
    out_of_range_model = LinearModel(50.0, MODEL.coefficients)
    messages = [message(1), message(2, make_event_json(gdp="99")), message(3, "{")]
    load_messages(
        warehouse, make_table_df(spark, MESSAGES, messages), out_of_range_model
    )
    assert warehouse.table(FACTS).isEmpty()

    retried_df = maintain.retry_prediction_errors(warehouse, MODEL)
    assert sorted(collect_rows(retried_df, "raw_event_id", "fact_added")) == [
        (1, True),
        (2, False),
    ]
    predictions = collect_rows(
        joined_predictions(warehouse.tables()),
        "country_name",
        "predicted_score",
        "event_payload",
    )
    assert predictions == [("Arvel", 5.25, make_event_json())]
    statuses = collect_rows(
        warehouse.table(RAW).orderBy("raw_event_id"), "processing_status"
    )
    assert statuses == [("VALID",), ("PREDICTION_ERROR",), ("INVALID_SCHEMA",)]


def test_repair_facts_updates_only_incorrect_facts_and_is_idempotent(warehouse):
    before = collect_tables(warehouse)
    repaired_ids = {
        row.prediction_id for row in maintain.repair_facts(warehouse).collect()
    }
    after = collect_tables(warehouse)

    assert warehouse.table(FACTS).count() == len(before[FACTS])
    assert (
        {key for key, row in before[FACTS].items() if after[FACTS][key] != row}
        == repaired_ids
        >= {107, 108}
    )
    assert all(
        before[table].items() <= after[table].items()
        for table in before
        if table != FACTS
    )
    assert maintain.repair_facts(warehouse).isEmpty()


def test_repair_facts_inserts_missing_dimension_rows_above_max_referenced_id(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_happiness_events=[make_raw_row(1)],
        fact_predictions=[make_fact_row(1, 1, 40, 50)],
    )
    warehouse = copy_warehouse(spark, data_dir)
    repaired_df = maintain.repair_facts(warehouse)
    assert collect_rows(repaired_df, "wrong_columns", "country_name") == [
        ("country_id,date_id", "Arvel")
    ]
    assert collect_rows(warehouse.table(FACTS)) == [make_fact_row(1, 1, 41, 51)]


def test_remove_replays_deduplicates_by_kafka_position_and_preserves_other_rows(
    warehouse,
):
    before = collect_tables(warehouse)
    positions = set(
        collect_rows(
            warehouse.table(RAW).dropna(subset=POSITION_COLUMNS), *POSITION_COLUMNS
        )
    )
    deleted_ids = {
        row.raw_event_id for row in maintain.remove_replays(warehouse).collect()
    }
    after = collect_tables(warehouse)

    assert deleted_ids == {50, 52, 55}
    for table in (RAW, FACTS):
        assert after[table] == {
            key: row
            for key, row in before[table].items()
            if row.raw_event_id not in deleted_ids
        }
    assert sorted(
        collect_rows(
            warehouse.table(RAW).dropna(subset=POSITION_COLUMNS), *POSITION_COLUMNS
        )
    ) == sorted(positions)
    assert maintain.remove_replays(warehouse).isEmpty()


def test_rescore_history_updates_only_prediction_columns_and_is_idempotent(warehouse):
    def collect_non_prediction_columns():
        return sorted(
            collect_rows(
                warehouse.table(FACTS).drop("predicted_score", "prediction_error")
            )
        )

    before = collect_non_prediction_columns()
    maintain.rescore_history(warehouse, MODEL)
    after_first_run = collect_tables(warehouse)
    maintain.rescore_history(warehouse, MODEL)
    assert (collect_non_prediction_columns(), collect_tables(warehouse)) == (
        before,
        after_first_run,
    )


def test_compaction_merges_folders_and_preserves_rows(spark, warehouse):
    load_messages(warehouse, make_table_df(spark, MESSAGES, [message(99)]), MODEL)
    before = collect_tables(warehouse)
    assert (
        len(warehouse.snapshot().folders(FACTS)),
        len(compaction.compact(warehouse).folders(FACTS)),
    ) == (2, 1)
    assert collect_tables(warehouse) == before
