"""Test that streaming results match their batch SQL regardless of input batching, ordering and replays."""

import os
import random
from pathlib import Path

import pytest

from ladderflow.jobs import compaction
from ladderflow.models.linear import fit_linear
from ladderflow.models.registry import ModelRegistry
from ladderflow.operators import lookup
from ladderflow.plans import files_sql, live_sql
from ladderflow.schema import (
    COUNTRIES,
    FACTS,
    TABLE_SCHEMAS,
    LINES,
    MESSAGES,
    POSITION_COLUMNS,
    RAW,
)
from ladderflow.sources import tables
from ladderflow.sources.store import TableStore
from ladderflow.sources.tables import (
    deliver_batch,
    read_table,
    replay_table,
    stream_folder,
    get_table_path,
)
from ladderflow.streaming import aggregates, yearly_files
from ladderflow.streaming.dead_letters import (
    read_accepted,
    read_dead_letters,
    route_messages,
)
from ladderflow.streaming.live_tables import LiveTable
from ladderflow.streaming.queries import await_termination
from ladderflow.streaming.unmatched import read_unmatched, start_unmatched_events_stream
from tests.awkward import FILES
from tests.building import (
    MODEL,
    country,
    make_fact_row,
    make_table_df,
    message,
    enumerate_file_lines,
    make_raw_row,
    write_files,
    write_parquet,
    make_yearly_csv_lines,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr(compaction, "MAX_SMALL_FOLDERS", 2)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def simulate_crash_before_first_commit(output):
    """Delete the checkpoint's commit markers to simulate a crash after the first batch was written."""
    for marker in Path(output, "_progress", "commits").iterdir():
        marker.unlink()


@pytest.fixture
def stream_roughly(awkward_dir, inbox, output):
    """Return a runner that streams tables in two shuffled halves, with a restart and a replayed batch in between."""

    def run(start_query, *table_names):
        for half in range(2):
            for table in table_names:
                rows = run_duckdb_query(
                    awkward_dir,
                    f"SELECT {', '.join(TABLE_SCHEMAS[table])} FROM {table}",
                )[1]
                random.Random(table).shuffle(rows)
                write_parquet(
                    f"{get_table_path(inbox, table)}/{half}.parquet",
                    table,
                    rows[half::2],
                )
            await_termination(start_query())
            if half == 0:
                simulate_crash_before_first_commit(output)

    return run


@pytest.mark.parametrize(
    ("track", "table", "arguments", "sql"),
    [
        (
            aggregates.track_prediction_trend,
            MESSAGES,
            [MODEL],
            live_sql.STREAM_PREDICTION_TREND,
        ),
        (aggregates.track_event_quality, MESSAGES, [], live_sql.STREAM_EVENT_QUALITY),
        (
            aggregates.track_latest_scores,
            MESSAGES,
            [MODEL],
            live_sql.STREAM_LATEST_SCORES,
        ),
        (aggregates.track_error_alerts, FACTS, [], live_sql.STREAM_ERROR_ALERTS),
    ],
    ids=["trend", "quality", "latest scores", "alerts"],
)
def test_live_tables_match_batch_sql(
    spark, awkward_dir, inbox, output, stream_roughly, track, table, arguments, sql
):
    stream_roughly(
        lambda: track(replay_table(spark, inbox, table), *arguments, output), table
    )
    assert_matches_sql(LiveTable(spark, output).rows(), awkward_dir, sql)


def test_country_summary_matches_batch_sql(
    spark, awkward_dir, inbox, output, stream_roughly
):
    countries_df = read_table(spark, awkward_dir, COUNTRIES)
    facts_stream = replay_table(spark, inbox, FACTS)
    stream_roughly(
        lambda: aggregates.start_country_summary_stream(facts_stream, output), FACTS
    )
    assert_matches_sql(
        aggregates.read_country_summary(countries_df, output),
        awkward_dir,
        live_sql.STREAM_COUNTRY_SUMMARY,
    )


def test_linear_fit_matches_batch_fit(
    spark, awkward_dir, inbox, output, stream_roughly
):
    stream_roughly(
        lambda: aggregates.start_linear_fit_stream(
            replay_table(spark, inbox, FACTS), output
        ),
        FACTS,
    )
    facts_df = read_table(spark, awkward_dir, FACTS)
    registry = ModelRegistry(spark, output)
    assert registry.load().weights == pytest.approx(
        fit_linear(facts_df, "actual_score").weights
    )
    assert registry.train_rows(version=1) < registry.train_rows() == facts_df.count()


def test_unmatched_events_match_batch_sql(
    spark, awkward_dir, inbox, output, stream_roughly
):
    raw_stream = replay_table(spark, inbox, RAW)
    facts_stream = replay_table(spark, inbox, FACTS)
    stream_roughly(
        lambda: start_unmatched_events_stream(raw_stream, facts_stream, output),
        RAW,
        FACTS,
    )
    assert_matches_sql(
        read_unmatched(spark, output), awkward_dir, live_sql.STREAM_UNMATCHED_EVENTS
    )


def test_messages_are_routed_exactly_once_with_payload_preserved(
    spark, awkward_dir, inbox, output, stream_roughly
):
    stream_roughly(
        lambda: route_messages(replay_table(spark, inbox, MESSAGES), MODEL, output),
        MESSAGES,
    )
    sent_df = read_table(spark, awkward_dir, MESSAGES).distinct()
    accepted_df = read_accepted(spark, output)
    dead_letters_df = read_dead_letters(spark, output)
    assert_same_rows(
        collect_rows(accepted_df, *POSITION_COLUMNS)
        + collect_rows(dead_letters_df, *POSITION_COLUMNS),
        collect_rows(sent_df, *POSITION_COLUMNS),
    )
    assert dead_letters_df.select(sent_df.columns).exceptAll(sent_df).isEmpty()
    assert accepted_df.dropna().count() == accepted_df.count() > 0


def test_alert_is_retracted_when_late_facts_lower_the_error(spark, inbox, output):
    def ingest_fact_and_count_alerts(file_name, error):
        write_parquet(
            f"{get_table_path(inbox, FACTS)}/{file_name}.parquet",
            FACTS,
            [make_fact_row(1, 1, scores=("5", "5", error))],
        )
        await_termination(
            aggregates.track_error_alerts(replay_table(spark, inbox, FACTS), output)
        )
        return LiveTable(spark, output).rows().count()

    assert [
        ingest_fact_and_count_alerts("high", "1"),
        ingest_fact_and_count_alerts("low", "0.5"),
    ] == [2, 0]


@pytest.mark.parametrize("broadcast_rows", [200_000, 20])
def test_incremental_file_ingestion_matches_batch_dataset(
    spark, awkward_dir, inbox, output, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        lookup, "BROADCAST_BYTES", broadcast_rows * lookup.NARROW_ROW_BYTES
    )
    dataset = yearly_files.GrowingDataset(spark, output)
    late_files = {
        name: FILES[name]
        for name in ("Z/2016.csv", "a/2018.csv", "blank header/2015.csv")
    }
    write_files(
        inbox, {name: lines for name, lines in FILES.items() if name not in late_files}
    )
    await_termination(yearly_files.start_yearly_files_stream(inbox, dataset))
    simulate_crash_before_first_commit(output)
    write_files(inbox, late_files)
    os.utime(f"{inbox}/a/2018.csv", (1e9, 1e9))
    await_termination(yearly_files.start_yearly_files_stream(inbox, dataset))

    assert_matches_sql(
        dataset.observations(), awkward_dir, files_sql.UNIFY_YEARLY_FILES
    )
    rejected_files = collect_rows(
        dataset.refused_files(), "substring_index(file_path, '/', -2)"
    )
    assert sorted(rejected_files) == [("blank header/2015.csv",), ("lacking/2019.csv",)]


def test_multipart_delivery_is_fully_ingested_with_small_micro_batches(
    spark, awkward_dir, inbox, output, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    input_dir = get_table_path(inbox, LINES)
    dataset = yearly_files.GrowingDataset(spark, output)
    for index, delivery_df in enumerate(
        tables.split_into_two_deliveries(
            read_table(spark, awkward_dir, LINES), ["file_path"]
        )
    ):
        deliver_batch(delivery_df.repartition(4), input_dir, f"delivery [{index}]")
    await_termination(
        query := yearly_files.start_yearly_files_stream(input_dir, dataset)
    )

    assert query.lastProgress.batchId >= 7
    assert_matches_sql(
        dataset.observations(), awkward_dir, files_sql.UNIFY_YEARLY_FILES
    )
    assert sorted(collect_rows(dataset.refused_files(), "file_path")) == [
        ("blank header/2015.csv",),
        ("lacking/2019.csv",),
    ]


def test_nested_delivery_is_fully_ingested_with_small_micro_batches(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    input_dir = get_table_path(inbox, LINES)
    dataset = yearly_files.GrowingDataset(spark, output)
    lines = enumerate_file_lines({"nested/2015.csv": make_yearly_csv_lines(0, 9)})
    for index, subdir in enumerate(["bucket=0", "bucket=1", "more/parts"]):
        write_parquet(
            f"{input_dir}/delivery/{subdir}/lines.parquet", LINES, lines[index::3]
        )
    await_termination(yearly_files.start_yearly_files_stream(input_dir, dataset))
    assert (dataset.observations().count(), dataset.refused_files().count()) == (9, 0)

    write_parquet(
        f"{input_dir}/loose.parquet",
        LINES,
        enumerate_file_lines({"loose/2016.csv": make_yearly_csv_lines(1, 4)}),
    )
    await_termination(yearly_files.start_yearly_files_stream(input_dir, dataset))
    assert (dataset.observations().count(), dataset.refused_files().count()) == (13, 0)


def test_forest_is_retrained_once_after_stream_catches_up(
    spark, inbox, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(compaction, "MAX_SMALL_FOLDERS", 64)
    input_dir = get_table_path(inbox, LINES)
    dataset = yearly_files.GrowingDataset(spark, output)
    registry = ModelRegistry(spark, str(tmp_path / "model"))
    for delivery_id in range(10):
        lines = enumerate_file_lines(
            {f"{delivery_id}/2015.csv": make_yearly_csv_lines(delivery_id, 3)}
        )
        write_parquet(f"{input_dir}/{delivery_id}/lines.parquet", LINES, lines)
    for _ in range(2):
        yearly_files.retrain_on_new_files(input_dir, dataset, registry)
    assert (
        dataset.latest_version(),
        registry.latest_version(),
        registry.train_rows(),
    ) == (10, 1, 30)


def test_late_file_is_ingested_regardless_of_age(spark, inbox, output):
    for offset, age_in_days in ((1, 0), (3, 0), (2, 8)):
        file = write_parquet(
            f"{get_table_path(inbox, MESSAGES)}/{offset}.parquet",
            MESSAGES,
            [message(offset)],
        )
        os.utime(file, (0, os.path.getmtime(file) - age_in_days * 86_400))
        await_termination(
            route_messages(replay_table(spark, inbox, MESSAGES), MODEL, output)
        )
    assert sorted(collect_rows(read_accepted(spark, output), "kafka_offset")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_summary_includes_late_arriving_country_dimension(spark, inbox, output):
    write_parquet(
        f"{get_table_path(inbox, FACTS)}/early.parquet",
        FACTS,
        [make_fact_row(1, 1, country_id=7)],
    )
    await_termination(
        aggregates.start_country_summary_stream(
            replay_table(spark, inbox, FACTS), output
        )
    )
    summary_df = aggregates.read_country_summary(
        make_table_df(spark, COUNTRIES, [country(7, "Late")]), output
    )
    assert collect_rows(summary_df, "country_name", "total_predictions") == [
        ("Late", 1)
    ]


def test_early_arriving_facts_are_not_rewritten_every_batch(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_SMALL_FOLDERS", 64)
    write_parquet(
        f"{inbox}/facts/all.parquet",
        FACTS,
        [make_fact_row(key, key) for key in range(1, 500)],
    )
    for batch_id in range(10):
        write_parquet(
            f"{inbox}/raw/{batch_id}.parquet",
            RAW,
            [make_raw_row(50 * batch_id + key) for key in range(50)],
        )
    raw_stream = stream_folder(spark, f"{inbox}/raw", RAW, 1)
    facts_stream = stream_folder(spark, f"{inbox}/facts", FACTS)
    await_termination(start_unmatched_events_stream(raw_stream, facts_stream, output))

    store = TableStore(spark, output)
    rows_written_by_folder = {}
    for snapshot in map(store.snapshot, range(store.latest_version() + 1)):
        rows_written_by_folder |= snapshot.folders(*snapshot.tables)
    assert collect_rows(read_unmatched(spark, output), "raw_event_id") == [(0,)]
    assert (
        store.snapshot().state["batch_id"] == 9
        and sum(rows_written_by_folder.values()) < 1300
    )
