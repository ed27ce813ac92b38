"""Tests for the serving layer: views, extracts, the database mirror and the incremental feed."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from ladderflow.jobs import compaction, serve
from ladderflow.jobs.dashboard import write_dashboard_report
from ladderflow.jobs.load import land_messages, load_messages
from ladderflow.jobs.provision import provision_mirror
from ladderflow.operators.frames import MissingColumnsError
from ladderflow.plans import audits, kpis, kpis_sql, loading_sql
from ladderflow.plans.inputs import create_empty_warehouse, copy_warehouse
from ladderflow.reports.audits import reconcile_mirror
from ladderflow.schema import DATES, FACTS, TABLE_SCHEMAS, MESSAGES, RAW
from ladderflow.sources.database import (
    DATE_PARTS,
    FolderDatabase,
    resolve_target_columns,
    get_renamed_schemas,
)
from ladderflow.sources.tables import get_table_path
from ladderflow.sources.warehouse import Warehouse
from tests.building import MODEL, make_table_df, message
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

VIEWS = {
    "dim_raw_event": kpis_sql.RAW_EVENT_VIEW,
    "vw_prediction_details": kpis_sql.PREDICTION_STAR_JOIN,
    "vw_raw_event_quality": kpis_sql.KPI_PROCESSING_STATUS,
    "pbi_predictions_detail": kpis_sql.PREDICTIONS_DETAIL,
    "pbi_country_summary": kpis_sql.COUNTRY_SUMMARY,
    "pbi_year_summary": kpis_sql.YEAR_SUMMARY,
    "pbi_prediction_trend": kpis_sql.KPI_PREDICTION_TREND,
    "pbi_event_quality": kpis_sql.KPI_PROCESSING_STATUS,
    "pbi_kpi_summary": kpis_sql.KPI_SUMMARY,
}


@pytest.fixture
def warehouse(spark, awkward_dir):
    return copy_warehouse(spark, awkward_dir)


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory database in the Spark JVM, using the Derby library bundled with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return serve.open_tables(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_views_reflect_later_loads_and_resets(spark):
    session = spark.newSession()
    warehouse = create_empty_warehouse(session)

    def count_predictions():
        return session.sql("SELECT total_predictions FROM pbi_kpi_summary").first()[0]

    assert (len(serve.apply_schema(warehouse)), count_predictions()) == (9, 0)
    load_messages(
        warehouse, make_table_df(session, MESSAGES, [message(1), message(2)]), MODEL
    )
    assert count_predictions() == 2
    warehouse.reset()
    assert count_predictions() == 0


def test_catalog_views_reflect_loads_from_another_instance_and_session(spark, tmp_path):
    owner_session, writer_session, reader_session = (
        spark.newSession() for _ in range(3)
    )
    location = str(tmp_path / "a warehouse+%20")
    database_name = f"scores_{uuid.uuid4().hex}"
    serve.apply_schema(Warehouse(owner_session, location), database_name)
    for load_count in (1, 2):
        load_messages(
            Warehouse(writer_session, location),
            make_table_df(writer_session, MESSAGES, [message(load_count)]),
            MODEL,
        )
        assert (
            owner_session.table("pbi_kpi_summary").first().total_predictions
            == load_count
        )
        assert (
            reader_session.table(f"{database_name}.vw_prediction_details")
            .dropna()
            .count()
            == load_count
        )
    with pytest.raises(FileExistsError):
        serve.apply_schema(create_empty_warehouse(owner_session), database_name)


def test_client_opens_all_views_from_warehouse_location(spark, awkward_dir):
    warehouse = copy_warehouse(spark.newSession(), awkward_dir)
    client_session = spark.newSession()
    assert set(serve.apply_schema(warehouse)) == set(VIEWS)
    Warehouse(client_session, warehouse.location).open_views()
    for name, sql in VIEWS.items():
        assert_matches_sql(client_session.table(name), awkward_dir, f"FROM ({sql}\n)")


def test_dashboard_report_is_idempotent_and_does_not_modify_warehouse(
    spark, awkward_dir, tmp_path
):
    warehouse = copy_warehouse(spark.newSession(), awkward_dir)
    with pytest.raises(LookupError):
        write_dashboard_report(spark, warehouse.location, str(tmp_path))
    serve.apply_schema(warehouse)
    snapshot_before = warehouse.snapshot()
    (row_count,) = {
        write_dashboard_report(spark, warehouse.location, str(tmp_path)).count()
        for _ in range(2)
    }
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == row_count
    )
    assert warehouse.snapshot() == snapshot_before


def test_refresh_overwrites_extracts_with_all_columns(
    spark, awkward_dir, warehouse, tmp_path
):
    for _ in range(2):
        serve.refresh_extracts(warehouse, str(tmp_path))
    for name in ("pbi_predictions_detail", "pbi_country_summary"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), awkward_dir, VIEWS[name]
        )


def test_landed_rows_appear_in_mirror_and_load_audits(spark):
    warehouse = create_empty_warehouse(spark)
    mirror = create_empty_warehouse(spark)
    load_messages(warehouse, make_table_df(spark, MESSAGES, [message(1)]), MODEL)
    land_messages(warehouse, make_table_df(spark, MESSAGES, [message(2), message(3)]))
    assert (
        dict(
            collect_rows(
                serve.refresh_mirror(warehouse, mirror), "table_name", "mirror_rows"
            )
        )[RAW]
        == 3
    )
    assert (
        dict(collect_rows(audits.table_row_counts(spark, warehouse.location)))[RAW] == 3
    )
    assert collect_rows(
        audits.invalid_events(spark, warehouse.location), "raw_event_id"
    ) == [(3,), (2,)]
    status_df = kpis.kpi_processing_status(spark, warehouse.location)
    assert collect_rows(status_df, "processing_status", "total_events") == [
        ("RECEIVED", 2),
        ("VALID", 1),
    ]


def test_date_parts_are_mapped_to_target_column_names():
    source_schema = TABLE_SCHEMAS[DATES]
    target_schema = get_renamed_schemas(DATE_PARTS)[DATES]
    assert resolve_target_columns(
        DATES, source_schema, dict(reversed(target_schema.items()))
    ) == list(target_schema)
    assert (
        resolve_target_columns(
            DATES,
            source_schema,
            {name.upper(): dtype for name, dtype in source_schema.items()},
        )[2]
        == "YEAR_NO"
    )
    with pytest.raises(TypeError, match="month"):
        resolve_target_columns(
            DATES, source_schema, target_schema | {"month": "string"}
        )


def test_provisions_and_refreshes_database_with_key_constraints(
    spark, awkward_dir, warehouse, database, tmp_path
):
    for _ in range(2):
        report_df = provision_mirror(warehouse, database, f"{tmp_path}/refused")
    assert_matches_sql(report_df, awkward_dir, loading_sql.PROVISION_CONSTRAINED_MIRROR)
    assert dict(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/refused/{FACTS}"),
            "prediction_id",
            "refusal_reason",
        )
    ) == {
        **dict.fromkeys((103, 106), "its raw_event_id repeats"),
        107: "its country_id is not in the mirror",
        108: "its date_id is not in the mirror",
        2**40: "its raw_event_id is not in the mirror",
    }

    valid_warehouse = create_empty_warehouse(spark)
    load_messages(valid_warehouse, make_table_df(spark, MESSAGES, [message(1)]), MODEL)
    assert (
        collect_rows(
            serve.refresh_mirror(valid_warehouse, database),
            "mirror_rows",
            "differing_rows",
        )
        == [(1, 0)] * 4
    )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.replace_tables(
            {
                **valid_warehouse.tables(),
                FACTS: warehouse.table(FACTS).filter("prediction_id = 107"),
            }
        )


@pytest.mark.parametrize("in_folder", [False, True])
def test_schema_mismatch_raises_and_leaves_mirror_unchanged(
    spark, warehouse, database, tmp_path, in_folder
):
    mirror = FolderDatabase(spark, f"{tmp_path}/mirror") if in_folder else database
    provision_mirror(
        warehouse, mirror, f"{tmp_path}/refused", {"year_no": "jahr", "gdp": "bip"}
    )
    count_before = mirror.query("SELECT * FROM pbi_predictions_detail").count()
    with pytest.raises(MissingColumnsError):
        provision_mirror(warehouse, mirror, f"{tmp_path}/refused")
    with pytest.raises(MissingColumnsError):
        mirror.replace_tables(warehouse.tables())
    assert (
        mirror.query("SELECT * FROM pbi_predictions_detail").count() == count_before > 0
    )


def test_database_mirror_round_trip_preserves_rows(
    spark, awkward_dir, warehouse, database
):
    serve.refresh_mirror(warehouse, database)
    assert_matches_sql(
        serve.refresh_mirror(warehouse, database),
        awkward_dir,
        loading_sql.MIRROR_REFRESH,
    )
    restored_warehouse = create_empty_warehouse(spark)
    serve.refresh_mirror(database, restored_warehouse)
    for table, expected_df in warehouse.tables().items():
        assert_same_rows(
            restored_warehouse.table(table).collect(), expected_df.collect()
        )


def test_refresh_mirror_rejects_same_source_and_target(database):
    with pytest.raises(ValueError, match="own mirror"):
        serve.refresh_mirror(database, database)


def test_reconciliation_detects_missing_and_changed_rows(warehouse):
    source_tables = warehouse.tables()
    swapped_payload_df = source_tables[RAW].selectExpr(
        "raw_event_id",
        "if(raw_event_id = 51, event_payload, event_payload_text) AS event_payload_text",
        "if(raw_event_id = 51, event_payload_text, event_payload) AS event_payload",
        *source_tables[RAW].columns[3:],
    )
    corrupted_tables = {
        **source_tables,
        RAW: swapped_payload_df,
        FACTS: source_tables[FACTS].filter("prediction_id != 101"),
    }
    diff_df = reconcile_mirror(source_tables, corrupted_tables).filter(
        "differing_rows > 0"
    )
    assert dict(collect_rows(diff_df, "table_name", "differing_rows")) == {
        RAW: 2,
        FACTS: 1,
    }


def test_feed_exports_each_processed_row_exactly_once(spark, tmp_path):
    warehouse = create_empty_warehouse(spark)
    feed_dir = str(tmp_path)
    for offset in (1, 2):
        load_messages(
            warehouse, make_table_df(spark, MESSAGES, [message(offset)]), MODEL
        )
        serve.export_feed(warehouse, feed_dir)
    compaction.compact(warehouse)
    land_messages(warehouse, make_table_df(spark, MESSAGES, [message(3)]))
    serve.export_feed(warehouse, feed_dir)
    for table in (RAW, FACTS):
        exported_df = spark.read.parquet(
            get_table_path(feed_dir, table), recursiveFileLookup=True
        )
        assert sorted(collect_rows(exported_df, "raw_event_id")) == [(1,), (2,)]
