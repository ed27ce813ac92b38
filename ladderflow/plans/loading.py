"""Batch plans that load, repair or replicate the warehouse. Each one runs on a scratch copy."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.times import message_clock
from ladderflow.jobs import end_to_end, load, maintain, serve
from ladderflow.jobs.dashboard import write_dashboard_report
from ladderflow.jobs.provision import provision_mirror
from ladderflow.jobs.train import TrainingOutputs
from ladderflow.operators.dimensions import COUNTRY_DIMENSION, DATE_DIMENSION, Dimension
from ladderflow.operators.frames import union_by_name
from ladderflow.plans.inputs import (
    load_current_model,
    create_empty_warehouse,
    load_star_schema,
    copy_warehouse,
)
from ladderflow.reports.views import joined_predictions
from ladderflow.schema import (
    CURATED,
    FACTS,
    LINES,
    MESSAGES,
    POSITION_COLUMNS,
    RAW,
    TABLE_ID_COLUMNS,
)
from ladderflow.session import new_scratch_path, create_isolated_session
from ladderflow.sources.database import FolderDatabase
from ladderflow.sources.tables import read_for_parsing, read_table, get_table_path
from ladderflow.sources.warehouse import Warehouse


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the schema, load data, reapply the schema and return the row count of each table and view."""
    warehouse = create_empty_warehouse(spark)
    serve.apply_schema(warehouse)
    warehouse.replace_tables(load_star_schema(spark, data_dir))
    object_kinds = dict.fromkeys(TABLE_ID_COLUMNS, "table") | dict.fromkeys(
        serve.apply_schema(warehouse), "view"
    )
    return union_by_name(
        spark.sql(
            f"SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count FROM {name}"
        )
        for name, kind in object_kinds.items()
    )


def land_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the raw event table and return the new rows, unmodified and not yet validated."""
    warehouse = copy_warehouse(spark, data_dir, [RAW])
    is_new = warehouse.added_from_now_on(RAW)
    load.land_messages(warehouse, read_table(spark, data_dir, MESSAGES), message_clock)
    payload_exprs = (
        "event_payload_text",
        "event_payload IS NOT NULL AS is_json",
        "event_payload",
    )
    new_events_df = warehouse.table(RAW).filter(is_new)
    return new_events_df.selectExpr(
        "raw_event_id",
        *POSITION_COLUMNS,
        *payload_exprs,
        "processing_status",
        "received_at",
    )


def upsert_country_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the country names from valid messages and return the country dimension."""
    return _upsert_dimension(spark, data_dir, COUNTRY_DIMENSION)


def upsert_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the years from valid messages and return the date dimension."""
    return _upsert_dimension(spark, data_dir, DATE_DIMENSION)


def backfill_prediction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic backlog into the star schema in one batch and return the new facts."""
    warehouse = copy_warehouse(spark, data_dir)
    is_new = (
        f"{warehouse.added_from_now_on(FACTS)} AND {warehouse.added_from_now_on(RAW)}"
    )
    load.load_messages(
        warehouse,
        read_table(spark, data_dir, MESSAGES),
        load_current_model(spark, data_dir),
        message_clock,
    )
    new_facts_df = joined_predictions(warehouse.tables()).filter(is_new)
    return new_facts_df.drop("prediction_year", "processing_status", "event_payload")


def finish_received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess raw events left in RECEIVED status by a crash and return the result for each."""
    return maintain.finish_received(
        copy_warehouse(spark, data_dir), load_current_model(spark, data_dir)
    )


def retry_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed predictions with the current model and return the result for each event."""
    return maintain.retry_prediction_errors(
        copy_warehouse(spark, data_dir), load_current_model(spark, data_dir)
    )


def remove_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events by topic, partition and offset, and return the deleted events with their facts."""
    return maintain.remove_replays(copy_warehouse(spark, data_dir, [RAW, FACTS]))


def rescore_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the facts with the current model and return the old and new predictions and errors."""
    return maintain.rescore_history(
        copy_warehouse(spark, data_dir, [FACTS]), load_current_model(spark, data_dir)
    )


def restore_facts_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore broken foreign keys and modified values from the raw messages and return the repaired facts."""
    return maintain.repair_facts(copy_warehouse(spark, data_dir))


def mirror_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mirror, refresh it again and return its reconciliation against the warehouse."""
    warehouse = copy_warehouse(spark, data_dir)
    mirror = create_empty_warehouse(spark)
    serve.refresh_mirror(warehouse, mirror)
    return serve.refresh_mirror(warehouse, mirror)


def provision_constrained_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a SQL mirror twice and summarize its tables, views and rows rejected by key constraints."""
    warehouse = copy_warehouse(spark, data_dir)
    base_path = new_scratch_path(spark, "client")
    mirror = FolderDatabase(spark, f"{base_path}/mirror")
    rejected_path = f"{base_path}/refused"
    provision_mirror(warehouse, mirror, rejected_path)
    return provision_mirror(warehouse, mirror, rejected_path)


def dashboard_client_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each dashboard visual, read through views after a separate writer loads the tables."""
    warehouse = create_empty_warehouse(create_isolated_session(spark))
    serve.apply_schema(warehouse)
    Warehouse(spark, warehouse.location).replace_tables(
        load_star_schema(spark, data_dir)
    )
    return write_dashboard_report(
        spark, warehouse.location, new_scratch_path(spark, "report")
    )


def dashboard_extract_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dashboard extracts and return the row count and coverage of each."""
    return serve.refresh_extracts(
        copy_warehouse(spark, data_dir), new_scratch_path(spark, "extracts")
    )


def populate_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load (publish, consume and mirror the curated data) and return counts and KPIs."""
    return end_to_end.populate_dashboard(
        [get_table_path(data_dir, CURATED)],
        load_current_model(spark, data_dir),
        warehouse=create_empty_warehouse(spark),
        mirror=create_empty_warehouse(spark),
    )


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the yearly files, publish to the topic, load the star schema and summarize predictions by year."""
    outputs = TrainingOutputs.under(new_scratch_path(spark, "training"))
    return end_to_end.train_and_serve(
        get_table_path(data_dir, LINES), outputs, create_empty_warehouse(spark)
    )


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = copy_warehouse(spark, data_dir, [dimension.table])
    is_new = warehouse.added_from_now_on(dimension.table)
    messages_df = read_for_parsing(spark, data_dir)
    load.merge_dimension(
        warehouse,
        dimension,
        messages_df,
        load_current_model(spark, data_dir),
        message_clock,
    )
    return warehouse.table(dimension.table).selectExpr("*", f"{is_new} AS is_new")
