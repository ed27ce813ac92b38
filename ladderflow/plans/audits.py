"""Data quality audits of the warehouse and its ingestion."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.operators.spelling import group_similar_country_names
from ladderflow.plans.inputs import load_current_model, raw_events, load_star_schema
from ladderflow.reports import audits, monitoring, traffic
from ladderflow.schema import COUNTRIES, FACTS, MESSAGES, RAW
from ladderflow.sources.tables import read_for_parsing, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table."""
    return audits.count_table_rows(load_star_schema(spark, data_dir))


def valid_without_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the VALID events that have no prediction."""
    tables = load_star_schema(spark, data_dir, [RAW, FACTS])
    return audits.count_valid_without_prediction(tables[RAW], tables[FACTS])


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event that isn't VALID, with its error and raw payload, newest first."""
    return audits.invalid_events(raw_events(spark, data_dir))


def prediction_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest predictions with the raw payload of their source message."""
    return audits.trace_latest_predictions(
        load_star_schema(spark, data_dir, [RAW, FACTS])
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violations of each unique key, foreign key and row constraint."""
    return audits.audit_integrity(load_star_schema(spark, data_dir))


def fact_payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored fact values that don't match their source event's payload."""
    tables = load_star_schema(spark, data_dir, [RAW, FACTS], read_for_parsing)
    return audits.find_payload_mismatches(tables[FACTS], tables[RAW])


def revalidate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the raw payloads and compare with the stored statuses to show what a replay would change."""
    raw_df = load_star_schema(spark, data_dir, [RAW], read_for_parsing)[RAW]
    return audits.count_status_changes(raw_df, load_current_model(spark, data_dir))


def offset_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and missing offsets in the raw log per partition."""
    return traffic.check_offset_continuity(raw_events(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published messages that are processed, pending or not yet ingested per partition."""
    return traffic.compute_consumer_backlog(
        read_table(spark, data_dir, MESSAGES), raw_events(spark, data_dir)
    )


def event_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing outcomes by the country in the payload, including rejected events."""
    return traffic.summarize_quality_by_country(
        load_star_schema(spark, data_dir, [RAW], read_for_parsing)[RAW]
    )


def country_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country dimension members with near-duplicate names, which split one country's KPIs."""
    tables = load_star_schema(spark, data_dir, [COUNTRIES, FACTS])
    return group_similar_country_names(tables[COUNTRIES], tables[FACTS])


def approx_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from ingestion to final status, per hour and status."""
    return monitoring.compute_processing_delay(raw_events(spark, data_dir))
