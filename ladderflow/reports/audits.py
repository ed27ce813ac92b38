"""Audits of load completeness, data integrity and lineage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ladderflow.functions.literals import sql_string, sql_strings
from ladderflow.functions.measures import has_status
from ladderflow.functions.numbers import is_finite
from ladderflow.models.base import Model
from ladderflow.operators.frames import (
    aliased_columns,
    combine_aggregates,
    union_by_name,
)
from ladderflow.operators.payloads import extract_payload_fields
from ladderflow.operators.scoring import score_payloads
from ladderflow.operators.validation import get_field_types
from ladderflow.reports.views import get_top_k_rows
from ladderflow.schema import (
    COUNTRIES,
    DATES,
    FACTS,
    FEATURES,
    FIRST_YEAR,
    LAST_YEAR,
    MAX_COUNTRY_LENGTH,
    MAX_SCORE,
    RAW,
    SCORE_COLUMNS,
    STATUSES,
    TABLE_ID_COLUMNS,
    TARGET,
    VALID,
)
from ladderflow.sources.warehouse import StarSchema

_UNIQUE_COLUMNS = (
    *TABLE_ID_COLUMNS.items(),
    (COUNTRIES, "country_name"),
    (DATES, "full_date"),
    (FACTS, "raw_event_id"),
)
_FOREIGN_KEYS = {"lost_raw_event": RAW, "lost_country": COUNTRIES, "lost_date": DATES}
_ROW_CONSTRAINTS = {
    RAW: {"unknown_status": f"processing_status IN ({sql_strings(STATUSES)})"},
    COUNTRIES: {"long_country_name": f"length(country_name) <= {MAX_COUNTRY_LENGTH}"},
    DATES: {
        "date_part_range": "month_no BETWEEN 1 AND 12 AND day_no BETWEEN 1 AND 31 AND quarter_no BETWEEN 1 AND 4"
    },
    FACTS: {
        "year_range": f"source_year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
        "score_range": f"actual_score BETWEEN 0 AND {MAX_SCORE} AND predicted_score BETWEEN 0 AND {MAX_SCORE}",
        "negative_error": "prediction_error >= 0",
    },
}

# Maps each payload key to its fact column and rounding tolerance.
_PAYLOAD_COLUMN_MAPPING = {
    "year": ("source_year", "0"),
    **{feature: (feature, "0.000001") for feature in FEATURES},
    TARGET: ("actual_score", "0.001"),
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_by_name(
        df.selectExpr(f"{sql_string(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def check_load_completeness(
    raw: DataFrame, facts: DataFrame, expected_events: int
) -> DataFrame:
    """Return one row with the raw, non-VALID and fact counts, and whether the fact count reaches ``expected_events``."""
    event_counts = raw.selectExpr(
        "count(*) AS raw_events",
        f"count_if(NOT {has_status(VALID)}) AS rejected_events",
    )
    return combine_aggregates(
        event_counts, facts.selectExpr("count(*) AS total_predictions")
    ).selectExpr(
        f"{expected_events}L AS published_events",
        "*",
        f"total_predictions >= {expected_events} AS is_complete",
    )


def count_valid_without_prediction(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row counting the VALID events with no fact row. The count is zero in a consistent warehouse."""
    unmatched_events = raw.filter(has_status(VALID)).join(
        facts.select("raw_event_id").distinct(), "raw_event_id", "left_anti"
    )
    return unmatched_events.selectExpr("count(*) AS valid_events_without_prediction")


def invalid_events(raw: DataFrame) -> DataFrame:
    """Return all non-VALID events with their error message and original payload, newest first."""
    return (
        raw.filter(f"NOT {has_status(VALID)}")
        .select(
            "raw_event_id",
            "processing_status",
            "error_message",
            "received_at",
            "event_payload_text",
        )
        .orderBy(desc("received_at"), desc("raw_event_id"))
    )


def trace_latest_predictions(star: StarSchema, k: int = 20) -> DataFrame:
    """Return the ``k`` most recently loaded predictions with their original payload text."""

    def join_payload_text(tables: StarSchema) -> DataFrame:
        joined = tables[FACTS].join(tables[RAW], "raw_event_id")
        return joined.selectExpr(
            "prediction_id", "raw_event_id", "event_payload_text", *SCORE_COLUMNS
        )

    return get_top_k_rows(star, join_payload_text, [desc("prediction_id")], k)


def count_status_changes(raw: DataFrame, model: Model) -> DataFrame:
    """Rescore events with the current rules and model, and count them by stored status, new status and error code."""
    stored_events = raw.selectExpr(
        "processing_status AS stored_status", "event_payload_text"
    )
    return (
        score_payloads(stored_events, model, "event_payload_text")
        .groupBy(
            "stored_status",
            col("processing_status").alias("current_status"),
            "error_code",
        )
        .agg(count("*").alias("total_events"))
    )


def audit_integrity(star: StarSchema) -> DataFrame:
    """Count violations of the unique, foreign key and row constraints, which Parquet does not enforce."""

    def sum_violations(df: DataFrame, check_name: str, count_expr: str) -> DataFrame:
        return df.selectExpr(
            f"'{check_name}' AS check_name",
            f"coalesce(sum({count_expr}), 0) AS violations",
        )

    results = [
        sum_violations(
            star[table].groupBy(column).count(), "duplicate_key", "count - 1"
        )
        for table, column in _UNIQUE_COLUMNS
    ]
    for check_name, parent_table in _FOREIGN_KEYS.items():
        join_key = TABLE_ID_COLUMNS[parent_table]
        results.append(
            sum_violations(
                star[FACTS]
                .groupBy(join_key)
                .count()
                .join(star[parent_table], join_key, "left_anti"),
                check_name,
                "count",
            )
        )
    for table, constraints in _ROW_CONSTRAINTS.items():
        counts = aliased_columns(
            {
                check_name: f"count_if(({condition}) IS NOT TRUE)"
                for check_name, condition in constraints.items()
            }
        )
        results.append(
            star[table]
            .agg(*counts)
            .unpivot([], list(constraints), "check_name", "violations")
        )
    return (
        union_by_name(results)
        .groupBy("check_name")
        .agg(F.sum("violations").alias("violations"))
    )


def find_payload_mismatches(facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the stored values that differ from their event's payload by more than the rounding tolerance.

    ``payload_value`` is null unless the payload field is a finite number or a boolean. Payloads
    are parsed before the join to shuffle numbers rather than text.
    """
    parsed = extract_payload_fields(
        raw, "event_payload", get_field_types() | {"year": "number"}
    )
    value_exprs = (
        f"if({is_finite(f'payload.{key}')}, payload.{key}, NULL) AS sent_{key}"
        for key in _PAYLOAD_COLUMN_MAPPING
    )
    payloads = parsed.selectExpr("raw_event_id", *value_exprs)
    comparisons = ", ".join(
        f"'{key}', double({column}), sent_{key},"
        f" sent_{key} BETWEEN double({column} - {tolerance}) AND double({column} + {tolerance})"
        for key, (column, tolerance) in _PAYLOAD_COLUMN_MAPPING.items()
    )
    compared = facts.join(payloads, "raw_event_id").selectExpr(
        "prediction_id",
        "raw_event_id",
        f"stack({len(_PAYLOAD_COLUMN_MAPPING)}, {comparisons}) AS (field_name, stored_value, payload_value, agrees)",
    )
    return compared.filter("agrees IS NOT TRUE").select(
        "prediction_id", "field_name", "raw_event_id", "stored_value", "payload_value"
    )


def reconcile_mirror(source: StarSchema, mirror: StarSchema) -> DataFrame:
    """Return each table's source and mirror row counts, mirror id range and number of unmatched rows.

    Rows are compared by id and a 64-bit hash to avoid shuffling payloads.
    """

    def hash_rows(df: DataFrame, id_column: str, is_mirror: bool) -> DataFrame:
        hash_inputs = ", ".join(f"{name}, isnull({name})" for name in df.columns)
        return df.selectExpr(
            f"{id_column} AS id",
            f"xxhash64({hash_inputs}) AS digest",
            f"{is_mirror} AS is_mirror",
        )

    def reconcile_table(table: str, id_column: str) -> DataFrame:
        row_hashes = hash_rows(source[table], id_column, False).union(
            hash_rows(mirror[table], id_column, True)
        )
        counts = aliased_columns(
            {"in_source": "count_if(NOT is_mirror)", "in_mirror": "count_if(is_mirror)"}
        )
        return (
            row_hashes.groupBy("id", "digest")
            .agg(*counts)
            .selectExpr(
                f"'{table}' AS table_name",
                "coalesce(sum(in_source), 0) AS source_rows",
                "coalesce(sum(in_mirror), 0) AS mirror_rows",
                "min(id) FILTER (WHERE in_mirror > 0) AS min_id",
                "max(id) FILTER (WHERE in_mirror > 0) AS max_id",
                "coalesce(sum(abs(in_source - in_mirror)), 0) AS differing_rows",
            )
        )

    return union_by_name(
        reconcile_table(table, id_column)
        for table, id_column in TABLE_ID_COLUMNS.items()
    )
