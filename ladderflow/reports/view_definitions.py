"""SQL definitions of the warehouse views, which can be persisted across sessions.

They are equivalent to the functions in :mod:`ladderflow.reports.views`. Mirror views use only SQL
that is portable between Spark and relational databases. Column names are quoted with backticks.
"""

import re
from collections.abc import Iterable, Mapping

from ladderflow.functions.literals import sql_name
from ladderflow.functions.measures import (
    ERROR_MIN_MAX,
    PREDICTION_COUNT,
    absolute_error,
    error_band,
)
from ladderflow.functions.numbers import AVERAGE_TYPE, score_sum
from ladderflow.functions.times import truncate_to_minute
from ladderflow.schema import (
    COUNTRIES,
    DATES,
    FACTS,
    TABLE_SCHEMAS,
    POSITION_COLUMNS,
    PREDICTION_SCHEMA,
    RAW,
    SCORE_COLUMNS,
    TABLE_ID_COLUMNS,
)

RAW_EVENT_COLUMNS = (
    *("raw_event_id", "processing_status", "error_message", *POSITION_COLUMNS),
    *("received_at", "processed_at", "event_payload_text", "event_payload"),
)
PREDICTION_COLUMNS = (
    *("prediction_id", "raw_event_id", "country_name", "full_date", "prediction_year"),
    *PREDICTION_SCHEMA,
)

_SUMMARY_AGGREGATES = PREDICTION_COUNT | {
    f"avg_{score}": f"cast({score_sum(score)} / nullif(count(*), 0) AS {AVERAGE_TYPE})"
    for score in SCORE_COLUMNS
}
_TABLE_COLUMN_PATTERN = re.compile(
    rf"\b({'|'.join(name for table in TABLE_ID_COLUMNS for name in TABLE_SCHEMAS[table])})\b"
)


def build_warehouse_views() -> dict[str, str]:
    """Return the SQL of all nine views, keyed by name and in dependency order."""
    minute_expr = truncate_to_minute("prediction_timestamp")
    percentage_expr = "cast(try_divide(100.0 * total_events, (SELECT sum(total_events) FROM counts)) AS decimal(5,2))"
    counts_query = f"SELECT processing_status, count(*) AS total_events FROM {RAW} GROUP BY processing_status"
    return build_mirror_views({}) | {
        "pbi_country_summary": _build_summary_sql(
            "pbi_predictions_detail", {"country_name": "country_name"}, ERROR_MIN_MAX
        ),
        "pbi_prediction_trend": _build_summary_sql(
            FACTS, {"prediction_minute": minute_expr}, {}
        ),
        "vw_raw_event_quality": f"WITH counts AS ({counts_query}) SELECT *, {percentage_expr} AS percentage FROM counts",
        "pbi_event_quality": "SELECT * FROM vw_raw_event_quality",
    }


def build_mirror_views(column_mapping: Mapping[str, str]) -> dict[str, str]:
    """Return the SQL of the six mirror database views. ``column_mapping`` maps canonical to mirror column names."""
    raw, countries, dates, facts = (
        _alias_to_canonical_names(table, column_mapping)
        for table in (RAW, COUNTRIES, DATES, FACTS)
    )
    parent_tables = {
        "r": (raw, "raw_event_id"),
        "c": (countries, "country_id"),
        "d": (dates, "date_id"),
    }
    joins = (
        f"JOIN {table} {alias} ON {alias}.`{join_key}` = f.`{join_key}`"
        for alias, (table, join_key) in parent_tables.items()
    )
    joined_columns = _identity_mapping(
        [
            *PREDICTION_COLUMNS,
            "prediction_timestamp",
            "processing_status",
            "event_payload",
        ]
    )
    joined_columns |= {"raw_event_id": "f.raw_event_id", "prediction_year": "year_no"}
    detail_columns = {
        **{name: joined_columns[name] for name in PREDICTION_COLUMNS},
        "absolute_error": absolute_error("actual_score", "predicted_score"),
        "error_band": error_band("prediction_error"),
        **_identity_mapping(["prediction_timestamp", "processing_status"]),
    }
    star_join = f"{facts} f {' '.join(joins)}"
    return {
        "dim_raw_event": _build_select_sql(
            _identity_mapping(RAW_EVENT_COLUMNS), f"{raw} r"
        ),
        "vw_prediction_details": _build_select_sql(joined_columns, star_join),
        "pbi_predictions_detail": _build_select_sql(detail_columns, star_join),
        "pbi_country_summary": _build_summary_sql(
            "pbi_predictions_detail", {"country_name": "country_name"}, {}
        ),
        "pbi_year_summary": _build_summary_sql(
            f"{facts} f", {"source_year": "source_year"}, {}
        ),
        "pbi_kpi_summary": _build_summary_sql(f"{facts} f", {}, ERROR_MIN_MAX),
    }


def _identity_mapping(columns: Iterable[str]) -> dict[str, str]:
    return {name: name for name in columns}


def _quote_columns(expression: str) -> str:
    return _TABLE_COLUMN_PATTERN.sub(r"`\1`", expression)


def _build_select_sql(columns: Mapping[str, str], source: str) -> str:
    return f"SELECT {', '.join(f'{_quote_columns(sql)} AS `{name}`' for name, sql in columns.items())} FROM {source}"


def _build_summary_sql(
    source: str, keys: dict[str, str], extra_aggregates: dict[str, str]
) -> str:
    group_by_clause = (
        f" GROUP BY {', '.join(map(_quote_columns, keys.values()))}" if keys else ""
    )
    return (
        _build_select_sql(keys | _SUMMARY_AGGREGATES | extra_aggregates, source)
        + group_by_clause
    )


def _alias_to_canonical_names(table: str, column_mapping: Mapping[str, str]) -> str:
    if not column_mapping.keys() & TABLE_SCHEMAS[table].keys():
        return table
    columns = (
        f"{sql_name(column_mapping.get(name, name))} AS `{name}`"
        for name in TABLE_SCHEMAS[table]
    )
    return f"(SELECT {', '.join(columns)} FROM {table})"
