"""DuckDB SQL reference queries for :mod:`ladderflow.plans.loading`."""

from ladderflow.plans import kpis_sql
from ladderflow.plans.audits_sql import TABLE_ROW_COUNTS
from ladderflow.plans.inputs_sql import (
    AVERAGES,
    CURRENT_PREDICTION,
    PLACEHOLDER_KAFKA_COLUMNS,
    MIN_MAX_ERROR,
    FEATURE_COLUMNS,
    OBSERVATION_COLUMNS,
    POSITION_COLUMNS,
    SCORED_CTE,
    SCORE_COLUMNS,
    RAW_EVENTS_AS_MESSAGES,
    VALIDATED_CTE,
    expand_template,
)
from ladderflow.plans.messages_sql import PUBLISHED_CURATED_VALUES

WAREHOUSE_BOOTSTRAP = f"""
SELECT table_name AS object_name, 'table' AS object_kind, row_count FROM ({TABLE_ROW_COUNTS})
UNION ALL SELECT 'dim_raw_event', 'view', count(*) FROM raw_happiness_events
UNION ALL SELECT 'vw_prediction_details', 'view', count(*) FROM ({kpis_sql.PREDICTION_STAR_JOIN})
UNION ALL SELECT 'pbi_predictions_detail', 'view', count(*) FROM ({kpis_sql.PREDICTIONS_DETAIL})
UNION ALL SELECT 'vw_raw_event_quality', 'view', count(*) FROM ({kpis_sql.KPI_PROCESSING_STATUS})
UNION ALL SELECT 'pbi_event_quality', 'view', count(*) FROM ({kpis_sql.KPI_PROCESSING_STATUS})
UNION ALL SELECT 'pbi_country_summary', 'view', count(*) FROM ({kpis_sql.COUNTRY_SUMMARY})
UNION ALL SELECT 'pbi_year_summary', 'view', count(*) FROM ({kpis_sql.YEAR_SUMMARY})
UNION ALL SELECT 'pbi_prediction_trend', 'view', count(*) FROM ({kpis_sql.KPI_PREDICTION_TREND})
UNION ALL SELECT 'pbi_kpi_summary', 'view', count(*) FROM ({kpis_sql.KPI_SUMMARY})"""

# The two payload columns are excluded because DuckDB can't repair invalid UTF-8 the way Spark does.
LANDED_POSITIONS = f"""WITH {VALIDATED_CTE}
SELECT (SELECT coalesce(max(raw_event_id), 0) FROM raw_happiness_events) + row_number() OVER (ORDER BY {POSITION_COLUMNS})
    AS raw_event_id, {POSITION_COLUMNS}, is_json, 'RECEIVED' AS processing_status, kafka_timestamp AS received_at
FROM (SELECT DISTINCT {POSITION_COLUMNS}, kafka_timestamp, document IS NOT NULL AS is_json FROM validated)
ANTI JOIN raw_happiness_events USING ({POSITION_COLUMNS})"""

UPSERT_COUNTRY_DIM = f"""WITH {SCORED_CTE},
firsts AS (
    SELECT * FROM scored WHERE processing_status = 'VALID' AND country NOT IN (SELECT country_name FROM dim_country)
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY {POSITION_COLUMNS}) = 1
)
SELECT *, false AS is_new FROM dim_country
UNION ALL
SELECT (SELECT coalesce(max(country_id), 0) FROM dim_country) + row_number() OVER (ORDER BY {POSITION_COLUMNS}),
    country, kafka_timestamp, true
FROM firsts"""

UPSERT_DATE_DIM = f"""WITH {SCORED_CTE},
firsts AS (
    SELECT *, make_date(source_year, 1, 1) AS new_year FROM scored
    WHERE processing_status = 'VALID' AND new_year NOT IN (SELECT full_date FROM dim_date)
    QUALIFY row_number() OVER (PARTITION BY source_year ORDER BY {POSITION_COLUMNS}) = 1
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY {POSITION_COLUMNS}),
    new_year, source_year, 1, 1, 1, 'January', kafka_timestamp, true
FROM firsts"""

BACKFILL_PREDICTION_FACTS = f"""WITH {SCORED_CTE},
known_ids AS (SELECT raw_event_id FROM raw_happiness_events UNION ALL SELECT raw_event_id FROM fact_predictions),
landed AS (
    SELECT *, (SELECT coalesce(max(raw_event_id), 0) FROM known_ids) + row_number() OVER (ORDER BY {POSITION_COLUMNS})
        AS raw_event_id
    FROM scored_once ANTI JOIN raw_happiness_events USING ({POSITION_COLUMNS})
)
SELECT (SELECT coalesce(max(prediction_id), 0) FROM fact_predictions) + row_number() OVER (ORDER BY raw_event_id)
    AS prediction_id, raw_event_id, country AS country_name, make_date(source_year, 1, 1) AS full_date, source_year,
    {FEATURE_COLUMNS}, {SCORE_COLUMNS}, kafka_timestamp AS prediction_timestamp
FROM landed WHERE processing_status = 'VALID'"""

_REPROCESS_TEMPLATE = f"""
WITH topic_messages AS ({RAW_EVENTS_AS_MESSAGES} WHERE processing_status = '@'),
{SCORED_CTE},
stored AS (SELECT DISTINCT ON (raw_event_id) * FROM fact_predictions ORDER BY prediction_id)
SELECT kafka_offset AS raw_event_id, if(prediction_id IS NULL, processing_status, 'VALID') AS processing_status,
    if(prediction_id IS NULL, error_code, NULL) AS error_code,
    prediction_id IS NULL AND scored.processing_status = 'VALID' AS fact_added,
    coalesce(stored.predicted_score, scored.predicted_score) AS predicted_score,
    coalesce(stored.prediction_error, scored.prediction_error) AS prediction_error
FROM scored LEFT JOIN stored ON stored.raw_event_id = kafka_offset"""

FINISH_RECEIVED_EVENTS = expand_template("RECEIVED", _REPROCESS_TEMPLATE)

RETRY_PREDICTION_ERRORS = expand_template("PREDICTION_ERROR", _REPROCESS_TEMPLATE)

REMOVE_REPLAYED_EVENTS = f"""
SELECT raw_event_id, processing_status,
    first_value(raw_event_id) OVER (PARTITION BY {POSITION_COLUMNS} ORDER BY prediction_id IS NULL, raw_event_id)
        AS kept_raw_event_id,
    prediction_id AS deleted_prediction_id
FROM raw_happiness_events
LEFT JOIN (SELECT raw_event_id, min(prediction_id) AS prediction_id FROM fact_predictions GROUP BY ALL)
    USING (raw_event_id)
WHERE kafka_topic IS NOT NULL AND kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
QUALIFY raw_event_id <> kept_raw_event_id"""

RESCORE_FACT_HISTORY = f"""
WITH predicted AS (SELECT *, {CURRENT_PREDICTION} AS prediction FROM fact_predictions),
rounded AS (
    SELECT *, try_cast(prediction::VARCHAR AS DECIMAL(6, 3)) AS new_score,
        try_cast(abs(actual_score::DOUBLE - prediction)::VARCHAR AS DECIMAL(6, 3)) AS new_error,
        (new_score BETWEEN 0 AND 10) IS TRUE AS is_rescored
    FROM predicted
)
SELECT prediction_id, predicted_score AS old_predicted_score, prediction_error AS old_prediction_error,
    if(is_rescored, new_score, predicted_score) AS predicted_score,
    if(is_rescored, new_error, prediction_error) AS prediction_error, is_rescored
FROM rounded"""

MIRROR_REFRESH = """
SELECT table_name, source_rows, source_rows AS mirror_rows, min_id, max_id, 0::BIGINT AS differing_rows
FROM (
    SELECT 'raw_happiness_events', count(*), min(raw_event_id), max(raw_event_id) FROM raw_happiness_events
    UNION ALL SELECT 'dim_country', count(*), min(country_id), max(country_id) FROM dim_country
    UNION ALL SELECT 'dim_date', count(*), min(date_id), max(date_id) FROM dim_date
    UNION ALL SELECT 'fact_predictions', count(*), min(prediction_id), max(prediction_id) FROM fact_predictions
) AS tables (table_name, source_rows, min_id, max_id)"""

_SUMMARY_AGGREGATES = "count(*), sum(total_predictions), max(avg_prediction_error)"

DASHBOARD_EXTRACT_REFRESH = f"""
SELECT extract_name, row_count, coalesce(covered, 0)::BIGINT AS covered_rows, worst::DECIMAL(7, 4) AS max_error
FROM (
    SELECT 'pbi_predictions_detail', count(*), count(*), max(prediction_error) FROM ({kpis_sql.PREDICTIONS_DETAIL})
    UNION ALL SELECT 'pbi_country_summary', {_SUMMARY_AGGREGATES} FROM ({kpis_sql.COUNTRY_SUMMARY})
    UNION ALL SELECT 'pbi_year_summary', {_SUMMARY_AGGREGATES} FROM ({kpis_sql.YEAR_SUMMARY})
    UNION ALL SELECT 'pbi_prediction_trend', {_SUMMARY_AGGREGATES} FROM ({kpis_sql.KPI_PREDICTION_TREND})
    UNION ALL SELECT 'pbi_event_quality', count(*), sum(total_events), NULL FROM ({kpis_sql.KPI_PROCESSING_STATUS})
    UNION ALL SELECT 'pbi_kpi_summary', {_SUMMARY_AGGREGATES} FROM ({kpis_sql.KPI_SUMMARY})
) AS extracts (extract_name, row_count, covered, worst)"""

POPULATE_DASHBOARD = f"""
WITH topic_messages AS (
    SELECT {PLACEHOLDER_KAFKA_COLUMNS}, 0 AS kafka_offset, encode(to_json(struct_pack({OBSERVATION_COLUMNS}))::VARCHAR) AS message_value
    FROM ({PUBLISHED_CURATED_VALUES})
),
{SCORED_CTE},
kpis AS (
    SELECT count(*) AS total_predictions, {AVERAGES}, {MIN_MAX_ERROR} FROM scored WHERE processing_status = 'VALID'
)
SELECT published AS published_events, published AS raw_events, published - total_predictions AS rejected_events,
    * EXCLUDE (published), total_predictions = published AS is_complete, total_predictions AS mirrored_predictions
FROM (SELECT *, (SELECT count(*) FROM scored) AS published FROM kpis)"""

# Replace the saved models with a stub that predicts 0, so only a message's own values can be out of range.
RESTORE_FACTS_FROM_RAW = f"""
WITH topic_messages AS ({RAW_EVENTS_AS_MESSAGES}),
linear_models AS (SELECT 1 AS model_id, 0 AS intercept, {expand_template(FEATURE_COLUMNS, "0 AS coef_@")}),
{SCORED_CTE}
SELECT prediction_id, raw_event_id,
    concat_ws(',', if(c.country_name IS DISTINCT FROM s.country, 'country_id', NULL),
        if(d.full_date IS DISTINCT FROM make_date(s.source_year, 1, 1), 'date_id', NULL),
        {expand_template(f"source_year, {FEATURE_COLUMNS}, actual_score", "if(f.@ <> s.@, '@', NULL)")}) AS wrong_columns,
    s.country AS country_name, make_date(s.source_year, 1, 1) AS full_date,
    {expand_template(f"source_year, {FEATURE_COLUMNS}, actual_score", "s.@")}, f.predicted_score,
    if(f.actual_score = s.actual_score, f.prediction_error, abs(s.actual_score - f.predicted_score))::DECIMAL(6, 3)
        AS prediction_error
FROM fact_predictions f
JOIN scored s ON kafka_offset = raw_event_id
LEFT JOIN dim_country c USING (country_id)
LEFT JOIN dim_date d USING (date_id)
WHERE processing_status = 'VALID' AND f.predicted_score BETWEEN 0 AND 10 AND wrong_columns <> ''"""

_DESCRIBE_TEMPLATE = """SELECT '@' AS object_name,
    (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE FROM mirror_@)) AS column_names,
    (SELECT count(*) FROM mirror_@) AS row_count"""
_MIRROR_TABLES = "raw_happiness_events, dim_country, dim_date, fact_predictions"
_MIRROR_VIEWS = {
    "dim_raw_event": kpis_sql.RAW_EVENT_VIEW,
    "vw_prediction_details": kpis_sql.PREDICTION_STAR_JOIN,
    "pbi_predictions_detail": kpis_sql.PREDICTIONS_DETAIL,
    "pbi_year_summary": kpis_sql.YEAR_SUMMARY,
    "pbi_kpi_summary": kpis_sql.KPI_SUMMARY,
    "pbi_country_summary": kpis_sql.KPI_BY_COUNTRY,
}
_MIRROR_VIEW_CTE_TEMPLATE = (
    "mirror_{} AS (WITH fact_predictions AS (FROM mirror_fact_predictions) FROM ({}))"
)

PROVISION_CONSTRAINED_MIRROR = f"""
WITH mirror_raw_happiness_events AS (FROM raw_happiness_events),
mirror_dim_country AS (FROM dim_country),
mirror_dim_date AS (
    SELECT DISTINCT ON (full_date) * RENAME ({expand_template("year, month, day, quarter", '@_no AS "@"')})
    FROM dim_date ORDER BY date_id
),
mirror_fact_predictions AS (
    SELECT DISTINCT ON (raw_event_id) * FROM fact_predictions
    SEMI JOIN raw_happiness_events USING (raw_event_id)
    SEMI JOIN dim_country USING (country_id)
    SEMI JOIN mirror_dim_date USING (date_id)
    ORDER BY prediction_id
),
{", ".join(_MIRROR_VIEW_CTE_TEMPLATE.format(*view) for view in _MIRROR_VIEWS.items())}
SELECT object_name, if(source_rows IS NULL, 'view', 'table') AS object_kind, column_names, row_count,
    source_rows - row_count AS refused_rows
FROM (
    {expand_template(_MIRROR_TABLES, f"{_DESCRIBE_TEMPLATE}, (SELECT count(*) FROM @) AS source_rows", " UNION ALL ")}
    UNION ALL {expand_template(", ".join(_MIRROR_VIEWS), f"{_DESCRIBE_TEMPLATE}, NULL", " UNION ALL ")}
)"""

_WORST_PREDICTIONS = f"FROM ({kpis_sql.PREDICTIONS_DETAIL}) ORDER BY prediction_error DESC, prediction_id LIMIT 12"
_CARDS = ["total_predictions", *expand_template(SCORE_COLUMNS, "avg_@").split(", ")]
_MINUTE_LABEL = "strftime(prediction_minute, '%Y-%m-%d %H:%M')"
_VISUALS = [
    *(("cards", f"'{card}'", card, kpis_sql.KPI_SUMMARY) for card in _CARDS),
    (
        "error_trend",
        _MINUTE_LABEL,
        "avg_prediction_error",
        kpis_sql.KPI_PREDICTION_TREND,
    ),
    (
        "event_quality",
        "processing_status",
        "total_events",
        kpis_sql.KPI_PROCESSING_STATUS,
    ),
    (
        "top_countries",
        "country_name",
        "total_predictions",
        kpis_sql.TOP_COUNTRIES_BY_VOLUME,
    ),
    ("error_by_year", "source_year", "avg_prediction_error", kpis_sql.YEAR_SUMMARY),
    (
        "error_bands",
        "error_band",
        "total_predictions",
        kpis_sql.ERROR_BAND_DISTRIBUTION,
    ),
    ("top_errors", "prediction_id", "prediction_error", _WORST_PREDICTIONS),
    ("latest", "prediction_id", "prediction_error", kpis_sql.LATEST_PREDICTIONS),
    ("scatter_actual", "prediction_id", "actual_score", kpis_sql.PREDICTIONS_DETAIL),
    (
        "scatter_predicted",
        "prediction_id",
        "predicted_score",
        kpis_sql.PREDICTIONS_DETAIL,
    ),
]

DASHBOARD_CLIENT_REPORT = "\nUNION ALL ".join(
    f"SELECT '{visual}' AS visual, {label}::VARCHAR AS label, {value}::DECIMAL(23, 4) AS value FROM ({query})"
    for visual, label, value, query in _VISUALS
)
