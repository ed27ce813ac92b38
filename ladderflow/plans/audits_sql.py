"""DuckDB SQL equivalents of the plans in :mod:`ladderflow.plans.audits`."""

from ladderflow.plans.inputs_sql import (
    FEATURE_COLUMNS,
    JSON_MEMBERS_CTE,
    POSITION_COLUMNS,
    SCORED_CTE,
    SCORE_COLUMNS,
    RAW_EVENTS_AS_MESSAGES,
    expand_template,
)

_TABLES = "raw_happiness_events, dim_country, dim_date, fact_predictions"

_STORED_PAYLOADS_CTE = f"""
texts AS (SELECT raw_event_id AS row_id, event_payload AS text, processing_status FROM raw_happiness_events),
{JSON_MEMBERS_CTE}"""

TABLE_ROW_COUNTS = expand_template(
    _TABLES, "SELECT '@' AS table_name, count(*) AS row_count FROM @", " UNION ALL "
)

VALID_WITHOUT_PREDICTION = """
SELECT count(*) AS valid_events_without_prediction
FROM raw_happiness_events ANTI JOIN fact_predictions USING (raw_event_id) WHERE processing_status = 'VALID'"""

INVALID_EVENTS = """
SELECT raw_event_id, processing_status, error_message, received_at, event_payload_text
FROM raw_happiness_events WHERE processing_status <> 'VALID'
ORDER BY received_at DESC, raw_event_id DESC"""

PREDICTION_TRACEABILITY = f"""
SELECT prediction_id, raw_event_id, event_payload_text, {SCORE_COLUMNS}
FROM fact_predictions JOIN raw_happiness_events USING (raw_event_id)
ORDER BY prediction_id DESC LIMIT 20"""

WAREHOUSE_INTEGRITY_AUDIT = """
SELECT 'duplicate_key' AS check_name,
    (SELECT count(*) - count(DISTINCT raw_event_id) FROM raw_happiness_events)
    + (SELECT 2 * count(*) - count(DISTINCT country_id) - count(DISTINCT country_name) FROM dim_country)
    + (SELECT 2 * count(*) - count(DISTINCT date_id) - count(DISTINCT full_date) FROM dim_date)
    + (SELECT 2 * count(*) - count(DISTINCT prediction_id) - count(DISTINCT raw_event_id) FROM fact_predictions)
    AS violations
UNION ALL SELECT 'lost_raw_event', count(*) FROM fact_predictions ANTI JOIN raw_happiness_events USING (raw_event_id)
UNION ALL SELECT 'lost_country', count(*) FROM fact_predictions ANTI JOIN dim_country USING (country_id)
UNION ALL SELECT 'lost_date', count(*) FROM fact_predictions ANTI JOIN dim_date USING (date_id)
UNION ALL SELECT 'unknown_status', count(*) FROM raw_happiness_events
    WHERE processing_status NOT IN ('RECEIVED', 'VALID', 'INVALID_SCHEMA', 'INVALID_VALUES', 'PREDICTION_ERROR')
UNION ALL SELECT 'long_country_name', count(*) FROM dim_country WHERE length(country_name) > 150
UNION ALL SELECT 'date_part_range', count(*) FROM dim_date
    WHERE least(month_no, day_no, quarter_no) < 1 OR month_no > 12 OR day_no > 31 OR quarter_no > 4
UNION ALL SELECT 'year_range', count(*) FROM fact_predictions WHERE source_year < 2015 OR source_year > 2019
UNION ALL SELECT 'score_range', count(*) FROM fact_predictions
    WHERE least(actual_score, predicted_score) < 0 OR greatest(actual_score, predicted_score) > 10
UNION ALL SELECT 'negative_error', count(*) FROM fact_predictions WHERE prediction_error < 0"""

FACT_PAYLOAD_RECONCILIATION = f"""WITH {_STORED_PAYLOADS_CTE},
stored AS (
    SELECT prediction_id, raw_event_id AS row_id,
        unnest(['year', {expand_template(FEATURE_COLUMNS, "'@'")}, 'actual_happiness_score']) AS key,
        unnest([source_year::DECIMAL(16, 6), {FEATURE_COLUMNS}, actual_score]) AS stored_value,
        unnest([0, {expand_template(FEATURE_COLUMNS, "0.000001")}, 0.001]) AS slack
    FROM fact_predictions SEMI JOIN raw_happiness_events USING (raw_event_id)
)
SELECT prediction_id, key AS field_name, row_id AS raw_event_id, stored_value::DOUBLE AS stored_value,
    if(isfinite(number), number, NULL) AS payload_value
FROM stored LEFT JOIN member_values USING (row_id, key)
WHERE number IS NULL OR number < (stored_value - slack)::DOUBLE OR number > (stored_value + slack)::DOUBLE"""

REVALIDATE_RAW_EVENTS = f"""WITH topic_messages AS ({RAW_EVENTS_AS_MESSAGES}), {SCORED_CTE}
SELECT stored.processing_status AS stored_status, scored.processing_status AS current_status, error_code,
    count(*) AS total_events
FROM raw_happiness_events AS stored JOIN scored ON raw_event_id = scored.kafka_offset GROUP BY ALL"""

OFFSET_CONTINUITY_AUDIT = f"""
SELECT kafka_topic, kafka_partition, count(*) AS landed_rows,
    count(*) - count(DISTINCT kafka_offset) AS replayed_rows,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(0, kafka_offset - 1 - lag(kafka_offset) OVER in_order) AS gap
    FROM raw_happiness_events WHERE {expand_template(POSITION_COLUMNS, "@ IS NOT NULL", " AND ")}
    WINDOW in_order AS (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
)
GROUP BY kafka_topic, kafka_partition"""

CONSUMER_BACKLOG = f"""
SELECT kafka_topic, kafka_partition, count(*) AS messages, count(*) FILTER (done > 0) AS finished,
    count(*) FILTER (landed > 0 AND done = 0) AS unfinished, count(*) FILTER (landed = 0) AS pending,
    min(kafka_offset) FILTER (landed = 0) AS first_pending_offset,
    min(kafka_timestamp) FILTER (landed = 0) AS oldest_pending_at, finished = messages AS is_complete
FROM (
    SELECT {POSITION_COLUMNS}, kafka_timestamp, count(raw_event_id) AS landed,
        count(*) FILTER (processing_status <> 'RECEIVED') AS done
    FROM topic_messages LEFT JOIN raw_happiness_events USING ({POSITION_COLUMNS}) GROUP BY ALL
)
GROUP BY kafka_topic, kafka_partition"""

EVENT_QUALITY_BY_COUNTRY = f"""WITH {_STORED_PAYLOADS_CTE}
SELECT value AS country, count(*) AS total_events, count(*) FILTER (processing_status = 'VALID') AS valid_events,
    count(*) FILTER (processing_status = 'INVALID_SCHEMA') AS schema_errors,
    count(*) FILTER (processing_status = 'INVALID_VALUES') AS value_errors,
    count(*) FILTER (processing_status = 'PREDICTION_ERROR') AS prediction_errors,
    valid_events / total_events AS valid_event_rate
FROM texts LEFT JOIN (SELECT * FROM member_values WHERE key = 'country' AND type = 'VARCHAR') USING (row_id)
GROUP BY value"""

# DuckDB's edit distance counts bytes, so match names on variants with one code point deleted instead.
COUNTRY_SPELLING_GROUPS = """
WITH RECURSIVE spellings AS (
    SELECT country_id,
        trim(regexp_replace(replace(lower(nfc_normalize(country_name)), '&', 'and'), ' +', ' ', 'g'), ' ') AS name
    FROM dim_country
),
shortened AS (
    SELECT country_id, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM spellings)
),
links AS (
    SELECT a.country_id AS one, b.country_id AS other FROM spellings a JOIN spellings b USING (name)
    UNION SELECT a.country_id, b.country_id FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT a.country_id, b.country_id FROM shortened a JOIN spellings b ON rest = name
    UNION SELECT b.country_id, a.country_id FROM shortened a JOIN spellings b ON rest = name
),
reachable AS (
    SELECT one, other FROM links
    UNION SELECT reachable.one, links.other FROM reachable JOIN links ON reachable.other = links.one
),
grouped AS (SELECT one AS country_id, min(other) AS group_id FROM reachable GROUP BY one),
usage AS (SELECT country_id, count(*) AS predictions FROM fact_predictions GROUP BY country_id)
SELECT country_id, country_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(predictions) OVER (PARTITION BY group_id), 0)::BIGINT AS group_predictions
FROM dim_country JOIN grouped USING (country_id) LEFT JOIN usage USING (country_id)"""
