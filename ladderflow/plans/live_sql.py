"""DuckDB SQL batch reference queries for the final results of :mod:`ladderflow.plans.live`."""

from ladderflow.plans.inputs_sql import (
    AVERAGE_ERROR,
    AVERAGES,
    MIN_MAX_ERROR,
    OBSERVATIONS_CTE,
    POSITION_COLUMNS,
    SCORED_CTE,
    SCORE_COLUMNS,
    VALIDATED_CTE,
)

DEAD_LETTER_ROUTING = f"""WITH {SCORED_CTE}
SELECT {POSITION_COLUMNS}, kafka_timestamp, processing_status, error_code, error_field,
    octet_length(message_value)::INT AS value_bytes
FROM scored_once WHERE processing_status <> 'VALID'"""

STREAM_PREDICTION_TREND = f"""WITH {SCORED_CTE}
SELECT date_trunc('minute', kafka_timestamp) AS prediction_minute, count(*) AS total_predictions, {AVERAGES}
FROM scored WHERE processing_status = 'VALID' GROUP BY prediction_minute"""

STREAM_EVENT_QUALITY = f"""WITH {VALIDATED_CTE}
SELECT date_trunc('hour', kafka_timestamp) AS event_hour, count(*) AS total_events,
    count(*) FILTER (processing_status = 'VALID') AS valid_events,
    count(*) FILTER (processing_status = 'INVALID_SCHEMA') AS schema_errors,
    count(*) FILTER (processing_status = 'INVALID_VALUES') AS value_errors,
    valid_events / total_events AS valid_event_rate
FROM validated GROUP BY event_hour"""

STREAM_LATEST_SCORES = f"""WITH {SCORED_CTE}
SELECT country, source_year, {POSITION_COLUMNS}, kafka_timestamp, {SCORE_COLUMNS} FROM scored WHERE processing_status = 'VALID'
QUALIFY row_number() OVER (PARTITION BY country, source_year ORDER BY (kafka_timestamp, {POSITION_COLUMNS}) DESC) = 1"""

STREAM_COUNTRY_SUMMARY = f"""
SELECT country_name, count(*) AS total_predictions, {AVERAGES}, {MIN_MAX_ERROR}
FROM fact_predictions JOIN dim_country USING (country_id) GROUP BY country_name"""

STREAM_ERROR_ALERTS = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS total_predictions,
    count(*) FILTER (prediction_error > 0.75) AS high_error_predictions, {AVERAGE_ERROR}
FROM (
    SELECT prediction_error,
        time_bucket(INTERVAL 5 MINUTES, prediction_timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM fact_predictions
)
GROUP BY window_start HAVING sum(prediction_error) > 0.75 * count(*)"""

STREAM_UNMATCHED_EVENTS = f"""
SELECT raw_event_id, received_at, {POSITION_COLUMNS} FROM raw_happiness_events AS event
WHERE processing_status = 'VALID' AND NOT EXISTS (
    SELECT 1 FROM fact_predictions AS fact
    WHERE fact.raw_event_id = event.raw_event_id
        AND prediction_timestamp BETWEEN received_at AND received_at + INTERVAL 60 SECONDS
)"""

STREAM_NEW_YEARLY_FILES = f"""WITH {OBSERVATIONS_CTE}
SELECT year, country, count(*) AS observations, avg(actual_happiness_score) AS avg_actual_score
FROM observations GROUP BY year, country"""
