"""DuckDB SQL reference queries for :mod:`ladderflow.plans.kpis`."""

from ladderflow.plans.inputs_sql import (
    AVERAGE_ERROR,
    AVERAGES,
    DETAIL_CTE,
    MIN_MAX_ERROR,
    FEATURE_COLUMNS,
    SCORE_COLUMNS,
)

_PREDICTION_COLUMNS = f"prediction_id, raw_event_id, country_name, full_date, prediction_year, source_year, {FEATURE_COLUMNS}"

_MEASURES = """count(*) AS total_predictions, avg(prediction_error) AS avg_prediction_error,
    avg(actual_score) AS avg_actual_score, avg(predicted_score) AS avg_predicted_score,
    avg(predicted_score - actual_score) AS prediction_bias,
    count(*) FILTER (prediction_error <= 0.25) AS low_error_predictions,
    count(*) FILTER (prediction_error > 0.25 AND prediction_error <= 0.75) AS medium_error_predictions,
    count(*) FILTER (prediction_error > 0.75) AS high_error_predictions"""

KPI_AVERAGE_ERROR = f"""
SELECT avg_prediction_error AS average_prediction_error FROM (SELECT {AVERAGE_ERROR} FROM fact_predictions)"""

KPI_BY_COUNTRY = f"""WITH {DETAIL_CTE}
SELECT country_name, count(*) AS total_predictions, {AVERAGES} FROM detail GROUP BY country_name
ORDER BY total_predictions DESC, avg_prediction_error DESC, country_name"""

KPI_PREDICTED_VS_ACTUAL = f"""WITH {DETAIL_CTE}
SELECT prediction_id, country_name, source_year, {SCORE_COLUMNS}, prediction_timestamp FROM detail
ORDER BY prediction_timestamp DESC, prediction_id DESC"""

KPI_PREDICTION_TREND = f"""
SELECT date_trunc('minute', prediction_timestamp) AS prediction_minute, count(*) AS total_predictions, {AVERAGES}
FROM fact_predictions GROUP BY prediction_minute
ORDER BY prediction_minute"""

KPI_PROCESSING_STATUS = """
SELECT processing_status, total_events,
    (((20000 * total_events + all_events) // (2 * all_events))::BIGINT * 0.01)::DECIMAL(5, 2) AS percentage
FROM (
    SELECT processing_status, count(*) AS total_events, sum(count(*)) OVER () AS all_events
    FROM raw_happiness_events GROUP BY processing_status
)
ORDER BY total_events DESC, processing_status"""

KPI_ERROR_BY_YEAR = f"""
SELECT source_year, count(*) AS total_predictions, {AVERAGE_ERROR}, {MIN_MAX_ERROR}
FROM fact_predictions GROUP BY source_year
ORDER BY source_year"""

KPI_TOP_ERRORS = f"""WITH {DETAIL_CTE}
SELECT prediction_id, raw_event_id, country_name, source_year, {SCORE_COLUMNS}, prediction_timestamp FROM detail
ORDER BY prediction_error DESC, prediction_id LIMIT 10"""

KPI_SUMMARY = f"SELECT count(*) AS total_predictions, {AVERAGES}, {MIN_MAX_ERROR} FROM fact_predictions"

RAW_EVENT_VIEW = """
SELECT * EXCLUDE (event_payload_text, event_payload), event_payload_text, event_payload FROM raw_happiness_events"""

PREDICTION_STAR_JOIN = f"""WITH {DETAIL_CTE}
SELECT {_PREDICTION_COLUMNS}, {SCORE_COLUMNS}, prediction_timestamp, processing_status, event_payload FROM detail"""

PREDICTIONS_DETAIL = f"""WITH {DETAIL_CTE}
SELECT {_PREDICTION_COLUMNS}, {SCORE_COLUMNS}, abs(actual_score - predicted_score) AS absolute_error, error_band,
    prediction_timestamp, processing_status
FROM detail"""

COUNTRY_SUMMARY = f"""WITH {DETAIL_CTE}
SELECT country_name, count(*) AS total_predictions, {AVERAGES}, {MIN_MAX_ERROR} FROM detail GROUP BY country_name"""

YEAR_SUMMARY = f"""
SELECT source_year, count(*) AS total_predictions, {AVERAGES} FROM fact_predictions GROUP BY source_year
ORDER BY source_year"""

DASHBOARD_MEASURES = f"""WITH {DETAIL_CTE}
SELECT {_MEASURES},
    (SELECT count(*) FROM raw_happiness_events WHERE processing_status = 'VALID') AS valid_events,
    (SELECT count(*) FROM raw_happiness_events WHERE processing_status <> 'VALID') AS invalid_events,
    (SELECT avg((processing_status = 'VALID')::INT) FROM raw_happiness_events) AS valid_event_rate
FROM detail"""

SLICED_MEASURES = f"""WITH {DETAIL_CTE}
SELECT country_name, {_MEASURES} FROM detail
WHERE source_year IN (2016, 2017, 2018) AND error_band <> 'Low error' AND processing_status = 'VALID'
GROUP BY country_name"""

MEASURES_FOR_ALL_SLICES = f"""WITH {DETAIL_CTE}
SELECT source_year, country_name, error_band, processing_status, {_MEASURES} FROM detail
GROUP BY CUBE (source_year, country_name, error_band, processing_status) HAVING count(*) > 0"""

ERROR_BAND_DISTRIBUTION = f"""WITH {DETAIL_CTE}
SELECT error_band, count(*) AS total_predictions FROM detail GROUP BY error_band
ORDER BY total_predictions DESC, error_band"""

TOP_COUNTRIES_BY_VOLUME = f"""WITH {DETAIL_CTE}
SELECT country_name, count(*) AS total_predictions FROM detail GROUP BY country_name
ORDER BY total_predictions DESC, country_name LIMIT 10"""

TOP_COUNTRIES_BY_VOLUME_ERROR = f"""WITH {DETAIL_CTE}
SELECT country_name, count(*) AS total_predictions, {AVERAGE_ERROR} FROM detail GROUP BY country_name
ORDER BY total_predictions DESC, avg_prediction_error DESC, country_name LIMIT 20"""

TOP_ERRORS_PER_COUNTRY = f"""WITH {DETAIL_CTE}
SELECT country_name,
    row_number() OVER (PARTITION BY country_name ORDER BY prediction_error DESC, prediction_id)::INT AS error_rank,
    prediction_id, source_year, {SCORE_COLUMNS}
FROM detail QUALIFY error_rank <= 3"""

LATEST_PREDICTIONS = f"""WITH {DETAIL_CTE}
SELECT prediction_id, raw_event_id, country_name, source_year, processing_status, prediction_error FROM detail
ORDER BY prediction_id DESC LIMIT 15"""

SCORE_EXTENT = f"""WITH {DETAIL_CTE}
SELECT min(score) AS min_score, max(score) AS max_score
FROM (SELECT unnest([actual_score, predicted_score]) AS score FROM detail)"""

SCORE_DENSITY_GRID = f"""WITH {DETAIL_CTE}
SELECT (floor(actual_score * 10) * 0.1)::DECIMAL(5, 1) AS actual_cell,
    (floor(predicted_score * 10) * 0.1)::DECIMAL(5, 1) AS predicted_cell, error_band, count(*) AS total_predictions
FROM detail GROUP BY ALL"""
