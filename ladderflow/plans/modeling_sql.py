"""DuckDB SQL reference queries for the plans in :mod:`ladderflow.plans.modeling` that don't fit a model."""

from ladderflow.plans.inputs_sql import (
    AVERAGES,
    FEATURE_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATIONS_CTE,
    expand_template,
)
from ladderflow.plans.messages_sql import PUBLISHED_CURATED_VALUES

_METRICS = """avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2"""

_UNPIVOT_FEATURES = f"""unnest([{expand_template(FEATURE_COLUMNS, "'@'")}]) AS feature_name, unnest([{FEATURE_COLUMNS}])::DOUBLE AS value"""

ORDERED_TRAIN_TEST_SPLIT = f"""WITH {OBSERVATIONS_CTE}
SELECT ordinal, split_name, file_path, line_no, {OBSERVATION_COLUMNS} FROM ordered"""

COMPARE_SAVED_MODELS = f"""
WITH errors AS (
    SELECT model_id, actual_happiness_score AS actual,
        intercept + {expand_template(FEATURE_COLUMNS, "coef_@ * @", " + ")} - actual AS error
    FROM (SELECT *, unnest((SELECT list(m) FROM linear_models m), recursive := true) FROM ({PUBLISHED_CURATED_VALUES}))
),
metrics AS (SELECT model_id, count(*) AS row_count, {_METRICS} FROM errors GROUP BY model_id)
SELECT *, model_id = max(model_id) OVER () AS is_current,
    row_number() OVER (ORDER BY rmse, model_id DESC) = 1 AS is_best
FROM metrics"""

SERVED_MODEL_METRICS = f"""
SELECT source_year, count(*) AS total_predictions, avg(error) AS bias, {_METRICS}
FROM (SELECT source_year, actual_score AS actual, predicted_score - actual_score AS error FROM fact_predictions)
GROUP BY ROLLUP (source_year) HAVING count(*) > 0"""

FEATURE_DRIFT_BY_HOUR = f"""WITH {OBSERVATIONS_CTE},
baseline AS (
    SELECT feature_name, avg(value) AS train_mean, stddev_pop(value) AS train_stddev
    FROM (SELECT {_UNPIVOT_FEATURES} FROM ordered WHERE split_name = 'train') GROUP BY feature_name
),
served AS (
    SELECT prediction_hour, feature_name, count(*) AS total_predictions, avg(value) AS served_mean
    FROM (SELECT date_trunc('hour', prediction_timestamp) AS prediction_hour, {_UNPIVOT_FEATURES} FROM fact_predictions)
    GROUP BY ALL
)
SELECT served.*, train_mean, train_stddev, (served_mean - train_mean) / nullif(train_stddev, 0) AS mean_shift
FROM served LEFT JOIN baseline USING (feature_name)"""

SERVED_BY_MODEL = f"""
SELECT model_version, count(*) AS total_predictions,
    count(*) FILTER (prediction_error > 0.75) AS high_error_predictions,
    min(prediction_timestamp) AS first_prediction_at, max(prediction_timestamp) AS last_prediction_at, {AVERAGES},
    avg_prediction_error - lag(avg_prediction_error) OVER (PARTITION BY model_version IS NULL ORDER BY model_version)
        AS error_change
FROM fact_predictions LEFT JOIN (SELECT DISTINCT * FROM fact_model_versions) USING (prediction_id)
GROUP BY model_version"""
