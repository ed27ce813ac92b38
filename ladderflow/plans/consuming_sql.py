"""DuckDB SQL equivalents of the deterministic plans in :mod:`ladderflow.plans.consuming`."""

from ladderflow.plans.audits_sql import TABLE_ROW_COUNTS
from ladderflow.plans.inputs_sql import POSITION_COLUMNS, SCORED_CTE, SCORE_COLUMNS

CONSUME_AND_SCORE = f"""WITH {SCORED_CTE}
SELECT {POSITION_COLUMNS}, processing_status, error_code, country AS country_name, make_date(source_year, 1, 1) AS full_date,
    {SCORE_COLUMNS}, if(processing_status = 'VALID', kafka_timestamp, NULL) AS prediction_timestamp
FROM scored_once"""

CONSUME_AFTER_RESTART = f"""WITH {SCORED_CTE},
known_countries AS (SELECT country_name AS country, min(country_id) AS country_id FROM dim_country GROUP BY ALL),
outcomes AS (
    SELECT kafka_topic, kafka_partition, processing_status, raw_event_id, 'id ' || country_id AS member,
        prediction_error
    FROM raw_happiness_events LEFT JOIN fact_predictions USING (raw_event_id)
    UNION ALL
    SELECT kafka_topic, kafka_partition, processing_status, NULL, coalesce('id ' || country_id, 'new ' || country),
        prediction_error
    FROM (SELECT * FROM scored_once ANTI JOIN raw_happiness_events USING ({POSITION_COLUMNS}))
    LEFT JOIN known_countries USING (country)
)
SELECT kafka_topic, kafka_partition, processing_status,
    count(DISTINCT raw_event_id) + count(*) FILTER (raw_event_id IS NULL) AS raw_events,
    count(*) FILTER (raw_event_id IS NULL) AS new_events, count(prediction_error) AS predictions,
    count(DISTINCT member) AS countries, coalesce(sum(prediction_error), 0)::DECIMAL(20, 3) AS error_sum
FROM outcomes GROUP BY ALL"""

WAREHOUSE_RESET_AND_REPLAY = f"""WITH {SCORED_CTE},
replayed AS (
    SELECT unnest(['raw_happiness_events', 'dim_country', 'dim_date', 'fact_predictions']) AS table_name,
        unnest([count(*), count(DISTINCT country), count(DISTINCT source_year), count(predicted_score)]) AS loaded
    FROM scored_once
)
SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after_reset, loaded AS rows_after_replay,
    if(loaded > 0, 1::BIGINT, NULL) AS min_id, nullif(loaded, 0) AS max_id
FROM ({TABLE_ROW_COUNTS}) JOIN replayed USING (table_name)"""
