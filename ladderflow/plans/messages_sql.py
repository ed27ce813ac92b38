"""DuckDB SQL reference queries for :mod:`ladderflow.plans.messages`.

Error message wording and JSON formatting are implementation details, so the queries for
validation results and published values exclude those columns.
"""

from ladderflow.plans.inputs_sql import (
    FEATURE_COLUMNS,
    PARSE_NUMBER_TEMPLATE,
    OBSERVATION_COLUMNS,
    OBSERVATIONS_CTE,
    POSITION_COLUMNS,
    SCORED_CTE,
    VALIDATED_CTE,
    expand_template,
)

PUBLISHED_CURATED_VALUES = f"""
SELECT * FROM (
    SELECT country, try_cast(trunc({expand_template("survey_year", PARSE_NUMBER_TEMPLATE)}) AS INT) AS year,
        {expand_template(f"{FEATURE_COLUMNS}, actual_happiness_score", f"{PARSE_NUMBER_TEMPLATE} AS @")}
    FROM curated_observations WHERE country NOT IN ('', 'N/A', 'NaN')
)
WHERE COLUMNS(*) IS NOT NULL"""

PUBLISHED_YEARLY_VALUES = (
    f"WITH {OBSERVATIONS_CTE} SELECT {OBSERVATION_COLUMNS} FROM complete"
)

EVENT_VERDICTS = f"WITH {VALIDATED_CTE} SELECT {POSITION_COLUMNS}, processing_status, error_code, error_field FROM validated"

SCORE_EVENTS = (
    f"WITH {SCORED_CTE} SELECT * EXCLUDE (kafka_timestamp, message_value) FROM scored"
)

RULE_VIOLATION_COUNTS = f"""WITH {VALIDATED_CTE}
SELECT error_code, coalesce(key, 'message') AS error_field, count(*) AS violations,
    count(*) FILTER (faults_in_row = 1) AS sole_violations
FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS faults_in_row FROM faults) GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""WITH {VALIDATED_CTE}
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    key IN ({expand_template(OBSERVATION_COLUMNS, "'@'")}) AS is_required,
    count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM member_values JOIN texts USING (row_id) GROUP BY ALL"""
