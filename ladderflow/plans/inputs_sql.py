"""Common table expressions shared by the DuckDB queries of multiple plans."""

FEATURE_COLUMNS = "gdp, family, health, freedom, generosity, corruption"
OBSERVATION_COLUMNS = f"country, year, {FEATURE_COLUMNS}, actual_happiness_score"
POSITION_COLUMNS = "kafka_topic, kafka_partition, kafka_offset"
SCORE_COLUMNS = "actual_score, predicted_score, prediction_error"


def expand_template(columns: str, template: str, separator: str = ", ") -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(
        template.replace("@", column) for column in columns.split(", ")
    )


# DuckDB averages decimals as doubles, so scale by 1000 and use integer arithmetic for an exact mean.
EXACT_MEAN_TEMPLATE = """(sign(sum(@)) * ((20 * abs(sum((@ * 1000)::BIGINT)) + count(*)) // (2 * nullif(count(*), 0)))
    ::BIGINT * 0.0001)::DECIMAL(7, 4)"""
AVERAGES = expand_template(SCORE_COLUMNS, f"{EXACT_MEAN_TEMPLATE} AS avg_@")
AVERAGE_ERROR = expand_template("prediction_error", f"{EXACT_MEAN_TEMPLATE} AS avg_@")
MIN_MAX_ERROR = expand_template(
    "min, max", "@(prediction_error)::DECIMAL(7, 4) AS @_prediction_error"
)

PARSE_NUMBER_TEMPLATE = r"""CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"""

DETAIL_CTE = """
detail AS (
    SELECT f.*, country_name, full_date, year_no AS prediction_year, processing_status, event_payload,
        CASE WHEN prediction_error <= 0.25 THEN 'Low error'
            WHEN prediction_error <= 0.75 THEN 'Medium error' ELSE 'High error' END AS error_band
    FROM fact_predictions f
    JOIN raw_happiness_events USING (raw_event_id)
    JOIN dim_country USING (country_id)
    JOIN dim_date USING (date_id)
)"""

CSV_LINES_CTE = r"""
split_lines AS (
    SELECT file_path, line_no, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        regexp_replace(line_text, '\r$', '') AS line,
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM survey_lines
),
files AS (
    SELECT file_path, cells AS headers,
        try_cast(regexp_extract(file_path, '(?:^|/)(201[5-9])\.csv$', 1) AS INT) AS year,
        [CASE WHEN h IN ('Country', 'Country or region', 'country') THEN 'country'
            WHEN h IN ('Happiness Score', 'Happiness.Score', 'Score', 'actual_happiness_score')
                THEN 'actual_happiness_score'
            WHEN h IN ('Economy (GDP per Capita)', 'Economy..GDP.per.Capita.', 'GDP per capita', 'gdp') THEN 'gdp'
            WHEN h IN ('Family', 'Social support', 'family') THEN 'family'
            WHEN h IN ('Health (Life Expectancy)', 'Health..Life.Expectancy.', 'Healthy life expectancy', 'health')
                THEN 'health'
            WHEN h IN ('Freedom', 'Freedom to make life choices', 'freedom') THEN 'freedom'
            WHEN h IN ('Generosity', 'generosity') THEN 'generosity'
            WHEN h IN ('Trust (Government Corruption)', 'Trust..Government.Corruption.',
                'Perceptions of corruption', 'corruption') THEN 'corruption'
            END FOR h IN cells] AS names
    FROM split_lines WHERE is_header
),
body_lines AS (
    SELECT files.*, line_no, [CASE WHEN cell NOT IN ('', 'N/A', 'NaN') THEN cell END FOR cell IN cells] AS cells,
        CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(cells) > len(headers) THEN 'malformed'
            ELSE 'data' END AS kind
    FROM split_lines JOIN files USING (file_path) WHERE NOT is_header
),
data_lines AS (SELECT * FROM body_lines WHERE kind = 'data')"""

_REQUIRED_COLUMNS = f"country, {FEATURE_COLUMNS}, actual_happiness_score"

OBSERVATIONS_CTE = f"""{CSV_LINES_CTE},
harmonized AS (
    SELECT file_path, line_no, year, {expand_template(_REQUIRED_COLUMNS, "cells[list_position(names, '@')] AS @")}
    FROM data_lines WHERE year IS NOT NULL AND list_has_all(names, [{expand_template(_REQUIRED_COLUMNS, "'@'")}])
),
typed AS (
    SELECT * REPLACE ({expand_template(f"{FEATURE_COLUMNS}, actual_happiness_score", f"{PARSE_NUMBER_TEMPLATE} AS @")}) FROM harmonized
),
complete AS (SELECT * FROM typed WHERE {expand_template(_REQUIRED_COLUMNS, "@ IS NOT NULL", " AND ")}),
observations AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_COLUMNS} ORDER BY file_path, line_no) = 1
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY year, file_path, line_no) AS ordinal,
        if(ordinal <= floor(count(*) OVER () * 0.7::DOUBLE), 'train', 'test') AS split_name
    FROM observations
)"""

# Requires a preceding CTE "texts" with the columns "row_id" and "text". DuckDB's JSON parser accepts
# non-finite numbers and trailing commas, so check for them explicitly outside of string literals.
JSON_MEMBERS_CTE = r"""
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN text END AS document
    FROM texts
),
members AS (
    SELECT row_id, member.key, arg_max({type: member.type, value: member.value ->> '$'}, member.id) AS last
    FROM (SELECT * FROM documents WHERE json_type(document) = 'OBJECT'), json_each(document) AS member
    GROUP BY ALL
),
member_values AS (
    SELECT row_id, key, last.type AS type, last.value AS value,
        CASE WHEN last.type = 'BOOLEAN' THEN (last.value = 'true')::DOUBLE
            WHEN last.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(last.value AS DOUBLE) END AS number
    FROM members
)"""

VALIDATED_CTE = f"""
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, try(decode(message_value)) AS text FROM topic_messages
),
{JSON_MEMBERS_CTE},
expected AS (
    SELECT row_id, unnest([{expand_template(OBSERVATION_COLUMNS, "'@'")}]) AS key, unnest(range(9)) AS field_no
    FROM documents WHERE json_type(document) = 'OBJECT'
),
field_faults AS (
    SELECT row_id, key, field_no,
        CASE WHEN type IS NULL THEN 1
            WHEN key = 'country' THEN if(type = 'VARCHAR', NULL, 2)
            WHEN number IS NULL THEN 2
            WHEN key = 'year' AND (type = 'DOUBLE' OR type = 'UBIGINT' AND try_cast(value AS BIGINT) IS NULL) THEN 2
            WHEN key = 'year' THEN if(number BETWEEN 2015 AND 2019, NULL, 3)
            WHEN number < 0 THEN 4
            WHEN isinf(number) OR key = 'actual_happiness_score' AND number > 10 THEN 5 END AS stage
    FROM expected LEFT JOIN member_values USING (row_id, key)
),
faults AS (
    SELECT *, ['missing', 'type', 'range', 'negative', 'range'][stage] AS error_code
    FROM field_faults WHERE stage IS NOT NULL
    UNION ALL
    SELECT row_id, NULL, 0, 0, if(document IS NULL, 'malformed', 'not_object')
    FROM documents WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
),
first_faults AS (
    SELECT row_id, min(stage) AS first_stage, arg_min(error_code, stage) AS error_code,
        if(first_stage = 1, string_agg(key, ',' ORDER BY field_no) FILTER (stage = 1),
            arg_min(key, 10 * stage + field_no)) AS error_field
    FROM faults GROUP BY row_id
),
validated AS (
    SELECT documents.*, error_code, error_field,
        CASE WHEN first_stage <= 2 THEN 'INVALID_SCHEMA' WHEN first_stage > 2 THEN 'INVALID_VALUES'
            ELSE 'VALID' END AS processing_status
    FROM documents LEFT JOIN first_faults USING (row_id)
)"""

# Adapt other tables to the topic schema so the message queries can be reused on them.
PLACEHOLDER_KAFKA_COLUMNS = (
    "'' AS kafka_topic, 0 AS kafka_partition, NULL::TIMESTAMP AS kafka_timestamp"
)
RAW_EVENTS_AS_MESSAGES = f"""
SELECT {PLACEHOLDER_KAFKA_COLUMNS}, raw_event_id AS kafka_offset, encode(event_payload_text) AS message_value
FROM raw_happiness_events"""

CURRENT_PREDICTION = (
    "(SELECT arg_max(intercept, model_id) FROM linear_models) + "
    + expand_template(
        FEATURE_COLUMNS,
        "(SELECT arg_max(coef_@, model_id) FROM linear_models) * @::DOUBLE",
        " + ",
    )
)

# Cast doubles to DECIMAL via their shortest string representation so that ties round away from zero.
SCORED_CTE = f"""{VALIDATED_CTE},
event_values AS (
    SELECT row_id, any_value(value) FILTER (key = 'country') AS country,
        {expand_template(f"year, {FEATURE_COLUMNS}, actual_happiness_score", "any_value(number) FILTER (key = '@') AS @")}
    FROM member_values WHERE row_id IN (SELECT row_id FROM validated WHERE processing_status = 'VALID')
    GROUP BY row_id
),
rounded AS (
    SELECT row_id, country, year::INT AS source_year,
        {expand_template(FEATURE_COLUMNS, "try_cast(@::VARCHAR AS DECIMAL(10, 6)) AS @")},
        actual_happiness_score::VARCHAR::DECIMAL(6, 3) AS actual_score,
        try_cast(prediction::VARCHAR AS DECIMAL(6, 3)) AS predicted_score,
        try_cast(abs(actual_happiness_score - prediction)::VARCHAR AS DECIMAL(6, 3)) AS prediction_error
    FROM (SELECT *, {CURRENT_PREDICTION} AS prediction FROM event_values)
),
misfits AS (
    SELECT row_id, CASE WHEN length(country) > 150 THEN 'country'
        {expand_template(FEATURE_COLUMNS, "WHEN @ IS NULL THEN '@'", " ")}
        WHEN (predicted_score BETWEEN 0 AND 10) IS NOT TRUE THEN 'predicted_score' END AS misfit
    FROM rounded WHERE misfit IS NOT NULL
),
scored AS (
    SELECT {POSITION_COLUMNS}, kafka_timestamp, message_value,
        if(misfit IS NULL, processing_status, 'PREDICTION_ERROR') AS processing_status,
        if(misfit IS NULL, error_code, 'constraint') AS error_code,
        coalesce(misfit, error_field) AS error_field, fitting.* EXCLUDE (row_id)
    FROM validated LEFT JOIN misfits USING (row_id)
    LEFT JOIN (SELECT * FROM rounded ANTI JOIN misfits USING (row_id)) AS fitting USING (row_id)
),
scored_once AS (SELECT DISTINCT * FROM scored)"""
