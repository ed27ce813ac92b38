"""DuckDB SQL equivalents of the plans in :mod:`ladderflow.plans.files`."""

from ladderflow.plans.inputs_sql import (
    CSV_LINES_CTE,
    FEATURE_COLUMNS,
    PARSE_NUMBER_TEMPLATE,
    OBSERVATION_COLUMNS,
    OBSERVATIONS_CTE,
    expand_template,
)

HARMONIZE_YEARLY_FILES = f"WITH {OBSERVATIONS_CTE} SELECT file_path, line_no, {OBSERVATION_COLUMNS} FROM harmonized"

UNIFY_YEARLY_FILES = (
    f"WITH {OBSERVATIONS_CTE} SELECT {OBSERVATION_COLUMNS} FROM observations"
)

FILE_CLEANING_REPORT = f"""WITH {OBSERVATIONS_CTE},
counted AS (
    SELECT file_path,
        [name FOR name IN ['country', {expand_template(FEATURE_COLUMNS, "'@'")}, 'actual_happiness_score']
            IF NOT list_has_any(names, [name])] AS lacking,
        (SELECT count(*) FROM data_lines d WHERE d.file_path = f.file_path) AS data_rows,
        (SELECT count(*) FROM harmonized h WHERE h.file_path = f.file_path) AS taken,
        (SELECT count(*) FROM complete c WHERE c.file_path = f.file_path) AS whole,
        (SELECT count(*) FROM observations o WHERE o.file_path = f.file_path) AS kept_rows
    FROM files f WHERE year IS NOT NULL
)
SELECT file_path, nullif(array_to_string(lacking, ','), '') AS missing_columns, data_rows,
    data_rows - taken AS refused_rows, taken - whole AS incomplete_rows, whole - kept_rows AS duplicate_rows, kept_rows
FROM counted"""

DUPLICATE_OBSERVATIONS = f"""WITH {OBSERVATIONS_CTE}
SELECT min(file_path) AS file_path, first(line_no ORDER BY file_path, line_no) AS line_no, country, year,
    count(*) AS copies, count(DISTINCT file_path) AS file_count
FROM complete GROUP BY {OBSERVATION_COLUMNS} HAVING copies > 1"""

PROFILE_FILE_SCHEMAS = rf"""WITH {CSV_LINES_CTE},
types AS (
    SELECT file_path, column_no,
        CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) THEN 'integer'
            WHEN bool_and({expand_template("cell", PARSE_NUMBER_TEMPLATE)} IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type
    FROM (SELECT file_path, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no FROM data_lines)
    WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT file_path, column_no::INT AS column_no, header, canonical_name, coalesce(inferred_type, 'empty') AS inferred_type
FROM (
    SELECT file_path, generate_subscripts(headers, 1) AS column_no, unnest(headers) AS header,
        unnest(names) AS canonical_name
    FROM files
)
LEFT JOIN types USING (file_path, column_no)"""

PROFILE_FILE_QUALITY = f"""WITH {CSV_LINES_CTE}
SELECT file_path, len(files.headers)::INT AS column_count, count(*) FILTER (kind = 'data') AS data_rows,
    count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'malformed') AS malformed_lines,
    coalesce(sum(len(files.headers) - list_count(cells)) FILTER (kind = 'data'), 0)::BIGINT AS null_cells,
    data_rows - count(DISTINCT list_resize(cells, len(files.headers))) FILTER (kind = 'data') AS duplicate_rows
FROM files LEFT JOIN body_lines USING (file_path) GROUP BY file_path, files.headers"""

UNION_DRIFTING_FILES = f"""WITH {CSV_LINES_CTE},
file_columns AS (
    SELECT file_path, min(place) AS place,
        CASE WHEN name IN ('country', 'gdp') THEN name
            WHEN header IN ('Happiness Score', 'Happiness.Score', 'Score') THEN 'happiness_score'
            ELSE header END AS column_name
    FROM (
        SELECT file_path, unnest(headers) AS header, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM files WHERE year IS NOT NULL
    )
    WHERE header <> 'year' GROUP BY ALL
),
filled AS (
    SELECT year, column_name, count(cells[place]) AS filled_cells
    FROM data_lines JOIN file_columns USING (file_path) GROUP BY ALL
),
grid AS (
    SELECT year, total_rows, unnest((SELECT list(DISTINCT column_name) FROM file_columns)) AS column_name
    FROM (SELECT year, count(*) AS total_rows FROM data_lines WHERE year IS NOT NULL GROUP BY year)
)
SELECT year::VARCHAR AS year, column_name, total_rows, coalesce(filled_cells, 0) AS filled_cells
FROM grid LEFT JOIN filled USING (year, column_name)"""

EXTRACT_CORE_COLUMNS = f"""WITH {CSV_LINES_CTE}
SELECT file_path, line_no,
    cells[least(list_position(names, 'actual_happiness_score'), list_position(headers, 'happiness_score'))]
        AS happiness_score,
    {expand_template("gdp, family, freedom", "cells[list_position(names, '@')] AS @")}, year::VARCHAR AS year
FROM data_lines WHERE year IS NOT NULL"""

FEATURE_TARGET_PAIRS = f"""WITH {OBSERVATIONS_CTE}
SELECT file_path, line_no, gdp, actual_happiness_score FROM typed
WHERE year = 2019 AND gdp IS NOT NULL AND actual_happiness_score IS NOT NULL"""

FEATURE_PROFILE_BY_YEAR = f"""WITH {OBSERVATIONS_CTE}
SELECT year, feature_name, count(*) AS observations, count(*) FILTER (value = 0) AS zero_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT score) > 1 THEN corr(value, score) END AS score_correlation
FROM (
    SELECT year, actual_happiness_score AS score, unnest([{expand_template(FEATURE_COLUMNS, "'@'")}]) AS feature_name,
        unnest([{FEATURE_COLUMNS}]) AS value
    FROM observations
)
GROUP BY year, feature_name"""
