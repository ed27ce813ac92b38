"""Cleaning raw text rows into complete, typed, deduplicated observations, and reporting on dropped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderflow.functions.cells import null_if_missing
from ladderflow.functions.numbers import parse_number
from ladderflow.operators.frames import (
    add_pushdown_barrier,
    with_derived_columns,
    aliased_columns,
    select_required,
)
from ladderflow.operators.harmonize import REQUIRED_COLUMNS, CsvFiles
from ladderflow.schema import NUMERIC_COLUMNS, OBSERVATION_COLUMNS


def coerce_numbers(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Parse string columns as doubles. Values that are not finite decimals become null."""
    return add_pushdown_barrier(
        with_derived_columns(df, {name: parse_number(name) for name in columns}),
        columns,
    )


def filter_complete_rows(harmonized: DataFrame) -> DataFrame:
    """Return the harmonized rows that have a country and all seven numeric values. Duplicates are kept."""
    return coerce_numbers(harmonized).dropna(subset=REQUIRED_COLUMNS)


def deduplicate_observations(harmonized: DataFrame) -> DataFrame:
    """Return the clean dataset: complete rows, deduplicated within and across files."""
    return filter_complete_rows(harmonized).selectExpr(*OBSERVATION_COLUMNS).distinct()


def get_first_occurrences(harmonized: DataFrame) -> DataFrame:
    """Return the clean dataset with the ``file_path`` and ``line_no`` of each row's first occurrence."""
    first_occurrence = aliased_columns({"first": "min(struct(file_path, line_no))"})
    return (
        filter_complete_rows(harmonized)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(*first_occurrence)
        .selectExpr("first.*", *OBSERVATION_COLUMNS)
    )


def find_duplicate_observations(harmonized: DataFrame) -> DataFrame:
    """Return each duplicated observation with its first location, occurrence count and file count."""
    per_file_aggs = aliased_columns({"line_no": "min(line_no)", "copies": "count(*)"})
    overall_aggs = aliased_columns(
        {
            "first": "min(struct(file_path, line_no))",
            "copies": "sum(copies)",
            "file_count": "count(*)",
        }
    )
    return (
        filter_complete_rows(harmonized)
        .groupBy(*OBSERVATION_COLUMNS, "file_path")
        .agg(*per_file_aggs)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(*overall_aggs)
        .filter("copies > 1")
        .selectExpr("first.*", "country", "year", "copies", "file_count")
    )


def build_cleaning_report(files: CsvFiles) -> DataFrame:
    """Count the rejected, incomplete, duplicate and retained data rows in each file.

    Grouping sets aggregate in a single pass both by file, to count rows, and by observation, to
    attribute each observation to the first file that contains it.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    parsed = coerce_numbers(
        files.select({name: name for name in REQUIRED_COLUMNS})
    ).selectExpr(
        "file_path",
        "file_path AS source",
        f"if({is_complete}, struct({', '.join(OBSERVATION_COLUMNS)}), NULL) AS observation",
    )
    grouped = parsed.groupingSets(
        [["source"], ["observation"]], "source", "observation"
    ).agg(
        *aliased_columns(
            {
                "file_path": "min(file_path)",
                "rows": "count(*)",
                "complete": "count(observation)",
            }
        )
    )
    per_file_aggs = {
        "rows": "sum(rows) FILTER (WHERE source IS NOT NULL)",
        "complete": "sum(complete) FILTER (WHERE source IS NOT NULL)",
        "kept": "count(observation)",
    }
    counts = grouped.groupBy("file_path").agg(*aliased_columns(per_file_aggs))
    return (
        files.missing_columns()
        .join(counts, "file_path", "left")
        .fillna(0)
        .selectExpr(
            "file_path",
            "missing_columns",
            "rows AS data_rows",
            "if(missing_columns IS NULL, 0, rows) AS refused_rows",
            "if(missing_columns IS NULL, rows - complete, 0) AS incomplete_rows",
            "complete - kept AS duplicate_rows",
            "kept AS kept_rows",
        )
    )


def clean_curated(curated: DataFrame, source: str = "the curated file") -> DataFrame:
    """Return the complete, typed rows of a curated file. Duplicates and out-of-range values are kept.

    The year column may be named ``survey_year``. Fractional years are truncated.
    """
    if "year" not in curated.columns:
        curated = curated.withColumnRenamed("survey_year", "year")
    string_df = select_required(curated, OBSERVATION_COLUMNS, source).selectExpr(
        *(f"string({name}) AS {name}" for name in OBSERVATION_COLUMNS)
    )
    typed_df = with_derived_columns(
        coerce_numbers(string_df, ["year", *NUMERIC_COLUMNS]),
        {"country": null_if_missing("country"), "year": "try_cast(year AS int)"},
    )
    return typed_df.dropna().selectExpr(*OBSERVATION_COLUMNS)
