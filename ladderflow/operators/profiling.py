"""Profile source files and observations before modelling."""

from pyspark.sql import DataFrame

from ladderflow.functions.cells import null_if_missing
from ladderflow.functions.literals import sql_strings
from ladderflow.functions.numbers import (
    deviation,
    is_integer_text,
    parse_number,
    has_multiple_values,
)
from ladderflow.operators.cleaning import coerce_numbers
from ladderflow.operators.frames import with_derived_columns, aliased_columns
from ladderflow.operators.harmonize import (
    HEADER_MAP,
    REQUIRED_COLUMNS,
    CsvFiles,
    HeaderMap,
    harmonize,
)
from ladderflow.schema import FEATURES, TARGET

# Column types from narrowest to widest. A column is inferred as the widest type among its cells.
INFERRED_TYPES = ("empty", "integer", "double", "string")


def file_schemas(files: CsvFiles) -> DataFrame:
    """Return each file's columns with their canonical name, if any, and inferred type."""
    type_index_sql = (
        f"CASE WHEN cell IS NULL THEN 0 WHEN {is_integer_text('cell')} THEN 1"
        f" WHEN {parse_number('cell')} IS NOT NULL THEN 2 ELSE 3 END"
    )
    cells_df = (
        files.classified_lines()
        .filter("kind = 'data'")
        .selectExpr("file_path", "posexplode(cells) AS (pos, cell)")
    )
    cell_types_df = with_derived_columns(
        cells_df, {"cell": null_if_missing("cell")}, {"type_no": type_index_sql}
    )
    column_types_df = cell_types_df.groupBy("file_path", "pos").agg(
        *aliased_columns({"type_no": "max(type_no)"})
    )
    columns_df = files.headers.selectExpr(
        "file_path", "posexplode(arrays_zip(header, names)) AS (pos, column)"
    )
    return columns_df.join(column_types_df, ["file_path", "pos"], "left").selectExpr(
        "file_path",
        "pos + 1 AS column_no",
        "column.header",
        f"if(column.names IN ({sql_strings(REQUIRED_COLUMNS)}), column.names, NULL) AS canonical_name",
        f"array({sql_strings(INFERRED_TYPES)})[coalesce(type_no, 0)] AS inferred_type",
    )


def file_quality(files: CsvFiles) -> DataFrame:
    """Count the columns, data rows, blank and malformed lines, null cells and duplicate rows per file."""
    padded_cells_sql = (
        f"transform(sequence(0, width - 1), i -> {null_if_missing('get(cells, i)')})"
    )
    distinct_lines_df = (
        with_derived_columns(
            files.classified_lines(),
            {"cells": f"if(kind = 'data', {padded_cells_sql}, array())"},
        )
        .groupBy("file_path", "width", "kind", "cells")
        .agg(*aliased_columns({"copies": "count(*)"}))
    )
    agg_exprs = {
        "column_count": "max(width)",
        "data_rows": "sum(if(kind = 'data', copies, 0))",
        "blank_lines": "sum(if(kind = 'blank', copies, 0))",
        "malformed_lines": "sum(if(kind = 'malformed', copies, 0))",
        "null_cells": "sum(copies * (size(cells) - size(array_compact(cells))))",
        "duplicate_rows": "sum(if(kind = 'data', copies - 1, 0))",
    }
    return distinct_lines_df.groupBy("file_path").agg(*aliased_columns(agg_exprs))


def get_feature_target_pairs(
    lines: DataFrame, feature: str, year: int, header_map: HeaderMap = HEADER_MAP
) -> DataFrame:
    """Return the non-null pairs of one feature and the score in one year, for a scatter plot."""
    pairs_df = harmonize(lines, header_map, [year]).select(
        "file_path", "line_no", feature, TARGET
    )
    return coerce_numbers(pairs_df, [feature, TARGET]).dropna()


def profile_features(observations: DataFrame) -> DataFrame:
    """Compute summary statistics and the correlation with the score per year and feature."""
    unpivoted_df = observations.unpivot(
        ["year", TARGET], list(FEATURES), "feature_name", "value"
    )
    # corr() raises on a constant column in ANSI mode, even inside an if().
    correlation_sql = f"try_divide(covar_pop(value, {TARGET}), stddev_pop(value) * stddev_pop({TARGET}))"
    agg_exprs = {
        "observations": "count(*)",
        "zero_values": "count_if(value = 0)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
        "stddev_value": deviation("value", "samp"),
        "score_correlation": f"if({has_multiple_values('value')} AND {has_multiple_values(TARGET)}, {correlation_sql}, NULL)",
    }
    return unpivoted_df.groupBy("year", "feature_name").agg(*aliased_columns(agg_exprs))
