"""Export the clean dataset and two exploratory datasets from the yearly files.

``source`` is any input accepted by :func:`ladderflow.sources.csv_files.read_lines`. Each job
overwrites the previous export at ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.literals import sql_literal
from ladderflow.operators.cleaning import deduplicate_observations
from ladderflow.operators.frames import with_derived_columns, aliased_columns
from ladderflow.operators.harmonize import HEADER_MAP, CsvFiles, HeaderMap
from ladderflow.schema import OBSERVATION_SCHEMA, TARGET, YEARLY_FILE_NAMES
from ladderflow.sources.csv_files import read_csv, read_lines, write_csv

# Default column limit (maxColumns) of Spark's CSV reader.
MAX_CSV_COLUMNS = 20_480

_CORE_COLUMNS = {
    "happiness_score": TARGET,
    "gdp": "gdp",
    "family": "family",
    "freedom": "freedom",
}
_UNIFIED_COLUMN_MAP = {"country": "country", "gdp": "gdp", TARGET: "happiness_score"}


def open_yearly_files(
    spark: SparkSession, source: str, header_map: HeaderMap = HEADER_MAP
) -> CsvFiles:
    """Open the source files that are named after a supported year."""
    return CsvFiles.yearly(
        read_lines(spark, source, names=YEARLY_FILE_NAMES), header_map
    )


def unify_files(
    spark: SparkSession, source: str, output: str, header_map: HeaderMap = HEADER_MAP
) -> DataFrame:
    """Export the deduplicated, complete observations from the yearly files, and return them as written."""
    files = open_yearly_files(spark, source, header_map)
    write_dataset(deduplicate_observations(files.harmonized()), files, output)
    return read_csv(spark, output, OBSERVATION_SCHEMA)


def write_dataset(observations: DataFrame, files: CsvFiles, output: str) -> None:
    """Export clean observations in the producer's input format, listing rejected files in ``_refused_files``."""
    files.log_refused()
    write_csv(
        observations.selectExpr(*OBSERVATION_SCHEMA),
        output,
        "clean dataset",
        refused_files=files.refused(),
    )


def export_core_columns(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the score, gdp, family and freedom columns of every row, where present in its file.

    Values remain strings, each row gets its file's year, and no file is rejected. The exported column
    names are also accepted as input headers. The returned rows include their file path and line number.
    """
    files = open_yearly_files(spark, source, HEADER_MAP | _CORE_COLUMNS)
    core_df = with_derived_columns(
        files.select(_CORE_COLUMNS), {"year": "string(year)"}
    )
    write_csv(core_df.select(*_CORE_COLUMNS, "year"), output, "core column extract")
    return core_df.select("file_path", "line_no", *_CORE_COLUMNS, "year")


def export_wide_union(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export all rows with the union of the files' columns; return non-null counts per column and year.

    Only the country, gdp and score headers are unified, so schema drift in the others stays visible.
    """
    renames = {
        header: _UNIFIED_COLUMN_MAP[name]
        for header, name in HEADER_MAP.items()
        if name in _UNIFIED_COLUMN_MAP
    }
    files = open_yearly_files(spark, source, renames)
    headers_df = (
        files.headers.selectExpr("explode(names) AS name")
        .filter("name != 'year'")
        .distinct()
    )
    column_names = sorted(row.name for row in headers_df.take(MAX_CSV_COLUMNS))
    if len(column_names) == MAX_CSV_COLUMNS:
        raise ValueError(
            f"the files have too many different headers to fit {MAX_CSV_COLUMNS} columns"
        )

    # Headers are case-sensitive but Spark column names are not, so use positional aliases until the write.
    column_aliases = {
        f"column_{index}": name for index, name in enumerate(column_names)
    }
    write_csv(
        files.select(column_aliases)
        .selectExpr(*column_aliases, "year")
        .toDF(*column_names, "year"),
        output,
        "wide union",
    )

    exported_df = read_csv(
        spark, output, dict.fromkeys([*column_aliases, "year"], "string")
    )
    count_exprs = ", ".join(f"count({column})" for column in column_aliases)
    return (
        exported_df.groupBy("year")
        .agg(
            *aliased_columns(
                {
                    "total_rows": "count(*)",
                    "filled": f"cast(array({count_exprs}) AS array<bigint>)",
                }
            )
        )
        .selectExpr(
            "year", "total_rows", "posexplode(filled) AS (number, filled_cells)"
        )
        .selectExpr(
            "year",
            f"{sql_literal(column_names, 'array<string>')}[number] AS column_name",
            "total_rows",
            "filled_cells",
        )
    )
