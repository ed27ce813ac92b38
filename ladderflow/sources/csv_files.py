"""Read CSV files as numbered lines or as a table, and write CSV exports."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ladderflow.functions.literals import sql_strings
from ladderflow.operators.frames import union_by_name
from ladderflow.operators.lookup import join_lookup
from ladderflow.schema import LINES, Schema, to_ddl
from ladderflow.session import materialize, materialize_with_count
from ladderflow.sources.exports import Export, is_export
from ladderflow.sources.files import FILE_PATH, SharedPath
from ladderflow.sources.tables import EVERY_FILE, is_parquet, read_parquet

log = logging.getLogger(__name__)

# Escape quotes by doubling them and preserve whitespace in fields. Spark's defaults differ on both.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_READ_OPTIONS = {**EVERY_FILE, "pathGlobFilter": "*.csv", "lineSep": "\n"}
_EXPORT_SUBFOLDER = "csv"


def read_lines(
    spark: SparkSession, *paths: str, names: Collection[str] = ()
) -> DataFrame:
    """Read the lines of CSV files as ``file_path``, ``line_no`` and ``line_text``.

    Each path is a CSV file, a folder to search recursively, or a Parquet table of numbered lines.
    Missing paths are logged and skipped, but at least one path must exist.
    If ``names`` is given, text files with other names are pruned without being opened.
    """
    existing_paths = []
    for path in paths:
        if SharedPath(spark, path).exists():
            existing_paths.append(path)
        else:
            log.warning("skipped %s, which doesn't exist", path)
    if not existing_paths:
        raise FileNotFoundError(f"there are no files at {', '.join(paths)}")
    source_dfs = [
        read_parquet(spark, path, LINES) for path in existing_paths if is_parquet(path)
    ]
    if text_paths := [path for path in existing_paths if not is_parquet(path)]:
        source_dfs.append(
            add_line_numbers(
                _select_lines_with_split_metadata(
                    spark.read.options(**_TEXT_READ_OPTIONS).text(text_paths), names
                )
            )
        )
    return union_by_name(source_dfs)


def stream_lines(
    spark: SparkSession, folder: str, names: Collection[str] = ()
) -> DataFrame:
    """Stream the lines of new text files in a folder.

    A file never spans micro-batches. Pass each micro-batch to :func:`add_line_numbers`.
    """
    return _select_lines_with_split_metadata(
        spark.readStream.options(**_TEXT_READ_OPTIONS).text(folder), names
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` to lines that come directly from a text scan.

    A large file is scanned by multiple tasks. Lines are numbered within each split, then offset by
    the line count of the file's preceding splits, so no task has to process a whole file.
    """
    split_keys = ["file_path", "split_start"]
    indexed_df = materialize(lines_df.withColumn("slot", monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df, split_count = materialize_with_count(
        indexed_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("slot").alias("last_slot"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_slot")).alias("shift"),
        )
    )
    joined_df = join_lookup(
        indexed_df, offsets_df, split_keys, lookup_rows=split_count, spread_by="slot"
    )
    return joined_df.selectExpr("file_path", "slot + shift AS line_no", "line_text")


def write_csv(df: DataFrame, location: str, title: str, **reports: DataFrame) -> int:
    """Export a DataFrame as CSV with a header to ``<location>/csv`` and return the row count.

    Existing output is replaced only after the write completes, and only if it is an export with
    the same ``title``. Each of the ``reports`` is written to ``<location>/_<name>``; the leading
    underscore excludes it from recursive reads of the location.
    """
    export = Export(df.sparkSession, location, title)
    row_count = export.write(_EXPORT_SUBFOLDER, df, "csv", lineSep="\n", **_CSV_OPTIONS)
    for name, report_df in reports.items():
        export.write(f"_{name}", report_df, "csv", **_CSV_OPTIONS)
    export.publish()
    return row_count


def find_csv_folder(spark: SparkSession, location: str) -> str | None:
    """Return the CSV folder of the export at ``location``, or None if there is no export."""
    return f"{location}/{_EXPORT_SUBFOLDER}" if is_export(spark, location) else None


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read a CSV export, or other CSV files that share the same header.

    With a ``schema``, columns are matched by position. Otherwise they are read as strings and
    named from the header.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema:
        reader = reader.schema(to_ddl(schema))
    if export_folder := find_csv_folder(spark, path):
        return reader.csv(export_folder, lineSep="\n")
    return reader.csv(path)


def _select_lines_with_split_metadata(
    text_df: DataFrame, names: Collection[str]
) -> DataFrame:
    filtered_df = (
        text_df.filter(f"_metadata.file_name IN ({sql_strings(names)})")
        if names
        else text_df
    )
    split_exprs = (
        f"{FILE_PATH} AS file_path",
        "_metadata.file_block_start AS split_start",
    )
    return filtered_df.selectExpr(*split_exprs, "value AS line_text")
