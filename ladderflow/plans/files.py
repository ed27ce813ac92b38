"""Plans for harmonizing, cleaning and profiling the yearly files."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.jobs.prepare import export_core_columns, export_wide_union, unify_files
from ladderflow.operators import cleaning, profiling
from ladderflow.operators.harmonize import CsvFiles
from ladderflow.plans.inputs import load_harmonized_lines
from ladderflow.schema import LAST_YEAR, LINES
from ladderflow.session import new_scratch_path
from ladderflow.sources.csv_files import read_lines
from ladderflow.sources.tables import read_table, get_table_path


def harmonize_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the data rows of the yearly files to the canonical schema, keeping values as raw strings."""
    return load_harmonized_lines(spark, data_dir)


def unify_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated, complete observations to CSV and read them back."""
    return unify_files(
        spark, get_table_path(data_dir, LINES), new_scratch_path(spark, "dataset")
    )


def file_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and counts of dropped and retained rows for each yearly file."""
    return cleaning.build_cleaning_report(
        CsvFiles.yearly(read_table(spark, data_dir, LINES))
    )


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations within and across files."""
    return cleaning.find_duplicate_observations(load_harmonized_lines(spark, data_dir))


def profile_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's columns and inferred types to show schema drift."""
    return profiling.file_schemas(
        CsvFiles(read_lines(spark, get_table_path(data_dir, LINES)))
    )


def profile_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data rows, blank and malformed lines, null cells and duplicate rows per file."""
    return profiling.file_quality(
        CsvFiles(read_lines(spark, get_table_path(data_dir, LINES)))
    )


def union_drifting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly files under a merged schema and report each column's completeness by year."""
    return export_wide_union(
        spark, get_table_path(data_dir, LINES), new_scratch_path(spark, "union")
    )


def extract_core_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four core columns from each yearly file, where present."""
    return export_core_columns(
        spark, get_table_path(data_dir, LINES), new_scratch_path(spark, "core")
    )


def feature_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final year's GDP and happiness score pairs for a scatter plot."""
    return profiling.get_feature_target_pairs(
        read_table(spark, data_dir, LINES), "gdp", LAST_YEAR
    )


def feature_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and correlation with the score, by year."""
    return profiling.profile_features(
        cleaning.deduplicate_observations(load_harmonized_lines(spark, data_dir))
    )
