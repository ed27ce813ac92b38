"""Input loaders shared by multiple plans."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ladderflow.models.base import Model
from ladderflow.models.registry import load_model
from ladderflow.models.splitting import OrderedSplit, split_in_source_order
from ladderflow.operators.harmonize import harmonize
from ladderflow.reports.views import predictions_detail
from ladderflow.schema import FACTS, LINEAR_MODELS, LINES, RAW, TABLE_ID_COLUMNS
from ladderflow.session import new_scratch_path
from ladderflow.sources.tables import read_table, get_table_path
from ladderflow.sources.warehouse import StarSchema, Warehouse


def load_harmonized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly files and map them to the canonical schema."""
    return harmonize(read_table(spark, data_dir, LINES))


def load_ordered_split(spark: SparkSession, data_dir: str) -> OrderedSplit:
    """Load the cleaned observations and split them into training and test sets."""
    return split_in_source_order(read_table(spark, data_dir, LINES))


def load_current_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the saved linear model with the highest ID."""
    return load_model(spark, get_table_path(data_dir, LINEAR_MODELS))


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = TABLE_ID_COLUMNS,
    reader: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> StarSchema:
    """Load tables from a single warehouse commit, falling back to a plain directory of tables."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.latest_version():
        return warehouse.tables()
    return {table: reader(spark, data_dir, table) for table in tables}


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table."""
    return load_star_schema(spark, data_dir, [FACTS])[FACTS]


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw events table."""
    return load_star_schema(spark, data_dir, [RAW])[RAW]


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions with their dimensions and error band."""
    return predictions_detail(load_star_schema(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def copy_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = TABLE_ID_COLUMNS
) -> Warehouse:
    """Clone the stored tables into a scratch warehouse that a job can safely modify."""
    warehouse = create_empty_warehouse(spark)
    warehouse.clone_from(data_dir, tables)
    return warehouse
