"""Read Parquet tables in batch mode or replay them as streams."""

import math
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from ladderflow.schema import TABLE_SCHEMAS, MESSAGES, to_ddl
from ladderflow.session import write_and_count, new_scratch_path
from ladderflow.sources.files import SharedPath

# Input bytes per core in each micro-batch.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Moved files keep their modification time, and by default streams skip files over a week older than the newest.
EVERY_FILE = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# Spark assigns at least 4 MiB to a scan task, but JSON parsing benefits from much smaller partitions.
_SCAN_TASK_BYTES = 4 * 2**20
_PARSE_TASK_BYTES = 2**19


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema of ``table``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, table), table)


def read_for_parsing(
    spark: SparkSession, data_dir: str, table: str = MESSAGES
) -> DataFrame:
    """Read a table of JSON payloads, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(
        read_table(spark, data_dir, table), get_table_path(data_dir, table)
    )


def stream_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``, by default in micro-batches sized to the cluster."""
    return _stream_files(
        spark, path, "parquet", to_ddl(TABLE_SCHEMAS[table]), files_per_batch
    )


def stream_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Stream only the ``path`` of each file that :func:`stream_folder` would read."""
    schema_ddl = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _stream_files(spark, path, "binaryFile", schema_ddl).select("path")


def replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in ``data_dir`` from the beginning, without copying it."""
    return stream_folder(spark, get_table_path(data_dir, table), table)


def prepare_micro_batches(
    spark: SparkSession, data_dir: str, table: str, batches: int
) -> tuple[str, int]:
    """Return the path and files per batch needed to stream a table in at least ``batches`` micro-batches.

    The table is repartitioned into a scratch copy only if it has fewer than ``batches`` files.
    """
    path = get_table_path(data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    df = read_parquet(spark, path, table)
    if len(df.inputFiles()) < batches:
        path = new_scratch_path(spark, table)
        df.repartition(max(num_cores, batches)).write.parquet(path)
    num_files = len(read_parquet(spark, path, table).inputFiles())
    return path, max(1, min(num_cores, num_files // batches))


def replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages table, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(
        replay_table(spark, data_dir, MESSAGES), get_table_path(data_dir, MESSAGES)
    )


def split_into_two_deliveries(
    rows: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition rows into an early and a late batch, keeping rows with equal ``key_columns`` together."""
    is_early = xxhash64(*key_columns) < 0
    return rows.filter(is_early), rows.filter(~is_early)


def deliver_batch(rows: DataFrame, folder: str, name: str | None = None) -> int:
    """Atomically add rows to a streaming source folder as a new subfolder and return the row count."""
    target_path = SharedPath(rows.sparkSession, f"{folder}/{name or uuid.uuid4().hex}")
    staging_path = target_path.draft()
    row_count = write_and_count(rows, lambda df: df.write.parquet(str(staging_path)))
    staging_path.publish_as(target_path)
    return row_count


def repartition_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Repartition rows read from ``path`` if the input is too small for Spark to create a split per core."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = SharedPath(spark, path).size()
    num_partitions = min(num_cores, size_bytes // _PARSE_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > math.ceil(size_bytes / _SCAN_TASK_BYTES)
        else rows
    )


def _stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    reader = spark.readStream.format(file_format).schema(columns).options(**EVERY_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        )
    # Load the path as a glob so that it can be a single file or a folder that doesn't exist yet.
    parent_dir, basename = posixpath.split(path.rstrip("/"))
    return reader.load(posixpath.join(parent_dir, f"{{{basename}}}"))
