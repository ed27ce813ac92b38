"""Spark session setup, shared scratch storage, and helpers to cache or materialize intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ladderflow.schema import Schema, to_ddl
from ladderflow.sources.files import temporary_folder

# Writes a DataFrame to a table and returns that table with its row count.
Materializer = Callable[[DataFrame], tuple[DataFrame, int]]

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed joins even if it adds a shuffle, and prefer shuffled hash joins to sort-merge joins for small partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One micro-batch generates about as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. ``master`` defaults to the one given to ``spark-submit``."""
    builder = SparkSession.builder.appName("ladderflow").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="ladderflow-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ladderflow/{label}-{uuid.uuid4().hex}"


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on the DataFrame and return its row count without a second scan."""
    observation = Observation()
    write(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def materialize_with_count(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Truncate lineage by writing to Parquet (a scratch path by default), and return the table with its row count."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    row_count = write_and_count(rows, lambda df: df.write.parquet(path))
    return spark.read.schema(rows.schema).parquet(path), row_count


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to a Parquet table in scratch storage, which survives executor loss."""
    return materialize_with_count(rows)[0]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_with_count` whose tables are deleted when the context exits."""
    with temporary_folder(spark, new_scratch_path(spark, "temporary")) as temp_dir:
        yield lambda rows: materialize_with_count(
            rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches a DataFrame until the context exits.

    Lineage is preserved, so Spark can recompute cached partitions after executor loss.
    """
    with ExitStack() as exit_stack:

        def cache(rows: DataFrame) -> DataFrame:
            exit_stack.callback(rows.unpersist)
            return rows.persist()

        yield cache


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it when the context exits."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def compute_num_partitions(
    spark: SparkSession, row_count: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> int:
    """Choose a partition count that uses the cluster's parallelism while avoiding tiny or oversized tasks and files."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_rows_per_task
    )
    return max(1, target_parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], layout: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted weights. Uses Arrow to avoid Python workers."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(layout)}
    return spark.createDataFrame(pa.table(columns), to_ddl(layout))
