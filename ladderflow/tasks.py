"""Run the library's Python code on Arrow batches in Spark tasks."""

import ctypes
import platform
import shutil
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Each batch has several off-heap copies, so Spark's default of 64 MiB is too large for long strings.
_ARROW_BATCH_SIZE_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_initialized_sessions = WeakSet()
_distribution_lock = Lock()
_worker_caches = []


def map_batches(
    df: DataFrame, task: Callable[..., Batches], schema: str, **arguments
) -> DataFrame:
    """Run ``task(batches, **arguments)`` on every partition."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(partial(run_task, task, **arguments), schema)


def run_task(task: Callable[..., Batches], batches: Batches, **arguments) -> Batches:
    """Run a task in this process, first releasing any memory left over from a different task function."""
    _release_memory_on_task_switch(task)
    return task(batches, **arguments)


def kept_between_tasks(load: Callable) -> Callable:
    """Cache the results of ``load`` until the Python worker switches to a different task function.

    Spark reuses its workers until the application ends, so a plain cache would hold on to
    everything earlier jobs loaded and leave less memory for later ones.
    """
    _worker_caches.append(cached_load := cache(load))
    return cached_load


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors once, and limit the Arrow batch size unless the session already sets it."""
    for key, size in _ARROW_BATCH_SIZE_CONF.items():
        spark.conf.set(key, spark.conf.get(key, size))
    with _distribution_lock:
        if (context := spark.sparkContext) not in _initialized_sessions:
            package_dir = Path(__file__).resolve().parent
            # Spark serves the archive from its own staging directory, so no shared filesystem is needed.
            archive_base = f"{context._temp_dir}/{package_dir.name}-tasks"
            context.addPyFile(
                shutil.make_archive(
                    archive_base, "zip", package_dir.parent, package_dir.name
                )
            )
            _initialized_sessions.add(context)


@lru_cache(maxsize=1)
def _release_memory_on_task_switch(task: Callable) -> None:
    """Clear worker caches and release freed pages, which allocators otherwise retain. Runs only when ``task`` changes."""
    for cached_load in _worker_caches:
        cached_load.cache_clear()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
