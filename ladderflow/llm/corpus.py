"""Shared helpers for corpus operators: input normalization and temporary tables."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from ladderflow.functions.literals import sql_name
from ladderflow.operators.lookup import join_lookup
from ladderflow.session import (
    Materializer,
    materialize_with_count,
    session_setting,
    temporary_tables,
)

# Estimated size of a row of a few numeric columns in a broadcast table.
ID_ROW_BYTES = 64

# SQL expression for a document's estimated size. The constant covers per-row overhead, even for empty text.
DOCUMENT_BYTES = "coalesce(octet_length(text), 0) + 16"

_MIN_TASK_BYTES = 2**19


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> tuple[DataFrame, int]:
    """Return one row per non-null key, and the row count. Among duplicates, keep the smallest ``order_by`` value.

    The duplicate check reads only the key column; if all keys are unique, the full rows are not shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    key_count, max_copies = (
        keyed_df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .agg(F.count("*"), F.max("copies"))
        .first()
    )
    if (max_copies or 0) <= 1:
        return keyed_df, key_count
    row_struct = struct(*map(sql_name, df.columns))
    sort_key = struct(col(order_by).isNull(), order_by, row_struct.cast("string"))
    return (
        keyed_df.groupBy(key)
        .agg(min_by(row_struct, sort_key).alias("row"))
        .select("row.*"),
        key_count,
    )


def select_unique_texts(df: DataFrame, key: str = "doc_id") -> tuple[DataFrame, int]:
    """Return the deduplicated ``key`` and ``text`` columns, with null text replaced by "", and the row count."""
    deduplicated, count = deduplicate_by_key(df.select(key, "text"), key)
    return (
        deduplicated.selectExpr(
            f"bigint({key}) AS {key}",
            "coalesce(make_valid_utf8(string(text)), '') AS text",
        ),
        count,
    )


def estimate_partitions(docs: DataFrame, max_partition_bytes: int) -> tuple[int, int]:
    """Return a partition count and the total size in bytes.

    The count respects ``max_partition_bytes`` and uses the cluster's parallelism without creating tiny tasks.
    """
    total_bytes = docs.selectExpr(f"sum({DOCUMENT_BYTES})").first()[0] or 0
    parallelism = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_TASK_BYTES,
    )
    return (
        max(1, parallelism, math.ceil(total_bytes / max_partition_bytes)),
        total_bytes,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    ids, count = materialize_with_count(excluded.select("doc_id").distinct())
    deduplicated, _ = deduplicate_by_key(docs)
    remaining = join_lookup(
        deduplicated,
        ids,
        ["doc_id"],
        lookup_rows=count,
        row_bytes=ID_ROW_BYTES,
        spread_by="doc_id",
        how="left_anti",
    )
    return remaining.select(*map(sql_name, docs.columns))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes a multi-step operator's intermediate results to temporary tables.

    A written table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    with (
        session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        temporary_tables(spark) as materializer,
    ):
        yield materializer
