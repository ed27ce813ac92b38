"""Assign consecutive row numbers in a given order without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderflow.operators.ranges import (
    RANGE_ID_COLUMN,
    RangePartitioning,
    compute_range_partitioning,
)
from ladderflow.session import compute_num_partitions

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    *,
    after: int = 0,
    max_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1`` as column ``name``. ``order`` must be a unique key.

    Rows are range-partitioned about evenly, even if the leading sort columns are skewed, and each
    partition is offset by the row count of those before it. Pass ``max_rows``, if known, to avoid a count.
    """
    total_rows = rows.count() if max_rows is None else max_rows
    partitioning = compute_range_partitioning(
        rows,
        order,
        compute_num_partitions(rows.sparkSession, total_rows),
        total=total_rows,
    )
    return number_partitioned_rows(
        partitioning.arrange(rows), partitioning, name, first=after + 1
    )


def number_partitioned_rows(
    partitioned_df: DataFrame, partitioning: RangePartitioning, name: str, *, first: int
) -> DataFrame:
    """Number rows already arranged by ``partitioning``, which must be computed from exactly those rows."""
    return partitioned_df.withColumn(
        name, expr(f"{partitioning.start()} + {_ROW_INDEX_IN_PARTITION} + {first}")
    ).drop(RANGE_ID_COLUMN)
