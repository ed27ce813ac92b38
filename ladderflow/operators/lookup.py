"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ladderflow.session import MAX_ROWS_PER_TASK

BROADCAST_BYTES = 64 * 2**20
SALTED_KEYS = 10_000

# Estimated size of a row with a file path or a country name and a few numbers.
NARROW_ROW_BYTES = 400

# Expansion factor: estimated bytes in memory per byte of Parquet on disk.
_UNPACKING = 16


def fits_broadcast(row_count: int, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether a table with ``row_count`` rows is small enough to broadcast."""
    return row_count * row_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    lookup_rows: int,
    spread_by: str,
    row_bytes: int = NARROW_ROW_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``rows``, broadcasting it if small and using :func:`join_salted` otherwise.

    ``lookup`` must have at most ``lookup_rows`` rows of ``row_bytes`` each, and few rows per key.
    """
    if fits_broadcast(lookup_rows, row_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, spread_by=spread_by, how=how)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension to facts with :func:`join_lookup`, estimating its size from file sizes instead of a count."""
    stored_bytes = int(
        str(dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return join_lookup(
        facts,
        dimension,
        [key],
        lookup_rows=stored_bytes,
        row_bytes=_UNPACKING,
        spread_by="prediction_id",
        how=how,
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Join ``lookup``, which has few rows per key, using a sort-merge join with salted hot keys.

    Each hot key is split into salt buckets by hashing ``spread_by``, a SQL expression over ``rows``
    that varies within a key. An unsalted key either fits in one bucket or holds less than
    ``1 / SALTED_KEYS`` of the rows. The bucket size defaults to ``MAX_ROWS_PER_TASK``; pass a
    smaller ``rows_per_piece`` for wide rows.
    """
    keys = list(keys)
    bucket_counts_df = rows.groupBy(*keys).agg(
        ceil(count("*") / (rows_per_piece or MAX_ROWS_PER_TASK)).alias("_pieces")
    )
    hot_keys = (
        bucket_counts_df.filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"))
        .limit(SALTED_KEYS)
        .toArrow()
    )
    if not hot_keys.num_rows:
        return rows.join(lookup.hint("merge"), keys, how)

    hot_keys_df = broadcast(
        rows.sparkSession.createDataFrame(hot_keys, bucket_counts_df.schema)
    )
    # Once the buckets cover every shuffle partition, adding more only replicates the lookup rows further.
    max_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = least(coalesce("_pieces", lit(1)), lit(max_buckets))
    salt = pmod(xxhash64(expr(spread_by)), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df = (
        rows.join(hot_keys_df, keys, "left").withColumn("_piece", salt).drop("_pieces")
    )
    replicated_lookup_df = (
        lookup.join(hot_keys_df, keys, "left")
        .withColumn("_piece", all_salts)
        .drop("_pieces")
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*keys, "_piece"], how
    ).drop("_piece")
