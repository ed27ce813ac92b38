"""Range partitioning with deterministic bounds.

Spark's built-in range partitioning samples whole rows and picks new bounds on every run, so its
partitions must be materialized before anything can be computed from them. Here the bounds come
from the sort columns alone and are literals in the query plan: the wide rows are read and
shuffled once, and a recomputed partition gets the same rows.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from ladderflow.functions.literals import sql_literal, sql_double, sql_name

RANGE_ID_COLUMN = "_range"

# Together these limit how much is collected to the driver, regardless of table size.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 32

# With an unbiased sample, a range rarely exceeds this multiple of its target weight, excluding one heavy row.
_MAX_SKEW_FACTOR = 2


@dataclass(frozen=True)
class RangePartitioning:
    """Contiguous ranges of a sort order: SQL for a row's range ID, and each range's row count and weight."""

    order: Sequence[str]
    number: str
    sizes: list[int]
    weights: list[int]

    def arrange(self, df: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Repartition into one sorted partition per range, adding the range ID as ``RANGE_ID_COLUMN``."""
        partitioned_df = df.withColumn(
            RANGE_ID_COLUMN, expr(self.number)
        ).repartitionById(len(self.sizes), RANGE_ID_COLUMN)
        return partitioned_df.sortWithinPartitions(
            RANGE_ID_COLUMN, *self.order, *tie_breakers
        )

    def start(self, sizes: Sequence[int] | None = None) -> str:
        """Return SQL for the start offset of a row's range: the row count, or sum of ``sizes``, of all earlier ranges."""
        start_offsets = list(
            accumulate(self.sizes if sizes is None else sizes, initial=0)
        )
        return f"{sql_literal(start_offsets, 'array<bigint>')}[{RANGE_ID_COLUMN}]"


def compute_range_partitioning(
    df: DataFrame,
    order: Sequence[str],
    num_ranges: int,
    *,
    total: int,
    weight: str = "1",
) -> RangePartitioning:
    """Compute up to ``num_ranges`` ranges of about equal ``weight``. ``order`` must be a unique key.

    ``total`` is an upper bound on the total weight. If only one range is needed, the count is
    skipped and ``total`` is used as its size.

    The bounds come from a sample based on the key's hash. Rows that were already selected by that
    hash may all miss the sample and end up in one range, so a skewed result is retried with a salted hash.
    """
    num_ranges = min(num_ranges, MAX_RANGES)
    if num_ranges <= 1 or not total:
        return RangePartitioning(order, "0", [total], [total])
    key_sql = (
        "struct("
        + ", ".join(f"{sql_name(name)} AS c{index}" for index, name in enumerate(order))
        + ")"
    )
    sample_rate = num_ranges * SAMPLES_PER_RANGE / total
    probability_sql = f"({weight}) * {sql_double(sample_rate)}"
    for key_hash_sql in (
        f"xxhash64({key_sql})",
        f"xxhash64('range bounds', {key_sql})",
    ):
        sample_df = df.filter(
            f"{key_hash_sql} / {sql_double(2**64)} + 0.5 < {probability_sql}"
        ).selectExpr(
            f"{key_sql} AS key", f"greatest({probability_sql}, 1) AS stands_for"
        )
        sorted_sample_df = sample_df.orderBy("key").limit(
            4 * num_ranges * SAMPLES_PER_RANGE
        )
        sample = sorted_sample_df.selectExpr("to_json(key)", "stands_for").collect()
        bounds = _select_range_bounds(sample, num_ranges)
        range_id_sql = _build_range_lookup_sql(
            key_sql,
            sql_literal(bounds, f"array<{dict(sample_df.dtypes)['key']}>"),
            len(bounds),
        )
        sizes, weights = _compute_range_stats(df, range_id_sql, len(bounds) + 1, weight)
        max_sample_weight = max((row.stands_for for row in sample), default=0)
        if (
            max(filter(None, weights), default=0) * sample_rate
            <= _MAX_SKEW_FACTOR * SAMPLES_PER_RANGE + max_sample_weight
        ):
            break
    return RangePartitioning(order, range_id_sql, sizes, weights)


def _compute_range_stats(
    df: DataFrame, range_id_sql: str, num_ranges: int, weight: str
) -> tuple[list[int], list[int]]:
    """Return the row count and total weight of each range."""
    sizes = [0] * num_ranges
    weights = [0] * num_ranges
    for range_id, size, range_weight in (
        df.groupBy(expr(range_id_sql)).agg(count("*"), expr(f"sum({weight})")).collect()
    ):
        sizes[range_id], weights[range_id] = size, range_weight
    return sizes, weights


def _select_range_bounds(
    sample: Sequence[tuple[str, float]], num_ranges: int
) -> list[dict]:
    """Return the sampled keys at which a new range begins."""
    target_weight = sum(weight for _, weight in sample) / num_ranges
    bounds = []
    cumulative_weight = 0.0
    range_index = 0
    for key, weight in sample:
        if cumulative_weight // target_weight > range_index:
            bounds.append(json.loads(key))
            range_index = cumulative_weight // target_weight
        cumulative_weight += weight
    return bounds


def _build_range_lookup_sql(key_sql: str, bounds_sql: str, num_bounds: int) -> str:
    """Build SQL that uses binary search to count the sorted bounds less than or equal to the key."""
    steps_sql = ", ".join(
        str(2**bit) for bit in reversed(range(max(num_bounds, 1).bit_length()))
    )
    can_advance = f"_passed + _step <= {num_bounds} AND get({bounds_sql}, _passed + _step - 1) <= {key_sql}"
    return f"aggregate(array({steps_sql}), 0, (_passed, _step) -> if({can_advance}, _passed + _step, _passed))"
