"""Deduplicate Kafka messages across batches and restarts without unbounded streaming state.

A message is identified by its position: topic, partition and offset.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, row_number

from ladderflow.operators.frames import aliased_columns, union_by_name
from ladderflow.operators.numbering import number_partitioned_rows
from ladderflow.operators.ranges import RANGE_ID_COLUMN, compute_range_partitioning
from ladderflow.schema import POSITION_COLUMNS
from ladderflow.session import (
    MIN_ROWS_PER_TASK,
    caching,
    create_small_dataframe,
    compute_num_partitions,
)

# The highest offset ingested so far from each partition, keyed by "topic/partition".
HighWaterMarks = dict[str, int]

_MAX_FILTER_TERMS = 32
_OFFSET_RANGE_SCHEMA = {
    "partition_no": "int",
    "topic": "string",
    "low": "bigint",
    "high": "bigint",
}


class OffsetRange(NamedTuple):
    """The inclusive offset range and row count of a set of messages in one topic partition."""

    topic: str
    partition: int
    first: int
    last: int
    rows: int

    @property
    def key(self) -> str:
        """This partition's key in the high-water marks."""
        return f"{self.topic}/{self.partition}"


def get_offset_ranges(df: DataFrame) -> list[OffsetRange]:
    """Collect one offset range per topic partition. The result size depends on topic configuration, not row count."""
    agg_exprs = aliased_columns(
        {"first": "min(kafka_offset)", "last": "max(kafka_offset)", "rows": "count(*)"}
    )
    ranges_df = (
        df.dropna(subset=POSITION_COLUMNS)
        .groupBy("kafka_topic", "kafka_partition")
        .agg(*agg_exprs)
    )
    return [OffsetRange(*row) for row in ranges_df.collect()]


def advance_high_water_marks(
    marks: HighWaterMarks, ranges: Iterable[OffsetRange]
) -> HighWaterMarks:
    """Return the high-water marks advanced to include the given offset ranges."""
    return marks | {
        offset_range.key: max(
            offset_range.last, marks.get(offset_range.key, offset_range.last)
        )
        for offset_range in ranges
    }


def deduplicate_messages(
    messages: DataFrame,
    ranges: Sequence[OffsetRange],
    marks: HighWaterMarks,
    read_stored: Callable[[], DataFrame],
) -> DataFrame:
    """Drop duplicate and already stored messages by position, and add ``arrival_no`` starting at 1.

    Range bounds that evenly split the new messages are computed from the position columns alone.
    Payloads are then shuffled once into those ranges, where duplicates are adjacent and are
    dropped before numbering.
    """
    stored_positions_df = _get_stored_positions(ranges, marks, read_stored)

    def union_stored_positions(incoming_df: DataFrame) -> DataFrame:
        incoming_df = incoming_df.withColumn("is_taken", lit(False))
        return (
            incoming_df
            if stored_positions_df is None
            else union_by_name(
                [incoming_df, stored_positions_df.withColumn("is_taken", lit(True))]
            )
        )

    message_count = sum(offset_range.rows for offset_range in ranges)
    with caching() as cache:
        positions_df = (
            union_stored_positions(messages)
            .groupBy(*POSITION_COLUMNS)
            .agg(*aliased_columns({"copies": "count(*)", "old": "any(is_taken)"}))
        )
        num_partitions = compute_num_partitions(messages.sparkSession, message_count)
        if (
            num_partitions > 1
            and cache(positions_df).agg(F.max("copies")).first()[0] > MIN_ROWS_PER_TASK
        ):
            # This many duplicates of one position would skew its range, so deduplicate map-side first.
            messages = messages.dropDuplicates(list(POSITION_COLUMNS))
        partitioning = compute_range_partitioning(
            positions_df.filter("NOT old"),
            POSITION_COLUMNS,
            num_partitions,
            total=message_count,
        )

    dedup_window = Window.partitionBy(RANGE_ID_COLUMN, *POSITION_COLUMNS).orderBy(
        desc("is_taken")
    )
    ranked_df = partitioning.arrange(
        union_stored_positions(messages), desc("is_taken")
    ).withColumn("copy_no", row_number().over(dedup_window))
    new_messages_df = ranked_df.filter("copy_no + int(is_taken) = 1").drop(
        "copy_no", "is_taken"
    )
    return number_partitioned_rows(new_messages_df, partitioning, "arrival_no", first=1)


def _get_stored_positions(
    ranges: Sequence[OffsetRange],
    marks: HighWaterMarks,
    read_stored: Callable[[], DataFrame],
) -> DataFrame | None:
    """Return the stored positions within the offset ranges, or None if the batch is past the high-water marks.

    A batch is past the marks unless messages are redelivered, so the stored rows are usually not
    read. Otherwise a predicate of bounded size lets Parquet statistics skip data outside the overlap.
    """
    overlaps = sorted(
        (
            offset_range.partition,
            offset_range.topic,
            offset_range.first,
            min(offset_range.last, marks[offset_range.key]),
        )
        for offset_range in ranges
        if offset_range.key in marks and offset_range.first <= marks[offset_range.key]
    )
    if not overlaps:
        return None
    predicates = []
    for chunk in batched(overlaps, math.ceil(len(overlaps) / _MAX_FILTER_TERMS)):
        partitions, _, first_offsets, last_offsets = zip(*chunk)
        predicates.append(
            f"kafka_partition >= {partitions[0]} AND kafka_partition <= {partitions[-1]}"
            f" AND kafka_offset >= {min(first_offsets)} AND kafka_offset <= {max(last_offsets)}"
        )
    candidates_df = (
        read_stored().filter(" OR ".join(predicates)).select(*POSITION_COLUMNS)
    )
    overlaps_df = create_small_dataframe(
        candidates_df.sparkSession, overlaps, _OFFSET_RANGE_SCHEMA
    )
    join_condition = "kafka_topic = topic AND kafka_partition = partition_no AND kafka_offset BETWEEN low AND high"
    return candidates_df.join(broadcast(overlaps_df), expr(join_condition), "left_semi")
