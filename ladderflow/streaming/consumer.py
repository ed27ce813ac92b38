"""Streaming consumer that ingests, validates, scores and loads a topic into the warehouse."""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladderflow.functions.times import Clock, wall_clock
from ladderflow.jobs.compaction import compact_if_needed
from ladderflow.jobs.load import load_messages
from ladderflow.models.base import Model
from ladderflow.schema import FACTS
from ladderflow.sources.store import Snapshot
from ladderflow.sources.topics import StartPosition, Topic
from ladderflow.sources.warehouse import RAW_TABLE_COMPONENTS, Warehouse
from ladderflow.streaming.queries import start_query

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


def consume_topic(
    topic: Topic,
    model: Model,
    warehouse: Warehouse,
    *,
    start: StartPosition = "latest",
    clock: Clock = wall_clock,
    every: str | None = None,
    after_batch: Callable[[Snapshot], None] | None = None,
) -> StreamingQuery:
    """Start loading the topic into the warehouse, creating the tables if needed.

    ``start`` applies only to the first run; later runs resume from the checkpoint. Each offset is
    loaded exactly once, even if it is redelivered or its batch is replayed. ``after_batch`` is called
    with the warehouse snapshot after a batch is written and before it is checkpointed.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = load_messages(warehouse, batch_df, model, clock)
        event_count = snapshot.row_count(*RAW_TABLE_COMPONENTS)
        prediction_count = snapshot.row_count(FACTS)
        log.info(
            "after batch %d: %d events, %d predictions",
            batch_id,
            event_count,
            prediction_count,
        )
        compact_if_needed(warehouse)
        if after_batch:
            after_batch(snapshot)

    checkpoint_location = warehouse.progress_folder(topic.name)
    return start_query(
        topic.stream(warehouse.spark, start, checkpoint_location),
        load_batch,
        checkpoint_location,
        every,
    )


def follow_commits(
    warehouse: Warehouse, consumer: StreamingQuery, first_version: int
) -> Iterator[Snapshot]:
    """Poll for commits and yield each snapshot from ``first_version`` onward until the consumer terminates."""
    next_version, is_running = first_version, True
    while is_running:
        is_running = not consumer.awaitTermination(_POLL_SECONDS)
        latest_version = warehouse.latest_version()
        yield from map(warehouse.snapshot, range(next_version, latest_version + 1))
        next_version = latest_version + 1
