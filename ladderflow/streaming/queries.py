"""Lifecycle helpers for streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_query(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``handle_batch``. A crash may replay a batch.

    If ``every`` is a trigger interval such as ``"10 seconds"``, the query runs until it is stopped.
    Otherwise it processes all available input and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def process_available_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # Wait twice: the first wait may return based on a source poll that started before this call.
    for _ in range(2):
        query.processAllAvailable()


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate and raise its error, if any."""
    with running(query):
        query.awaitTermination()
