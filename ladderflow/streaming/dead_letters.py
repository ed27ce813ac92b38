"""Route topic messages to an accepted table or a dead-letter table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ladderflow.functions.measures import has_status
from ladderflow.jobs.compaction import compact_if_needed
from ladderflow.models.base import Model
from ladderflow.operators.positions import (
    advance_high_water_marks,
    get_offset_ranges,
    deduplicate_messages,
)
from ladderflow.operators.scoring import score_payloads
from ladderflow.operators.validation import VALIDATION_RESULT_COLUMNS
from ladderflow.schema import (
    TABLE_SCHEMAS,
    MESSAGES,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    PREDICTION_SCHEMA,
    VALID,
)
from ladderflow.session import caching
from ladderflow.sources.store import TableStore
from ladderflow.streaming.queries import start_query

_ACCEPTED = "accepted"
_REJECTED = "dead_letters"
_ACCEPTED_SCHEMA = {
    **POSITION_SCHEMA,
    "kafka_timestamp": "timestamp_ntz",
    "country": "string",
    **PREDICTION_SCHEMA,
}
_REJECTED_SCHEMA = TABLE_SCHEMAS[MESSAGES] | dict.fromkeys(
    VALIDATION_RESULT_COLUMNS, "string"
)


def route_messages(
    messages: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Start routing each offset to the accepted or dead-letter table exactly once, even across restarts."""
    store = TableStore(messages.sparkSession, output)

    def route_batch(batch_df: DataFrame, _batch_id: int) -> None:
        base = store.snapshot()
        high_water_marks = base.state.get("marks", {})
        offset_ranges = get_offset_ranges(batch_df)
        read_routed_offsets = partial(
            store.read, base.folders(_ACCEPTED, _REJECTED), POSITION_SCHEMA
        )
        with caching() as cache:
            scored_df = cache(
                score_payloads(
                    deduplicate_messages(
                        batch_df, offset_ranges, high_water_marks, read_routed_offsets
                    ),
                    model,
                )
            )
            accepted_df = scored_df.filter(has_status(VALID)).selectExpr(
                *_ACCEPTED_SCHEMA
            )
            rejected_df = scored_df.filter(f"NOT {has_status(VALID)}").selectExpr(
                *_REJECTED_SCHEMA
            )
            written_folders = {
                _ACCEPTED: store.write(_ACCEPTED, accepted_df),
                _REJECTED: store.write(_REJECTED, rejected_df),
            }
        store.commit(
            base,
            append=written_folders,
            state={"marks": advance_high_water_marks(high_water_marks, offset_ranges)},
        )
        compact_if_needed(store, dict.fromkeys(written_folders, POSITION_COLUMNS))

    return start_query(messages, route_batch, f"{output}/_progress", every)


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """Return the messages accepted so far, with their scores."""
    return TableStore(spark, output).current(_ACCEPTED, _ACCEPTED_SCHEMA)


def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Return the messages rejected so far, with their rejection reason and original bytes."""
    return TableStore(spark, output).current(_REJECTED, _REJECTED_SCHEMA)
