"""Detect VALID events that have no matching prediction within a time limit.

An event and its fact may arrive in either order with unbounded delay, so a stream-stream join would
drop matches with a watermark and accumulate unbounded state without one. Instead, each unmatched row
is appended once to a pending table, and a tombstone is appended when it is resolved. A micro-batch
reads only the pending rows in its own id range, using Parquet statistics for data skipping.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladderflow.functions.measures import has_status
from ladderflow.jobs.compaction import compact_if_needed
from ladderflow.operators.frames import union_by_name
from ladderflow.schema import POSITION_SCHEMA, VALID
from ladderflow.session import caching, run_concurrently
from ladderflow.sources.store import Snapshot, TableStore
from ladderflow.streaming.queries import start_query

PENDING = "waiting"
RESOLVED = "settled"

_KEY_SCHEMA = {"is_event": "boolean", "raw_event_id": "bigint"}
_EVENT_SCHEMA = {
    "raw_event_id": "bigint",
    "received_at": "timestamp_ntz",
    **POSITION_SCHEMA,
}
_FACT_SCHEMA = {"raw_event_id": "bigint", "prediction_timestamp": "timestamp_ntz"}
_PENDING_SCHEMA = _KEY_SCHEMA | _EVENT_SCHEMA | _FACT_SCHEMA


def start_unmatched_events_stream(
    raw_df: DataFrame,
    facts_df: DataFrame,
    output: str,
    every: str | None = None,
    within_seconds: int = 60,
) -> StreamingQuery:
    """Track the VALID events that have no fact timestamped within ``within_seconds`` of receipt."""
    store = TableStore(raw_df.sparkSession, output)
    on_time_condition = f"prediction_timestamp BETWEEN received_at AND received_at + INTERVAL {within_seconds:d} SECONDS"

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = store.snapshot()
        if base.state.get("batch_id") == batch_id:
            return
        with caching() as cache:
            candidates_df = _read_join_candidates(store, base, cache(batch_df))
            union_df = union_by_name([batch_df, candidates_df])
            events_df = union_df.filter("is_event").select(*_EVENT_SCHEMA)
            predictions_df = union_df.filter("NOT is_event").select(*_FACT_SCHEMA)
            matched_df = predictions_df.join(events_df, "raw_event_id")
            # A fact is resolved once its event arrives; an event is resolved only by an on-time fact.
            resolved_sides_expr = f"explode(if({on_time_condition}, array(false, true), array(false))) AS is_event"
            resolved_df = cache(
                matched_df.selectExpr(resolved_sides_expr, "raw_event_id").distinct()
            )
            changes = {
                PENDING: batch_df.filter("may_wait")
                .join(resolved_df, list(_KEY_SCHEMA), "left_anti")
                .select(*_PENDING_SCHEMA),
                RESOLVED: candidates_df.select(*_KEY_SCHEMA).join(
                    resolved_df, list(_KEY_SCHEMA), "left_semi"
                ),
            }
            write_tasks = (
                partial(store.write, table, df.sortWithinPartitions(*_KEY_SCHEMA))
                for table, df in changes.items()
            )
            written_folders = dict(
                zip(changes, run_concurrently(store.spark, *write_tasks))
            )
        _compact_pending_if_needed(
            store,
            store.commit(base, append=written_folders, state={"batch_id": batch_id}),
        )

    event_stream = raw_df.selectExpr(
        *_EVENT_SCHEMA, "true AS is_event", f"{has_status(VALID)} AS may_wait"
    )
    prediction_stream = facts_df.selectExpr(
        *_FACT_SCHEMA, "false AS is_event", "true AS may_wait"
    )
    return start_query(
        union_by_name([event_stream, prediction_stream]),
        match_batch,
        f"{output}/_progress",
        every,
    )


def read_unmatched(spark: SparkSession, output: str) -> DataFrame:
    """Return the VALID events with no on-time prediction in the data processed so far."""
    store = TableStore(spark, output)
    return (
        _read_pending_rows(store, store.snapshot())
        .filter("is_event")
        .select(*_EVENT_SCHEMA)
    )


def _read_join_candidates(
    store: TableStore, base: Snapshot, batch_df: DataFrame
) -> DataFrame:
    """Read the pending facts in the id range of the batch's events, and vice versa."""
    predicates = ["false"]
    if base.row_count(PENDING):
        id_ranges_df = batch_df.groupBy("is_event").agg(
            F.min("raw_event_id"), F.max("raw_event_id")
        )
        for is_event, min_id, max_id in id_ranges_df.collect():
            predicates.append(
                f"is_event != {is_event} AND raw_event_id >= {min_id} AND raw_event_id <= {max_id}"
            )
    return store.read(base.folders(PENDING), _PENDING_SCHEMA).filter(
        " OR ".join(predicates)
    )


def _read_pending_rows(store: TableStore, snapshot: Snapshot) -> DataFrame:
    pending_df = store.read(snapshot.folders(PENDING), _PENDING_SCHEMA)
    return pending_df.join(
        store.read(snapshot.folders(RESOLVED), _KEY_SCHEMA),
        list(_KEY_SCHEMA),
        "left_anti",
    )


def _compact_pending_if_needed(store: TableStore, snapshot: Snapshot) -> None:
    """Rewrite the pending table once most rows are resolved, so a rewrite never writes more rows than it drops."""
    if 2 * snapshot.row_count(RESOLVED) > snapshot.row_count(PENDING):
        unresolved_df = _read_pending_rows(store, snapshot).orderBy(*_KEY_SCHEMA)
        store.commit(
            snapshot,
            replace={PENDING: store.write(PENDING, unresolved_df), RESOLVED: {}},
        )
    compact_if_needed(store, dict.fromkeys((PENDING, RESOLVED), list(_KEY_SCHEMA)))
