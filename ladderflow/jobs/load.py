"""Load messages into the warehouse. Used by both backfills and streaming micro-batches.

A load takes two commits. The first lands the messages verbatim as RECEIVED. The second atomically
adds their dimension members, facts and final statuses, so no event is ever VALID without its fact.
If a load fails between the commits, the next load completes it. Payloads are shuffled and written
only once, at landing; statuses are stored in a separate narrow table.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ladderflow.functions.json_text import decode_utf8_lenient
from ladderflow.functions.measures import has_status
from ladderflow.functions.times import Clock, wall_clock
from ladderflow.models.base import Model
from ladderflow.operators.dimensions import DIMENSIONS, Dimension
from ladderflow.operators.frames import with_derived_columns
from ladderflow.operators.numbering import number_rows
from ladderflow.operators.payloads import parse_json_documents
from ladderflow.operators.positions import (
    advance_high_water_marks,
    get_offset_ranges,
    deduplicate_messages,
)
from ladderflow.operators.scoring import get_valid_messages, score_payloads
from ladderflow.operators.validation import MESSAGE_TEXT, get_field_types
from ladderflow.schema import (
    FACTS,
    TABLE_SCHEMAS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    PREDICTION_SCHEMA,
    RAW,
    TABLE_ID_COLUMNS,
    VALID,
)
from ladderflow.session import caching, run_concurrently
from ladderflow.sources.store import Folders, Snapshot
from ladderflow.sources.warehouse import (
    LANDED,
    OUTCOMES,
    PAYLOADS,
    RAW_TABLE_COMPONENTS,
    Warehouse,
)


def load_messages(
    warehouse: Warehouse, messages: DataFrame, model: Model, clock: Clock = wall_clock
) -> Snapshot:
    """Land, validate and score messages. Idempotent: Kafka positions already loaded are skipped."""
    land_messages(warehouse, messages, clock)
    return process_landed_events(warehouse, model, clock)


def land_messages(
    warehouse: Warehouse, messages: DataFrame, clock: Clock = wall_clock
) -> Snapshot:
    """Append messages at new Kafka positions to the raw table as RECEIVED, assigning ids in arrival order."""
    base = warehouse.create_if_absent()
    high_water_marks = base.state["marks"]
    offset_ranges = get_offset_ranges(messages)
    read_stored_positions = partial(
        warehouse.read, base.folders(*RAW_TABLE_COMPONENTS), POSITION_SCHEMA
    )
    derived_columns = {
        "raw_event_id": f"arrival_no + {base.state['last_ids'][RAW]}",
        "event_payload_text": decode_utf8_lenient("message_value"),
        "received_at": clock("kafka_timestamp"),
    }
    parsed_df = parse_json_documents(
        deduplicate_messages(
            messages, offset_ranges, high_water_marks, read_stored_positions
        ),
        MESSAGE_TEXT,
        get_field_types(),
    )
    landed_folders = warehouse.write_rows(
        LANDED, with_derived_columns(parsed_df, derived_columns)
    )
    if not landed_folders:
        return base
    state = {
        "marks": advance_high_water_marks(high_water_marks, offset_ranges),
        **build_last_id_state(base, {RAW: landed_folders}),
    }
    return warehouse.commit(base, append={LANDED: landed_folders}, state=state)


def process_landed_events(
    warehouse: Warehouse, model: Model, clock: Clock = wall_clock
) -> Snapshot:
    """Assign each landed event its final status and write a fact for each valid event."""
    base = warehouse.existing()
    if not base.row_count(LANDED):
        return base
    with caching() as cache:
        pending_df = with_derived_columns(
            warehouse.part(LANDED, base),
            {"event_payload": "if(is_json, event_payload_text, NULL)"},
        )
        pending_df = pending_df.drop("event_payload_text", "is_json")
        scored_df = cache(
            validate_and_score_raw_rows(pending_df, "event_payload", model, clock).drop(
                "event_payload"
            )
        )
        processed_folders = {
            PAYLOADS: base.folders(LANDED),
            OUTCOMES: warehouse.write_rows(OUTCOMES, scored_df),
        }
        new_folders = write_predictions(
            warehouse, base, scored_df, base.row_count(LANDED)
        )
    state = build_last_id_state(base, new_folders) | build_model_version_state(
        base, model
    )
    return warehouse.commit(
        base, replace={LANDED: {}}, append=processed_folders | new_folders, state=state
    )


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    messages: DataFrame,
    model: Model,
    clock: Clock = wall_clock,
) -> Snapshot:
    """Insert new members from the valid messages into a single dimension. Existing members are unchanged."""
    base = warehouse.create_if_absent()
    valid_df = get_valid_messages(messages, model)
    new_folders = {
        dimension.table: write_members(
            warehouse,
            base,
            valid_df,
            POSITION_COLUMNS,
            clock("kafka_timestamp"),
            dimension,
        )
    }
    return warehouse.commit(
        base, append=new_folders, state=build_last_id_state(base, new_folders)
    )


def validate_and_score_raw_rows(
    raw_df: DataFrame, payload_column: str, model: Model, clock: Clock
) -> DataFrame:
    """Return the raw rows with their final status, processing time and, for VALID rows, fact values."""
    scored_df = score_payloads(
        raw_df.drop("processing_status", "error_message"), model, payload_column
    )
    return with_derived_columns(scored_df, {"processed_at": clock("received_at")})


def write_predictions(
    warehouse: Warehouse, base: Snapshot, judged: DataFrame, max_rows: int
) -> dict[str, Folders]:
    """Write the facts and new dimension members of the VALID rows, for the caller to commit."""
    order_columns = ["raw_event_id"]
    timestamp_column = "prediction_timestamp"
    valid_df = judged.filter(has_status(VALID)).withColumnRenamed(
        "processed_at", timestamp_column
    )
    predictions_df = valid_df.selectExpr(
        *order_columns, "country", *PREDICTION_SCHEMA, timestamp_column
    )
    last_id = base.state["last_ids"][FACTS]
    facts_df, *member_folders = run_concurrently(
        warehouse.spark,
        partial(
            number_rows,
            predictions_df,
            order_columns,
            "prediction_id",
            after=last_id,
            max_rows=max_rows,
        ),
        *(
            partial(
                write_members,
                warehouse,
                base,
                predictions_df,
                order_columns,
                timestamp_column,
                dimension,
            )
            for dimension in DIMENSIONS
        ),
    )
    new_folders = {
        dimension.table: folders
        for dimension, folders in zip(DIMENSIONS, member_folders)
    }
    return new_folders | {
        FACTS: warehouse.write_rows(
            FACTS, with_dimension_keys(warehouse, base, new_folders, facts_df)
        )
    }


def with_dimension_keys(
    warehouse: Warehouse,
    base: Snapshot,
    new_folders: Mapping[str, Folders],
    events: DataFrame,
) -> DataFrame:
    """Look up each event's ``country_id`` and ``date_id`` in the committed members and those in ``new_folders``."""
    for dimension in DIMENSIONS:
        folders = base.folders(dimension.table) | new_folders[dimension.table]
        events = dimension.resolve(
            events,
            warehouse.read(folders, TABLE_SCHEMAS[dimension.table]),
            sum(folders.values()),
        )
    return events


def build_last_id_state(
    base: Snapshot, new_folders: Mapping[str, Folders]
) -> dict[str, dict[str, int]]:
    """Return the commit state that advances each table's last id by its number of new rows."""
    last_ids = base.state["last_ids"]
    return {
        "last_ids": {
            table: last_id + sum(new_folders.get(table, {}).values())
            for table, last_id in last_ids.items()
        }
    }


def build_model_version_state(base: Snapshot, model: Model) -> dict[str, list]:
    """Return the commit state that records a model version change, if any, and the last fact id before it."""
    changes = base.state["model_changes"]
    if changes and changes[-1]["version"] == model.version:
        return {}
    return {
        "model_changes": [
            *changes,
            {"version": model.version, "after_id": base.state["last_ids"][FACTS]},
        ]
    }


def write_members(
    warehouse: Warehouse,
    base: Snapshot,
    events: DataFrame,
    order: Sequence[str],
    time: str,
    dimension: Dimension,
) -> Folders:
    """Write the members missing from the dimension, assigning surrogate keys in order of first appearance."""
    table = dimension.table
    with caching() as cache:
        new_members_df = cache(
            dimension.unseen_members(events, warehouse.table(table, base), order, time)
        )
        member_count = new_members_df.count()
        if not member_count:
            return {}
        last_id = base.state["last_ids"][table]
        numbered_df = number_rows(
            new_members_df,
            order,
            TABLE_ID_COLUMNS[table],
            after=last_id,
            max_rows=member_count,
        )
        return warehouse.write_rows(table, numbered_df)
