"""Maintenance jobs that correct stored rows.

Each job rewrites only the affected folders and swaps them in with one atomic commit, so readers
never see a partial update. Stop the consumer while these jobs run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ladderflow.functions.measures import absolute_error, has_status
from ladderflow.functions.times import Clock, start_of_year, wall_clock
from ladderflow.jobs.load import (
    build_last_id_state,
    validate_and_score_raw_rows,
    build_model_version_state,
    with_dimension_keys,
    write_members,
    write_predictions,
)
from ladderflow.models.base import Model
from ladderflow.models.linear import LinearModel
from ladderflow.operators.dimensions import DIMENSIONS
from ladderflow.operators.frames import with_derived_columns, aliased_columns
from ladderflow.operators.lookup import join_lookup
from ladderflow.operators.scoring import rescore_facts, score_payloads
from ladderflow.reports.views import with_country_and_date
from ladderflow.schema import (
    FACTS,
    FEATURES,
    MAX_SCORE,
    POSITION_COLUMNS,
    PREDICTION_ERROR,
    PREDICTION_SCHEMA,
    RAW,
    RECEIVED,
    VALID,
)
from ladderflow.session import materialize, materialize_with_count, run_concurrently
from ladderflow.sources.store import Folders, Snapshot
from ladderflow.sources.warehouse import (
    PAYLOADS,
    RAW_TABLE_COMPONENTS,
    STORAGE_SCHEMAS,
    StarSchema,
    Warehouse,
)

# Fact columns that are copied directly from the message payload.
_PAYLOAD_COLUMNS = ("source_year", *FEATURES, "actual_score")


def finish_received(
    warehouse: Warehouse, model: Model, clock: Clock = wall_clock
) -> DataFrame:
    """Move every raw event that a crash left in RECEIVED to its final status; return the outcomes."""
    return _reprocess_events(warehouse, RECEIVED, model, clock)


def retry_prediction_errors(
    warehouse: Warehouse, model: Model, clock: Clock = wall_clock
) -> DataFrame:
    """Retry the events whose prediction failed, e.g. with a new model; return the outcomes."""
    return _reprocess_events(warehouse, PREDICTION_ERROR, model, clock)


def remove_replays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate raw events by Kafka position and delete the duplicates' facts; return the deleted events.

    For each position, keep the earliest event that has a fact, or the earliest event if none has one.
    """
    base = warehouse.existing()
    tables = warehouse.tables(base)
    events_df = (
        tables[RAW]
        .dropna(subset=POSITION_COLUMNS)
        .select("raw_event_id", "processing_status", *POSITION_COLUMNS)
    )
    duplicate_positions_df, position_count = materialize_with_count(
        events_df.groupBy(*POSITION_COLUMNS).count().filter("count > 1").drop("count")
    )
    join_on_position = partial(
        join_lookup,
        keys=POSITION_COLUMNS,
        lookup_rows=position_count,
        spread_by="raw_event_id",
    )

    predictions_df = (
        tables[FACTS]
        .groupBy("raw_event_id")
        .agg(F.min("prediction_id").alias("prediction_id"))
    )
    duplicates_df = materialize(
        join_on_position(events_df, duplicate_positions_df).join(
            predictions_df, "raw_event_id", "left"
        )
    )
    retained_id_expr = "coalesce(min(raw_event_id) FILTER (WHERE prediction_id IS NOT NULL), min(raw_event_id))"
    retained_ids_df = duplicates_df.groupBy(*POSITION_COLUMNS).agg(
        *aliased_columns({"kept_raw_event_id": retained_id_expr})
    )
    replays_df = materialize(
        join_on_position(duplicates_df, retained_ids_df)
        .filter("raw_event_id != kept_raw_event_id")
        .selectExpr(
            "raw_event_id",
            "processing_status",
            "kept_raw_event_id",
            "prediction_id AS deleted_prediction_id",
        )
    )
    if position_count:
        warehouse.commit(
            base,
            replace=_delete_by_key(
                warehouse, base, [FACTS, *RAW_TABLE_COMPONENTS, PAYLOADS], replays_df
            ),
        )
    return replays_df


def rescore_history(warehouse: Warehouse, model: Model) -> DataFrame:
    """Update every fact with the model's prediction; return the old and new values side by side."""
    base = warehouse.existing()
    old_value_columns = {
        "old_predicted_score": "predicted_score",
        "old_prediction_error": "prediction_error",
    }
    rescored_df = rescore_facts(
        with_derived_columns(warehouse.table(FACTS, base), old_value_columns), model
    )
    rewritten_folders = warehouse.write_rows(FACTS, rescored_df)
    # Clear the model history: after rescoring, a fact's id no longer identifies the model that scored it.
    updated_snapshot = warehouse.commit(
        base, replace={FACTS: rewritten_folders}, state={"model_changes": []}
    )
    return (
        rescored_df.select("prediction_id", *old_value_columns, "is_rescored")
        .join(warehouse.table(FACTS, updated_snapshot), "prediction_id")
        .select(
            "prediction_id",
            *old_value_columns,
            *old_value_columns.values(),
            "is_rescored",
        )
    )


def repair_facts(warehouse: Warehouse, clock: Clock = wall_clock) -> DataFrame:
    """Correct facts whose foreign keys or values don't match their source message; return the corrected rows.

    A fact is checked only if its message is valid and, with the stored prediction, fits the table.
    Missing dimension members are inserted. Nothing is rescored, but the prediction error is
    recomputed when the actual score is corrected.
    """
    base = warehouse.existing()
    corrections_df, correction_count = materialize_with_count(
        _build_fact_corrections(warehouse.tables(base))
    )
    new_folders = {
        dimension.table: write_members(
            warehouse,
            base,
            corrections_df,
            ["prediction_id"],
            clock("prediction_timestamp"),
            dimension,
        )
        for dimension in DIMENSIONS
    }
    foreign_key_exprs = {
        key: f"coalesce(sound_{key}, {key})" for key in ("country_id", "date_id")
    }
    corrected_folders = warehouse.write_rows(
        FACTS,
        with_derived_columns(
            with_dimension_keys(warehouse, base, new_folders, corrections_df),
            foreign_key_exprs,
        ),
    )
    if correction_count:
        fact_folders = (
            _delete_by_key(warehouse, base, [FACTS], corrections_df, "prediction_id")[
                FACTS
            ]
            | corrected_folders
        )
        base = warehouse.commit(
            base,
            replace={FACTS: fact_folders},
            append=new_folders,
            state=build_last_id_state(base, new_folders),
        )
    repaired_df = with_country_and_date(
        {
            **warehouse.tables(base),
            FACTS: warehouse.read(corrected_folders, STORAGE_SCHEMAS[FACTS]),
        }
    )
    return repaired_df.join(
        corrections_df.select("prediction_id", "wrong_columns"), "prediction_id"
    ).select(
        "prediction_id",
        "raw_event_id",
        "wrong_columns",
        "country_name",
        "full_date",
        *PREDICTION_SCHEMA,
    )


def _build_fact_corrections(tables: StarSchema) -> DataFrame:
    """Return mismatched facts with their payload values, ``wrong_columns`` and any foreign keys that are correct."""
    # Parse payloads before the join, so the shuffle moves numbers rather than text.
    payloads_df = tables[RAW].select("raw_event_id", "event_payload_text")
    constant_model = LinearModel(0, {})
    scored_df = score_payloads(payloads_df, constant_model, "event_payload_text")
    expected_df = scored_df.filter(has_status(VALID)).select(
        "raw_event_id", struct("country", *_PAYLOAD_COLUMNS).alias("sent")
    )
    match_conditions = {
        "country_id": "country_name <=> sent.country",
        "date_id": f"full_date <=> {start_of_year('sent.source_year')}",
        **{name: f"{name} = sent.{name}" for name in _PAYLOAD_COLUMNS},
    }
    mismatch_exprs = ", ".join(
        f"if({condition}, NULL, '{name}')"
        for name, condition in match_conditions.items()
    )
    new_error_expr = absolute_error("sent.actual_score", "predicted_score")
    joined_df = (
        with_country_and_date(tables)
        .filter(f"predicted_score BETWEEN 0 AND {MAX_SCORE}")
        .join(expected_df, "raw_event_id")
    )
    return joined_df.selectExpr(
        *(
            "prediction_id",
            "raw_event_id",
            "predicted_score",
            "prediction_timestamp",
            "sent.*",
        ),
        f"if({match_conditions['actual_score']}, prediction_error, {new_error_expr}) AS prediction_error",
        *(
            f"if({match_conditions[key]}, {key}, NULL) AS sound_{key}"
            for key in ("country_id", "date_id")
        ),
        f"concat_ws(',', {mismatch_exprs}) AS wrong_columns",
    ).filter("wrong_columns != ''")


def _reprocess_events(
    warehouse: Warehouse, status: str, model: Model, clock: Clock
) -> DataFrame:
    """Validate and score the events with the given status from their stored payloads, as if newly received.

    An event that already has a fact is marked VALID without writing a duplicate fact.
    """
    base = warehouse.existing()
    events_df = warehouse.table(RAW, base).filter(has_status(status))
    stored_value_aggs = {
        f"stored_{name}": f"min_by({name}, prediction_id)"
        for name in ("predicted_score", "prediction_error")
    }
    existing_facts_df = warehouse.table(FACTS, base).join(
        events_df, "raw_event_id", "left_semi"
    )
    events_df = events_df.join(
        existing_facts_df.groupBy("raw_event_id").agg(
            *aliased_columns(stored_value_aggs)
        ),
        "raw_event_id",
        "left",
    )
    scored_df = with_derived_columns(
        validate_and_score_raw_rows(events_df, "event_payload_text", model, clock),
        {"had_fact": "stored_predicted_score IS NOT NULL"},
        {
            "processing_status": f"if(had_fact, '{VALID}', processing_status)",
            "error_code": "if(had_fact, NULL, error_code)",
            "error_message": "if(had_fact, NULL, error_message)",
            "fact_added": f"NOT had_fact AND {has_status(VALID)}",
            "predicted_score": "coalesce(stored_predicted_score, predicted_score)",
            "prediction_error": "coalesce(stored_prediction_error, prediction_error)",
        },
    )
    outcomes_df, event_count = materialize_with_count(scored_df)
    if event_count:
        new_folders, updated_folders, remaining_folders = run_concurrently(
            warehouse.spark,
            partial(
                write_predictions,
                warehouse,
                base,
                outcomes_df.filter("fact_added"),
                event_count,
            ),
            partial(warehouse.write_rows, RAW, outcomes_df),
            partial(_delete_by_key, warehouse, base, RAW_TABLE_COMPONENTS, outcomes_df),
        )
        state = build_last_id_state(base, new_folders) | build_model_version_state(
            base, model
        )
        warehouse.commit(
            base,
            replace=remaining_folders,
            append={RAW: updated_folders, **new_folders},
            state=state,
        )
    return outcomes_df.select(
        "raw_event_id",
        "processing_status",
        "error_code",
        "fact_added",
        "predicted_score",
        "prediction_error",
    )


def _delete_by_key(
    warehouse: Warehouse,
    base: Snapshot,
    tables: Sequence[str],
    rows: DataFrame,
    key: str = "raw_event_id",
) -> dict[str, Folders]:
    """Rewrite the affected folders without the records matching ``rows`` on ``key``; return each table's folders."""
    keys_df = rows.select(key)

    def rewrite_table(table: str) -> Folders:
        affected_folders = warehouse.folders_holding(
            base.folders(table), STORAGE_SCHEMAS[table], keys_df
        )
        if not affected_folders:
            return base.folders(table)
        remaining_df = warehouse.read(affected_folders, STORAGE_SCHEMAS[table]).join(
            keys_df, key, "left_anti"
        )
        unaffected_folders = {
            path: row_count
            for path, row_count in base.folders(table).items()
            if path not in affected_folders
        }
        return unaffected_folders | warehouse.write_rows(table, remaining_df)

    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark, *(partial(rewrite_table, table) for table in tables)
            ),
        )
    )
