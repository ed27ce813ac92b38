"""Dashboard KPI cards, updated incrementally for each commit while the consumer is running."""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from ladderflow.functions.measures import PREDICTION_COUNT, count_status, has_status
from ladderflow.functions.numbers import rounded_mean, score_sum
from ladderflow.operators.frames import aliased_columns, combine_aggregates
from ladderflow.reports.views import predictions_detail
from ladderflow.schema import FACTS, RAW, RECEIVED, VALID
from ladderflow.session import create_small_dataframe
from ladderflow.sources.store import Snapshot
from ladderflow.sources.warehouse import LANDED, StarSchema, Warehouse

_READING = {
    "commit_no": "int",
    **dict.fromkeys(
        ("events_in_flight", "total_events", "valid_events", "total_predictions"),
        "bigint",
    ),
    **dict.fromkeys(("error_thousandths", "due", "served"), "bigint"),
}


def compute_kpi_cards_per_commit(
    warehouse: Warehouse, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Compute the KPI cards for each of a consumer's consecutive commits, excluding the in-flight batch.

    Only the first snapshot requires a full star schema join. Each later one adds the totals of its
    appended rows. ``half_loaded_events`` counts visible events added after the first snapshot that
    are still RECEIVED, or are VALID without a complete prediction.
    """
    rows = [
        [totals[name] for name in _READING]
        for totals in _iter_running_totals(warehouse, snapshots)
    ]
    return create_small_dataframe(warehouse.spark, rows, _READING).selectExpr(
        "* EXCEPT (error_thousandths, due, served)",
        f"{rounded_mean('error_thousandths * 0.001', 'total_predictions')} AS avg_prediction_error",
        "due - served AS half_loaded_events",
    )


def _iter_running_totals(
    warehouse: Warehouse, snapshots: Iterable[Snapshot]
) -> Iterator[dict[str, int]]:
    totals = Counter()
    for snapshot in snapshots:
        tables, appended = warehouse.tables(
            snapshot.without(LANDED)
        ), snapshot.additions().without(LANDED)
        if not totals:
            totals.update(_compute_totals(tables, is_new=False))
        elif appended.row_count(*appended.tables):
            totals.update(
                _compute_totals(
                    {
                        **tables,
                        **{
                            table: warehouse.table(table, appended)
                            for table in (RAW, FACTS)
                        },
                    }
                )
            )
        yield {
            "commit_no": snapshot.version,
            "events_in_flight": snapshot.row_count(LANDED),
            **totals,
        }


def _compute_totals(tables: StarSchema, is_new: bool = True) -> dict[str, int]:
    event_aggs = {
        "total_events": "count(*)",
        "valid_events": count_status(VALID),
        "due": f"count_if({is_new} AND processing_status IN ('{VALID}', '{RECEIVED}'))",
    }
    prediction_aggs = {
        **PREDICTION_COUNT,
        "error_thousandths": f"bigint(1000 * coalesce({score_sum('prediction_error')}, 0))",
        "served": f"count_if({is_new} AND {has_status(VALID)})",
    }
    totals_df = combine_aggregates(
        tables[RAW].agg(*aliased_columns(event_aggs)),
        predictions_detail(tables).agg(*aliased_columns(prediction_aggs)),
    )
    return totals_df.first().asDict()
