"""Compaction of the small data folders written by micro-batches. Table contents are unchanged."""

from collections.abc import Mapping, Sequence
from functools import partial

from ladderflow.schema import TABLE_ID_COLUMNS
from ladderflow.session import MAX_ROWS_PER_TASK, run_concurrently
from ladderflow.sources.store import Folders, Snapshot, TableStore
from ladderflow.sources.warehouse import OUTCOMES, PAYLOADS

MAX_SMALL_FOLDERS = 64

# Sort columns for each table. Compacted rows are sorted so that Parquet statistics enable data skipping.
SortOrders = Mapping[str, Sequence[str]]

WAREHOUSE_ORDERS = {
    table: [key] for table, key in TABLE_ID_COLUMNS.items()
} | dict.fromkeys((OUTCOMES, PAYLOADS), ["raw_event_id"])


def compact(store: TableStore, sort_orders: SortOrders = WAREHOUSE_ORDERS) -> Snapshot:
    """Compact each table's small folders into one folder, in a single commit."""
    base_snapshot = store.snapshot()

    def compact_table(table: str) -> Folders:
        small_folders = _find_small_folders(base_snapshot, table)
        if len(small_folders) < 2:
            return base_snapshot.folders(table)
        large_folders = {
            path: num_rows
            for path, num_rows in base_snapshot.folders(table).items()
            if path not in small_folders
        }
        num_files = sum(small_folders.values()) // MAX_ROWS_PER_TASK + 1
        compacted_df = (
            store.read(small_folders)
            .repartitionByRange(num_files, *sort_orders[table])
            .sortWithinPartitions(*sort_orders[table])
        )
        return large_folders | store.write(table, compacted_df)

    compacted_folders = run_concurrently(
        store.spark, *(partial(compact_table, table) for table in sort_orders)
    )
    return store.commit(
        base_snapshot, replace=dict(zip(sort_orders, compacted_folders))
    )


def compact_if_needed(
    store: TableStore, sort_orders: SortOrders = WAREHOUSE_ORDERS
) -> None:
    """Compact if any table exceeds ``MAX_SMALL_FOLDERS``. Streaming jobs call this between micro-batches."""
    snapshot = store.snapshot()
    if any(
        len(_find_small_folders(snapshot, table)) > MAX_SMALL_FOLDERS
        for table in sort_orders
    ):
        compact(store, sort_orders)


def _find_small_folders(snapshot: Snapshot, table: str) -> Folders:
    return {
        path: num_rows
        for path, num_rows in snapshot.folders(table).items()
        if num_rows < MAX_ROWS_PER_TASK
    }
