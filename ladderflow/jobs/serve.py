"""Serve warehouse data through SQL views, dashboard extracts, a mirror and an incremental feed."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.literals import sql_name
from ladderflow.functions.numbers import AVERAGE_TYPE
from ladderflow.operators.frames import union_by_name
from ladderflow.reports.audits import reconcile_mirror
from ladderflow.reports.view_definitions import build_warehouse_views
from ladderflow.reports.views import summarize_by_country, build_dashboard_views
from ladderflow.schema import FACTS, RAW, TABLE_ID_COLUMNS
from ladderflow.session import run_concurrently
from ladderflow.sources.database import Database
from ladderflow.sources.exports import Export
from ladderflow.sources.files import SharedPath
from ladderflow.sources.store import TableStore
from ladderflow.sources.tables import deliver_batch, get_table_path
from ladderflow.sources.warehouse import LANDED, RAW_TABLE_COMPONENTS, Warehouse

_DETAIL_VIEW = "pbi_predictions_detail"
_COUNTRY_SUMMARY_VIEW = "pbi_country_summary"


def apply_schema(warehouse: Warehouse, database: str | None = None) -> list[str]:
    """Create missing tables and replace the views; return the view names. Existing rows are preserved.

    Any session that shares the catalog can query the tables and views in ``database``, whose default
    name is derived from the warehouse location. The current session can also use unqualified names.
    """
    spark = warehouse.spark
    views = build_warehouse_views()
    location_digest = hashlib.sha256(warehouse.location.encode()).hexdigest()[:12]
    database = database or warehouse.database() or f"ladderflow_{location_digest}"
    warehouse.keep_views(views, database)
    temp_view_template = f"CREATE OR REPLACE TEMPORARY VIEW {{0}} AS SELECT * FROM {sql_name(database)}.{{0}}"
    run_concurrently(
        spark,
        *(
            partial(spark.sql, temp_view_template.format(name))
            for name in (*TABLE_ID_COLUMNS, *views)
        ),
    )
    return list(views)


def refresh_extracts(warehouse: Warehouse, output: str) -> DataFrame:
    """Overwrite the six dashboard extracts at ``<output>/<name>`` from one snapshot; return a summary of each."""
    spark = warehouse.spark
    views = build_dashboard_views(warehouse.tables())
    export = Export(spark, output, "set of dashboard extracts")
    write_tasks = (
        partial(export.write, name, view)
        for name, view in views.items()
        if name != _COUNTRY_SUMMARY_VIEW
    )
    run_concurrently(spark, *write_tasks)
    # Aggregate the detail extract that was just written to avoid recomputing the large join.
    export.write(
        _COUNTRY_SUMMARY_VIEW, summarize_by_country(export.written(_DETAIL_VIEW))
    )
    export.publish()
    return union_by_name(
        _summarize_extract(
            name, spark.read.schema(view.schema).parquet(export.path(name))
        )
        for name, view in views.items()
    )


def open_tables(
    spark: SparkSession, address: str, properties: dict[str, str] | None = None
) -> Warehouse | Database:
    """Return a database for a ``jdbc:`` URL, or a warehouse for any other address."""
    return (
        Database(spark, address, properties or {})
        if address.startswith("jdbc:")
        else Warehouse(spark, address)
    )


def refresh_mirror(
    source: Warehouse | Database, mirror: Warehouse | Database
) -> DataFrame:
    """Replace the mirror's tables with the source's, preserving all keys; return a reconciliation report."""
    if (
        isinstance(source, Database)
        and isinstance(mirror, Database)
        and source.url == mirror.url
    ):
        raise ValueError(
            "a database can't be its own mirror: emptying the mirror would empty the source"
        )
    tables = source.tables()
    mirror.replace_tables(tables)
    return reconcile_mirror(tables, mirror.tables())


def export_feed(warehouse: Warehouse, feed_dir: str) -> None:
    """Export each load's raw events and facts exactly once to tables that streaming queries can read.

    The warehouse folders can't be streamed directly, as they also contain uncommitted and rewritten rows.
    """
    spark = warehouse.spark
    checkpoint_store = TableStore(warehouse.spark, f"{feed_dir}/_exported")
    checkpoint = checkpoint_store.snapshot()
    latest_version = warehouse.latest_version()
    for version in range(checkpoint.state.get("version", 0) + 1, latest_version + 1):
        additions = warehouse.snapshot(version).additions().without(LANDED)
        batch_name = f"commit-{version:010d}"
        for table, components in ((RAW, RAW_TABLE_COMPONENTS), (FACTS, [FACTS])):
            table_path = get_table_path(feed_dir, table)
            if (
                additions.row_count(*components)
                and not SharedPath(spark, f"{table_path}/{batch_name}").exists()
            ):
                deliver_batch(warehouse.table(table, additions), table_path, batch_name)
    checkpoint_store.commit(checkpoint, state={"version": latest_version})


def _summarize_extract(name: str, extract_df: DataFrame) -> DataFrame:
    """Return one row with the extract's row count, the number of facts or events it covers, and its maximum error."""

    def find_first_column(candidates: tuple[str, ...], default: str) -> str:
        return next(
            (column for column in candidates if column in extract_df.columns), default
        )

    return extract_df.selectExpr(
        f"'{name}' AS extract_name",
        "count(*) AS row_count",
        f"coalesce(sum({find_first_column(('total_predictions', 'total_events'), '1')}), 0) AS covered_rows",
        f"max(cast({find_first_column(('avg_prediction_error', 'prediction_error'), 'NULL')} AS {AVERAGE_TYPE})) AS max_error",
    )
