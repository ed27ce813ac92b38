"""Star schema storage: raw events, two dimension tables and the prediction fact table."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ladderflow.functions.literals import sql_name, sql_string
from ladderflow.operators.frames import conform_to_schema, aliased_columns
from ladderflow.operators.positions import advance_high_water_marks, get_offset_ranges
from ladderflow.schema import (
    COUNTRIES,
    DATES,
    FACTS,
    TABLE_SCHEMAS,
    POSITION_SCHEMA,
    RAW,
    RECEIVED,
    TABLE_ID_COLUMNS,
    Schema,
)
from ladderflow.session import run_concurrently
from ladderflow.sources.files import SharedPath, literal_glob
from ladderflow.sources.store import Folders, Snapshot, TableStore
from ladderflow.sources.tables import read_parquet, get_table_path

# The four tables, keyed by name. Reports accept this mapping from a warehouse or any other source.
StarSchema = Mapping[str, DataFrame]

# A message's payload is written once, on ingestion. Its folder is listed under LANDED until processed,
# and under PAYLOADS once a narrow row in OUTCOMES records its validation result. RAW lists complete
# raw rows, which come from imports or corrections.
LANDED = "landed"
PAYLOADS = "payloads"
OUTCOMES = "outcomes"
RAW_TABLE_COMPONENTS = (RAW, OUTCOMES, LANDED)

_LANDING_SCHEMA = {
    "event_payload_text": "string",
    "is_json": "boolean",
    **POSITION_SCHEMA,
    "received_at": "timestamp_ntz",
}
STORAGE_SCHEMAS = {
    **{table: TABLE_SCHEMAS[table] for table in TABLE_ID_COLUMNS},
    **dict.fromkeys((LANDED, PAYLOADS), {"raw_event_id": "bigint", **_LANDING_SCHEMA}),
    OUTCOMES: {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[RAW].items()
        if not name.startswith("event_payload")
    },
}


def _build_raw_select_sql(source: str, **column_exprs: str) -> str:
    # Use valid JSON text as is, since re-serializing it could change its numeric values.
    column_exprs["event_payload"] = "if(is_json, event_payload_text, NULL)"
    return f"SELECT {', '.join(f'{column_exprs.get(name, name)} AS {name}' for name in TABLE_SCHEMAS[RAW])} FROM {source}"


# GROUP BY tells Spark the join key is unique, so it eliminates the join when a query needs no payload columns.
_PAYLOAD_LOOKUP_SQL = "SELECT raw_event_id, first(event_payload_text) event_payload_text, first(is_json) is_json FROM {payloads}"
_RAW_COMPONENT_SQL = {
    OUTCOMES: _build_raw_select_sql(
        f"{{outcomes}} LEFT JOIN ({_PAYLOAD_LOOKUP_SQL} GROUP BY raw_event_id) USING (raw_event_id)"
    ),
    LANDED: _build_raw_select_sql(
        "{landed}",
        processing_status=f"'{RECEIVED}'",
        error_message="NULL",
        processed_at="NULL",
    ),
}


class Warehouse(TableStore):
    """Table store for the four star schema tables.

    In addition to the data folders, each commit records the last id of every table, the high-water
    mark of every topic partition, the fact ids at which the model version changed, the generation
    (which changes on reset), and the view definitions and their catalog database.
    """

    def create_if_absent(self) -> Snapshot:
        """Create empty tables if they don't exist, and return the latest snapshot."""
        return self.existing() if self.latest_version() else self.reset()

    def existing(self) -> Snapshot:
        """Return the latest snapshot. Raise if there is no warehouse, so a mistyped path isn't read as empty."""
        snapshot = self.snapshot()
        if "last_ids" not in snapshot.state:
            raise FileNotFoundError(f"there is no warehouse at {self.location}")
        return snapshot

    def reset(self) -> Snapshot:
        """Truncate all tables, restart their ids at 1 and invalidate all consumer checkpoints."""
        return self._start_over({})

    def clone_from(
        self, data_dir: str, tables: Iterable[str] = TABLE_ID_COLUMNS
    ) -> Snapshot:
        """Reinitialize the warehouse as a shallow clone of existing Parquet tables.

        The clone references the source files. Jobs only add folders, so the source is never modified.
        """
        paths = {
            table: str(SharedPath(self.spark, get_table_path(data_dir, table)))
            for table in tables
        }
        return self._start_over(paths)

    def replace_tables(self, tables: StarSchema) -> Snapshot:
        """Atomically reinitialize the warehouse with the given tables, preserving their ids."""
        write_tasks = [
            partial(self.write_rows, table, df) for table, df in tables.items()
        ]
        written_folders = zip(tables, run_concurrently(self.spark, *write_tasks))
        return self._start_over(
            {table: path for table, folders in written_folders for path in folders}
        )

    def write_rows(self, table: str, rows: DataFrame) -> Folders:
        """Write rows in the table's schema to a new, uncommitted folder. Return no folders for empty input."""
        written_folders = self.write(
            table, conform_to_schema(rows, STORAGE_SCHEMAS[table])
        )
        return {
            path: row_count for path, row_count in written_folders.items() if row_count
        }

    def part(self, name: str, snapshot: Snapshot) -> DataFrame:
        """Read one storage component as of the given snapshot."""
        return self.read(snapshot.folders(name), STORAGE_SCHEMAS[name])

    def table(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a table as of a snapshot (default: latest). Unprocessed raw rows are included as RECEIVED."""
        snapshot = snapshot or self.existing()
        sql, components = _build_table_sql_template(table, snapshot)
        component_dfs = {name: self.part(name, snapshot) for name in components}
        return (
            component_dfs[table]
            if len(component_dfs) == 1
            else self.spark.sql(sql, **component_dfs)
        )

    def tables(self, snapshot: Snapshot | None = None) -> StarSchema:
        """Read all tables from the same snapshot."""
        snapshot = snapshot or self.existing()
        return {table: self.table(table, snapshot) for table in TABLE_ID_COLUMNS}

    def commit(self, base: Snapshot, **changes: Any) -> Snapshot:
        """Commit the changes and refresh the catalog views, if any, of the tables that changed."""
        snapshot = super().commit(base, **changes)
        if database := self.database(snapshot):
            # Order matters: concurrent readers must not see a fact without its dimension rows or a VALID event without its fact.
            definitions = {
                table: _build_catalog_sql(table, snapshot)
                for table in (COUNTRIES, DATES, FACTS, RAW)
            }
            changed_definitions = {
                table: sql
                for table, sql in definitions.items()
                if sql != _build_catalog_sql(table, base)
            }
            self._replace_in_catalog(database, changed_definitions)
        return snapshot

    def database(self, snapshot: Snapshot | None = None) -> str | None:
        """Return the database in this session's catalog that holds the warehouse's views, or None."""
        name = (snapshot or self.snapshot()).state.get("database")
        return name if name and self._owns_database(name) else None

    def keep_views(self, views: Mapping[str, str], database: str) -> None:
        """Persist the view definitions and register the tables and views in a catalog database.

        Every later commit at this location refreshes them, from any session or instance that shares
        the catalog. Other sessions can load them from the warehouse location with :meth:`open_views`.
        """
        location_literal = sql_string(self._catalog_folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {location_literal}"
        )
        if not self._owns_database(database):
            raise FileExistsError(
                f"the database {database} doesn't belong to the warehouse at {self.location}"
            )
        snapshot, state = self.create_if_absent(), {
            "views": dict(views),
            "database": database,
        }
        if snapshot.state | state != snapshot.state:
            snapshot = self.commit(snapshot, state=state)
        self._replace_in_catalog(
            database,
            {table: _build_catalog_sql(table, snapshot) for table in TABLE_ID_COLUMNS}
            | dict(views),
        )

    def open_views(self) -> None:
        """Register the tables and stored views as temporary views, all as of the latest commit."""
        snapshot = self.existing()
        if "views" not in snapshot.state:
            raise LookupError(
                f"the schema was never applied to the warehouse at {self.location}"
            )
        register_views(self.tables(snapshot), snapshot.state["views"])

    def added_from_now_on(self, table: str) -> str:
        """Return a SQL predicate matching only the rows that later loads add to the table."""
        return f"({TABLE_ID_COLUMNS[table]} > {self.create_if_absent().state['last_ids'][table]})"

    def progress_folder(self, consumer: str) -> str:
        """Return a consumer's checkpoint location. After a reset this is a new, empty path."""
        return f"{self.location}/_progress/{self.create_if_absent().state['generation']}/{consumer}"

    @property
    def _catalog_folder(self) -> str:
        return f"{self.location}/_catalog"

    def _owns_database(self, database: str) -> bool:
        catalog = self.spark.catalog
        quoted_name = sql_name(database)
        if not catalog.databaseExists(quoted_name):
            return False
        location = catalog.getDatabase(quoted_name).locationUri
        return self._catalog_folder in (location, unquote(location))

    def _replace_in_catalog(
        self, database: str, definitions: Mapping[str, str]
    ) -> None:
        session = self.spark.newSession()
        session.sql(f"USE {sql_name(database)}")
        for name, sql in definitions.items():
            # Use ALTER VIEW because replacing a view briefly makes it unavailable to readers.
            session.sql(
                f"{'ALTER' if session.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {sql}"
            )

    def _start_over(self, paths: Mapping[str, str]) -> Snapshot:
        source_dfs = {
            table: read_parquet(self.spark, path, table)
            for table, path in paths.items()
        }
        high_water_marks, *table_stats = run_concurrently(
            self.spark,
            lambda: (
                advance_high_water_marks({}, get_offset_ranges(source_dfs[RAW]))
                if RAW in source_dfs
                else {}
            ),
            *(
                partial(_get_row_count_and_max_ids, table, df)
                for table, df in source_dfs.items()
            ),
        )
        # Include the fact table's foreign keys so that an orphaned id is never reused for a new row.
        last_ids = {
            table: max(
                (
                    stats[id_column]
                    for stats in table_stats
                    if stats.get(id_column) is not None
                ),
                default=0,
            )
            for table, id_column in TABLE_ID_COLUMNS.items()
        }
        folders_by_table = {
            table: {paths[table]: stats["rows"]}
            for table, stats in zip(source_dfs, table_stats)
        }
        base = self.snapshot()
        return self.commit(
            base,
            replace={
                table: folders_by_table.get(table, {}) for table in STORAGE_SCHEMAS
            },
            state={
                "generation": base.version + 1,
                "last_ids": last_ids,
                "marks": high_water_marks,
                "model_changes": [],
            },
        )


def register_views(tables: StarSchema, views: Mapping[str, str]) -> None:
    """Register the tables and SQL view definitions as temporary views in the tables' session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    session = tables[FACTS].sparkSession
    for name, sql in views.items():
        session.sql(sql).createOrReplaceTempView(name)


def _build_table_sql_template(table: str, snapshot: Snapshot) -> tuple[str, list[str]]:
    """Return a table's SQL template and the storage components it references as placeholders."""
    component_queries = [
        sql
        for component, sql in _RAW_COMPONENT_SQL.items()
        if table == RAW and snapshot.row_count(component)
    ]
    sql = " UNION ALL ".join([f"SELECT * FROM {{{table}}}", *component_queries])
    return sql, [
        component for component in STORAGE_SCHEMAS if f"{{{component}}}" in sql
    ]


def _build_catalog_sql(table: str, snapshot: Snapshot) -> str:
    sql, components = _build_table_sql_template(table, snapshot)
    return sql.format_map(
        {
            name: _build_folder_union_sql(snapshot.folders(name), STORAGE_SCHEMAS[name])
            for name in components
        }
    )


def _build_folder_union_sql(folders: Folders, schema: Schema) -> str:
    names_by_parent = defaultdict(list)
    for parent, _, name in (
        literal_glob(path).rpartition("/")
        for path, row_count in folders.items()
        if row_count
    ):
        names_by_parent[parent].append(name)
    columns = ", ".join(
        f"cast({name if names_by_parent else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    )
    sources = [
        "FROM parquet." + sql_name(f"{parent}/{{{','.join(names)}}}")
        for parent, names in names_by_parent.items()
    ]
    return f"({' UNION ALL '.join(f'SELECT {columns} {source}' for source in sources or ['WHERE false'])})"


def _get_row_count_and_max_ids(table: str, rows: DataFrame) -> dict[str, Any]:
    id_columns = (
        TABLE_ID_COLUMNS.values() if table == FACTS else [TABLE_ID_COLUMNS[table]]
    )
    return (
        rows.agg(
            *aliased_columns(
                {
                    "rows": "count(*)",
                    **{column: f"max({column})" for column in id_columns},
                }
            )
        )
        .first()
        .asDict()
    )
