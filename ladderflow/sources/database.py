"""Read and write warehouse tables in a JDBC database or a file-based substitute."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from ladderflow.operators.frames import MissingColumnsError, conform_to_schema
from ladderflow.schema import DATES, FACTS, TABLE_SCHEMAS, TABLE_ID_COLUMNS, Schema
from ladderflow.session import (
    MIN_ROWS_PER_TASK,
    run_concurrently,
    create_isolated_session,
)
from ladderflow.sources.store import TableStore
from ladderflow.sources.warehouse import StarSchema, register_views

# Alternative names that a database may use for the date part columns.
DATE_PARTS = {
    "year_no": "year",
    "month_no": "month",
    "day_no": "day",
    "quarter_no": "quarter",
}

# Natural keys that get a unique constraint, in addition to the primary keys.
UNIQUE_COLUMNS = {DATES: "full_date", FACTS: "raw_event_id"}

# Compatible target column types for each source type.
_COMPATIBLE_TYPES = {
    "string": ("string", "varchar", "char"),
    "int": ("smallint", "int", "bigint", "decimal"),
    "bigint": ("bigint", "decimal"),
    "decimal": ("decimal",),
    "date": ("date",),
    "timestamp_ntz": ("timestamp_ntz", "timestamp"),
}


def resolve_target_columns(
    table: str, source_schema: Schema, target_schema: Schema
) -> list[str]:
    """Return the target column name for each source column. Raise if one is missing or has an incompatible type."""
    targets_by_lowercase = {name.lower(): name for name in target_schema}
    target_names = [
        targets_by_lowercase.get(name.lower())
        or targets_by_lowercase.get(DATE_PARTS.get(name))
        for name in source_schema
    ]
    if missing_columns := [
        column for column, name in zip(source_schema, target_names) if name is None
    ]:
        raise MissingColumnsError(f"the mirror's {table}", missing_columns)
    for source_type, name in zip(source_schema.values(), target_names):
        if (
            target_schema[name].partition("(")[0]
            not in _COMPATIBLE_TYPES[source_type.partition("(")[0]]
        ):
            raise TypeError(
                f"the mirror's {table}.{name} is {target_schema[name]} and can't take {source_type}"
            )
    return target_names


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``, accessed with at most ``connections`` concurrent connections.

    ``properties`` holds the credentials and any additional options for Spark's JDBC connector.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and fetch the result over a single connection."""
        return self._reader().option("query", self._in_dialect(sql)).load()

    def table(self, table: str) -> DataFrame:
        """Read a table in parallel, range-partitioned by ID, and conform it to the warehouse schema."""
        id_column = TABLE_ID_COLUMNS[table]
        min_id, max_id = self.query(
            f"SELECT min(`{id_column}`) AS low, max(`{id_column}`) AS high FROM {table}"
        ).first()
        reader = self._reader().option("dbtable", table)
        if min_id is not None:
            num_partitions = min(
                self.connections, (max_id - min_id) // MIN_ROWS_PER_TASK + 1
            )
            reader = reader.options(
                partitionColumn=id_column,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=num_partitions,
            )
        df = reader.load().withColumnsRenamed(
            {db_name: warehouse_name for warehouse_name, db_name in DATE_PARTS.items()}
        )
        return conform_to_schema(df, TABLE_SCHEMAS[table])

    def tables(self) -> StarSchema:
        """Read all four star schema tables."""
        return {table: self.table(table) for table in TABLE_ID_COLUMNS}

    def apply_schema(
        self, column_mapping: Mapping[str, str], views: Mapping[str, str]
    ) -> None:
        """Create missing tables with key constraints and replace the views.

        Raises before making any changes if an existing table has an incompatible schema.
        """
        with self._statements() as execute:
            existing_tables = self._fitting_tables(
                execute, get_renamed_schemas(column_mapping)
            )
            for table in TABLE_ID_COLUMNS:
                if table not in existing_tables:
                    execute(
                        self._creation(
                            table,
                            column_mapping,
                            _build_key_constraints(table, column_mapping),
                        )
                    )
            if not all(
                execute(f"CREATE OR REPLACE VIEW {name} AS {sql}", ignore_errors=True)
                for name, sql in views.items()
            ):
                for name in reversed(views):
                    execute(f"DROP VIEW {name}", ignore_errors=True)
                for name, sql in views.items():
                    execute(f"CREATE VIEW {name} AS {sql}")

    def replace_tables(self, tables: StarSchema) -> None:
        """Truncate and reload the tables, clearing the fact table first and loading it last.

        Missing tables are created without key constraints. Nothing is modified unless all existing
        tables have compatible schemas. Each task commits independently, so readers see partially
        loaded tables until this method returns.
        """
        with self._statements() as execute:
            columns_by_table = self._fitting_tables(
                execute, {table: dict(df.dtypes) for table, df in tables.items()}
            )
            for table in reversed(TABLE_ID_COLUMNS):
                if table not in columns_by_table:
                    execute(
                        self._creation(
                            table,
                            dict(zip(TABLE_SCHEMAS[table], tables[table].columns)),
                            [],
                        )
                    )
                # A table referenced by a foreign key can't be truncated, so fall back to DELETE.
                elif not execute(f"TRUNCATE TABLE {table}", ignore_errors=True):
                    execute(f"DELETE FROM {table}")
        for table in TABLE_ID_COLUMNS:
            df = tables[table].toDF(*columns_by_table.get(table, tables[table].columns))
            writer = df.write.format("jdbc").options(**self._options())
            writer.save(mode="append", dbtable=table, numPartitions=self.connections)

    def _fitting_tables(
        self, execute: Callable[..., bool], schemas: Mapping[str, Schema]
    ) -> dict[str, list[str]]:
        return {
            table: resolve_target_columns(
                table,
                schema,
                dict(self._reader().option("dbtable", table).load().dtypes),
            )
            for table, schema in schemas.items()
            if execute(f"SELECT 1 FROM {table} WHERE 1 = 0", ignore_errors=True)
        }

    def _creation(
        self, table: str, column_mapping: Mapping[str, str], constraints: list[str]
    ) -> str:
        spark_sql = self.spark._jvm.org.apache.spark.sql
        column_defs = []
        for name, spark_type in TABLE_SCHEMAS[table].items():
            jdbc_type = spark_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
                spark_sql.types.DataType.fromDDL(spark_type), self._dialect()
            ).databaseTypeDefinition()
            # Some databases can't group by unbounded text, and DATETIME without a precision drops microseconds.
            column_type = (
                "VARCHAR(4000)"
                if name == "country_name"
                else {"DATETIME": "DATETIME(6)"}.get(jdbc_type, jdbc_type)
            )
            not_null_clause = (
                " NOT NULL"
                if name in (TABLE_ID_COLUMNS[table], UNIQUE_COLUMNS.get(table))
                else ""
            )
            column_defs.append(
                f"`{column_mapping.get(name, name)}` {column_type}{not_null_clause}"
            )
        return f"CREATE TABLE {table} ({', '.join(column_defs + constraints)})"

    @contextmanager
    def _statements(self) -> Iterator[Callable[..., bool]]:
        """Yield a function that executes a statement on a shared connection and returns whether it succeeded."""
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap(self._options() | {"dbtable": FACTS})
        connection_factory = self._dialect().createConnectionFactory(
            jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(options)
        )
        with closing(connection_factory.apply(-1)) as connection:

            def execute(sql: str, ignore_errors: bool = False) -> bool:
                with closing(connection.createStatement()) as statement:
                    try:
                        statement.execute(self._in_dialect(sql))
                    except Py4JJavaError:
                        if not ignore_errors:
                            raise
                        return False
                return True

            yield execute

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _in_dialect(self, sql: str) -> str:
        """Rewrite backtick-quoted identifiers using the database dialect's quoting."""
        quote_identifier = self._dialect().quoteIdentifier
        return re.sub(
            r"'[^']*'|`([^`]+)`",
            lambda match: quote_identifier(match[1]) if match[1] else match[0],
            sql,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options(), preferTimestampNTZ=True
        )

    def _options(self) -> dict[str, str]:
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.properties,
            "url": self.url,
        }


class FolderDatabase(TableStore):
    """File-based tables and views for a SQL client, for running without a database server."""

    def apply_schema(
        self, column_mapping: Mapping[str, str], views: Mapping[str, str]
    ) -> None:
        """Create the tables if they don't exist and replace the views. Raise if the stored schemas are incompatible."""
        base_snapshot = self.snapshot()
        schemas = get_renamed_schemas(column_mapping)
        stored_schemas = (
            base_snapshot.state.get("layouts", {}) if base_snapshot.version else schemas
        )
        for table, schema in schemas.items():
            resolve_target_columns(table, schema, stored_schemas.get(table, {}))
        self.commit(
            base_snapshot, state={"layouts": stored_schemas, "views": dict(views)}
        )

    def replace_tables(self, tables: StarSchema) -> None:
        """Overwrite all tables in one atomic commit, so readers never see orphaned fact rows."""
        base_snapshot = self.snapshot()

        def write_table(table: str, df: DataFrame) -> dict[str, int]:
            return self.write(
                table,
                df.toDF(
                    *resolve_target_columns(
                        table, dict(df.dtypes), base_snapshot.state["layouts"][table]
                    )
                ),
            )

        written_folders = run_concurrently(
            self.spark, *(partial(write_table, *item) for item in tables.items())
        )
        self.commit(base_snapshot, replace=dict(zip(tables, written_folders)))

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query against the current tables and views."""
        snapshot = self.snapshot()
        isolated_store = TableStore(create_isolated_session(self.spark), self.location)
        schemas = snapshot.state["layouts"]
        tables = {
            name: isolated_store.read(snapshot.folders(name), schema)
            for name, schema in schemas.items()
        }
        register_views(tables, snapshot.state["views"])
        return isolated_store.spark.sql(sql)


def get_renamed_schemas(column_mapping: Mapping[str, str]) -> dict[str, Schema]:
    """Return the schemas of the four tables with columns renamed according to ``column_mapping``."""
    return {
        table: {
            column_mapping.get(name, name): data_type
            for name, data_type in TABLE_SCHEMAS[table].items()
        }
        for table in TABLE_ID_COLUMNS
    }


def _build_key_constraints(table: str, column_mapping: Mapping[str, str]) -> list[str]:
    def format_key(name: str) -> str:
        return f"(`{column_mapping.get(name, name)}`)"

    constraints = [f"PRIMARY KEY {format_key(TABLE_ID_COLUMNS[table])}"]
    if table in UNIQUE_COLUMNS:
        constraints.append(f"UNIQUE {format_key(UNIQUE_COLUMNS[table])}")
    foreign_keys = {
        parent: key
        for parent, key in TABLE_ID_COLUMNS.items()
        if table == FACTS != parent
    }
    constraints += [
        f"FOREIGN KEY {format_key(key)} REFERENCES {parent} {format_key(key)}"
        for parent, key in foreign_keys.items()
    ]
    return constraints
