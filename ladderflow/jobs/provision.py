"""Provision a mirror database for SQL clients. Its key constraints may reject rows that the warehouse allows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ladderflow.operators.frames import with_derived_columns
from ladderflow.operators.lookup import join_dimension
from ladderflow.reports.view_definitions import build_mirror_views
from ladderflow.schema import (
    COUNTRIES,
    DATES,
    FACTS,
    TABLE_SCHEMAS,
    RAW,
    TABLE_ID_COLUMNS,
)
from ladderflow.session import (
    Materializer,
    run_concurrently,
    create_small_dataframe,
    temporary_tables,
)
from ladderflow.sources.database import (
    DATE_PARTS,
    UNIQUE_COLUMNS,
    Database,
    FolderDatabase,
)
from ladderflow.sources.exports import Export
from ladderflow.sources.warehouse import StarSchema, Warehouse

_REJECTION_REASON_COLUMN = "refusal_reason"
_REPORT_SCHEMA = {
    **dict.fromkeys(("object_name", "object_kind", "column_names"), "string"),
    **dict.fromkeys(("row_count", "refused_rows"), "bigint"),
}


def provision_mirror(
    source: Warehouse,
    mirror: Database | FolderDatabase,
    rejects_path: str,
    column_names: Mapping[str, str] = DATE_PARTS,
) -> DataFrame:
    """Create the mirror's four tables and six views and reload its data; return a summary of each object.

    Columns are renamed according to ``column_names``. The mirror is left unchanged if its existing
    tables are incompatible. Dates and facts that violate its key constraints are written to
    ``rejects_path`` with a ``refusal_reason``, overwriting the previous rejects.
    """
    spark = source.spark
    views = build_mirror_views(column_names)
    tables = source.tables()
    export = Export(spark, rejects_path, "list of rows that the mirror refused")
    mirror.apply_schema(column_names, views)
    with temporary_tables(spark) as materialize:
        validated_tables = _validate_key_constraints(tables, materialize)
        accepted_tables = {
            **tables,
            **{
                table: _filter_accepted_rows(df)
                for table, df in validated_tables.items()
            },
        }
        mirror.replace_tables(
            {
                table: df.withColumnsRenamed(dict(column_names))
                for table, df in accepted_tables.items()
            }
        )
        rejected_counts = {
            table: export.write(table, df.dropna(subset=_REJECTION_REASON_COLUMN))
            for table, df in validated_tables.items()
        }
        export.publish()

    def describe_object(name: str) -> tuple:
        columns = ",".join(
            sorted((df := mirror.query(f"SELECT * FROM {name}")).columns)
        )
        if name in views:
            return name, "view", columns, df.count(), None
        return name, "table", columns, df.count(), rejected_counts.get(name, 0)

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark,
            *(partial(describe_object, name) for name in (*TABLE_ID_COLUMNS, *views)),
        ),
        _REPORT_SCHEMA,
    )


def _validate_key_constraints(
    tables: StarSchema, materialize: Materializer
) -> dict[str, DataFrame]:
    """Return the dates and facts, with each row's first constraint violation, if any, as its rejection reason."""
    dates_df, _ = materialize(
        _flag_duplicates(
            with_derived_columns(
                tables[DATES], {_REJECTION_REASON_COLUMN: "string(NULL)"}
            ),
            DATES,
        )
    )

    def select_parent_keys(table: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(TABLE_ID_COLUMNS[table], f"true AS in_{table}")

    facts_df = tables[FACTS].join(
        select_parent_keys(RAW, tables[RAW]), "raw_event_id", "left"
    )
    for table, dimension_df in (
        (COUNTRIES, tables[COUNTRIES]),
        (DATES, _filter_accepted_rows(dates_df)),
    ):
        facts_df = join_dimension(
            facts_df,
            select_parent_keys(table, dimension_df),
            TABLE_ID_COLUMNS[table],
            "left",
        )
    parent_tables = (RAW, COUNTRIES, DATES)
    missing_parent_cases = (
        f"WHEN in_{table} IS NULL THEN 'its {TABLE_ID_COLUMNS[table]} is not in the mirror'"
        for table in parent_tables
    )
    facts_df, _ = materialize(
        facts_df.selectExpr(
            *TABLE_SCHEMAS[FACTS],
            f"CASE {' '.join(missing_parent_cases)} END AS {_REJECTION_REASON_COLUMN}",
        )
    )
    return {DATES: dates_df, FACTS: _flag_duplicates(facts_df, FACTS)}


def _flag_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Flag duplicates on the table's unique column, keeping the lowest id among rows not already rejected."""
    id_column = TABLE_ID_COLUMNS[table]
    unique_column = UNIQUE_COLUMNS[table]
    key_counts_df = (
        _filter_accepted_rows(df)
        .groupBy(unique_column)
        .agg(F.min(id_column).alias("kept_id"), count("*").alias("rows"))
    )
    joined_df = df.join(key_counts_df.filter("rows > 1"), unique_column, "left")
    reason_expr = f"coalesce({_REJECTION_REASON_COLUMN}, if({id_column} > kept_id, 'its {unique_column} repeats', NULL))"
    return with_derived_columns(
        joined_df, {_REJECTION_REASON_COLUMN: reason_expr}
    ).select(df.columns)


def _filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"{_REJECTION_REASON_COLUMN} IS NULL").drop(
        _REJECTION_REASON_COLUMN
    )
