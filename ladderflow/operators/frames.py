"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ladderflow.functions.literals import sql_name
from ladderflow.schema import Schema


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = tuple(missing)


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its key."""
    return [expr(f"{sql} AS {sql_name(name)}") for name, sql in expressions.items()]


def with_derived_columns(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions. Each step can reference columns from earlier steps."""
    for step in steps:
        df = df.withColumns({name: expr(sql) for name, sql in step.items()})
    return df


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def select_required(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select ``columns``, or raise :class:`MissingColumnsError` listing all those missing from ``source``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)
    return df.select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_by_name(aggregates)
    return unioned.agg(
        *aliased_columns({name: f"max({name})" for name in unioned.columns})
    )


def add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from recomputing the expensive ``columns``, and move them to the end.

    Spark pushes a filter below a projection by inlining the projected expressions once per
    reference, so filtering on parsed values would repeat the parsing many times. Predicate pushdown
    stops at a generator's output, and this generator emits each row exactly once. Pushdown and
    column pruning still apply to the other columns.
    """
    other_columns = [sql_name(name) for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(sql_name, columns))})))"
    )
