"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from ladderflow.schema import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB over the tables in ``data_dir``; return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}', hive_partitioning = 0)"
            )
        result = connection.execute(sql)
        duckdb_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in result.description
        ]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
        ], result.fetchall()


def collect_rows(df, *columns):
    """Collect the DataFrame's rows as tuples, in the order Spark returns them."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def get_physical_plan(df, mode="simple"):
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal, ignoring order unless ``ordered`` and comparing floats with a tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the query's schema and rows, checking order if the query ends in ORDER BY."""
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(
        df.collect(), expected_rows, ordered=sql.splitlines()[-1].startswith("ORDER BY")
    )


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
