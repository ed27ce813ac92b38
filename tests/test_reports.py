"""Tests for report behaviour not covered by the SQL comparison: approximations, parameters and rounding."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ladderflow.plans import audits, inputs, kpis, messages
from ladderflow.plans.inputs_sql import DETAIL_CTE
from ladderflow.reports.audits import trace_latest_predictions
from ladderflow.reports.kpis import compute_average_error, compute_score_density
from ladderflow.reports.measures import Slicers, compute_prediction_measures
from ladderflow.schema import FACTS, RAW
from tests.building import make_fact_row, make_table_df, make_raw_row
from tests.comparing import run_duckdb_query, collect_rows

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def assert_quantiles(actual_rows, expected_groups):
    """Assert that each row ends with its group's count, p50, p90, p99 and maximum, allowing 0.5% rank error."""
    values_by_key = {row[:-1]: sorted(row[-1]) for row in expected_groups}
    assert {row[:-5] for row in actual_rows} == set(values_by_key)
    for *key, count, p50, p90, p99, max_value in actual_rows:
        values = values_by_key[tuple(key)]
        assert (count, max_value) == (len(values), values[-1])
        for probability, quantile in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@PARAMETRIZE_DATA_DIRS
def test_error_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups_sql = f"""WITH {DETAIL_CTE} SELECT country_name, list(prediction_error) FROM detail
        GROUP BY ROLLUP (country_name) HAVING count(*) > 0"""
    assert_quantiles(
        collect_rows(kpis.approx_error_quantiles(spark, data_dir)),
        run_duckdb_query(data_dir, groups_sql)[1],
    )


@PARAMETRIZE_DATA_DIRS
def test_delay_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups_sql = """SELECT date_trunc('hour', received_at), processing_status, list(epoch_us(processed_at - received_at))
        FROM raw_happiness_events WHERE processed_at IS NOT NULL GROUP BY ALL"""
    assert_quantiles(
        collect_rows(audits.approx_processing_delay(spark, data_dir)),
        run_duckdb_query(data_dir, groups_sql)[1],
    )


@PARAMETRIZE_DATA_DIRS
def test_distinct_payload_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = """SELECT kafka_timestamp::DATE AS day, count(*), count(DISTINCT message_value) FROM topic_messages
        GROUP BY ROLLUP (day) HAVING count(*) > 0"""
    expected = {
        day: (total, pytest.approx(distinct, rel=0.05, abs=2))
        for day, total, distinct in run_duckdb_query(data_dir, counts_sql)[1]
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(messages.approx_distinct_payloads(spark, data_dir))
    } == expected


@pytest.mark.parametrize("lost", [0, 25, 70])
def test_latest_predictions_return_k_rows_despite_orphaned_facts(spark, lost):
    star_tables = {
        FACTS: make_table_df(
            spark, FACTS, [make_fact_row(row_id, row_id) for row_id in range(100)]
        ),
        RAW: make_table_df(
            spark, RAW, [make_raw_row(row_id) for row_id in [*range(99 - lost), 99]]
        ),
    }
    assert collect_rows(
        trace_latest_predictions(star_tables, k=3), "prediction_id"
    ) == [(99,), (98 - lost,), (97 - lost,)]


def test_average_error_avoids_double_rounding(spark):
    errors_df = spark.range(10_001).selectExpr(
        "cast(if(id < 500, 0.001, 0) AS decimal(6,3)) AS prediction_error"
    )
    assert collect_rows(compute_average_error(errors_df)) == [(Decimal("0.0000"),)]
    assert collect_rows(compute_average_error(errors_df.limit(10_000))) == [
        (Decimal("0.0001"),)
    ]


def test_score_density_supports_custom_bin_width(spark):
    scores_df = spark.sql(
        "SELECT 5.250 AS actual_score, -0.001 AS predicted_score, 'High error' AS error_band"
    )
    assert collect_rows(compute_score_density(scores_df, Decimal("0.25"))) == [
        (Decimal("5.25"), Decimal("-0.25"), "High error", 1)
    ]


def test_unset_slicer_matches_all_rows_and_empty_slicer_matches_none(
    spark, awkward_dir
):
    detail_df = inputs.detail(spark, awkward_dir)

    def count_predictions(**slicers):
        return (
            compute_prediction_measures(detail_df, Slicers(**slicers))
            .first()
            .total_predictions
        )

    assert (
        count_predictions(country_name=[])
        == 0
        < count_predictions(country_name=[""])
        < count_predictions()
        == detail_df.count()
    )
