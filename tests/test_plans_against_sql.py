"""Test that every plan with a reference SQL query matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ladderflow.plans import loading_sql, messages_sql
from ladderflow.plans.catalog import get_all_plans
from tests.comparing import assert_matches_sql

PLANS = get_all_plans()

# Reference queries that omit columns whose exact wording or formatting is unspecified.
PARTIAL_STATEMENTS = {
    "publish_curated_events": (messages_sql.PUBLISHED_CURATED_VALUES, ["message_text"]),
    "publish_yearly_events": (messages_sql.PUBLISHED_YEARLY_VALUES, ["message_text"]),
    "validate_events": (messages_sql.EVENT_VERDICTS, ["error_message"]),
    "land_raw_events": (
        loading_sql.LANDED_POSITIONS,
        ["event_payload_text", "event_payload"],
    ),
}
STATEMENTS = PARTIAL_STATEMENTS | {
    name: (sql, [])
    for name, plan in PLANS.items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}


def compare(spark, name, data_dir):
    sql, ignored_columns = STATEMENTS[name]
    assert_matches_sql(
        PLANS[name](spark.newSession(), data_dir).drop(*ignored_columns), data_dir, sql
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single plan on tiny tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            compare, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
