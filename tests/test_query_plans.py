"""Check physical plans for performance issues that run times on small tables would not reveal."""

import re

import pytest

from ladderflow.plans import audits, files, kpis, messages
from ladderflow.plans.catalog import get_all_plans

READ_ONLY_PLANS = [
    name
    for name, plan in get_all_plans().items()
    if plan.__module__ in (kpis.__name__, audits.__name__)
]


@pytest.fixture
def explain(spark, data_root, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")

    def get_physical_plan(plan):
        plan(session, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", READ_ONLY_PLANS)
def test_reports_avoid_cross_joins_and_python_udfs(explain, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas",
        explain(get_all_plans()[name]),
    )


@pytest.mark.parametrize(
    "plan",
    [messages.validate_events, messages.score_events, messages.rule_violation_counts],
)
def test_messages_are_parsed_once_with_downstream_filter(explain, plan):
    physical_plan = explain(
        lambda *args: plan(*args).where("error_code = 'type' AND error_field = 'gdp'")
    )
    assert (physical_plan.count("from_json("), physical_plan.count("parseJson(")) == (
        1,
        1,
    )


def test_scoring_avoids_shuffle(explain):
    assert "Exchange" not in explain(messages.score_events)


def test_lines_are_split_once_without_hash_partitioning(explain):
    physical_plan = explain(files.feature_target_pairs)
    assert physical_plan.count("regexp_extract_all(") == 1
    assert "hashpartitioning" not in physical_plan


def test_kpis_prune_payload_column(explain):
    assert "event_payload" not in explain(kpis.kpi_by_country)


def test_slicer_filters_are_pushed_down_to_scans(explain):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*), ReadSchema", explain(kpis.sliced_measures))
    )
    assert (
        "In(source_year" in pushed_filters
        and "EqualTo(processing_status,VALID)" in pushed_filters
    )


def test_prediction_traceability_uses_id_lookup_instead_of_shuffle_join(
    spark, explain, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls, "toArrow", lambda df: df.explain() or original_to_arrow(df)
    )
    physical_plan = explain(audits.prediction_traceability)
    assert (
        physical_plan.count("FileScan"),
        physical_plan.count("In(raw_event_id"),
    ) == (2, 1)
    assert "hashpartitioning" not in physical_plan


def test_top_errors_use_partial_window_group_limit_to_reduce_skew(explain):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(kpis.top_errors_per_country)
    )
