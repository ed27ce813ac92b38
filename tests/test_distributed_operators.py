"""Tests for each execution strategy of the operators that switch strategy on large input."""

import itertools
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ladderflow import session
from ladderflow.operators import lookup
from ladderflow.operators.components import connected_components
from ladderflow.operators.numbering import number_rows
from ladderflow.operators.positions import get_offset_ranges, deduplicate_messages
from ladderflow.operators.spelling import group_similar_country_names
from ladderflow.schema import COUNTRIES, FACTS, MESSAGES, POSITION_COLUMNS
from ladderflow.session import create_small_dataframe
from ladderflow.sources.tables import split_into_two_deliveries
from tests.building import country, make_table_df, message
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 unsorted rows, half of which share one key."""
    return spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key", "xxhash64(id) AS item"
    )


@pytest.mark.parametrize("max_rows", [None, 60_000])
def test_rows_are_numbered_in_order_without_gaps(lopsided, max_rows):
    numbered_df = number_rows(
        lopsided, ["key", "item"], "n", after=2**40, max_rows=max_rows
    )
    assert [n for *_, n in sorted(collect_rows(numbered_df))] == list(
        range(2**40 + 1, 2**40 + 60_001)
    )


def test_numbering_distributes_skewed_key_across_partitions(lopsided, monkeypatch):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 10_000)
    numbered_df = number_rows(lopsided, ["key", "item"], "n", max_rows=60_000)
    partition_sizes_df = (
        numbered_df.selectExpr("spark_partition_id() AS task_output")
        .groupBy("task_output")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 20_000


@pytest.mark.parametrize("delivery", [0, 1])
def test_hash_split_messages_are_distributed_across_partitions(
    spark, monkeypatch, delivery
):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 5_000)
    messages_df = spark.range(60_000).selectExpr(
        "'t' kafka_topic", "0 kafka_partition", "id kafka_offset"
    )
    batch_df = split_into_two_deliveries(messages_df, POSITION_COLUMNS)[delivery]
    deduped_df = deduplicate_messages(batch_df, get_offset_ranges(batch_df), {}, None)
    _, arrival_numbers, partition_ids = zip(
        *sorted(
            collect_rows(
                deduped_df, "kafka_offset", "arrival_no", "spark_partition_id()"
            )
        )
    )
    assert list(arrival_numbers) == list(range(1, batch_df.count() + 1))
    assert max(Counter(partition_ids).values()) < 10_000


def clear_caches_and_shuffle_files(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()


def test_row_numbers_are_stable_after_cache_and_shuffle_loss(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 10_000)
    numbered_df = number_rows(lopsided, ["key", "item"], "n", max_rows=60_000)
    collect_rows(numbered_df)
    clear_caches_and_shuffle_files(spark)
    assert [n for *_, n in sorted(collect_rows(numbered_df))] == list(range(1, 60_001))


def test_arrival_numbers_are_stable_after_cache_and_shuffle_loss(spark):
    batch_df = spark.range(45_000).selectExpr(
        "'t' kafka_topic", "0 kafka_partition", "id * 7919 % 40000 kafka_offset"
    )
    deduped_df = deduplicate_messages(batch_df, get_offset_ranges(batch_df), {}, None)
    collect_rows(deduped_df)
    clear_caches_and_shuffle_files(spark)
    assert sorted(collect_rows(deduped_df)) == [
        ("t", 0, offset, offset + 1) for offset in range(40_000)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_on_large_lookup_matches_plain_join(
    spark, lopsided, monkeypatch, how
):
    monkeypatch.setattr(lookup, "MAX_ROWS_PER_TASK", 1_000)
    lookup_df = spark.range(90).selectExpr("id AS key", "-id AS label")
    salted_df = lookup.join_lookup(
        lopsided, lookup_df, ["key"], lookup_rows=10**9, spread_by="item", how=how
    )
    assert_same_rows(
        salted_df.collect(), lopsided.join(lookup_df, "key", how).collect()
    )


def test_connected_components_handles_long_chains_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 400)
    edges = [*itertools.pairwise(chain), *itertools.pairwise(range(1000, 1100))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert_same_rows(
        components_df.collect(),
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_fuzzy_name_groups_match_brute_force_comparison(spark):
    rng = random.Random(8)
    names = [
        "".join(rng.choices("abcdé\U0001f30d", k=rng.randrange(3, 7)))
        for _ in range(200)
    ]
    pairs = itertools.combinations(range(len(names)), 2)
    expected = find_connected_components(
        range(len(names)),
        [(a, b) for a, b in pairs if edit_distance(names[a], names[b]) <= 1],
    )
    countries_df = make_table_df(
        spark, COUNTRIES, [country(*id_and_name) for id_and_name in enumerate(names)]
    )
    assert (
        dict(
            collect_rows(
                group_similar_country_names(
                    countries_df, make_table_df(spark, FACTS, [])
                ),
                "country_id",
                "group_id",
            )
        )
        == expected
    )


def test_batch_above_high_water_marks_does_not_read_stored_rows(spark):
    batch_df = make_table_df(
        spark, MESSAGES, [message(8), message(8), message(0, partition=1)]
    )
    deduped_df = deduplicate_messages(
        batch_df,
        get_offset_ranges(batch_df),
        {"scores/0": 7},
        lambda: pytest.fail("stored rows were read"),
    )
    assert deduped_df.count() == 2


def test_heavily_duplicated_offset_is_deduplicated_before_range_partitioning(spark):
    batch_df = spark.range(45_000).selectExpr(
        "'t' kafka_topic", "0 kafka_partition", "least(id, 25000) kafka_offset"
    )
    deduped_df = deduplicate_messages(batch_df, get_offset_ranges(batch_df), {}, None)
    assert "HashAggregate" in get_physical_plan(deduped_df)
    assert sorted(collect_rows(deduped_df, "kafka_offset", "arrival_no")) == [
        (offset, offset + 1) for offset in range(25_001)
    ]


def test_replay_over_thousands_of_partitions_keeps_query_plan_small(spark):
    batch_df = spark.range(6000).selectExpr(
        "'t' kafka_topic", "int(id % 3000) kafka_partition", "id kafka_offset"
    )
    high_water_marks = {f"t/{partition}": partition for partition in range(3000)}
    deduped_df = deduplicate_messages(
        batch_df,
        get_offset_ranges(batch_df),
        high_water_marks,
        lambda: batch_df.filter("kafka_offset < 3000"),
    )
    assert get_physical_plan(deduped_df).count(" OR ") < 100
    assert sorted(collect_rows(deduped_df, "kafka_offset")) == [
        (offset,) for offset in range(3000, 6000)
    ]


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with session.temporary_tables(spark) as materialize:
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3))[0].inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
