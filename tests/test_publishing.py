"""Tests for the producer and the Kafka and folder-backed topics."""

import json
from datetime import datetime

import pytest

from ladderflow.jobs.publish import publish_observations
from ladderflow.operators.frames import MissingColumnsError
from ladderflow.schema import (
    TABLE_SCHEMAS,
    MESSAGES,
    OBSERVATION_COLUMNS,
    POSITION_COLUMNS,
)
from ladderflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.building import write_files, make_yearly_csv_lines
from tests.comparing import collect_rows

CURATED_CSV_LINES = [
    "notes," + ",".join(reversed(OBSERVATION_COLUMNS)),
    'x,5,0.30000000000000004,1e-7,1,1,1,1,2017.75,"Ísk, ""Free"""',
    "x,5,1,1,1,1,1,N/A,2017,Arvel",
]


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def test_publishes_first_existing_curated_file_in_schema_field_order(
    spark, tmp_path, topic
):
    input_dir = write_files(
        tmp_path,
        {
            "second.csv": CURATED_CSV_LINES,
            "third.csv": ["unusable"],
            "2015.csv": make_yearly_csv_lines(1, 4),
        },
    )
    candidate_paths = [
        f"{input_dir}/{name}.csv" for name in ("first", "second", "third")
    ]
    assert (
        publish_observations(spark, topic, candidate_paths, yearly_files=input_dir) == 1
    )
    ((topic_name, payload),) = collect_rows(
        topic.read(spark), "kafka_topic", "message_value"
    )
    expected = ('Ísk, "Free"', 2017, 1, 1, 1, 1, 1e-7, 0.30000000000000004, 5)
    assert (topic_name, list(json.loads(payload).items())) == (
        "happiness-predictions",
        list(zip(OBSERVATION_COLUMNS, expected)),
    )


def test_incomplete_curated_file_raises_with_all_missing_columns(
    spark, tmp_path, topic
):
    input_dir = write_files(
        tmp_path,
        {"curated.csv": ["country,year,gdp,family,freedom,generosity,corruption"]},
    )
    with pytest.raises(MissingColumnsError, match="curated.csv") as exc_info:
        publish_observations(spark, topic, [f"{input_dir}/curated.csv"])
    assert exc_info.value.missing == ("health", "actual_happiness_score")


def test_publishing_fails_without_any_input(spark, tmp_path, topic):
    with pytest.raises(FileNotFoundError):
        publish_observations(spark, topic, [f"{tmp_path}/absent.csv"])


def test_republishing_yearly_files_assigns_new_offsets(spark, tmp_path, topic):
    input_dir = write_files(
        tmp_path / "yearly", {"2015.csv": make_yearly_csv_lines(1, 4)}
    )
    assert [
        publish_observations(spark, topic, [f"{input_dir}/absent.csv"], input_dir)
        for _ in range(2)
    ] == [4, 4]
    assert topic.read(spark).select(*POSITION_COLUMNS).distinct().count() == 8


def test_folder_topic_partition_count_is_independent_of_task_count(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), partitions=3)
    topic.publish(
        spark.range(40, numPartitions=20).selectExpr("binary('{}') AS message_value")
    )
    positions = set(collect_rows(topic.read(spark), "kafka_partition", "kafka_offset"))
    assert len(positions) == 40 and {partition for partition, _ in positions} == {
        0,
        1,
        2,
    }


def test_kafka_records_convert_to_message_schema_with_utc_timestamps(spark):
    records_df = spark.sql(
        "SELECT binary(NULL) AS key, x'ff' AS value, 't' AS topic, 3 AS partition, 9L AS offset,"
        " TIMESTAMP '2024-03-10 02:30:00.000001Z' AS timestamp, 0 AS timestampType"
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == TABLE_SCHEMAS[MESSAGES]
    assert collect_rows(messages_df) == [
        ("t", 3, 9, datetime(2024, 3, 10, 2, 30, 0, 1), b"\xff")
    ]


def test_open_topic_selects_topic_type_from_uri_scheme():
    assert open_topic("kafka://one:9092,two:9092", "t") == KafkaTopic(
        "one:9092,two:9092", "t"
    )
    assert open_topic("/topics/t", "t") == FolderTopic("/topics/t", "t")
