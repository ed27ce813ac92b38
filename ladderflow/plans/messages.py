"""Plans that publish, validate, score and profile topic messages."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.jobs.publish import publish_observations
from ladderflow.operators.scoring import score_payloads
from ladderflow.operators.validation import (
    MESSAGE_TEXT,
    VALIDATION_RESULT_COLUMNS,
    count_rule_violations,
    validate,
)
from ladderflow.plans.inputs import load_current_model
from ladderflow.reports import traffic
from ladderflow.schema import (
    CURATED,
    LINES,
    MESSAGES,
    OBSERVATION_SCHEMA,
    POSITION_COLUMNS,
    to_ddl,
)
from ladderflow.session import new_scratch_path
from ladderflow.sources.tables import read_for_parsing, read_table, get_table_path
from ladderflow.sources.topics import FolderTopic


def publish_curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each complete curated row as JSON and return the messages with their parsed values."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_observations(spark, topic, curated=[get_table_path(data_dir, CURATED)])
    return _read_published_events(spark, topic)


def publish_yearly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each complete row of the yearly files (the fallback with no curated file) and return the messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_observations(
        spark, topic, curated=[], yearly_files=get_table_path(data_dir, LINES)
    )
    return _read_published_events(spark, topic)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered message's validation result for JSON syntax, required fields, types and ranges."""
    return validate(read_for_parsing(spark, data_dir)).selectExpr(
        *POSITION_COLUMNS, *VALIDATION_RESULT_COLUMNS
    )


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered message's final status and, if valid, its values and prediction as stored."""
    scored_df = score_payloads(
        read_for_parsing(spark, data_dir), load_current_model(spark, data_dir)
    )
    return scored_df.drop("kafka_timestamp", "message_value", "error_message")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per validation rule and field, including those after a message's first violation."""
    return count_rule_violations(read_for_parsing(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and first and last seen timestamps for each JSON key and type."""
    return traffic.detect_payload_schema_drift(read_for_parsing(spark, data_dir))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of the topic's payloads are duplicates, per date and overall."""
    return traffic.distinct_payloads(read_table(spark, data_dir, MESSAGES))


def _read_published_events(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    text_df = topic.read(spark).selectExpr(f"{MESSAGE_TEXT} AS message_text")
    parsed_df = text_df.selectExpr(
        f"from_json(message_text, '{to_ddl(OBSERVATION_SCHEMA)}') AS event",
        "message_text",
    )
    return parsed_df.select("event.*", "message_text")
