"""Producer job that publishes observations to the topic as JSON messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.json_text import encode_json_object
from ladderflow.operators.cleaning import clean_curated, filter_complete_rows
from ladderflow.operators.harmonize import harmonize
from ladderflow.schema import OBSERVATION_COLUMNS, YEARLY_FILE_NAMES
from ladderflow.sources.csv_files import read_csv, read_lines
from ladderflow.sources.files import SharedPath
from ladderflow.sources.tables import is_parquet
from ladderflow.sources.topics import Topic

log = logging.getLogger(__name__)


def load_observations(
    spark: SparkSession, curated: Sequence[str], yearly_files: str | None = None
) -> DataFrame:
    """Load the complete rows of the first existing ``curated`` file, falling back to the yearly files.

    Rows are not deduplicated or range-checked; validation is left to the consumer.
    """
    for path in curated:
        if SharedPath(spark, path).exists():
            return clean_curated(
                spark.read.parquet(path) if is_parquet(path) else read_csv(spark, path),
                path,
            )
    if yearly_files is None:
        raise FileNotFoundError(
            f"none of the curated files {list(curated)} exists, and no yearly files are given"
        )
    return filter_complete_rows(
        harmonize(read_lines(spark, yearly_files, names=YEARLY_FILE_NAMES))
    ).selectExpr(*OBSERVATION_COLUMNS)


def publish_observations(
    spark: SparkSession,
    topic: Topic,
    curated: Sequence[str] = (),
    yearly_files: str | None = None,
) -> int:
    """Publish each row of :func:`load_observations` as one JSON object; return the number sent."""
    observations_df = load_observations(spark, curated, yearly_files)
    sent_count = topic.publish(
        observations_df.selectExpr(
            f"{encode_json_object(OBSERVATION_COLUMNS)} AS message_value"
        )
    )
    log.info("published %d messages to %s", sent_count, topic.name)
    return sent_count
