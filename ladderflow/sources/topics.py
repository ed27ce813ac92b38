"""Message topics backed by Kafka or by a folder of Parquet files.

Both expose each message's topic, partition and offset, plus ``kafka_timestamp`` and ``message_value``.
"""

from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.literals import sql_string
from ladderflow.functions.times import to_utc_ntz
from ladderflow.schema import TABLE_SCHEMAS, MESSAGES, to_ddl
from ladderflow.session import (
    MAX_ROWS_PER_TASK,
    write_and_count,
    create_small_dataframe,
)
from ladderflow.sources.files import SharedPath
from ladderflow.sources.store import TableStore
from ladderflow.sources.tables import deliver_batch, stream_folder

DEFAULT_TOPIC = "happiness-predictions"

StartPosition = Literal["earliest", "latest"]

_PARTITION_COLUMNS = ["kafka_topic", "kafka_partition"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector; ``options`` are passed through to it."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> int:
        """Publish each ``message_value`` without a key and return the message count."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values_df = messages_df.selectExpr("message_value AS value")
        return write_and_count(
            values_df, lambda df: df.write.format("kafka").options(**options).save()
        )

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        """Subscribe to the topic. Spark stores the starting offsets for ``latest`` in the query's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "maxOffsetsPerTrigger": spark.sparkContext.defaultParallelism
            * MAX_ROWS_PER_TASK,
            "maxRecordsPerPartition": MAX_ROWS_PER_TASK,
            **self.options,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records_df.selectExpr(
        "topic AS kafka_topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        f"{to_utc_ntz('timestamp')} AS kafka_timestamp",
        "value AS message_value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for running without a broker. Supports one producer at a time.

    Like a Kafka topic, it has a fixed number of ``partitions``, which bounds the size of consumer state.
    """

    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None
    partitions: int = 256

    def publish(self, messages_df: DataFrame) -> int:
        """Append each ``message_value`` at a new offset and return the message count.

        Each task writes one partition, using offsets greater than all existing ones. The write is
        atomic: consumers see all of the messages or, if the job fails, none.
        """
        spark = messages_df.sparkSession
        last_offset = self.read(spark).agg(F.max("kafka_offset")).first()[0]
        first_offset = 0 if last_offset is None else last_offset + 1
        row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
        records_df = messages_df.coalesce(self.partitions).selectExpr(
            f"{sql_string(self.name)} AS kafka_topic",
            "spark_partition_id() AS kafka_partition",
            f"{row_index_expr} + {first_offset} AS kafka_offset",
            f"{to_utc_ntz('now()')} AS kafka_timestamp",
            "message_value",
        )
        return deliver_batch(records_df, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not SharedPath(spark, self.path).exists():
            return create_small_dataframe(spark, [], TABLE_SCHEMAS[MESSAGES])
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[MESSAGES])).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        """Subscribe to the topic. ``latest`` skips messages published before the consumer's first run."""
        messages_df = stream_folder(spark, self.path, MESSAGES, self.files_per_batch)
        if start == "earliest":
            return messages_df
        offset_store = TableStore(spark, f"{checkpoint_dir}/skipped")
        if not offset_store.latest_version():
            end_offsets_df = (
                self.read(spark)
                .groupBy(*_PARTITION_COLUMNS)
                .agg(F.max("kafka_offset").alias("last_skipped"))
            )
            offset_store.commit(
                offset_store.snapshot(),
                replace={"ends": offset_store.write("ends", end_offsets_df)},
            )
        is_new_message = "last_skipped IS NULL OR kafka_offset > last_skipped"
        return (
            messages_df.join(offset_store.current("ends"), _PARTITION_COLUMNS, "left")
            .filter(is_new_message)
            .drop("last_skipped")
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]``, or a folder topic for any other address."""
    if address.startswith("kafka://"):
        return KafkaTopic(address.removeprefix("kafka://"), name)
    return FolderTopic(address, name)
