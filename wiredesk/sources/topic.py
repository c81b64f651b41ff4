"""Message topics backed by Kafka or by a folder of Parquet files.

Both expose the columns `msg_offset`, `msg_partition`, `sent_at`, `msg_key` and `msg_value`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from wiredesk.functions.times import as_utc
from wiredesk.schemas import TOPIC_MESSAGE_SCHEMA
from wiredesk.sources import storage
from wiredesk.sources.files import stream_files

# Maximum number of Kafka messages per micro-batch. The rest are deferred to later batches.
BATCH_MESSAGES_SETTING = "spark.wiredesk.maxMessagesPerBatch"
_BATCH_MESSAGES = 200_000_000

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return reader options. The defaults start at the earliest offset and skip expired ones."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Split a hot partition's backlog across tasks.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def stream_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the reader options plus the session's micro-batch size limit."""
        max_offsets = spark.conf.get(BATCH_MESSAGES_SETTING, str(_BATCH_MESSAGES))
        return {"maxOffsetsPerTrigger": max_offsets, **self.reader_options()}

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return rename_kafka_columns(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        reader = spark.readStream.format("kafka").options(**self.stream_options(spark))
        return rename_kafka_columns(reader.load())

    def prepare(
        self, messages_df: DataFrame, batch_key: str, next_offsets: Sequence[int]
    ) -> Sequence[int]:
        """Publish unkeyed values without staging. Kafka assigns the partitions and offsets."""
        values_df = messages_df.select(col("msg_value").alias("value"))
        values_df.write.format("kafka").options(**self.writer_options()).save()
        return next_offsets

    def release(self, spark: SparkSession, batch_key: str) -> None:
        """No-op, since `prepare` has already published the messages."""

    def sink(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for unkeyed values. Kafka assigns the partitions and offsets."""
        values_df = messages_df.select(col("msg_value").alias("value"))
        return values_df.writeStream.format("kafka").options(**self.writer_options())


@dataclass(frozen=True)
class FolderTopic:
    """A brokerless, single-producer topic stored as Parquet files, with exactly-once delivery."""

    location: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        storage.require_exists(spark, self.location, "topic")
        return spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(self.location)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, skipping files that expire before they are read."""
        storage.require_exists(spark, self.location, "topic")
        return stream_files(
            spark,
            self.location,
            "parquet",
            TOPIC_MESSAGE_SCHEMA,
            self.files_per_batch,
            ignoreMissingFiles=True,
        )

    def prepare(
        self, messages_df: DataFrame, batch_key: str, next_offsets: Sequence[int]
    ) -> Sequence[int]:
        """Stage `sent_at` and `msg_value` in a hidden folder; return each partition's next offset.

        Each task appends to the topic partition matching its Spark partition ID, so offsets are
        assigned without a shuffle.
        """
        partition_id = spark_partition_id()
        start_offset = coalesce(get(lit([*next_offsets, 0]), partition_id), lit(0))
        records_df = messages_df.select(
            (start_offset + monotonically_increasing_id() % (1 << _ROW_BITS)).alias(
                "msg_offset"
            ),
            partition_id.cast("long").alias("msg_partition"),
            "sent_at",
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
        )
        records_df.write.parquet(self._draft(batch_key))
        counts_by_partition = dict(
            records_df.groupBy("msg_partition").count().collect()
        )
        counts = [
            counts_by_partition.get(i, 0)
            for i in range(max(counts_by_partition, default=-1) + 1)
        ]
        return [sum(pair) for pair in zip_longest(next_offsets, counts, fillvalue=0)]

    def release(self, spark: SparkSession, batch_key: str) -> None:
        """Publish a batch staged by `prepare`. This operation is idempotent."""
        storage.move_part_files(spark, self._draft(batch_key), self.location)

    def sink(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that populates a new topic, preserving partitions and offsets."""
        return messages_df.writeStream.format("parquet").option("path", self.location)

    def _draft(self, batch_key: str) -> str:
        return storage.join_path(self.location, "_drafts", batch_key)


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str) -> Topic:
    """Return a Kafka topic for `kafka://BROKERS/NAME`, or a folder topic for any other location."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.strip("/"))
    return FolderTopic(uri)


def rename_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic message schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        as_utc(col("timestamp")).alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
