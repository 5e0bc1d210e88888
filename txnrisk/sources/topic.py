"""The payment topic, backed by Kafka or by a folder of Parquet files.

Both backends are read as a stream with the `txn_messages` schema and written as unkeyed payloads.
"""

from __future__ import annotations

import re
import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.appending import append_files
from txnrisk.sources.tables import SCHEMAS, read_table_at
from txnrisk.workspace import list_files, require_path

# Topic that producers publish payments to, unless the address specifies another.
DEFAULT_TOPIC_NAME = "credit_card_transactions"

_KAFKA_ADDRESS = re.compile(r"kafka://(?P<servers>[^/]+)/?(?P<name>.*)")


def _to_utc_sql(timestamp_expr: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp_expr}) * INTERVAL 1 MICROSECOND"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. `batch_limit` caps the messages per micro-batch."""

    servers: str
    name: str = DEFAULT_TOPIC_NAME
    batch_limit: int | None = None

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return source options that start at the earliest offset, skip lost offsets and split large partitions."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return (
            {**options, "maxOffsetsPerTrigger": str(self.batch_limit)}
            if self.batch_limit
            else options
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the `txn_messages` schema."""
        return records.selectExpr(
            "bigint(partition) AS partition_no",
            "offset AS msg_offset",
            f"{_to_utc_sql('timestamp')} AS sent_at",
            "value AS payload",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.read_options(spark)).load()
        )

    def stream(self, spark: SparkSession, interval: str | None = None) -> DataFrame:
        return self.as_messages(
            spark.readStream.format("kafka").options(**self.read_options(spark)).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.selectExpr("payload AS value").write.format("kafka").options(
            **options
        ).save()


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly arriving files."""
    require_path(spark, f"{table_name} table", path)
    # By default Spark would skip a file that arrives with a modification time more than a week old.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a folder, so use a glob, which can also match a single file.
    parent, slash, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{basename}}}")


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a `txn_messages` table. `batch_limit` caps the files per micro-batch."""

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table_at(spark, self.path, "txn_messages")

    def stream(self, spark: SparkSession, interval: str | None = None) -> DataFrame:
        """Return the message stream for a job with the given trigger interval.

        Parsing costs more than a shuffle, so batches with fewer splits than cores are repartitioned. The split count
        is known in advance only without an interval, when the job processes the existing files and stops.
        """
        messages = stream_table(spark, self.path, "txn_messages", self.batch_limit)
        if interval:
            return messages
        static_df = self.read(spark)
        n_cores = spark.sparkContext.defaultParallelism
        n_splits = static_df.rdd.getNumPartitions()
        if self.batch_limit:
            n_splits *= min(
                1.0, self.batch_limit / max(1, list_files(spark, self.path).count())
            )
        return messages.repartition(n_cores) if n_splits < n_cores else messages

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Each task writes a new topic partition, so tasks do not need to coordinate offsets.

        Partition numbers start at a random 62-bit value, so producers do not need to read the topic or coordinate.
        """
        records = messages.selectExpr(
            f"spark_partition_id() + {secrets.randbits(62)}L AS partition_no",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS msg_offset",
            f"{_to_utc_sql('current_timestamp()')} AS sent_at",
            "payload",
        )
        append_files(records, self.path)


Topic = KafkaTopic | FolderTopic


def resolve_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Return a `KafkaTopic` for a "kafka://host:port/name" address, or a `FolderTopic` for a folder path."""
    if kafka_match := _KAFKA_ADDRESS.fullmatch(address):
        return KafkaTopic(
            kafka_match["servers"],
            kafka_match["name"] or DEFAULT_TOPIC_NAME,
            batch_limit,
        )
    return FolderTopic(address, batch_limit)
