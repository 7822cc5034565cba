"""Keyed message topics backed by Kafka or by a folder of Parquet files.

Both are read as `TOPIC_MESSAGES_SCHEMA`. The caller supplies broker addresses and credentials.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import TOPIC_MESSAGES_SCHEMA
from marketlens.sources import filesystem
from marketlens.sources.tables import repartition_small_file, stream_parquet
from marketlens.sources.versions import VersionedFolder

# The broker assigns a new offset and timestamp to a resent message. This header carries the
# sender's original values so that consumers can deduplicate it.
ORIGIN_HEADER = "marketlens-origin"

# Added to sender partition numbers to avoid collisions with broker partition numbers.
SENDER_PARTITIONS = 1_000_000


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages, preferring the origin header to broker metadata."""
    header = F.get(
        F.filter("headers", lambda header: header["key"] == ORIGIN_HEADER), 0
    )
    origin = F.from_csv(
        header["value"].cast("string"), "number int, offset bigint, time bigint"
    )
    return kafka_df.select(
        F.coalesce(origin["offset"], "offset").alias("msg_offset"),
        F.coalesce(origin["number"] + SENDER_PARTITIONS, "partition").alias(
            "partition_no"
        ),
        F.when(origin["offset"].isNotNull(), F.timestamp_micros(origin["time"]))
        .otherwise(F.col("timestamp"))
        .alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows, adding the origin header to each."""
    origin = F.concat_ws(",", "partition_no", "msg_offset", F.unix_micros("msg_time"))
    header = F.struct(
        F.lit(ORIGIN_HEADER).alias("key"), origin.cast("binary").alias("value")
    )
    return messages.select("msg_key", "msg_value", F.array(header)).toDF(
        "key", "value", "headers"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Needs Spark's Kafka connector and at least `kafka.bootstrap.servers`."""

    name: str
    options: Mapping[str, str] = field(repr=False)
    connector: str = "kafka"

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since the broker manages its topics."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the query's checkpoint, defaulting to the earliest offsets."""
        required_options = {"subscribe": self.name, "includeHeaders": "true"}
        options = {"startingOffsets": "earliest", **self.options, **required_options}
        return from_kafka(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def publish(
        self, messages: DataFrame, sender: str, batch_id: int | None = None
    ) -> bool:
        """Publish the messages. A retried batch is redelivered, and consumers deduplicate it."""
        writer = to_kafka(messages).write.format(self.connector).mode("append")
        writer.options(**self.options).option("topic", self.name).save()
        return True


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, which may contain duplicate deliveries of a message.

    Senders assign partitions and offsets themselves, and each pair must identify a single message.
    `options` are passed to Spark's file source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """Create the folder if missing, so that consumers can start before the first message."""
        filesystem.make_folder(spark, self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the query's checkpoint, defaulting to the earliest files."""
        options = {"recursiveFileLookup": "true", **self.options}
        return repartition_small_file(
            stream_parquet(spark, self.path, TOPIC_MESSAGES_SCHEMA, **options),
            self.path,
        )

    def publish(
        self, messages: DataFrame, sender: str, batch_id: int | None = None
    ) -> bool:
        """Publish a batch, by default the sender's next. Return False if it already exists."""
        batches = VersionedFolder(messages.sparkSession, f"{self.path}/from-{sender}")
        if batch_id is not None and batches.has(batch_id):
            return False
        with batches.new_version(batch_id) as path:
            messages.write.parquet(path)
        return True

    def published(self, spark: SparkSession) -> DataFrame:
        """Read the messages of every batch committed by `publish`."""
        senders = filesystem.list_child_names(spark, self.path, "from-*")
        folders = [
            VersionedFolder(spark, f"{self.path}/{sender}") for sender in senders
        ]
        paths = [path for folder in folders for path in folder.paths()]
        return spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(*paths)


Topic = KafkaTopic | FolderTopic
