"""Consumer that writes a topic to a raw, append-only JSON Lines archive.

Each line holds a message's timestamp, partition and offset. In a batch's `kind=records` partition
it also holds the verbatim `record`. In `kind=quarantine` it holds a `status` and the Base64 value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.json_text import to_strict_json
from marketlens.operators.messages import STATUS_OK, parse_messages
from marketlens.schemas import MESSAGE_POSITION_SCHEMA, build_record_schema
from marketlens.sources.json_lines import encode_record_line, decode_record_lines
from marketlens.sources.scratch import observe_metrics
from marketlens.sources.topics import Topic
from marketlens.sources.versions import VersionedFolder
from marketlens.streaming.deliveries import build_message_deduplicator
from marketlens.streaming.runner import JobCounters, StreamTable

_QUARANTINE_SCHEMA = (
    StructType([*MESSAGE_POSITION_SCHEMA])
    .add("status", "string")
    .add("msg_value", "binary")
)


def build_archiver(spark: SparkSession, topic: Topic, folder: str) -> StreamTable:
    """Build a job that archives each message once, reporting `records` and `quarantined` counts."""
    deduplicator = build_message_deduplicator(spark, topic, folder)
    batches = _batches(spark, folder)
    counters = JobCounters()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batches.has(batch_id):
            return
        lines, observation = observe_metrics(
            _to_archive_lines(deduplicator.receive_whole(batch_df, batch_id)),
            records=F.count_if(F.col("kind") == "records"),
            quarantined=F.count_if(F.col("kind") == "quarantine"),
        )
        with batches.new_version(batch_id) as path:
            lines.write.partitionBy("kind").text(path)
        counters.report(batch_id, observation.get)

    writer = deduplicator.stream.writeStream.foreachBatch(process_batch)
    return StreamTable(
        writer, folder, lambda: read_archive(spark, folder), counts=counters
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archived message's timestamp, partition, offset and `record` as JSON text."""
    return decode_record_lines(
        _read_kind(spark, folder, "records", format="text"), MESSAGE_POSITION_SCHEMA
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read each quarantined message's timestamp, partition, offset, `status` and raw bytes."""
    return _read_kind(
        spark, folder, "quarantine", format="json", schema=_QUARANTINE_SCHEMA
    )


def _batches(spark: SparkSession, folder: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{folder}/table")


def _to_archive_lines(messages: DataFrame) -> DataFrame:
    parsed = parse_messages(messages, build_record_schema())
    parsed = parsed.withColumn("record", F.col("msg_value").cast("string"))
    is_valid = F.col("status") == STATUS_OK
    line = F.when(is_valid, encode_record_line(MESSAGE_POSITION_SCHEMA)).otherwise(
        to_strict_json(_QUARANTINE_SCHEMA)
    )
    kind = F.when(is_valid, "records").otherwise("quarantine")
    return parsed.select(line.alias("line"), kind.alias("kind"))


def _read_kind(spark: SparkSession, folder: str, kind: str, **options) -> DataFrame:
    """Read one `kind` partition. The filter prunes the listing, so other files are never opened."""
    df = spark.read.load(
        _batches(spark, folder).paths(), recursiveFileLookup=True, **options
    )
    return df.filter(F.col("_metadata.file_path").rlike(f"/kind={kind}/[^/]*$"))
