"""Summary tables that are updated incrementally after every batch.

Sums and counts require deduplicated input. Maxima and rankings are unaffected by redelivered
messages, so they read the stream directly and keep no state other than their table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.hashing import trailing_zeros
from marketlens.operators.cleaning import complete_rows
from marketlens.operators.distinct import merge_registers
from marketlens.operators.messages import STATUS_OK, parse_messages, readable_records
from marketlens.operators.ranking import TOP_ROWS, latest_per_id, get_top_distinct_rows
from marketlens.operators.sampling import SAMPLE_ROWS, sample
from marketlens.operators.totals import TOTAL, merge_totals, sum_caps_by_name
from marketlens.schemas import (
    CAP,
    CHART_COLUMNS,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    MESSAGE_POSITION_SCHEMA,
    QUOTE_SCHEMA,
    TOTAL_COLUMNS,
    build_record_schema,
)
from marketlens.sources.topics import Topic
from marketlens.streaming.deliveries import build_message_deduplicator
from marketlens.streaming.runner import StreamTable, get_or_create_seed
from marketlens.streaming.tables import MergedTable

_TOTALS_SCHEMA = f"name string, records bigint, {TOTAL} double"
_PARTITION_COUNTS_SCHEMA = (
    "partition_no int, deliveries bigint, messages bigint, records bigint, "
    "first_offset bigint, last_offset bigint"
)


def running_totals(spark: SparkSession, topic: Topic, folder: str) -> StreamTable:
    """Build a job that maintains the `records` count and total market cap for each name."""
    deduplicator = build_message_deduplicator(spark, topic, folder)
    table = get_totals_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = readable_records(batch_df, build_record_schema(*TOTAL_COLUMNS))
        deduplicate = deduplicator.receive(batch_df, batch_id)
        table.add(sum_caps_by_name(deduplicate(records)), batch_id)

    return StreamTable(
        deduplicator.stream.writeStream.foreachBatch(process_batch), folder, table.read
    )


def get_totals_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table that `running_totals` maintains in `folder`."""
    return MergedTable(spark, f"{folder}/table", _TOTALS_SCHEMA, merge_totals)


def partition_counts(spark: SparkSession, topic: Topic, folder: str) -> StreamTable:
    """Build a job that maintains per-partition statistics.

    Tracks the offset range and the counts of `deliveries`, distinct `messages` and valid `records`.
    """
    deduplicator = build_message_deduplicator(spark, topic, folder)

    def merge_counts(df: DataFrame) -> DataFrame:
        count_cols = ("deliveries", "messages", "records")
        return df.groupBy("partition_no").agg(
            *[F.zeroifnull(F.sum(column)).alias(column) for column in count_cols],
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )

    table = MergedTable(
        spark, f"{folder}/table", _PARTITION_COUNTS_SCHEMA, merge_counts, small=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = batch_df.select(
            "partition_no",
            F.lit(1).alias("deliveries"),
            F.col("msg_offset").alias("first_offset"),
            F.col("msg_offset").alias("last_offset"),
        )
        messages = parse_messages(batch_df, build_record_schema()).select(
            *MESSAGE_KEY,
            F.lit(1).alias("messages"),
            (F.col("status") == STATUS_OK).cast("int").alias("records"),
        )
        deduplicate = deduplicator.receive(batch_df, batch_id)
        counts = deliveries.unionByName(deduplicate(messages), allowMissingColumns=True)
        table.add(merge_counts(counts), batch_id)

    return StreamTable(
        deduplicator.stream.writeStream.foreachBatch(process_batch), folder, table.read
    )


def running_distinct_estimate(
    spark: SparkSession, topic: Topic, folder: str
) -> StreamTable:
    """Build a job that estimates the number of distinct IDs.

    The table has a single row with the Flajolet-Martin register `max_zeros` and its `estimate`.
    """
    ids = readable_records(topic.read_stream(spark), build_record_schema("id"))
    registers = ids.select(trailing_zeros("id").alias("max_zeros"))
    return _build_small_summary_job(registers, merge_registers, folder)


def latest_quotes(spark: SparkSession, topic: Topic, folder: str) -> StreamTable:
    """Build a job that maintains the latest quote for each coin.

    Messages are ordered by timestamp, then partition, then offset, regardless of arrival order.
    """
    quotes = readable_records(topic.read_stream(spark))
    return _build_merge_job(get_quotes_table(spark, folder), quotes, folder)


def get_quotes_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table that `latest_quotes` maintains in `folder`."""
    schema = StructType([*MESSAGE_POSITION_SCHEMA, *QUOTE_SCHEMA])
    merge_fn = partial(latest_per_id, order=MESSAGE_ORDER)
    return MergedTable(spark, f"{folder}/table", schema, merge_fn)


def running_top(
    spark: SparkSession, topic: Topic, folder: str, size: int = TOP_ROWS
) -> StreamTable:
    """Build a job that maintains the top `size` clean records by market cap.

    `place` holds the rank. Ties are broken in favour of the earlier record.
    """
    records = readable_records(
        topic.read_stream(spark), build_record_schema(*CHART_COLUMNS)
    )

    def merge_top_rows(df: DataFrame) -> DataFrame:
        return get_top_distinct_rows(df.drop("place"), CAP, MESSAGE_ORDER, size)

    return _build_small_summary_job(
        complete_rows(records, CHART_COLUMNS), merge_top_rows, folder
    )


def running_sample(
    rows: DataFrame, folder: str, key: Sequence[str] = ("seq",), size: int = SAMPLE_ROWS
) -> StreamTable:
    """Build a job that maintains a uniform sample of full rows.

    Each row's random value is deterministic, so replayed rows don't bias the sample.
    """
    seed = get_or_create_seed(rows.sparkSession, folder)
    return _build_small_summary_job(
        rows, lambda df: sample(df, key, size, seed), folder
    )


def _build_small_summary_job(
    stream: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], folder: str
) -> StreamTable:
    schema = merge_fn(stream).schema
    table = MergedTable(
        stream.sparkSession, f"{folder}/table", schema, merge_fn, small=True
    )
    return _build_merge_job(table, stream, folder)


def _build_merge_job(table: MergedTable, stream: DataFrame, folder: str) -> StreamTable:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(table.merge(batch_df), batch_id)

    return StreamTable(
        stream.writeStream.foreachBatch(process_batch), folder, table.read
    )
