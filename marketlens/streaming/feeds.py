"""Streaming jobs that write row-level results to append-only tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.bloom import BLOCKS_SCHEMA, BloomFilter, merged_blocks
from marketlens.operators.cleaning import complete_rows
from marketlens.operators.duplicates import first_occurrences, flag_duplicate_rows
from marketlens.operators.forest import Forest
from marketlens.operators.messages import readable_records
from marketlens.operators.noise import NoiseConfig, add_noise_to_rows
from marketlens.operators.skew import materialise_with_size
from marketlens.schemas import CHART_COLUMNS, FEATURES, MESSAGE_KEY, build_record_schema
from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import create_literal_table
from marketlens.sources.topics import Topic
from marketlens.sources.versions import VersionedFolder
from marketlens.streaming.deliveries import build_message_deduplicator
from marketlens.streaming.runner import StreamTable, get_or_create_seed
from marketlens.streaming.tables import AppendedTable, MergedTable


def build_message_feed(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    decode: Callable[[DataFrame], DataFrame],
) -> StreamTable:
    """Build a job that appends each decoded message exactly once.

    `decode` must return at most one row per message and preserve the `MESSAGE_KEY` columns.
    """
    deduplicator = build_message_deduplicator(spark, topic, folder)
    table = AppendedTable(spark, f"{folder}/table", decode(deduplicator.stream).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicate = deduplicator.receive(batch_df, batch_id)
        table.add(deduplicate(decode(batch_df)), batch_id)

    return StreamTable(
        deduplicator.stream.writeStream.foreachBatch(process_batch), folder, table.read
    )


def clean_feed(spark: SparkSession, topic: Topic, folder: str) -> StreamTable:
    """Build a feed of the messages that have a name and all four metrics.

    Each row holds the message's timestamp, partition, offset, name and metrics.
    """

    def clean_messages(messages: DataFrame) -> DataFrame:
        records = readable_records(messages, build_record_schema(*CHART_COLUMNS))
        return complete_rows(records, CHART_COLUMNS)

    return build_message_feed(spark, topic, folder, clean_messages)


def build_scored_feed(
    spark: SparkSession, topic: Topic, folder: str, model_path: str
) -> StreamTable:
    """Build a feed that adds the saved forest's `prediction` to each message with all features."""
    forest = Forest.load(spark, model_path)
    deduplicator = build_message_deduplicator(spark, topic, folder)
    schema = (
        readable_records(deduplicator.stream)
        .withColumn("prediction", F.lit(0.0))
        .schema
    )
    table = AppendedTable(spark, f"{folder}/table", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicate = deduplicator.receive(batch_df, batch_id)
        if not table.has(batch_id):
            quotes = checkpoint(
                deduplicate(complete_rows(readable_records(batch_df), FEATURES))
            )
            table.add(forest.predict(quotes, MESSAGE_KEY), batch_id)

    return StreamTable(
        deduplicator.stream.writeStream.foreachBatch(process_batch), folder, table.read
    )


def noised_feed(
    rows: DataFrame,
    folder: str,
    key: Sequence[str] = ("seq",),
    noise: NoiseConfig | None = None,
) -> StreamTable:
    """Build a feed of full rows with noise added to their market caps.

    Share only the folder's `table`, never its `seed`. The job's persisted seed overrides the one in
    `noise`, so a row recomputed after a failure gets identical noise, which can't be averaged out.
    """
    spark = rows.sparkSession
    noised = add_noise_to_rows(
        rows,
        key,
        replace(noise or NoiseConfig(), seed=get_or_create_seed(spark, folder)),
    )
    path = f"{folder}/table"
    writer = noised.writeStream.format("parquet").option("path", path)
    return StreamTable(
        writer, folder, lambda: spark.read.schema(noised.schema).parquet(path)
    )


def duplicate_flag_feed(
    rows: DataFrame,
    folder: str,
    key: Sequence[str] = ("seq",),
    empty: BloomFilter = BloomFilter(),
) -> StreamTable:
    """Build a feed of each row's key and `id`, with `flagged` set if the ID is a likely duplicate.

    Seen IDs are stored in a persistent Bloom filter, which starts as `empty` and grows as needed.
    Only the first row per ID in a batch is probed, so frequently polled coins add no extra cost.
    A batch writes only the bits that it adds, and merges only the blocks that it probes.
    """
    spark = rows.sparkSession
    rows = rows.select(*key, "id")
    shapes = VersionedFolder(spark, f"{folder}/shape")
    blocks = MergedTable(spark, f"{folder}/blocks", BLOCKS_SCHEMA, merged_blocks)
    flags = AppendedTable(
        spark, f"{folder}/table", rows.withColumn("flagged", F.lit(True)).schema
    )

    def filter_unseen(
        first_rows: DataFrame, shape: BloomFilter, batch_id: int
    ) -> DataFrame:
        if not shape.layers:
            return first_rows
        block_keys = materialise_with_size(
            shape.blocks_of(first_rows)
        ).broadcast_if_small()
        parts = blocks.parts_before(batch_id).join(
            block_keys, ["layer", "block"], "semi"
        )
        return (
            replace(shape, table=merged_blocks(parts))
            .probe(first_rows, "seen")
            .filter("NOT seen")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if flags.has(batch_id):
            return
        shape = (
            BloomFilter.load_shape(spark, shapes.path_of(batch_id - 1))
            if batch_id
            else empty
        )
        unseen = materialise_with_size(
            filter_unseen(first_occurrences(batch_df, key), shape, batch_id)
        )
        batch_filter = shape.add(unseen.table, unseen.rows)
        empty_blocks = create_literal_table(spark, [], BLOCKS_SCHEMA)
        blocks.add(
            empty_blocks if batch_filter.table is None else batch_filter.table, batch_id
        )
        if not shapes.has(batch_id):
            with shapes.new_version(batch_id) as path:
                replace(batch_filter, table=None).save(spark, path)
        flags.add(
            flag_duplicate_rows(batch_df, unseen.broadcast_if_small(), key), batch_id
        )
        shapes.retire(keep={batch_id - 1, batch_id})

    return StreamTable(rows.writeStream.foreachBatch(process_batch), folder, flags.read)
