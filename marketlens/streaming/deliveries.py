"""Exact deduplication of redelivered stream rows, no matter how late they arrive.

A streaming `dropDuplicates` keeps a state row for every message ever seen and sends all duplicates
of a message to one task, and a watermark would drop or duplicate late messages. Offsets and poll
IDs are sequential, so seen keys are tracked in a bitmap ledger with one 64-bit word per row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import bit_mask
from marketlens.operators.skew import materialise_with_size
from marketlens.schemas import MESSAGE_KEY
from marketlens.sources.scratch import checkpoint_with_metrics
from marketlens.sources.topics import Topic
from marketlens.streaming.tables import MergedTable

_WORD_BITS = 64
_WORD_SHIFT = 6

# A null timestamp is treated as the latest possible, so its bitmap word is never pruned.
_MAX_TIMESTAMP = 2**63 - 1


class StreamDeduplicator:
    """Deduplicates a stream by key, using a persistent ledger of the keys seen so far.

    The last key column must be an integer. `time_col` lets a batch skip ledger entries that are
    older than all of its rows.
    """

    def __init__(
        self, stream: DataFrame, key: Sequence[str], time_col: str, ledger_path: str
    ):
        self.stream = stream
        self._key = list(key)
        self._time = time_col
        *self._series, self._number = key
        schema = self._words(stream).schema
        self._ledger = MergedTable(
            stream.sparkSession, ledger_path, schema, self._merge
        )

    def receive(
        self, batch_df: DataFrame, batch_id: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Record the batch's keys and return a function that keeps one row per new key.

        That function shuffles, so apply it after parsing and projection have reduced the data.
        """
        seen_keys = self._note(batch_df, batch_id)
        return lambda df: self._one_of_each_new(df, seen_keys)

    def receive_whole(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's keys and return one full row per new key.

        Duplicates are first identified from the key columns alone. If those keys are few enough to
        broadcast, all other rows bypass deduplication and their payloads are never shuffled.
        """
        seen_keys = self._note(batch_df, batch_id)
        batch_dups = (
            batch_df.groupBy(*self._key)
            .count()
            .filter(F.col("count") > 1)
            .select(*self._key)
        )
        dup_keys = materialise_with_size(
            batch_dups if seen_keys is None else batch_dups.union(seen_keys)
        )
        if not dup_keys.rows:
            return batch_df
        if not dup_keys.is_small:
            return self._one_of_each_new(batch_df, seen_keys)
        unique_rows, dup_rows = (
            batch_df.join(F.broadcast(dup_keys.table), self._key, how)
            for how in ("anti", "semi")
        )
        return unique_rows.unionByName(self._one_of_each_new(dup_rows, seen_keys))

    def _note(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Add the batch's keys to the ledger and return those seen in earlier batches."""
        if batch_id == 0:
            self._ledger.add(self._words(batch_df), batch_id)
            return None
        bitmap, metrics = checkpoint_with_metrics(
            self._words(batch_df), earliest=F.min("earliest")
        )
        self._ledger.add(bitmap, batch_id)
        # A duplicate keeps its original timestamp, so bitmap words older than the batch can't match.
        recent = self._ledger.parts_before(batch_id).filter(
            F.col("latest") >= metrics["earliest"]
        )
        return self._known_keys(bitmap, recent)

    def _one_of_each_new(self, df: DataFrame, seen_keys: DataFrame | None) -> DataFrame:
        deduped = df.dropDuplicates(self._key)
        return (
            deduped if seen_keys is None else deduped.join(seen_keys, self._key, "anti")
        )

    def _words(self, df: DataFrame) -> DataFrame:
        """Encode the keys as a bitmap: a row per 64-bit `word`, with its `bits` and time range."""
        sequence_number = F.col(self._number)
        bits = df.select(
            *self._series,
            F.shiftright(sequence_number, _WORD_SHIFT).alias("word"),
            bit_mask(F.pmod(sequence_number, _WORD_BITS)).alias("bits"),
            F.coalesce(F.unix_micros(self._time), F.lit(_MAX_TIMESTAMP)).alias(
                "latest"
            ),
        )
        return self._merge(bits.withColumn("earliest", F.col("latest")))

    def _merge(self, bitmap: DataFrame) -> DataFrame:
        merged = bitmap.groupBy(*self._series, "word").agg(
            F.bit_or("bits").alias("bits"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        return merged.sortWithinPartitions("latest")

    def _known_keys(self, bitmap: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return the keys whose bits are set in both `bitmap` and `ledger`."""
        seen = ledger.select(*self._series, "word", F.col("bits").alias("seen"))
        intersection = bitmap.join(seen, [*self._series, "word"]).select(
            *self._series,
            "word",
            F.col("bits").bitwiseAND(F.col("seen")).alias("again"),
        )
        bit_index = F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        bits = intersection.filter(F.col("again") != 0).withColumn("bit", bit_index)
        sequence_number = F.shiftleft("word", _WORD_SHIFT) + F.col("bit")
        set_bits = bits.filter(F.getbit("again", "bit") == 1)
        return set_bits.select(*self._series, sequence_number.alias(self._number))


def build_message_deduplicator(
    spark: SparkSession, topic: Topic, folder: str
) -> StreamDeduplicator:
    """Build a deduplicator for the topic, dropping `msg_key` and storing the ledger in `folder`."""
    messages = topic.read_stream(spark).drop("msg_key")
    return StreamDeduplicator(messages, MESSAGE_KEY, "msg_time", f"{folder}/ledger")
