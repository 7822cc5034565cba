"""Duplicate detection by coin id. Only ids are compared, and a null id is never a duplicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlens.operators import bloom
from marketlens.operators.skew import LookupTable, materialise_with_size
from marketlens.sources.scratch import checkpoint_with_metrics


def first_occurrences(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each non-null `id` with the key of its first row."""
    by_id = df.filter(F.col("id").isNotNull()).groupBy("id")
    if len(key) == 1:
        # min() on a numeric column uses a hash aggregate, while min() on a struct needs a sort.
        return by_id.agg(F.min(key[0]).alias(key[0]))
    return by_id.agg(F.min(F.struct(*key)).alias("first")).select("id", "first.*")


def flag_duplicate_rows(
    df: DataFrame, first_seen_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `flagged`, true for rows with a non-null id whose key is not in `first_seen_df`.

    Joins on the row key rather than the id to avoid skew from frequently polled coins.
    """
    joined = df.join(
        first_seen_df.select(*key, F.lit(True).alias("_new")), list(key), "left"
    )
    is_duplicate = F.col("id").isNotNull() & F.col("_new").isNull()
    return joined.select(*df.columns, is_duplicate.alias("flagged"))


def flag_probable_duplicates(
    df: DataFrame,
    key: Sequence[str],
    capacity: int = bloom.CAPACITY,
    error_rate: float = bloom.ERROR_RATE,
) -> DataFrame:
    """Add `flagged`, matching a Bloom filter that processes rows sequentially in key order.

    Every duplicate is flagged, with occasional false positives. The filter is sized for the larger
    of `capacity` and the distinct id count. Only first occurrences update the filter and blocks are
    independent, so its state at each row is a running bitwise OR over the few ids in each block.
    """
    first_rows, metrics = checkpoint_with_metrics(
        first_occurrences(df, key), ids=F.count("*")
    )
    num_blocks = bloom.blocks_needed(max(capacity, metrics["ids"]), error_rate)
    block_window = Window.partitionBy("block").orderBy(*key)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    filter_states = first_rows.withColumn(
        "block", bloom.block_index(num_blocks)
    ).withColumns(
        {
            word: F.bit_or(mask).over(preceding_window)
            for word, mask in bloom.bit_masks().items()
        }
    )
    first_seen_df = filter_states.filter(~bloom.all_bits_set()).select(*key)
    return flag_duplicate_rows(
        df, materialise_with_size(first_seen_df).broadcast_if_small(), key
    )


def flag_exact_duplicates(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Add `first_seq`, the lowest sequence number for the row's id, and a `duplicate` flag."""
    id_stats = df.groupBy("id").agg(
        F.min(seq_col).alias("first_seq"), F.count("*").alias("records")
    )
    joined = LookupTable(id_stats, ["id"]).attach(df, [seq_col], "left")
    is_duplicate = F.coalesce(F.col(seq_col) > F.col("first_seq"), F.lit(False))
    return joined.select(*df.columns, "first_seq", is_duplicate.alias("duplicate"))


def deduplicate_by_id(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Keep the first row per id, ordered by the numeric `seq_col`, and all rows with a null id."""
    null_id_key = F.when(F.col("id").isNull(), F.col(seq_col))
    # min_by on a whole row forces a sort aggregate, while numeric columns allow a hash aggregate.
    # A coin's non-numeric columns rarely vary, so pre-aggregating by them leaves little to sort.
    numeric_cols = [
        f.name for f in df.drop("id").schema if isinstance(f.dataType, NumericType)
    ]
    pre_aggregated = df.groupBy(*df.drop(*numeric_cols).columns, null_id_key).agg(
        *[F.min_by(column, seq_col).alias(column) for column in numeric_cols]
    )
    first_row = F.min_by(F.struct(*df.columns), seq_col).alias("first")
    return pre_aggregated.groupBy("id", null_id_key).agg(first_row).select("first.*")
