"""Exact and approximate distinct counts of coin ids.

The Flajolet-Martin register is the maximum number of trailing zero bits in any id's hash, and the
cardinality estimate is 2 to that power. The estimate is coarse, but the state is a single integer
that merges by taking the maximum. Null ids are ignored throughout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.hashing import trailing_zeros
from marketlens.functions.numbers import bit_mask
from marketlens.sources.scratch import checkpoint_with_metrics

# A HyperLogLog sketch with 2 ** 14 buckets has a relative error of about 0.8%.
_HLL_PRECISION_BITS = 14


def register(zero_counts: Column | str) -> Column:
    """Aggregate trailing-zero counts or registers into one register, or 0 for empty input."""
    return F.zeroifnull(F.max(zero_counts))


def estimate(max_zeros: Column | str) -> Column:
    """Return a register's cardinality estimate, without bias correction."""
    return bit_mask(max_zeros)


def merge_registers(registers_df: DataFrame) -> DataFrame:
    """Merge registers into a single row with `max_zeros` and its `estimate`."""
    merged_df = registers_df.agg(register("max_zeros").alias("max_zeros"))
    return merged_df.withColumn("estimate", estimate("max_zeros"))


def _drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id").isNotNull())


def distinct_estimate(df: DataFrame) -> DataFrame:
    """Return a single row with the non-null id count (`records`), `max_zeros` and `estimate`."""
    max_zeros = register(trailing_zeros("id"))
    summary_df = df.agg(F.count("id").alias("records"), max_zeros.alias("max_zeros"))
    return summary_df.withColumn("estimate", estimate("max_zeros"))


def trailing_zeros_by_id(df: DataFrame) -> DataFrame:
    """Return `trailing_zeros` per distinct id, with `sets_estimate` flagging ids at the maximum."""
    ids_df = (
        _drop_null_ids(df)
        .select("id")
        .distinct()
        .withColumn("trailing_zeros", trailing_zeros("id"))
    )
    ids_df, metrics = checkpoint_with_metrics(ids_df, most=register("trailing_zeros"))
    return ids_df.withColumn(
        "sets_estimate", F.col("trailing_zeros") == metrics["most"]
    )


def daily_estimates(df: DataFrame, timestamp_col: str = "observed_at") -> DataFrame:
    """Return the exact distinct count, register, estimate and running estimate per UTC day."""
    # Derive the date from epoch seconds so it is independent of the session time zone.
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )
    valid_df = _drop_null_ids(df).filter(F.col(timestamp_col).isNotNull())
    daily_ids_df = valid_df.select(day.alias("observed_day"), "id").distinct()
    daily_df = daily_ids_df.groupBy("observed_day").agg(
        F.count("*").alias("distinct_ids"),
        register(trailing_zeros("id")).alias("max_zeros"),
    )
    # The unpartitioned window only covers one row per day.
    running_max = F.max("max_zeros").over(Window.orderBy("observed_day"))
    estimates = {
        "estimate": estimate("max_zeros"),
        "running_estimate": estimate(running_max),
    }
    return daily_df.withColumns(estimates)


def compare_estimates(df: DataFrame) -> DataFrame:
    """Return a single row with the exact, Flajolet-Martin and HyperLogLog distinct counts."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_PRECISION_BITS)
    ids_df = _drop_null_ids(df).select("id").distinct()
    return ids_df.agg(
        F.count("*").alias("distinct_ids"),
        estimate(register(trailing_zeros("id"))).alias("single_register_estimate"),
        F.hll_sketch_estimate(sketch).alias("close_estimate"),
    )
