"""Uniform samples and train/test splits of exact size.

Each row gets a random priority derived from its key, and the rows with the smallest priorities are
selected. This has the same distribution as reservoir sampling without a sequential scan, and two
samples drawn with the same seed can be merged by sampling their union.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import fresh_seed, random_priority
from marketlens.operators.ranking import limit_per_group
from marketlens.sources.scratch import checkpoint

# Default sample size, test set fraction and train/test split seed.
SAMPLE_ROWS = 10
TEST_FRACTION = 0.2
SPLIT_SEED = 42

# Each counting pass buckets the priorities by this many additional leading bits.
_BUCKET_BITS = 8


def sample(
    df: DataFrame, key: Sequence[str], size: int = SAMPLE_ROWS, seed: int | None = None
) -> DataFrame:
    """Sample `size` rows without replacement, or return all rows if there are fewer."""
    return (
        _with_priority(df, key, seed)
        .orderBy("_priority", *key)
        .limit(size)
        .drop("_priority")
    )


def sample_per_group(
    df: DataFrame,
    group_col: str,
    key: Sequence[str],
    size: int = SAMPLE_ROWS,
    seed: int | None = None,
) -> DataFrame:
    """Sample up to `size` rows per non-null group, and add the group's size as `group_rows`."""
    non_null_df = df.filter(F.col(group_col).isNotNull())
    sampled_df = limit_per_group(
        _with_priority(non_null_df, key, seed), [group_col], ["_priority", *key], size
    )
    group_sizes_df = non_null_df.groupBy(group_col).agg(
        F.count("*").alias("group_rows")
    )
    return sampled_df.join(group_sizes_df, group_col).select(*df.columns, "group_rows")


def _with_priority(df: DataFrame, key: Sequence[str], seed: int | None) -> DataFrame:
    return df.withColumn(
        "_priority",
        random_priority(key, fresh_seed() if seed is None else seed, "draw"),
    )


@dataclass(frozen=True)
class Split:
    """A train/test split by key, applicable to any DataFrame that has the key columns."""

    is_test: Column
    train_size: int
    test_size: int

    def train(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.is_test)

    def test(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_test)

    def with_side(self, df: DataFrame) -> DataFrame:
        """Add a `side` column that labels each row as train or test."""
        return df.withColumn("side", F.when(self.is_test, "test").otherwise("train"))


def random_split(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    sortable_rows: int = 10_000,
) -> Split:
    """Hold out exactly `test_share` of the rows, rounded up, regardless of order or partitioning.

    Avoids a full sort or shuffle. Counting priorities by their leading bits locates the bucket
    containing the test cutoff, and only that bucket of at most `sortable_rows` rows is sorted.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie strictly between 0 and 1")
    priority = random_priority(key, seed, "split")
    candidates_df = df.select(priority.alias("priority"))
    shift = 64 - _BUCKET_BITS
    bucket_counts = _count_rows_per_bucket(candidates_df, shift)
    total_rows = sum(size for _, size in bucket_counts)
    if total_rows == 0:
        return Split(F.lit(False), 0, 0)
    test_size = remaining = math.ceil(Fraction(str(test_share)) * total_rows)
    while True:
        for bucket, size in bucket_counts:
            if remaining <= size:
                break
            remaining -= size
        candidates_df = candidates_df.filter(F.shiftright("priority", shift) == bucket)
        if size <= sortable_rows or shift < _BUCKET_BITS:
            break
        shift -= _BUCKET_BITS
        candidates_df = checkpoint(candidates_df)
        bucket_counts = _count_rows_per_bucket(candidates_df, shift)
    cutoff = candidates_df.orderBy("priority").offset(remaining - 1).first()["priority"]
    return Split(priority <= cutoff, total_rows - test_size, test_size)


def _count_rows_per_bucket(
    candidates_df: DataFrame, shift: int
) -> list[tuple[int, int]]:
    """Return at most 2 ** `_BUCKET_BITS` (bucket, row count) pairs, sorted by bucket."""
    return sorted(
        candidates_df.groupBy(F.shiftright("priority", shift)).count().collect()
    )
