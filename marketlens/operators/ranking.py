"""Top-N selection, pagination, latest-row selection and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.scratch import checkpoint
from marketlens.sources.tables import create_literal_table

# Number of rows on the radar chart and on each page of a snapshot, respectively.
TOP_ROWS = 5
PAGE_ROWS = 10

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def get_top_rows(
    df: DataFrame, sort_col: str, key: Sequence[str], n: int = TOP_ROWS
) -> DataFrame:
    """Return the top `n` rows by `sort_col` with a 1-based `place`, breaking ties by lowest key."""
    order = [F.desc(sort_col), *key]
    # The unpartitioned window is safe because it is applied after the limit.
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("place", rank)


def get_top_distinct_rows(
    df: DataFrame, sort_col: str, key: Sequence[str], n: int = TOP_ROWS
) -> DataFrame:
    """Like `get_top_rows`, but rank duplicates once. Rows with equal keys must be identical.

    Each partition selects its local top `n` first, so only those are shuffled for deduplication.
    """
    local_rank = F.dense_rank().over(
        Window.partitionBy("_task").orderBy(F.desc(sort_col), *key)
    )
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
        "_rank", local_rank
    )
    candidates = ranked.filter(F.col("_rank") <= n).select(df.columns).distinct()
    return get_top_rows(candidates, sort_col, key, n)


def limit_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group in the given order, with a 1-based `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so each task shuffles at most `n` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def paginate_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_col: str,
    key: Sequence[str],
    page: int = 1,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return one page per group, ordered by `sort_col` descending, breaking ties by lowest key."""
    if page < 1:
        raise ValueError("pages count from 1")
    ranked = limit_per_group(df, group_cols, [F.desc(sort_col), *key], page * page_rows)
    return ranked.filter(F.col("place") > (page - 1) * page_rows)


def latest_per_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest row by `order` for each non-null `id`. Nulls sort as oldest."""
    value_cols = [column for column in df.columns if column != "id"]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    by_id = df.filter(F.col("id").isNotNull()).groupBy("id").agg(latest)
    return by_id.select("id", "latest.*").select(df.columns)


def with_global_index(
    df: DataFrame, order: Sequence[str], index_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row index without shuffling all rows to a single partition.

    `order` must have no ties. Each range partition is sorted and numbered locally, then offset by
    the row counts of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        partitioned.withColumn("_slot", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_slot", _ROW_BITS))
    # Safe to collect: there is at most one row per shuffle partition.
    sizes = sorted(indexed.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (part_id, start - (part_id << _ROW_BITS))
        for (part_id, _), start in zip(sizes, starts)
    ]
    offsets_df = create_literal_table(
        df.sparkSession, offsets, "_range bigint, _shift bigint"
    )
    joined = indexed.join(F.broadcast(offsets_df), "_range")
    return joined.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(index_col)
    )
