"""Skew-aware joins that distribute hot keys across tasks."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from marketlens.functions.hashing import salt
from marketlens.settings import get_broadcast_threshold, get_task_count
from marketlens.sources.scratch import checkpoint_with_metrics

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1024

# Tile counts are estimated from a sample that has about this many rows for each tile.
_SAMPLES_PER_TILE = 16


class SizedTable(NamedTuple):
    """A materialised table with its measured size."""

    table: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        return self.bytes <= get_broadcast_threshold(self.table.sparkSession)

    def broadcast_if_small(self) -> DataFrame:
        """Hint a broadcast join if small, otherwise sort-merge. The join key must not be skewed."""
        return F.broadcast(self.table) if self.is_small else self.table.hint("merge")


def materialise_with_size(df: DataFrame) -> SizedTable:
    """Materialise and measure a table in one pass. Spark's own size estimates can be far off."""
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    table, metrics = checkpoint_with_metrics(
        df, rows=F.count("*"), bytes=F.zeroifnull(F.sum(row_bytes))
    )
    return SizedTable(table, **metrics)


class LookupTable:
    """A materialised lookup table with at most one row per join key.

    The table is broadcast if it fits the session's threshold. Otherwise both sides are shuffled,
    and keys with more than half the average rows per task are salted. Row counts per key come from
    the `records` column of `counts`, which defaults to the table itself. Pass `counts` explicitly
    if the table omits keys that may be hot.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ):
        self._size = materialise_with_size(table)
        self._table = self._size.table
        self._keys = list(keys)
        self._counts = self._table if counts is None else counts

    @property
    def is_empty(self) -> bool:
        return self._size.rows == 0

    def attach(
        self, input_df: DataFrame, row_key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `input_df` to the lookup table. `row_key` identifies rows within a join key."""
        if self._size.is_small:
            return input_df.join(F.broadcast(self._table), self._keys, how)
        hot_keys_df = self._hot_keys()

        def with_salt_count(df: DataFrame) -> DataFrame:
            hashed_df = df.withColumn("_hash", F.xxhash64(*self._keys))
            return hashed_df.join(F.broadcast(hot_keys_df), "_hash", "left").fillna(
                {"_salts": 1}
            )

        salted_df = with_salt_count(input_df).withColumn(
            "_salt", salt(row_key, F.col("_salts"))
        )
        replicated_df = with_salt_count(self._table).withColumn(
            "_salt", _explode_range(F.col("_salts"))
        )
        replicated_df = replicated_df.drop("_hash", "_salts").hint("merge")
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop(
            "_hash", "_salts", "_salt"
        )

    def _hot_keys(self) -> DataFrame:
        """Return the hash and salt count of each hot key, at most two rows per task."""
        total_rows = self._counts.agg(F.zeroifnull(F.sum("records"))).first()[0]
        rows_per_salt = max(
            1, math.ceil(total_rows / (2 * get_task_count(self._table.sparkSession)))
        )
        hot_keys_df = self._counts.filter(F.col("records") > rows_per_salt)
        by_hash = hot_keys_df.groupBy(F.xxhash64(*self._keys).alias("_hash"))
        return by_hash.agg(F.ceil(F.sum("records") / rows_per_salt).alias("_salts"))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return word_size + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                word_size,
            )
        case ArrayType(elementType=NumericType()):
            return word_size + word_size * F.zeroifnull(F.array_size(value))
        case ArrayType():
            sizes = F.transform(
                value, lambda element: _estimate_bytes(element, data_type.elementType)
            )
            return F.coalesce(
                F.aggregate(sizes, word_size, lambda total, size: total + size),
                word_size,
            )
    return word_size


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_key: Sequence[str],
    right_key: Sequence[str],
    tile_rows: int | None = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join on a key that may be skewed on both sides.

    The cross product of each hot key is split into a grid of tiles with about `tile_rows` rows per
    side. Each input row is replicated across one grid row or column, so every match falls in
    exactly one tile. Tile counts are estimated from a sample and don't affect the result. Pass
    `tile_rows=None` for a plain join when the key can't be skewed.
    """
    if tile_rows is None:
        return left.join(right, on)
    stride = max(1, tile_rows // _SAMPLES_PER_TILE)

    def sample_join_keys(
        df: DataFrame, row_key: Sequence[str], is_left: bool
    ) -> DataFrame:
        return df.filter(salt(row_key, stride, "sizing") == 0).select(
            on, F.lit(is_left).alias("left")
        )

    def estimate_tile_count(side_filter: Column) -> Column:
        return F.greatest(
            F.ceil(F.count_if(side_filter) * stride / tile_rows), F.lit(1)
        )

    sampled_df = sample_join_keys(left, left_key, True).union(
        sample_join_keys(right, right_key, False)
    )
    tile_counts_df = sampled_df.groupBy(on).agg(
        (F.count("*") * stride).alias("records"),
        estimate_tile_count(F.col("left")).alias("_rows"),
        estimate_tile_count(~F.col("left")).alias("_columns"),
    )
    hot_key_lookup = LookupTable(
        tile_counts_df.filter(F.col("_rows") * F.col("_columns") > 1), [on]
    )
    if hot_key_lookup.is_empty:
        return left.join(right, on)
    tile_keys = [on, "_row", "_column"]

    def partition_by_tile(
        df: DataFrame, row_key: Sequence[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        with_counts_df = hot_key_lookup.attach(df, row_key, "left").fillna(
            {"_rows": 1, "_columns": 1}
        )
        salted_df = with_counts_df.withColumn(
            salt_col, salt(row_key, F.col(f"{salt_col}s"), "tile")
        )
        replicated_df = salted_df.withColumn(
            replica_col, _explode_range(F.col(f"{replica_col}s"))
        )
        tiled_df = replicated_df.select(*df.columns, "_row", "_column")
        return tiled_df.repartition(get_task_count(df.sparkSession), *tile_keys)

    tiled_left_df = partition_by_tile(left, left_key, "_row", "_column")
    tiled_right_df = partition_by_tile(right, right_key, "_column", "_row")
    return tiled_left_df.join(tiled_right_df.hint("merge"), tile_keys).drop(
        "_row", "_column"
    )
