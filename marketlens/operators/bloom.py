"""A Bloom filter of coin ids, stored as a table so that it can scale beyond a single machine.

The filter is blocked (Putze, Sanders and Singler, 2007): an id sets one bit in each of the eight
64-bit words of a single block. Each block is a row, so building is an aggregation and probing is a
join. It is also scalable (Almeida et al., 2007): when full, it adds a larger layer with a lower
false positive rate, which keeps the overall rate bounded as ids are added.
"""

import json
import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import bit_mask
from marketlens.sources import filesystem
from marketlens.sources.scratch import checkpoint_with_metrics

# Default initial capacity (number of ids) and false positive rate.
CAPACITY = 10_000
ERROR_RATE = 0.01

WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
BLOCKS_SCHEMA = ", ".join(
    ["layer int", "block bigint", *(f"{word} bigint" for word in WORD_COLUMNS)]
)
_LAYER_GROWTH = 4


def false_positive_rate(ids_per_block: float) -> float:
    """Return the expected false positive rate, assuming ids are assigned to blocks at random.

    This is the mean of (1 - (63/64) ** n) ** 8 over a Poisson-distributed n, expanded binomially.
    """
    return math.fsum(
        (-1) ** i
        * math.comb(len(WORD_COLUMNS), i)
        * math.exp(-ids_per_block * (1 - (63 / 64) ** i))
        for i in range(len(WORD_COLUMNS) + 1)
    )


def blocks_needed(capacity: int, error_rate: float) -> int:
    """Return the number of blocks needed to hold `capacity` ids without exceeding `error_rate`."""
    if capacity < 1 or not 1e-12 < error_rate < 1:
        raise ValueError(
            "a filter needs a positive capacity and an error rate in (1e-12, 1)"
        )
    ids_per_block = 512.0
    while false_positive_rate(ids_per_block) > error_rate:
        ids_per_block *= 0.98
    return math.ceil(capacity / ids_per_block)


def block_index(num_blocks: int, layer_index: int = 0) -> Column:
    """Return the index of the block that the row's `id` hashes to."""
    return F.pmod(F.xxhash64(F.lit(f"block:{layer_index}"), "id"), F.lit(num_blocks))


def bit_masks(layer_index: int = 0) -> dict[str, Column]:
    """Map each word column to the single-bit mask for the row's `id`."""
    id_hash = F.xxhash64(F.lit(f"bits:{layer_index}"), "id")
    positions = [
        F.shiftright(id_hash, 6 * i).bitwiseAND(63) for i in range(len(WORD_COLUMNS))
    ]
    return {word: bit_mask(position) for word, position in zip(WORD_COLUMNS, positions)}


def all_bits_set(layer_index: int = 0) -> Column:
    """Check whether all bits for the row's `id` are set. Null word columns count as unset."""
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in bit_masks(layer_index).items()
    ]
    return F.coalesce(reduce(and_, bit_checks), F.lit(False))


def merged_blocks(parts: DataFrame) -> DataFrame:
    """Merge partial blocks with bitwise OR into one row per layer and block."""
    return parts.groupBy("layer", "block").agg(
        *[F.bit_or(word).alias(word) for word in WORD_COLUMNS]
    )


class Layer(NamedTuple):
    """Layer metadata: id capacity, number of blocks and number of ids inserted."""

    capacity: int
    blocks: int
    ids: int


@dataclass(frozen=True)
class BloomFilter:
    """An immutable, initially empty Bloom filter. Layer n targets `error_rate` / 2 ** (n + 1)."""

    capacity: int = CAPACITY
    error_rate: float = ERROR_RATE
    layers: tuple[Layer, ...] = ()
    table: DataFrame | None = None

    def add(self, ids_df: DataFrame, count: int | None = None) -> "BloomFilter":
        """Return a filter with the `count` values of `id` added. Ids must be distinct, non-null."""
        if count is None:
            ids_df, metrics = checkpoint_with_metrics(
                ids_df.select("id"), count=F.count("*")
            )
            count = metrics["count"]
        if count == 0:
            return self
        *previous_layers, layer = self._layers_with_room(count)
        layer_index = len(previous_layers)
        blocks_df = ids_df.select(
            F.lit(layer_index).alias("layer"),
            block_index(layer.blocks, layer_index).alias("block"),
            *[mask.alias(word) for word, mask in bit_masks(layer_index).items()],
        )
        if self.table is not None:
            blocks_df = blocks_df.unionByName(self.table)
        layers = (*previous_layers, layer._replace(ids=layer.ids + count))
        return replace(self, layers=layers, table=merged_blocks(blocks_df))

    def _layers_with_room(self, count: int) -> tuple[Layer, ...]:
        last = self.layers[-1] if self.layers else None
        if last and last.ids + count <= last.capacity:
            return self.layers
        capacity = max(count, last.capacity * _LAYER_GROWTH if last else self.capacity)
        num_blocks = blocks_needed(
            capacity, self.error_rate / 2 ** (len(self.layers) + 1)
        )
        return (*self.layers, Layer(capacity, num_blocks, 0))

    def blocks_of(self, ids_df: DataFrame) -> DataFrame:
        """Return the distinct (`layer`, `block`) keys needed to probe these ids."""
        block_indices = [
            block_index(layer.blocks, i) for i, layer in enumerate(self.layers)
        ]
        return ids_df.select(
            F.posexplode(F.array(*block_indices)).alias("layer", "block")
        ).distinct()

    def probe(self, ids_df: DataFrame, output_col: str) -> DataFrame:
        """Add a column flagging each `id` that may be in the filter. There are no false negatives.

        Pass one row per id to avoid skew in the join on `block`.
        """
        result_df = ids_df.withColumn(output_col, F.lit(False))
        for layer_index, layer in enumerate(self.layers):
            blocks_df = self.table.filter(F.col("layer") == layer_index).drop("layer")
            keyed_df = result_df.withColumn(
                "block", block_index(layer.blocks, layer_index)
            )
            is_match = F.col(output_col) | all_bits_set(layer_index)
            result_df = keyed_df.join(blocks_df, "block", "left").select(
                *ids_df.columns, is_match.alias(output_col)
            )
        return result_df

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the filter to an unused path."""
        if self.table is not None:
            self.table.write.parquet(f"{path}/blocks")
        metadata = {
            "capacity": self.capacity,
            "error_rate": self.error_rate,
            "layers": self.layers,
        }
        filesystem.create_text_file(spark, f"{path}/shape.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        bloom = cls.load_shape(spark, path)
        table = (
            spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
            if bloom.layers
            else None
        )
        return replace(bloom, table=table)

    @classmethod
    def load_shape(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load only a filter's metadata. Adding ids to it yields a table of just their bits."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/shape.json"))
        layers = tuple(Layer(*layer) for layer in metadata["layers"])
        return cls(metadata["capacity"], metadata["error_rate"], layers)
