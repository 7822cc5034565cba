"""Append-only and merged Parquet tables for streaming jobs. Writes are idempotent per batch ID."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.versions import VersionedFolder

# Number of recent table snapshots to keep on disk, since readers may still be scanning them.
RETAINED_BATCHES = 3


class AppendedTable:
    """An append-only table with one subfolder per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._batches = VersionedFolder(spark, path)
        self._reader = spark.read.schema(schema)

    def has(self, batch_id: int) -> bool:
        return self._batches.has(batch_id)

    def add(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            with self._batches.new_version(batch_id) as path:
                df.write.parquet(path)

    def read(self) -> DataFrame:
        return self._reader.parquet(*self._batches.paths())


class MergedTable:
    """A table that combines all batches with `merge_fn`, whose output must itself be mergeable.

    A `small` table is rewritten by every batch, so its latest subfolder holds the full result. For
    a table that grows with the data, that would make each batch slower than the last, so tiered
    compaction is used instead: every second batch is merged with the previous one, every fourth
    with the previous three, and so on (Bentley and Saxe, 1980). After n batches a row has been
    rewritten at most log2(n) times, and a reader merges as many parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
        *,
        small: bool = False,
    ):
        self._parts = VersionedFolder(spark, path)
        self._reader = spark.read.schema(schema)
        self.merge = merge_fn
        self._small = small

    def add(self, merged_df: DataFrame, batch_id: int) -> None:
        """Add a batch whose own rows are already merged. Batch IDs must be consecutive."""
        if self._parts.has(batch_id):
            return
        if parts_to_compact := self._covering(batch_id) - self._covering(batch_id + 1):
            merged_df = self.merge(merged_df.unionByName(self._read(parts_to_compact)))
        with self._parts.new_version(batch_id) as path:
            merged_df.write.parquet(path)
        retained_parts = [
            self._covering(batch_id + 1 - age) for age in range(RETAINED_BATCHES)
        ]
        self._parts.retire(keep=set().union(*retained_parts))

    def read(self) -> DataFrame:
        part_ids = self._covering(self._parts.next_number())
        return (
            self._read(part_ids)
            if len(part_ids) == 1
            else self.merge(self._read(part_ids))
        )

    def parts_before(self, batch_id: int) -> DataFrame:
        """Read the parts that made up the table before `batch_id`, without merging them."""
        return self._read(self._covering(batch_id))

    def _covering(self, num_batches: int) -> set[int]:
        """Return the IDs of the parts that cover the first `num_batches` batches.

        A part's ID is the ID of the batch that wrote it.
        """
        part_ids = set()
        while num_batches > 0:
            part_ids.add(num_batches - 1)
            num_batches = 0 if self._small else num_batches & (num_batches - 1)
        return part_ids

    def _read(self, part_ids: set[int]) -> DataFrame:
        return self._reader.parquet(*map(self._parts.path_of, sorted(part_ids)))
