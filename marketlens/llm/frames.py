"""DataFrame and query plan helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.skew import SizedTable, materialise_with_size
from marketlens.settings import get_broadcast_threshold

# Up to this measured size, broadcasting a table is far cheaper than shuffling the texts it joins.
BROADCAST_THRESHOLD_BYTES = 32 << 20

# (max, min) bytes per task when reading a materialized table. Smaller tasks aren't worth the overhead.
_TASK_BYTES = (32 << 20, 256 << 10)

_PASSTHROUGH_PREFIX = "given:"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stash_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Prefix the existing columns to avoid name collisions, and add `inputs` as new columns."""
    prefixed_names = [_PASSTHROUGH_PREFIX + name for name in df.columns]
    return df.select("*", *inputs.values()).toDF(*prefixed_names, *inputs)


def stashed_columns(df: DataFrame) -> list[Column]:
    """Return the passthrough columns prefixed by `stash_columns`."""
    return [
        _quoted_col(name) for name in df.columns if name.startswith(_PASSTHROUGH_PREFIX)
    ]


def restore_columns(df: DataFrame, *outputs: str) -> DataFrame:
    """Restore the stashed columns and add `outputs`, replacing any column with the same name."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = {
        name.lower(): _quoted_col(_PASSTHROUGH_PREFIX + name).alias(name)
        for name in names
    }
    return df.select(
        *(columns | {name.lower(): _quoted_col(name) for name in outputs}).values()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream expressions don't re-evaluate them.

    Catalyst may inline a projected expression into a filter or a lambda, where it would run again
    for every array element. It never inlines the output of a generator.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*_alias_columns(columns)))))


def materialize(df: DataFrame) -> SizedTable:
    """Materialize and measure a DataFrame, then coalesce it according to its size."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        sized = materialise_with_size(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_partitions, max_partitions = (
        sized.bytes // task_bytes + 1 for task_bytes in _TASK_BYTES
    )
    return sized._replace(
        table=sized.table.coalesce(
            max(min_partitions, min(parallelism, max_partitions))
        )
    )


def fits_broadcast(sized: SizedTable) -> bool:
    threshold = get_broadcast_threshold(sized.table.sparkSession)
    return threshold >= 0 and sized.bytes <= max(threshold, BROADCAST_THRESHOLD_BYTES)


def with_join_hint(small_side: DataFrame | SizedTable) -> DataFrame:
    """Add a size-based join hint to a table that will be joined to a much wider or longer one.

    Uses a broadcast join if the table is small enough and the session allows broadcasts. Otherwise
    uses a sort-merge join, which can spill to disk and lets Spark split skewed partitions.
    """
    sized = (
        small_side if isinstance(small_side, SizedTable) else materialize(small_side)
    )
    return (
        F.broadcast(sized.table) if fits_broadcast(sized) else sized.table.hint("merge")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, instead of at garbage collection.

    They are not needed once the result is in shared storage, even if executors are lost.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
