"""Exact and approximate quantiles of finite values in each non-null group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import with_global_index
from marketlens.operators.skew import LookupTable, materialise_with_size

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Groups with at most this many values are collected and sorted as a single array.
MAX_ARRAY_ROWS = 20_000


def compute_exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    key: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
    array_rows: int = MAX_ARRAY_ROWS,
) -> DataFrame:
    """Return each group's row count (`records`) and exact, linearly interpolated quantiles.

    Spark's `percentile` holds an entire group in one task's memory. To avoid that, groups are
    counted first, and those with more than `array_rows` values use a distributed sort.
    """
    values = df.filter(F.col(group_col).isNotNull()).select(
        group_col, F.col(value_col).alias("value"), *key
    )
    group_sizes = values.groupBy(group_col).agg(F.count("*").alias("records"))
    large_groups = LookupTable(
        group_sizes.filter(F.col("records") > array_rows), [group_col]
    )
    if large_groups.is_empty:
        return _quantiles_from_arrays(values, group_col, levels)
    small_result = _quantiles_from_arrays(
        large_groups.attach(values, key, "anti"), group_col, levels
    )
    return small_result.union(
        _quantiles_from_ranges(
            large_groups.attach(values, key, "semi"), group_col, key, levels
        )
    )


def _quantiles_from_arrays(
    df: DataFrame, group_col: str, levels: Mapping[str, float]
) -> DataFrame:
    groups = df.groupBy(group_col).agg(
        F.count("*").alias("records"),
        F.sort_array(F.collect_list("value")).alias("sorted"),
    )
    quantiles = _interpolate_quantiles(
        levels, lambda rank: F.get("sorted", rank.cast("int"))
    )
    return groups.select(group_col, "records", *quantiles)


def _quantiles_from_ranges(
    df: DataFrame, group_col: str, key: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    indexed = with_global_index(df, [group_col, "value", *key])
    group_ranges = indexed.groupBy(group_col).agg(
        F.count("*").alias("records"), F.min("position").alias("first")
    )
    ranks = [
        round_fn(_quantile_rank(level))
        for level in levels.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_ranks = group_ranges.withColumn(
        "rank", F.explode(F.array_distinct(F.array(*ranks)))
    )
    positions = materialise_with_size(
        target_ranks.withColumn("position", F.col("first") + F.col("rank"))
    )
    rank_values = indexed.select("position", "value").join(
        positions.broadcast_if_small(), "position"
    )
    # The map holds at most two values per quantile level.
    by_rank = F.map_from_entries(F.collect_list(F.struct("rank", "value")))
    groups = rank_values.groupBy(group_col, "records").agg(by_rank.alias("by_rank"))
    quantiles = _interpolate_quantiles(
        levels, lambda rank: F.element_at("by_rank", rank)
    )
    return groups.select(group_col, "records", *quantiles)


def _quantile_rank(level: float) -> Column:
    return level * (F.col("records") - 1)


def _interpolate_quantiles(
    levels: Mapping[str, float], value_at: Callable[[Column], Column]
) -> list[Column]:
    def interpolate(rank: Column) -> Column:
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return [
        interpolate(_quantile_rank(level)).alias(name) for name, level in levels.items()
    ]


def compute_approx_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    levels: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate `compute_exact_quantiles` with a single-pass sketch of relative `rank_error`."""
    sketch = F.percentile_approx(
        value_col, list(levels.values()), round(1 / rank_error)
    )
    groups = df.filter(F.col(group_col).isNotNull()).groupBy(group_col)
    aggregated = groups.agg(F.count("*").alias("records"), sketch.alias("found"))
    quantiles = [F.get("found", index).alias(name) for index, name in enumerate(levels)]
    return aggregated.select(group_col, "records", *quantiles)
