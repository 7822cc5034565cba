"""Count point pairs within a radius without enumerating them all.

Points are aggregated into bounding boxes on a grid. A box pair entirely within the radius
contributes the product of its point counts, and a pair entirely beyond it is pruned. The rest are
subdivided on a finer grid (Gray and Moore, "N-Body Problems in Statistical Learning", 2000). A
cluster of n points costs about O(n ** 1.5), or O(n) if it is narrower than the radius.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import length
from marketlens.settings import get_task_count
from marketlens.sources.scratch import checkpoint, checkpoint_with_metrics

# Box pairs with at most this many point pairs are compared by brute force.
LEAF_PAIRS = 1024

# Minimum factor by which the cell width shrinks at each grid level.
_REFINEMENT_FACTOR = 4

_MIN_CELL_WIDTH = math.ulp(0.0)

PairSearch = Callable[[DataFrame, list[str], tuple[str, str], float], DataFrame]


def count_close_pairs(
    points: DataFrame,
    radius: float,
    find_pairs: PairSearch,
    max_leaf_pairs: int = LEAF_PAIRS,
) -> DataFrame:
    """Return exact partial counts (`label_a`, `label_b`, `pairs`) of ordered pairs within `radius`.

    Points must be distinct, with finite `x` and `y` and a `label` that nearby points mostly share.
    Self-pairs are excluded. `find_pairs(df, key, axes, radius)` returns the row pairs within a
    radius and is only called on sparse input. `max_leaf_pairs` does not affect the totals.
    """
    width = _power_of_two_below(radius / 2)
    boxes, metrics = checkpoint_with_metrics(
        _aggregate_boxes(points, width), most=F.zeroifnull(F.max("points"))
    )
    if metrics["most"] ** 2 <= max_leaf_pairs:
        return _to_unit_counts(find_pairs(points, ["x", "y"], ("x", "y"), radius))
    # No box is wider than the radius, so boxes with a close pair have corners within this distance.
    box_pairs = find_pairs(boxes, ["box"], ("low_x", "low_y"), 2.5 * radius)
    return reduce(
        DataFrame.union,
        _count_by_grid_level(points, box_pairs, width, radius, max_leaf_pairs),
    )


def _count_by_grid_level(
    points: DataFrame,
    box_pairs: DataFrame,
    width: float,
    radius: float,
    max_leaf_pairs: int,
) -> Iterator[DataFrame]:
    """Yield partial counts for the box pairs resolved at each grid level."""
    product = F.col("points_a") * F.col("points_b")
    pair_count = product - F.when(
        F.col("box_a") == F.col("box_b"), F.col("points_a")
    ).otherwise(0)
    needs_split = ~F.col("inside") & (F.col("pairs") > max_leaf_pairs)
    while True:
        candidates = box_pairs.filter(_min_box_distance() < radius).select(
            *[f"{name}_{side}" for name in ("box", "label") for side in "ab"],
            pair_count.alias("pairs"),
            (_max_box_distance() < radius).alias("inside"),
            _longest_side().alias("side"),
        )
        classified, metrics = checkpoint_with_metrics(
            candidates, side=F.max(F.when(needs_split, F.col("side")))
        )
        yield classified.filter("inside").select("label_a", "label_b", "pairs")

        binned = points.withColumn("parent", _box_key(width))
        point_pairs = _expand_box_pairs(
            classified.filter(~F.col("inside") & ~needs_split), binned
        )
        distance = length(*[F.col(f"{axis}_a") - F.col(f"{axis}_b") for axis in "xy"])
        yield _to_unit_counts(point_pairs.filter(distance < radius))

        if metrics["side"] is None:
            return
        width = _power_of_two_below(min(width, metrics["side"]) / _REFINEMENT_FACTOR)
        parents = (
            classified.filter(needs_split)
            .select(F.col("box_a").alias("parent"))
            .distinct()
        )
        points = checkpoint(binned.join(parents.hint("merge"), "parent", "semi"))
        box_pairs = _expand_box_pairs(
            classified.filter(needs_split), _aggregate_boxes(points, width, "parent")
        )


def _power_of_two_below(value: float) -> float:
    """Round down to a power of two, so cell corners are exact and each grid nests in its parent."""
    return math.ldexp(0.5, math.frexp(max(value, _MIN_CELL_WIDTH))[1])


def _box_key(width: float) -> Column:
    """Build a key from a point's cell and label. Cells along the axes are twice the usual width."""
    corner = [(F.col(axis) - F.col(axis) % width).cast("string") for axis in "xy"]
    return F.concat_ws(" ", *corner, F.col("label").cast("string"))


def _aggregate_boxes(points: DataFrame, width: float, *group_cols: str) -> DataFrame:
    """Return the point count (`points`) and bounds of each box."""
    return points.groupBy(*group_cols, _box_key(width).alias("box"), "label").agg(
        F.count("*").alias("points"),
        *[F.min(axis).alias(f"low_{axis}") for axis in "xy"],
        *[F.max(axis).alias(f"high_{axis}") for axis in "xy"],
    )


def _expand_box_pairs(box_pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each box pair into all pairs of its few children by joining on `parent`."""
    expanded = box_pairs.select("box_a", "box_b")
    num_partitions = get_task_count(box_pairs.sparkSession)
    expanded = expanded.toDF("parent_a", "parent_b")
    for side in "ab":
        side_df = children.toDF(*[f"{name}_{side}" for name in children.columns])
        join_key = f"parent_{side}"
        expanded = expanded.repartition(num_partitions, join_key).join(
            side_df.hint("merge"), join_key
        )
    return expanded


def _to_unit_counts(pairs: DataFrame) -> DataFrame:
    is_distinct = (F.col("x_a") != F.col("x_b")) | (F.col("y_a") != F.col("y_b"))
    return pairs.filter(is_distinct).select(
        "label_a", "label_b", F.lit(1).cast("bigint").alias("pairs")
    )


def _axis_gap(bound: str, other_bound: str, axis: str) -> Column:
    """Return the maximum of either box's `bound` minus the other's `other_bound`, floored at 0."""
    left = f"{bound}_{axis}_"
    right = f"{other_bound}_{axis}_"
    return F.greatest(
        *[F.col(left + a) - F.col(right + b) for a, b in ("ab", "ba")], F.lit(0.0)
    )


def _min_box_distance() -> Column:
    return length(*[_axis_gap("low", "high", axis) for axis in "xy"])


def _max_box_distance() -> Column:
    return length(*[_axis_gap("high", "low", axis) for axis in "xy"])


def _longest_side() -> Column:
    suffixes = [f"{axis}_{side}" for axis in "xy" for side in "ab"]
    return F.greatest(
        *[F.col(f"high_{suffix}") - F.col(f"low_{suffix}") for suffix in suffixes]
    )
