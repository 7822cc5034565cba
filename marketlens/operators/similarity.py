"""Similarity self-joins on 2D points, by default over market cap and volume.

Points must have finite coordinates. Two points match if their Euclidean distance is strictly below
the radius; every point matches itself and other pairs appear in both orders. The output has each
input column twice, with the suffixes `_a` and `_b`, plus the `distance`.

Points are deduplicated and joined on shared buckets, with skewed buckets tiled across tasks. The
matches are then expanded back to rows. By definition, c identical points still produce c * c
pairs, so use `find_close_distinct_pairs` for data with many duplicates.
"""

import math
import random
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import floor_double, length
from marketlens.operators.pair_counts import LEAF_PAIRS, count_close_pairs
from marketlens.operators.skew import TILE_ROWS, tiled_join
from marketlens.schemas import SIMILARITY_AXES
from marketlens.sources.scratch import checkpoint_with_metrics, materialise_to_parquet

# Distance threshold and LSH bucket width, both in dollars.
RADIUS = 0.5
BUCKET_LENGTH = 1.0

DIRECTION_SEED = 42

# Grid cell width in radii. At this width, a point's search radius overlaps 2.25 cells on average.
_CELL_RADII = 4

# An LSH bucket is an unbounded strip. Splitting it into segments this many radii long avoids
# comparing distant points. A point near a boundary probes both segments, so no pair is lost.
_PIECE_RADII = 16

Axes = tuple[str, str]
Direction = tuple[float, float]


def generate_random_directions(
    count: int, seed: int = DIRECTION_SEED
) -> list[Direction]:
    """Generate independent random unit vectors. A larger `count` extends the same sequence."""
    rng = random.Random(seed)
    angles = [rng.uniform(0, math.tau) for _ in range(count)]
    return [(math.cos(angle), math.sin(angle)) for angle in angles]


def _lsh_bucket(
    axes: Sequence[str], direction: Direction, bucket_length: float
) -> Column:
    x, y = axes
    return floor_double(
        (F.col(x) * direction[0] + F.col(y) * direction[1]) / bucket_length
    )


def with_lsh_bucket(
    points: DataFrame,
    direction: Direction,
    axes: Axes = SIMILARITY_AXES,
    bucket_length: float = BUCKET_LENGTH,
) -> DataFrame:
    """Add the LSH `bucket` along a direction (Datar et al., 2004), or null on bigint overflow."""
    bucket = _lsh_bucket(axes, direction, bucket_length)
    return points.withColumn(
        "bucket", F.when(bucket < 2.0**63, bucket.try_cast("bigint"))
    )


def add_side_suffix(columns: Sequence[str], side: str) -> list[str]:
    """Suffix column names with the side of the pair, a or b."""
    return [f"{column}_{side}" for column in columns]


def pair_distance(axes: Axes) -> Column:
    """Return the Euclidean distance between the two points of a pair."""
    return length(*[F.col(f"{axis}_a") - F.col(f"{axis}_b") for axis in axes])


def grid_pairs(
    points: DataFrame,
    key: Sequence[str],
    axes: Axes = SIMILARITY_AXES,
    radius: float = RADIUS,
    tile_rows: int | None = TILE_ROWS,
) -> DataFrame:
    """Find all close pairs among points that are already deduplicated.

    Each point is indexed in one grid cell and probes the cells that its search radius overlaps.
    """

    def get_cell_indices(axis: str, offsets: Sequence[float]) -> list[Column]:
        return [
            F.rint((F.col(axis) + offset) / (_CELL_RADII * radius))
            for offset in offsets
        ]

    def hash_cells(offsets: Sequence[float]) -> Column:
        x_cells, y_cells = (get_cell_indices(axis, offsets) for axis in axes)
        return F.array_distinct(
            F.array(*[F.xxhash64(x, y) for x in x_cells for y in y_cells])
        )

    probe_buckets = hash_cells([-radius, 0.0, radius])
    index_buckets = hash_cells([0.0])
    return _find_pairs_in_buckets(
        points, key, axes, radius, probe_buckets, index_buckets, tile_rows
    ).drop("_bucket")


def close_pairs(
    points: DataFrame,
    key: Sequence[str],
    axes: Axes = SIMILARITY_AXES,
    radius: float = RADIUS,
    tile_rows: int | None = TILE_ROWS,
) -> DataFrame:
    """Find all pairs of rows less than `radius` apart."""
    find_pairs = partial(
        grid_pairs, key=axes, axes=axes, radius=radius, tile_rows=tile_rows
    )
    return _pair_via_distinct_points(points, key, axes, find_pairs, tile_rows)


def find_close_distinct_pairs(
    points: DataFrame, axes: Axes = SIMILARITY_AXES, radius: float = RADIUS
) -> DataFrame:
    """Like `close_pairs`, but deduplicate the points and keep their row counts in `records`.

    Each output row represents `records_a` * `records_b` pairs, so duplicates don't grow the result.
    """
    distinct_df = materialise_to_parquet(
        points.groupBy(*axes).agg(F.count("*").alias("records"))
    )
    return grid_pairs(distinct_df, axes, axes, radius)


def find_lsh_pairs(
    points: DataFrame,
    key: Sequence[str],
    axes: Axes = SIMILARITY_AXES,
    radius: float = RADIUS,
    bucket_length: float = BUCKET_LENGTH,
    directions: int = 1,
    seed: int = DIRECTION_SEED,
    tile_rows: int | None = TILE_ROWS,
) -> DataFrame:
    """Find exactly the close pairs that share an LSH bucket in any random projection, once each.

    Identical points always share a bucket. Scale `bucket_length` with the radius.
    """
    x, y = map(F.col, axes)
    # The second term allows for floating-point error in projections far from the origin.
    probe_radius = radius + (F.abs(x) + F.abs(y)) * 2.0**-50

    def hash_segments(offsets: Sequence[int]) -> Column:
        hashes = [
            F.xxhash64(
                F.lit(direction_index),
                _lsh_bucket(axes, (dx, dy), bucket_length),
                floor_double(
                    (y * dx - x * dy + offset * probe_radius) / (_PIECE_RADII * radius)
                ),
            )
            for direction_index, (dx, dy) in enumerate(
                generate_random_directions(directions, seed)
            )
            for offset in offsets
        ]
        return F.array_distinct(F.array(*hashes))

    def find_pairs(distinct_df: DataFrame) -> DataFrame:
        bucketed_df = distinct_df.withColumns(
            {"_visited": hash_segments([-1, 0, 1]), "_home": hash_segments([0])}
        )
        probe_buckets = F.col("_visited")
        index_buckets = F.col("_home")
        pairs_df = _find_pairs_in_buckets(
            bucketed_df, axes, axes, radius, probe_buckets, index_buckets, tile_rows
        )
        if directions == 1:
            return pairs_df
        # Keep each pair only in its first shared bucket to deduplicate without a shuffle.
        return pairs_df.filter(
            F.col("_bucket") == F.array_intersect("_visited_a", "_home_b")[0]
        )

    return _pair_via_distinct_points(points, key, axes, find_pairs, tile_rows)


def _pair_via_distinct_points(
    points: DataFrame,
    key: Sequence[str],
    axes: Axes,
    find_pairs: Callable[[DataFrame], DataFrame],
    tile_rows: int | None,
) -> DataFrame:
    """Find pairs among the distinct points, then join both sides back to the original rows."""
    distinct_df, metrics = checkpoint_with_metrics(
        points.groupBy(*axes).count(), copies=F.max("count")
    )
    point_keys = [
        _point_key(add_side_suffix(axes, side)).alias(f"_point_{side}") for side in "ab"
    ]
    pairs_df = find_pairs(distinct_df.drop("count")).select(*point_keys, "distance")
    is_skewed = tile_rows is not None and (metrics["copies"] or 0) > tile_rows
    for side in "ab":
        join_key = f"_point_{side}"
        row_key = add_side_suffix(key, side)
        side_df = points.select(_point_key(axes), "*").toDF(
            join_key, *add_side_suffix(points.columns, side)
        )
        if is_skewed:
            pairs_df = tiled_join(
                materialise_to_parquet(pairs_df),
                side_df,
                join_key,
                pairs_df.columns,
                row_key,
                tile_rows,
            )
        else:
            pairs_df = pairs_df.join(side_df, join_key)
    return pairs_df.select(
        *add_side_suffix(points.columns, "a"),
        *add_side_suffix(points.columns, "b"),
        "distance",
    )


def _point_key(axes: Sequence[str]) -> Column:
    """Build a lossless string join key. Spark would normalise double keys and reshuffle tiles."""
    return F.concat_ws(" ", *[(F.col(axis) + 0.0).cast("string") for axis in axes])


def _find_pairs_in_buckets(
    points: DataFrame,
    key: Sequence[str],
    axes: Axes,
    radius: float,
    buckets_a: Column,
    buckets_b: Column,
    tile_rows: int | None,
) -> DataFrame:
    if radius <= 0:
        raise ValueError("the radius must be positive")

    def explode_buckets(side: str, buckets: Column) -> DataFrame:
        bucketed_df = points.select(F.explode(buckets), "*")
        return bucketed_df.toDF("_bucket", *add_side_suffix(points.columns, side))

    a_df = explode_buckets("a", buckets_a)
    b_df = explode_buckets("b", buckets_b)
    candidates_df = tiled_join(
        a_df,
        b_df,
        "_bucket",
        add_side_suffix(key, "a"),
        add_side_suffix(key, "b"),
        tile_rows,
    )
    return candidates_df.withColumn("distance", pair_distance(axes)).filter(
        F.col("distance") < radius
    )


def compute_lsh_recall(
    points: DataFrame,
    axes: Axes = SIMILARITY_AXES,
    radius: float = RADIUS,
    bucket_length: float = BUCKET_LENGTH,
    direction_counts: Sequence[int] = (1, 2, 4),
    seed: int = DIRECTION_SEED,
    leaf_pairs: int = LEAF_PAIRS,
) -> DataFrame:
    """Compute LSH recall over close pairs of distinct points, for each number of `directions`.

    The counts are exact. Dense regions are counted by bounding box, down to `leaf_pairs` pairs.
    """
    directions = generate_random_directions(max(direction_counts), seed)
    buckets = F.array(
        *[_lsh_bucket("xy", direction, bucket_length) for direction in directions]
    )
    labelled_df = materialise_to_parquet(
        points.select(*axes).toDF("x", "y").distinct()
    ).withColumn("label", buckets)
    counts_df = count_close_pairs(labelled_df, radius, grid_pairs, leaf_pairs)
    bucket_matches = [
        F.col("label_a")[i] == F.col("label_b")[i] for i in range(len(directions))
    ]

    def count_unordered_pairs(condition: Column) -> Column:
        return F.shiftright(F.zeroifnull(F.sum(F.when(condition, F.col("pairs")))), 1)

    found_counts = [
        F.struct(
            F.lit(count).alias("directions"),
            count_unordered_pairs(reduce(or_, bucket_matches[:count])).alias(
                "found_pairs"
            ),
        )
        for count in direction_counts
    ]
    totals_df = counts_df.agg(
        count_unordered_pairs(F.lit(True)).alias("true_pairs"),
        F.array(*found_counts).alias("found"),
    )
    recall = F.try_divide("found_pairs", "true_pairs").alias("recall")
    by_direction_count_df = totals_df.select("true_pairs", F.inline("found"))
    return by_direction_count_df.select(
        "directions", "true_pairs", "found_pairs", recall
    )
