"""Connected components of points linked within a radius, found without enumerating all pairs.

As in grid-based DBSCAN (Gan and Tao, 2015), the plane is divided into cells small enough that any
two points in a cell are within the radius. Each cell becomes one vertex, regardless of its point
count, and two neighbouring cells are linked if any pair of their points is within the radius.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import length
from marketlens.operators.components import connected_components
from marketlens.operators.similarity import RADIUS, Axes, grid_pairs, pair_distance
from marketlens.operators.skew import TILE_ROWS, LookupTable, tiled_join
from marketlens.schemas import SIMILARITY_AXES
from marketlens.sources.scratch import checkpoint, checkpoint_with_metrics

_CELL_KEY_COLUMNS = ("corner_x", "corner_y")
_LINK_COLUMNS = ("district", "cell_a", "cell_b")

# Width, in cells, of the square spatial partitions (`district`) in which links are merged first.
_DISTRICT_CELLS = 256

# Brute-force comparison of two cells is cheap up to this many point pairs.
_DIRECT_COMPARISON_LIMIT = 10_000


def find_linked_groups(
    points: DataFrame,
    seq_col: str = "seq",
    axes: Axes = SIMILARITY_AXES,
    radius: float = RADIUS,
) -> DataFrame:
    """Return each point's `seq_col` with its group's lowest sequence number and size.

    Points must have finite coordinates and a unique bigint `seq_col`. The result is exact.
    """
    # Dividing a double by a power of two is exact, so no point is assigned to the wrong cell.
    cell_size = 2.0 ** math.floor(math.log2(radius / 1.5))
    binned = points.select(
        seq_col, *axes, *[_cell_corner(F.col(axis), cell_size) for axis in axes]
    )
    binned = binned.toDF("seq", "x", "y", *_CELL_KEY_COLUMNS)
    box = _box(F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    cells = checkpoint(
        binned.groupBy(*_CELL_KEY_COLUMNS).agg(
            F.min("seq").alias("cell"), F.count("*").alias("records"), box.alias("box")
        )
    )

    labels = connected_components(_links(binned, cells, cell_size, radius)).toDF(
        "cell", "component"
    )
    # Most points are singletons and can be excluded from the aggregation.
    labelled = cells.drop("box").join(labels, "cell", "left")
    clustered = labelled.filter(F.col("component").isNotNull() | (F.col("records") > 1))
    clustered = checkpoint(
        clustered.withColumn("component", F.coalesce("component", "cell"))
    )
    group_stats = clustered.groupBy("component").agg(
        F.min("cell").alias("group_seq"),
        F.sum("records").alias("group_size"),
        F.count("*").alias("records"),
    )
    cell_groups = LookupTable(group_stats, ["component"]).attach(
        clustered.drop("records"), ["cell"]
    )
    lookup = LookupTable(
        cell_groups.select(*_CELL_KEY_COLUMNS, "group_seq", "group_size"),
        _CELL_KEY_COLUMNS,
        clustered,
    )
    return lookup.attach(binned, ["seq"], "left").select(
        F.col("seq").alias(seq_col),
        F.coalesce("group_seq", "seq").alias("group_seq"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _cell_corner(coord: Column, size: float) -> Column:
    return F.when(
        F.abs(coord) < 2.0**52 * size, F.floor(coord / size) * size
    ).otherwise(coord)


def _box(min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    return F.struct(
        min_x.alias("low_x"),
        min_y.alias("low_y"),
        max_x.alias("high_x"),
        max_y.alias("high_y"),
    )


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between a point in box `a` and a point in box `b`."""
    gaps = [
        (a[f"low_{i}"] - b[f"high_{i}"], b[f"low_{i}"] - a[f"high_{i}"]) for i in "xy"
    ]
    return length(*[F.greatest(*gap, F.lit(0.0)) for gap in gaps])


def _max_box_distance(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between a point in box `a` and a point in box `b`."""
    spans = [
        (a[f"high_{i}"] - b[f"low_{i}"], b[f"high_{i}"] - a[f"low_{i}"]) for i in "xy"
    ]
    return length(*[F.greatest(*span) for span in spans])


def _links(
    binned: DataFrame, cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return the linked cell pairs, resolving each with the cheapest conclusive check.

    Bounding boxes resolve nearly all pairs. If dense cells remain unresolved, the best candidate
    point from each cell is checked first. Only the remaining pairs are compared by brute force.
    """
    cell_pairs, metrics = checkpoint_with_metrics(
        _candidate_cell_pairs(cells, cell_size, radius),
        work=F.max(F.when(~F.col("sure"), F.col("work"))),
    )
    links = cell_pairs.filter("sure").select(*_LINK_COLUMNS)
    if metrics["work"] is None:
        return links
    unresolved = cell_pairs.filter(~F.col("sure"))
    candidates = _candidate_points(binned, cells, unresolved, cell_size, radius)
    if metrics["work"] <= _DIRECT_COMPARISON_LIMIT:
        return links.union(_links_from_all_pairs(candidates, radius, tile_rows=None))
    nearest_links = checkpoint(_links_from_nearest_points(candidates, radius))
    unresolved = unresolved.join(nearest_links, list(_LINK_COLUMNS), "anti")
    remaining = (
        _candidate_points(binned, cells, unresolved, cell_size, radius)
        .drop("other")
        .distinct()
    )
    return links.union(nearest_links).union(
        _links_from_all_pairs(checkpoint(remaining), radius, TILE_ROWS)
    )


def _candidate_cell_pairs(
    cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return candidate cell pairs, flagged `sure` if all their point pairs are within `radius`."""
    # The number of cells per bucket is bounded, so this join needs no tiling for skew.
    pairs = grid_pairs(
        cells, ["cell"], _CELL_KEY_COLUMNS, radius + 1.5 * cell_size, tile_rows=None
    )
    a, b = F.col("box_a"), F.col("box_b")
    candidates = pairs.filter(
        (F.col("cell_a") < F.col("cell_b")) & (_min_box_distance(a, b) < radius)
    )
    district_coords = [
        F.rint(F.col(f"{corner}_a") / (_DISTRICT_CELLS * cell_size))
        for corner in _CELL_KEY_COLUMNS
    ]
    return candidates.select(
        "cell_a",
        "cell_b",
        F.xxhash64(*district_coords).alias("district"),
        a,
        b,
        (_max_box_distance(a, b) < radius).alias("sure"),
        (F.col("records_a").cast("double") * F.col("records_b")).alias("work"),
    )


def _candidate_points(
    binned: DataFrame,
    cells: DataFrame,
    unresolved: DataFrame,
    cell_size: float,
    radius: float,
) -> DataFrame:
    """For each unresolved pair, return each cell's points within `radius` of the `other` box."""
    endpoints = [
        F.struct(
            F.col(f"box_{side}").alias("own"),
            F.col(f"box_{other_side}").alias("other"),
            F.lit(side).alias("end"),
        )
        for side, other_side in ("ab", "ba")
    ]
    cell_key = [
        _cell_corner(F.col(f"own.low_{i}"), cell_size).alias(f"corner_{i}")
        for i in "xy"
    ]
    # collect_list is safe here because a cell has at most a few dozen neighbours.
    pair_list = F.collect_list(F.struct(*_LINK_COLUMNS, "end", "other")).alias("doubts")
    by_cell = (
        unresolved.select(*_LINK_COLUMNS, F.inline(F.array(*endpoints)))
        .groupBy(cell_key)
        .agg(pair_list)
    )
    points = LookupTable(by_cell, _CELL_KEY_COLUMNS, cells).attach(binned, ["seq"])
    in_range = _min_box_distance(_point_box(), F.col("other")) < radius
    return points.select("x", "y", F.inline("doubts")).filter(in_range)


def _point_box() -> Column:
    return _box(F.col("x"), F.col("y"), F.col("x"), F.col("y"))


def _links_from_nearest_points(candidates: DataFrame, radius: float) -> DataFrame:
    """Find links using each cell's point with the smallest maximum distance to the other box."""
    max_distance = _max_box_distance(_point_box(), F.col("other"))
    nearest_points = [
        F.min_by(F.struct("x", "y"), F.when(F.col("end") == side, max_distance)).alias(
            side
        )
        for side in "ab"
    ]
    distance = length(F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y"))
    return (
        candidates.groupBy(*_LINK_COLUMNS)
        .agg(*nearest_points)
        .filter(distance < radius)
        .select(*_LINK_COLUMNS)
    )


def _links_from_all_pairs(
    candidates: DataFrame, radius: float, tile_rows: int | None
) -> DataFrame:
    """Find links by comparing all candidate point pairs for each pair of cells."""
    points = candidates.select(F.struct(*_LINK_COLUMNS).alias("link"), "end", "x", "y")
    a, b = (
        points.filter(F.col("end") == side)
        .drop("end")
        .toDF("link", f"x_{side}", f"y_{side}")
        for side in "ab"
    )
    joined = tiled_join(a, b, "link", ["x_a", "y_a"], ["x_b", "y_b"], tile_rows)
    return joined.filter(pair_distance(("x", "y")) < radius).select("link.*").distinct()
