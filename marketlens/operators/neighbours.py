"""Exact 2D k-nearest-neighbour search without a fixed radius or an all-pairs comparison.

Market metrics are heavy-tailed, so no uniform grid suits both the dense area near zero and the
outliers. The plane is partitioned into regions with equal numbers of sites, where a site is a
distinct coordinate shared by one or more points. A search of each site's own region bounds its
search radius, and the site then queries every region within that radius.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketlens.functions.hashing import salt
from marketlens.operators.cleaning import complete_rows
from marketlens.operators.kd_tree import BoundingBoxes, KdTree, norms
from marketlens.operators.ranking import limit_per_group, latest_per_id
from marketlens.operators.skew import LookupTable
from marketlens.schemas import SIMILARITY_AXES
from marketlens.settings import get_task_count
from marketlens.sources.scratch import checkpoint, checkpoint_with_metrics

# Default number of neighbours returned per coin.
NEIGHBOURS = 5

# Each region is searched by one task and holds between REGION_SITES and twice that many sites.
# If that would leave tasks idle, regions are made smaller, down to _MIN_REGION_SITES.
REGION_SITES = 100_000
_MIN_REGION_SITES = 512

# Region boundaries are fitted to a sample whose size is bounded by the product of these two values.
# The sample only affects partitioning, not the result.
_MAX_REGIONS = 2**16
_SAMPLES_PER_REGION = 32

# Minimum leaf size and batch sizes for the search within a region.
_LEAF_SITES = 8
_QUERY_BATCH_SIZE = 2048
_LEAF_BATCH_SIZE = 65_536


def find_nearest_coins(observations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Find each coin's `k` nearest neighbours by latest market cap and volume.

    Each metric is normalised by its maximum, unless that maximum is 0.
    """
    valid_df = complete_rows(observations, SIMILARITY_AXES)
    quotes = valid_df.select("id", "observed_at", "seq", *SIMILARITY_AXES)
    latest, maxima = checkpoint_with_metrics(
        latest_per_id(quotes, ["observed_at", "seq"]),
        **{axis: F.max(axis) for axis in SIMILARITY_AXES},
    )
    scaled_cols = [F.col(axis) / (maxima[axis] or 1.0) for axis in SIMILARITY_AXES]
    points = latest.select("id", "seq", *scaled_cols).toDF("id", "seq", "x", "y")
    return find_nearest_neighbours(points, k)


def find_nearest_neighbours(
    points: DataFrame, k: int = NEIGHBOURS, sites_per_region: int = REGION_SITES
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id`, `place`, `neighbour_id` and `distance`.

    Points must have an `id`, finite `x` and `y`, and a unique bigint `seq`. Ties are broken by the
    lowest `seq`.
    """
    sites, metrics = checkpoint_with_metrics(
        points.groupBy("x", "y").agg(
            F.min("seq").alias("site"), F.count("*").alias("records")
        ),
        sites=F.count("*"),
    )
    # Fetch one extra neighbour so that k remain after removing the self-match. The nearest points
    # all lie on the nearest sites and are among the first `limit` points at their site.
    limit = k + 1
    nearest_sites = _find_nearest_sites(
        sites.drop("records"), metrics["sites"], limit, sites_per_region
    )
    site_points = limit_per_group(points, ["x", "y"], ["seq"], limit).select(
        F.col("x").alias("near_x"), F.col("y").alias("near_y"), "seq", "id"
    )
    candidates = F.sort_array(F.collect_list(F.struct("distance", "seq", "id")))
    by_site = nearest_sites.join(site_points, ["near_x", "near_y"]).groupBy("x", "y")
    neighbour_lists = by_site.agg(F.slice(candidates, 1, limit).alias("nearest"))

    joined = LookupTable(neighbour_lists, ["x", "y"], sites).attach(points, ["seq"])
    neighbours = F.slice(
        F.filter("nearest", lambda other: other["seq"] != F.col("seq")), 1, k
    )
    return joined.select("id", F.posexplode(neighbours).alias("index", "other")).select(
        "id",
        (F.col("index") + 1).alias("place"),
        F.col("other.id").alias("neighbour_id"),
        "other.distance",
    )


def _find_nearest_sites(
    sites: DataFrame, num_sites: int, k: int, sites_per_region: int
) -> DataFrame:
    """Return the `k` nearest sites (`near_x`, `near_y`) to each (`x`, `y`), including itself."""
    num_tasks = max(
        1, min(get_task_count(sites.sparkSession), num_sites // _MIN_REGION_SITES)
    )
    num_regions = min(max(num_sites // sites_per_region, num_tasks), _MAX_REGIONS)
    stride = max(1, num_sites // (num_regions * _SAMPLES_PER_REGION))
    sample = sites.filter(salt(["site"], stride, "regions") == 0).toArrow()
    plan = KdTree.fit(_get_coordinates(sample), max(_SAMPLES_PER_REGION, k))

    schema = "x double, y double, site bigint, region bigint"
    assigned = checkpoint(sites.mapInArrow(partial(_assign_regions, plan=plan), schema))
    # Only one row per region is collected to the driver.
    box_aggs = [F.min("x"), F.min("y"), F.max("x"), F.max("y")]
    region, *bounds = map(
        np.asarray, assigned.groupBy("region").agg(*box_aggs).toArrow().columns
    )
    boxes = plan.boxes(region, np.column_stack(bounds[:2]), np.column_stack(bounds[2:]))

    sites_by_region = _group_by_region(assigned, num_tasks)
    queries = sites_by_region.applyInArrow(
        lambda region_sites: _find_candidate_regions(region_sites, boxes, k),
        "region bigint, x double, y double, reach double",
    )
    cogrouped = _group_by_region(queries, num_tasks).cogroup(sites_by_region)
    candidates = cogrouped.applyInArrow(
        lambda region_queries, region_sites: _search_region(
            region_queries, region_sites, k
        ),
        "x double, y double, near_x double, near_y double, site bigint, distance double",
    )
    nearest = limit_per_group(candidates, ["x", "y"], ["distance", "site"], k)
    return nearest.drop("site", "place")


def _group_by_region(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by region, distributing regions round-robin because hashing so few keys causes skew."""
    keyed_df = df.withColumn("region", F.col("region").cast("int"))
    return keyed_df.repartitionById(num_partitions, "region").groupBy("region")


def _get_coordinates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([np.asarray(table["x"]), np.asarray(table["y"])])


def _assign_regions(
    batches: Iterator[pa.RecordBatch], plan: KdTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "region", pa.array(plan.leaves(_get_coordinates(batch)))
        )


class _RegionIndex:
    """A local k-d tree index over the sites in one region."""

    def __init__(self, sites: pa.Table, k: int):
        self.points = _get_coordinates(sites)
        self.wanted = k
        self.labels = np.asarray(sites["site"])
        self.tree = KdTree.fit(self.points, max(_LEAF_SITES, k))
        leaf = self.tree.leaves(self.points)
        self.boxes = self.tree.boxes(leaf, self.points, self.points)
        leaf_sizes = np.bincount(leaf, minlength=1)
        # One row of site indices per leaf, padded with -1.
        self.slots = np.full((len(leaf_sizes), max(leaf_sizes.max(), k)), -1)
        self.slots[np.arange(self.slots.shape[1]) < leaf_sizes[:, None]] = np.argsort(
            leaf
        )
        self._padded = np.vstack([self.points, [np.nan, np.nan]])

    def distances(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return distances from each point to the sites in its paired leaf, with NaN for padding."""
        return norms(self._padded[self.slots[leaves]] - points[:, None])

    def reach(self, points: np.ndarray) -> np.ndarray:
        """Return an upper bound on the distance from each point to its k-th nearest site."""
        leaf_distances = np.sort(
            self.distances(points, self.tree.leaves(points)), axis=1
        )
        return np.fmin(leaf_distances[:, self.wanted - 1], np.inf)

    def candidates(
        self, points: np.ndarray, max_radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (point, site) index pairs that include each point's k nearest within `max_radii`."""
        radii = np.minimum(max_radii, self.reach(points))
        query_idx, leaves = self.boxes.within(points, radii)
        for batch in _batch_slices(len(leaves), _LEAF_BATCH_SIZE):
            distances = self.distances(points[query_idx[batch]], leaves[batch])
            pair, slot = np.nonzero(distances <= radii[query_idx[batch], None])
            point_idx = query_idx[batch][pair]
            site_idx = self.slots[leaves[batch][pair], slot]
            order = np.lexsort(
                (self.labels[site_idx], distances[pair, slot], point_idx)
            )
            rank = np.arange(len(order)) - np.searchsorted(
                point_idx[order], point_idx[order]
            )
            yield np.column_stack([point_idx, site_idx])[order[rank < self.wanted]]


def _find_candidate_regions(sites: pa.Table, boxes: BoundingBoxes, k: int) -> pa.Table:
    """For each site in a region, return the regions that may contain its `k` nearest sites."""
    index = _RegionIndex(sites, k)
    radii = index.reach(index.points)
    site_idx, region = boxes.within(index.points, radii)
    x, y = index.points[site_idx].T
    return pa.table({"region": region, "x": x, "y": y, "reach": radii[site_idx]})


def _search_region(queries: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest `sites` within its radius, possibly with extra candidates."""
    index = _RegionIndex(sites, k)
    points = _get_coordinates(queries)
    max_radii = np.asarray(queries["reach"])
    matches = [np.empty((0, 2), dtype=np.int64)]
    for batch in _batch_slices(len(points), _QUERY_BATCH_SIZE):
        for pairs in index.candidates(points[batch], max_radii[batch]):
            matches.append(pairs + [batch.start, 0])
    query_idx, site_idx = np.concatenate(matches).T
    query_xy = points[query_idx]
    site_xy = index.points[site_idx]
    columns = [
        *query_xy.T,
        *site_xy.T,
        index.labels[site_idx],
        norms(site_xy - query_xy),
    ]
    return pa.table(columns, ["x", "y", "near_x", "near_y", "site", "distance"])


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
