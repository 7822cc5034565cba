"""Gaussian kernel density estimation (KDE) using Scott's rule: bandwidth = stddev / n ** 0.2."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import salt
from marketlens.functions.numbers import is_finite
from marketlens.operators.skew import LookupTable
from marketlens.settings import get_task_count
from marketlens.sources.tables import create_literal_table


class Grid(NamedTuple):
    """Evenly spaced evaluation points extending `margin` bandwidths beyond the min and max."""

    points: int
    margin: float


# Evaluation grids for the density chart and the violin plots.
CURVE_GRID = Grid(points=200, margin=3)
VIOLIN_GRID = Grid(points=100, margin=2)

_CURVE_SCHEMA = (
    "point int, position double, density double, width double, bandwidth double"
)

# Columns that define a curve's grid and kernel.
_GRID_PARAM_COLUMNS = ("records", "start", "step", "bandwidth")

# The kernel underflows to 0 at this many bandwidths, so farther points can be safely skipped.
_KERNEL_CUTOFF = 39

# Number of adjacent grid points summed in each row of the aggregation.
_BLOCK_POINTS = 20

# Binning values at 1/64 of a bandwidth keeps the error below 0.3% of the curve's peak.
_BINS_PER_BANDWIDTH = 64

# Target number of rows per salt bucket within a group.
_SLICE_ROWS = 2048

# Magnitudes above _SQUARABLE, or below its inverse, are scaled by _RESCALE before squaring.
_SQUARABLE, _RESCALE = 2.0**400, 2.0**600


def density(
    df: DataFrame, value_col: str, grid: Grid = CURVE_GRID, *, approximate: bool = False
) -> DataFrame:
    """Compute the KDE of finite values: `point`, `position`, `density`, `width` and `bandwidth`.

    `width` is the density as a fraction of the peak. The result is empty with fewer than two
    distinct values. Only partial sums are shuffled. With `approximate`, values are binned first,
    so the number of kernel evaluations is nearly independent of the row count.
    """
    values_df = df.select(F.col(value_col).alias("value"), F.lit(1).alias("weight"))
    params = _compute_grid_params(values_df, [], grid).filter("varies").first()
    if params is None:
        return create_literal_table(df.sparkSession, [], _CURVE_SCHEMA)
    if approximate:
        # Average the offsets from the grid start to preserve precision for values far from 0.
        offset = F.col("value") - params.start
        bins = values_df.groupBy(
            F.rint(offset / params.bandwidth * _BINS_PER_BANDWIDTH)
        )
        bin_mean = params.start + F.avg(offset)
        values_df = bins.agg(bin_mean.alias("value"), F.count("*").alias("weight"))
    return _evaluate_kde(
        values_df.withColumns(
            {name: F.lit(params[name]) for name in _GRID_PARAM_COLUMNS}
        ),
        [],
        grid,
    )


def density_by(
    df: DataFrame,
    group_col: str,
    value_col: str,
    key: Sequence[str],
    grid: Grid = VIOLIN_GRID,
) -> DataFrame:
    """Compute `density` per non-null group, each with its own grid, bandwidth and peak."""
    values_df = df.select(
        group_col, *key, F.col(value_col).alias("value"), F.lit(1).alias("weight")
    )
    joined_df = (
        LookupTable(_compute_grid_params(values_df, [group_col], grid), [group_col])
        .attach(values_df, key)
        .filter("varies")
    )
    # Salting spreads large groups across tasks while each bucket is still aggregated locally.
    salt_bucket = salt(key, F.ceil(F.col("records") / _SLICE_ROWS), "slice")
    return _evaluate_kde(
        joined_df.repartition(get_task_count(df.sparkSession), group_col, salt_bucket),
        [group_col],
        grid,
    )


def _compute_grid_params(
    values_df: DataFrame, group_cols: Sequence[str], grid: Grid
) -> DataFrame:
    """Compute each group's grid parameters and whether it `varies` enough to estimate a density."""
    if grid.points < 2:
        raise ValueError("a grid needs at least two points")
    stats_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("records"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (_safe_stddev(F.col("value")) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
    )
    margin = grid.margin * F.col("bandwidth")
    start = F.col("low") - margin
    step = ((F.col("high") + margin) / 2 - start / 2) / (grid.points - 1) * 2
    varies = (F.col("low") < F.col("high")) & (F.col("bandwidth") > 0) & is_finite(step)
    params_df = stats_df.withColumns({"start": start, "step": step, "varies": varies})
    return params_df.select(*group_cols, *_GRID_PARAM_COLUMNS, "varies")


def _safe_stddev(value: Column) -> Column:
    """Compute the sample standard deviation, rescaling to avoid overflow and underflow."""
    max_abs = F.max(F.abs(value))
    return (
        F.when(max_abs > _SQUARABLE, F.stddev_samp(value / _RESCALE) * _RESCALE)
        .when(max_abs < 1 / _SQUARABLE, F.stddev_samp(value * _RESCALE) / _RESCALE)
        .otherwise(F.stddev_samp(value))
    )


def _grid_position(point: Column) -> Column:
    return F.col("start") + point * F.col("step")


def _evaluate_kde(
    weighted_df: DataFrame, group_cols: Sequence[str], grid: Grid
) -> DataFrame:
    """Evaluate the weighted KDE at each grid point. Input rows must include the grid parameters."""
    num_blocks = math.ceil(grid.points / _BLOCK_POINTS)
    sums_by_block = F.map_from_entries(F.collect_list(F.struct("block", "sums"))).alias(
        "by_block"
    )
    sums_df = (
        _block_sums(weighted_df, group_cols, num_blocks)
        .groupBy(*group_cols, *_GRID_PARAM_COLUMNS)
        .agg(sums_by_block)
    )

    zeros = F.array_repeat(F.lit(0.0), _BLOCK_POINTS)
    ordered_sums = [
        F.coalesce(F.col("by_block")[block], zeros) for block in range(num_blocks)
    ]
    curves_df = sums_df.withColumn(
        "masses", F.slice(F.concat(*ordered_sums), 1, grid.points)
    )
    with_peak_df = curves_df.withColumn("peak", F.array_max("masses"))
    kernel_mean = F.col("mass") / (F.col("records") * math.sqrt(math.tau))
    return with_peak_df.select(
        "*", F.posexplode_outer("masses").alias("point", "mass")
    ).select(
        *group_cols,
        "point",
        _grid_position(F.col("point")).alias("position"),
        (kernel_mean / F.col("bandwidth")).alias("density"),
        F.try_divide("mass", "peak").alias("width"),
        "bandwidth",
    )


def _block_sums(
    weighted_df: DataFrame, group_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    """Compute kernel `sums` per curve and `block` of points, skipping blocks beyond the cutoff."""
    value = F.col("value")
    bandwidth = F.col("bandwidth")

    def block_at(bandwidth_offset: int) -> Column:
        point = (value - F.col("start") + bandwidth_offset * bandwidth) / F.col("step")
        return F.least(
            F.greatest(point / _BLOCK_POINTS, F.lit(0)), F.lit(num_blocks - 1)
        ).cast("int")

    blocks_in_range = F.explode(
        F.sequence(block_at(-_KERNEL_CUTOFF), block_at(_KERNEL_CUTOFF))
    )
    first_point = F.col("block") * _BLOCK_POINTS
    z_scores = [
        (_grid_position(first_point + i) - value) / bandwidth
        for i in range(_BLOCK_POINTS)
    ]
    sums = [F.sum(F.col("weight") * F.exp(-0.5 * z * z)) for z in z_scores]
    grouped = weighted_df.withColumn("block", blocks_in_range).groupBy(
        *group_cols, *_GRID_PARAM_COLUMNS, "block"
    )
    return grouped.agg(F.array(*sums).alias("sums"))
