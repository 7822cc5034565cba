"""Tests for chart tables and rankings against NumPy and hand-computed values."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import charts
from marketlens.operators.density import Grid, density, density_by
from marketlens.operators.histogram import histogram
from marketlens.operators.quantiles import compute_exact_quantiles
from marketlens.operators.ranking import paginate_per_group, with_global_index
from marketlens.plans import charts as queries
from marketlens.schemas import METRICS, VOLUME
from marketlens.sources.tables import create_literal_table
from tests.support import plain
from tests.support.tables import run_sql


def make_values_df(spark, **groups):
    pairs = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    rows = [(seq, *pair) for seq, pair in enumerate(pairs)]
    return create_literal_table(
        spark, rows, "seq bigint, name string, x double"
    ).repartition(4)


def make_clean_df(spark, *metric_rows):
    schema = ", ".join(
        ["seq bigint", "name string", *(f"{name} double" for name in METRICS)]
    )
    return create_literal_table(
        spark, [(seq, "a", *row) for seq, row in enumerate(metric_rows)], schema
    )


def numpy_kde(values, grid):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    margin = grid.margin * bandwidth
    points = np.linspace(min(values) - margin, max(values) + margin, grid.points)
    kernels = np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2)
    return points, kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))


@pytest.mark.parametrize("grid", [Grid(200, 3), Grid(2, 0), Grid(47, 1)])
def test_pruning_distant_points_does_not_change_kde(spark, grid):
    values = np.append(np.random.default_rng(1).normal(size=5000), [400, 9000])
    curve = sorted(density(make_values_df(spark, a=values), "x", grid).collect())
    points, densities = numpy_kde(values, grid)
    assert [row.position for row in curve] == pytest.approx(points)
    assert [row.density for row in curve] == pytest.approx(
        densities, rel=1e-8, abs=1e-290
    )


def test_split_skewed_group_produces_single_kde_curve(spark, any_join):
    hot_key_values = np.random.default_rng(2).lognormal(size=9000)
    df = make_values_df(spark, hot=hot_key_values, flat=[3.0] * 4000, lone=[1.0])
    curve = sorted(density_by(df, "name", "x", ["seq"]).collect())
    _, densities = numpy_kde(hot_key_values, Grid(100, 2))
    widths = densities / densities.max()
    assert [row.width for row in curve] == pytest.approx(widths, rel=1e-8, abs=1e-280)


def test_approximate_kde_is_close_to_exact(spark, data_dir):
    exact = run_sql(data_dir, queries.PRICE_DENSITY_SQL).sort_by("point").to_pydict()
    curve = sorted(queries.price_density_approx(spark, data_dir).collect())
    tolerance = 0.003 * max(exact["density"], default=0)
    assert [row.price for row in curve] == pytest.approx(exact["price"])
    assert [row.density for row in curve] == pytest.approx(
        exact["density"], abs=tolerance
    )


@pytest.mark.parametrize(
    "values",
    [
        [5.0] * 3,
        [0.1 * n for n in range(21)],
        [-3, 0, 0, 1e12],
        np.linspace(1e-8, 7, 401),
    ],
)
def test_histogram_matches_numpy(spark, values):
    bins = sorted(histogram(make_values_df(spark, a=values), "x").collect())
    counts, edges = np.histogram(values, 20)
    assert [row.records for row in bins] == list(counts)
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == list(edges)


@pytest.mark.parametrize("array_rows", [1, 50, 20_000])
def test_quartiles_are_exact_regardless_of_group_size(spark, any_join, array_rows):
    rng = np.random.default_rng(3)
    groups = {
        "hot": rng.lognormal(size=3001),
        "tied": rng.integers(3, size=1000),
        "flat": [-0.0, 0.0] * 300,
        "four": [1, 2, 4, 10],
        "lone": [7],
    }
    result_df = compute_exact_quantiles(
        make_values_df(spark, **groups), "name", "x", ["seq"], array_rows=array_rows
    )
    assert [(*row[:2], row[2:]) for row in sorted(result_df.collect())] == [
        (
            name,
            len(values),
            pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12),
        )
        for name, values in sorted(groups.items())
    ]


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    volumes = defaultdict(list)
    for row in plain.read_clean_observations(data_dir):
        volumes[row["name"]].append(row[VOLUME])
    rows = queries.volume_quartiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (name, len(v)) for name, v in volumes.items()
    )
    for name, count, *quartiles in rows:
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in volumes[name]
            assert (
                sum(v < value for v in volumes[name])
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(v <= value for v in volumes[name])
                >= (probability - 0.001) * count - 1
            )


def test_scaling_uses_signed_max_and_returns_null_when_max_is_zero(spark):
    clean_df = make_clean_df(spark, (0, -4, 2, 0), (-1, -2, -8, 0))
    assert sorted(charts.heatmap_values(clean_df).collect()) == [
        (0, None, 2, 1),
        (1, None, 1, -4),
    ]
    radii = [row.radius for row in sorted(charts.radar_profiles(clean_df).collect())]
    assert radii == [None, 1, -4, None, None, 2, 1, None]


def test_shares_are_null_when_metrics_sum_to_zero(spark):
    shares_df = charts.row_shares(
        make_clean_df(spark, (1, 2, -3, 0), (1, 2, 1, 0))
    ).drop("name")
    assert sorted(shares_df.collect()) == [(0, None, None, None), (1, 0.25, 0.5, 0.25)]


def test_pagination_continues_from_previous_page(spark):
    df = make_values_df(spark, a=[5, 9, 5, 7, 1], b=[3])
    page_df = paginate_per_group(df, ["name"], "x", ["seq"], page=2, page_rows=2)
    assert sorted(page_df.select("place", "seq").collect()) == [(3, 0), (4, 2)]


def test_global_index_is_contiguous_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).select((F.col("id") * 37 % 5000).alias("rank"))
    assert sorted(with_global_index(df, ["rank"]).collect()) == [
        (n, n) for n in range(5000)
    ]


@pytest.mark.parametrize(("values", "unit"), [([0, 0, 0, 1], 1e160), ([1, 2], 1e-170)])
def test_kde_handles_values_whose_squares_overflow_or_underflow(spark, values, unit):
    df = make_values_df(spark, a=[value * unit for value in values])
    positions, densities = numpy_kde(np.array(values, float), Grid(200, 3))
    for curve_df in (
        density(df, "x"),
        density_by(df, "name", "x", ["seq"], Grid(200, 3)),
    ):
        rows = curve_df.orderBy("point").collect()
        assert [row.position / unit for row in rows] == pytest.approx(positions)
        assert [row.density * unit for row in rows] == pytest.approx(densities)
