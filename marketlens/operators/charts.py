"""Build the source tables for the charts.

All functions expect cleaned rows: `seq` (arrival order), a name and four finite metrics.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.density import density, density_by
from marketlens.operators.histogram import histogram
from marketlens.operators.quantiles import compute_exact_quantiles
from marketlens.operators.ranking import (
    TOP_ROWS,
    latest_per_id,
    get_top_rows,
    with_global_index,
)
from marketlens.operators.skew import LookupTable
from marketlens.schemas import CAP, CHANGE, PRICE, VOLUME

# The y axis of each scatter chart. Market cap is on the x axis of both.
SCATTER_CHARTS = {"cap_volume": VOLUME, "cap_change": CHANGE}

# The metrics that the heatmap, stacked bars and radar compare, with their short names.
COMPARED_METRICS = {PRICE: "price", CAP: "cap", VOLUME: "volume"}
SCALED_COLUMNS = tuple(
    f"{short_name}_scaled" for short_name in COMPARED_METRICS.values()
)

# Bubble size per dollar of volume.
BUBBLE_SCALE = 0.0001


def scatter_points(
    clean: DataFrame, charts: tuple[str, ...] = tuple(SCATTER_CHARTS)
) -> DataFrame:
    """Return one point per row for each scatter chart: `chart`, `seq`, `x` and `y`."""
    points_df = clean.select("seq", F.col(CAP).alias("x"), *SCATTER_CHARTS.values())
    y_cols = [F.col(SCATTER_CHARTS[chart]).alias(chart) for chart in charts]
    return points_df.unpivot(["seq", "x"], y_cols, "chart", "y").select(
        "chart", "seq", "x", "y"
    )


def heatmap_values(clean: DataFrame) -> DataFrame:
    """Divide each compared metric by its signed column maximum, or return null if that is 0."""
    maxima = clean.agg(
        F.struct(*[F.max(metric).alias(metric) for metric in COMPARED_METRICS])
    ).scalar()
    scaled_cols = [
        F.try_divide(metric, F.col("_maxima")[metric]) for metric in COMPARED_METRICS
    ]
    return (
        clean.withColumn("_maxima", maxima)
        .select("seq", *scaled_cols)
        .toDF("seq", *SCALED_COLUMNS)
    )


def line_series(clean: DataFrame) -> DataFrame:
    """Return each row's market cap and `axis_position`, its name's 0-based first-seen index."""
    names_df = clean.groupBy("name").agg(
        F.min("seq").alias("first"), F.count("*").alias("records")
    )
    axis_lookup = LookupTable(
        with_global_index(names_df, ["first"], "axis_position").drop("first"), ["name"]
    )
    return axis_lookup.attach(clean, ["seq"]).select(
        "seq", "name", "axis_position", CAP
    )


def bubble_points(clean: DataFrame, scale: float = BUBBLE_SCALE) -> DataFrame:
    """Return each row's market cap and price, with a `bubble_size` proportional to its volume."""
    return clean.select("seq", CAP, PRICE, (F.col(VOLUME) * scale).alias("bubble_size"))


def row_shares(clean: DataFrame) -> DataFrame:
    """Return each compared metric's share of the signed row total, or null if the total is 0."""
    total = F.col(PRICE) + F.col(CAP) + F.col(VOLUME)
    shares = [
        F.try_divide(metric, total).alias(f"{COMPARED_METRICS[metric]}_share")
        for metric in COMPARED_METRICS
    ]
    return clean.select("seq", "name", *shares)


def top_scaled(clean: DataFrame, size: int = TOP_ROWS) -> DataFrame:
    """Return the top rows by market cap, scaling each compared metric by its maximum among them."""
    # The unpartitioned window only covers the top rows.
    window = Window.partitionBy()
    scaled_cols = [
        F.try_divide(metric, F.max(metric).over(window)) for metric in COMPARED_METRICS
    ]
    return get_top_rows(clean, CAP, ["seq"], size).withColumns(
        dict(zip(SCALED_COLUMNS, scaled_cols))
    )


def top_coins(clean: DataFrame, size: int = TOP_ROWS) -> DataFrame:
    """Apply `top_scaled` to the latest row per coin, so that each coin is ranked at most once."""
    quotes_df = clean.select("id", "observed_at", "seq", "name", *COMPARED_METRICS)
    latest_df = latest_per_id(quotes_df, ["observed_at", "seq"])
    return top_scaled(latest_df, size).select(
        "place", "id", "name", CAP, *SCALED_COLUMNS
    )


def radar_profiles(clean: DataFrame, size: int = TOP_ROWS) -> DataFrame:
    """Return radar polygons for the top rows by market cap, closed by repeating vertex 0."""
    spokes = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(math.tau * i / len(COMPARED_METRICS)).alias("angle"),
            F.col(scaled_col).alias("radius"),
        )
        for i, (metric, scaled_col) in enumerate(zip(COMPARED_METRICS, SCALED_COLUMNS))
    ]
    polygon = F.posexplode(F.array(*spokes, spokes[0])).alias("vertex", "spoke")
    vertices_df = top_scaled(clean, size).select("place", "seq", "name", polygon)
    return vertices_df.select("place", "vertex", "seq", "name", "spoke.*")


def price_density(clean: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Return the price density curve: `point`, `price`, `density` and `bandwidth`."""
    curve_df = density(clean, PRICE, approximate=approximate)
    return curve_df.select(
        "point", F.col("position").alias("price"), "density", "bandwidth"
    )


def cap_histogram(clean: DataFrame) -> DataFrame:
    """Return the market cap histogram: each `bin` with its edges and `records` count."""
    return histogram(clean, CAP)


def volume_density_curves(clean: DataFrame) -> DataFrame:
    """Return the `volume` density curve per name, with `width` normalized to a peak of 1."""
    curves_df = density_by(clean, "name", VOLUME, ["seq"])
    return curves_df.select("name", "point", F.col("position").alias("volume"), "width")


def volume_quartiles(clean: DataFrame) -> DataFrame:
    """Return the `records` count and exact volume quartiles per name."""
    return compute_exact_quantiles(clean, "name", VOLUME, ["seq"])


def violins(clean: DataFrame) -> DataFrame:
    """Join each name's volume density curve with its quartiles for the violin plot."""
    return volume_density_curves(clean).join(volume_quartiles(clean), "name")
