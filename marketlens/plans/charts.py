"""Chart data queries over the observations that have a name and four finite metrics."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import charts
from marketlens.operators.quantiles import compute_approx_quantiles
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import observations
from marketlens.schemas import CHART_COLUMNS, VOLUME


def _read_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(spark, data_dir, CHART_COLUMNS).select("seq", *CHART_COLUMNS)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for both scatter charts: market cap against volume and against price change."""
    return charts.scatter_points(_read_clean_observations(spark, data_dir))


SCATTER_POINTS_SQL = f"""
WITH clean AS ({sql.CLEAN_OBSERVATIONS})
SELECT 'cap_volume' AS chart, seq, market_cap AS x, total_volume AS y FROM clean
UNION ALL SELECT 'cap_change', seq, market_cap, price_change_24h FROM clean
"""


def heatmap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each observation's price, market cap and volume by the column maximum."""
    return charts.heatmap_values(_read_clean_observations(spark, data_dir))


HEATMAP_VALUES_SQL = f"""
SELECT seq,
    current_price / nullif(max(current_price) OVER (), 0) AS price_scaled,
    market_cap / nullif(max(market_cap) OVER (), 0) AS cap_scaled,
    total_volume / nullif(max(total_volume) OVER (), 0) AS volume_scaled
FROM ({sql.CLEAN_OBSERVATIONS})
"""


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap series by arrival order, with each name's axis position."""
    return charts.line_series(_read_clean_observations(spark, data_dir))


LINE_SERIES_SQL = f"""
SELECT seq, name, dense_rank() OVER (ORDER BY first_seq) - 1 AS axis_position, market_cap
FROM (SELECT *, min(seq) OVER (PARTITION BY name) AS first_seq FROM ({sql.CLEAN_OBSERVATIONS}))
"""


def bubble_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bubble chart points of market cap against price, sized by volume."""
    return charts.bubble_points(_read_clean_observations(spark, data_dir))


BUBBLE_POINTS_SQL = f"""
SELECT seq, market_cap, current_price, total_volume * 0.0001 AS bubble_size
FROM ({sql.CLEAN_OBSERVATIONS})
"""


def row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, market cap and volume as shares of their row sum, for the stacked bar chart."""
    return charts.row_shares(_read_clean_observations(spark, data_dir))


ROW_SHARES_SQL = f"""
SELECT seq, name, current_price / total AS price_share, market_cap / total AS cap_share,
    total_volume / total AS volume_share
FROM (
    SELECT *, nullif(current_price + market_cap + total_volume, 0) AS total
    FROM ({sql.CLEAN_OBSERVATIONS})
)
"""


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate of price at 200 points."""
    return charts.price_density(_read_clean_observations(spark, data_dir))


PRICE_DENSITY_SQL = f"""
WITH prices AS (
    SELECT current_price AS x, min(x) OVER () AS low, max(x) OVER () AS high,
        stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM ({sql.CLEAN_OBSERVATIONS})
),
terms AS (
    SELECT *, low - 3 * h + point * (high - low + 6 * h) / 199 AS price
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM prices WHERE low < high)
)
SELECT point, price, avg(exp(-0.5 * pow((price - x) / h, 2))) / (h * sqrt(2 * pi())) AS density,
    h AS bandwidth
FROM terms GROUP BY point, price, h
"""


def price_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price density from binned prices. Much cheaper, and accurate enough to plot."""
    return charts.price_density(
        _read_clean_observations(spark, data_dir), approximate=True
    ).drop("bandwidth")


def market_cap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market cap histogram with twenty equal-width bins."""
    return charts.cap_histogram(_read_clean_observations(spark, data_dir))


MARKET_CAP_HISTOGRAM_SQL = f"""
WITH clean AS ({sql.CLEAN_OBSERVATIONS}),
span AS (
    SELECT CASE WHEN min(market_cap) = max(market_cap) THEN 0.5 ELSE 0 END AS margin,
        min(market_cap) - margin AS low, max(market_cap) + margin AS high
    FROM clean HAVING count(*) > 0
),
bins AS (
    SELECT bin, low + bin * ((high - low) / 20) AS lower_edge,
        CASE WHEN bin = 19 THEN high ELSE low + (bin + 1) * ((high - low) / 20) END AS upper_edge
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(market_cap) AS records
FROM bins LEFT JOIN clean ON market_cap >= lower_edge AND (market_cap < upper_edge OR bin = 19)
GROUP BY bin, lower_edge, upper_edge
"""


def radar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed radar chart polygons for the top five observations by market cap."""
    return charts.radar_profiles(_read_clean_observations(spark, data_dir))


RADAR_PROFILES_SQL = f"""
WITH chosen AS (
    SELECT row_number() OVER (ORDER BY market_cap DESC, seq)::INTEGER AS place, seq, name, [
        current_price / nullif(max(current_price) OVER (), 0),
        market_cap / nullif(max(market_cap) OVER (), 0),
        total_volume / nullif(max(total_volume) OVER (), 0)
    ] AS radii
    FROM ({sql.CLEAN_OBSERVATIONS} ORDER BY market_cap DESC, seq LIMIT 5)
)
SELECT place, vertex, seq, name,
    ['current_price', 'market_cap', 'total_volume'][vertex % 3 + 1] AS metric,
    2 * pi() * (vertex % 3) / 3 AS angle, radii[vertex % 3 + 1] AS radius
FROM (SELECT *, unnest(range(4))::INTEGER AS vertex FROM chosen)
"""


def volume_quartiles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact volume quartiles per name for the violin plot's inner lines."""
    return charts.volume_quartiles(_read_clean_observations(spark, data_dir))


VOLUME_QUARTILES_BY_NAME_SQL = f"""
SELECT name, count(*) AS records, quantile_cont(total_volume, 0.25) AS q1,
    quantile_cont(total_volume, 0.5) AS q2, quantile_cont(total_volume, 0.75) AS q3
FROM ({sql.CLEAN_OBSERVATIONS}) GROUP BY name
"""


def volume_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate volume quartiles per name in one pass with bounded memory."""
    return compute_approx_quantiles(
        _read_clean_observations(spark, data_dir), "name", VOLUME
    )


def volume_density_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a volume density curve per name for the violin plot, scaled to equal width."""
    return charts.volume_density_curves(_read_clean_observations(spark, data_dir))


VOLUME_DENSITY_BY_NAME_SQL = f"""
WITH clean AS ({sql.CLEAN_OBSERVATIONS}),
shapes AS (
    SELECT name, min(total_volume) AS low, max(total_volume) AS high,
        stddev_samp(total_volume) * pow(count(*), -0.2) AS h
    FROM clean GROUP BY name HAVING low < high
),
grid AS (
    SELECT name, h, point, low - 2 * h + point * (high - low + 4 * h) / 99 AS volume
    FROM (SELECT *, unnest(range(100))::INTEGER AS point FROM shapes)
),
curves AS (
    SELECT name, point, volume, sum(exp(-0.5 * pow((volume - total_volume) / h, 2))) AS mass
    FROM grid JOIN clean USING (name) GROUP BY name, point, volume
)
SELECT name, point, volume, mass / max(mass) OVER (PARTITION BY name) AS width FROM curves
"""
