"""Top-N queries that rank observations and coins by market cap."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.charts import top_coins
from marketlens.operators.ranking import paginate_per_group, get_top_rows
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import observations
from marketlens.schemas import CAP, CHART_COLUMNS


def top_page_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each snapshot: its top ten records by market cap."""
    page_df = paginate_per_group(
        observations(spark, data_dir, (CAP,)), ["snapshot_id"], CAP, ["seq"]
    )
    return page_df.select("snapshot_id", "place", "seq", "id", "name", CAP)


TOP_PAGE_PER_SNAPSHOT_SQL = """
SELECT snapshot_id,
    row_number() OVER (PARTITION BY snapshot_id ORDER BY market_cap DESC, seq)::INTEGER AS place,
    seq, id, name, market_cap
FROM observations WHERE isfinite(market_cap) QUALIFY place <= 10
"""


def top_five_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top five clean observations by market cap. A coin may repeat."""
    top_df = get_top_rows(observations(spark, data_dir, CHART_COLUMNS), CAP, ["seq"])
    return top_df.select("place", "seq", "id", "name", CAP)


TOP_FIVE_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY market_cap DESC, seq)::INTEGER AS place,
    seq, id, name, market_cap
FROM ({sql.CLEAN_OBSERVATIONS}) QUALIFY place <= 5
"""


def top_five_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five coins by their latest clean observation, scaled for the radar chart."""
    return top_coins(observations(spark, data_dir, CHART_COLUMNS))


TOP_FIVE_COINS_SQL = f"""
WITH latest AS (
    SELECT * FROM ({sql.CLEAN_OBSERVATIONS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC NULLS LAST, seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY market_cap DESC, seq)::INTEGER AS place, id, name, market_cap,
    current_price / nullif(max(current_price) OVER (), 0) AS price_scaled,
    market_cap / nullif(max(market_cap) OVER (), 0) AS cap_scaled,
    total_volume / nullif(max(total_volume) OVER (), 0) AS volume_scaled
FROM (SELECT * FROM latest ORDER BY market_cap DESC, seq LIMIT 5)
"""
