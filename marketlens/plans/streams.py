"""Queries that return the final state of each streaming table after processing all its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.report import report_topic
from marketlens.jobs.training import train_and_save
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import get_landed_topic, observations
from marketlens.schemas import CAP, CHART_COLUMNS, MESSAGE_KEY, PRICE, VOLUME
from marketlens.sources.scratch import create_scratch_folder
from marketlens.sources.tables import stream_table
from marketlens.streaming import feeds, summaries


def _stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "observations")


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's ten chart tables from the topic and return their row counts."""
    return report_topic(spark, get_landed_topic(data_dir), create_scratch_folder(spark))


MARKET_REPORT_SQL = f"""
WITH records AS (SELECT * FROM ({sql.MESSAGES}) WHERE readable),
clean AS (SELECT * FROM records WHERE {sql.IS_CLEAN}),
charts(chart, chart_rows) AS (
    SELECT unnest(['cap_volume', 'heatmap', 'line', 'bubble', 'shares', 'cap_change']), count(*)
    FROM clean
    UNION ALL SELECT 'price_density', if(count(DISTINCT current_price) > 1, 200, 0) FROM clean
    UNION ALL SELECT 'cap_histogram', 20
    UNION ALL SELECT 'radar', least(4 * count(*), 20) FROM clean
    UNION ALL SELECT 'violin', 100 * count(*)
    FROM (SELECT name FROM clean GROUP BY name HAVING count(DISTINCT total_volume) > 1)
)
SELECT chart, chart_rows, (SELECT count(*) FROM records) AS records,
    (SELECT count(*) FROM clean) AS clean_records
FROM charts WHERE EXISTS (SELECT * FROM clean)
"""


def stream_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running market cap totals by name."""
    return summaries.running_totals(
        spark, get_landed_topic(data_dir), create_scratch_folder(spark)
    ).drained()


STREAM_TOTALS_BY_NAME_SQL = f"""
SELECT name, count(*) AS records, sum(market_cap) AS total_market_cap
FROM ({sql.MESSAGES}) WHERE readable GROUP BY name
"""


def stream_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts of deliveries, messages and readable records per partition."""
    table = summaries.partition_counts(
        spark, get_landed_topic(data_dir), create_scratch_folder(spark)
    )
    return table.drained()


STREAM_PARTITION_COUNTS_SQL = f"""
SELECT partition_no, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (readable) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM ({sql.MESSAGES}) GROUP BY partition_no
"""


def stream_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running single-register estimate of the topic's distinct coin count."""
    topic = get_landed_topic(data_dir)
    return summaries.running_distinct_estimate(
        spark, topic, create_scratch_folder(spark)
    ).drained()


STREAM_DISTINCT_ESTIMATE_SQL = f"""
SELECT coalesce(max({sql.trailing_zeros("id")}), 0) AS max_zeros, 1::BIGINT << max_zeros AS estimate
FROM ({sql.MESSAGES})
"""


def stream_latest_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each coin on the topic."""
    table = summaries.latest_quotes(
        spark, get_landed_topic(data_dir), create_scratch_folder(spark)
    )
    return table.drained().select("id", *MESSAGE_KEY, *CHART_COLUMNS)


STREAM_LATEST_BY_COIN_SQL = f"""
SELECT id, partition_no, msg_offset, name, current_price, market_cap, total_volume, price_change_24h
FROM ({sql.MESSAGES}) WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC
)
"""


def stream_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's top five clean records by market cap."""
    table = summaries.running_top(
        spark, get_landed_topic(data_dir), create_scratch_folder(spark)
    )
    return table.drained().select("place", *MESSAGE_KEY, "name", PRICE, CAP, VOLUME)


STREAM_TOP_FIVE_SQL = f"""
SELECT row_number() OVER (ORDER BY market_cap DESC, msg_time, partition_no, msg_offset)::INTEGER
        AS place,
    partition_no, msg_offset, name, current_price, market_cap, total_volume
FROM ({sql.MESSAGES}) WHERE {sql.IS_CLEAN} QUALIFY place <= 5
"""


def stream_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of ten observations from the entire stream."""
    table = summaries.running_sample(
        _stream_observations(spark, data_dir), create_scratch_folder(spark)
    )
    return table.drained().select("seq", "snapshot_id", "id", "name")


def stream_clean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean source table for the charts, built incrementally from the topic."""
    table = feeds.clean_feed(
        spark, get_landed_topic(data_dir), create_scratch_folder(spark)
    )
    return table.drained().select(*MESSAGE_KEY, *CHART_COLUMNS)


STREAM_CLEAN_METRICS_SQL = f"""
SELECT partition_no, msg_offset, name, current_price, market_cap, total_volume, price_change_24h
FROM ({sql.MESSAGES}) WHERE {sql.IS_CLEAN}
"""


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the observations, then predict market cap per message."""
    scratch_dir = create_scratch_folder(spark)
    train_and_save(observations(spark, data_dir), f"{scratch_dir}/model")
    table = feeds.build_scored_feed(
        spark, get_landed_topic(data_dir), scratch_dir, f"{scratch_dir}/model"
    )
    return table.drained().select(*MESSAGE_KEY, CAP, "prediction")


def stream_noised_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each observation once, with Laplace noise added to its market cap."""
    table = feeds.noised_feed(
        _stream_observations(spark, data_dir), create_scratch_folder(spark)
    )
    return table.drained().select("seq", "id", "name", CAP)


def stream_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin id's observations and how many were flagged as duplicates on arrival."""
    flags_df = feeds.duplicate_flag_feed(
        _stream_observations(spark, data_dir), create_scratch_folder(spark)
    ).drained()
    return (
        flags_df.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("flagged").alias("flagged_records"),
        )
    )
