"""Duplicate detection, cardinality estimation and sampling queries over the observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import distinct
from marketlens.operators.duplicates import flag_exact_duplicates
from marketlens.operators.sampling import sample_per_group
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import observations
from marketlens.sources.scratch import create_scratch_folder
from marketlens.sources.versions import replace_table


def exact_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations with a previously seen coin id and add its first occurrence's `seq`."""
    return flag_exact_duplicates(observations(spark, data_dir).select("seq", "id"))


EXACT_DUPLICATE_FLAGS_SQL = """
SELECT seq, id, CASE WHEN id IS NOT NULL THEN min(seq) OVER (PARTITION BY id) END AS first_seq,
    coalesce(seq > first_seq, false) AS duplicate
FROM observations
"""


def id_hash_trailing_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin id hash's trailing zeros and flag ids that set the cardinality estimate."""
    return distinct.trailing_zeros_by_id(observations(spark, data_dir))


ID_HASH_TRAILING_ZEROS_SQL = f"""
SELECT id, {sql.trailing_zeros("id")} AS trailing_zeros,
    trailing_zeros = max(trailing_zeros) OVER () AS sets_estimate
FROM (SELECT DISTINCT id FROM observations WHERE id IS NOT NULL)
"""


def daily_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact and estimated distinct coin counts per day, plus a cumulative estimate."""
    return distinct.daily_estimates(observations(spark, data_dir))


DAILY_DISTINCT_ESTIMATE_SQL = f"""
SELECT *, 1::BIGINT << max_zeros AS estimate,
    max(estimate) OVER (ORDER BY observed_day) AS running_estimate
FROM (
    SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_day,
        count(DISTINCT id) AS distinct_ids, max({sql.trailing_zeros("id")}) AS max_zeros
    FROM observations WHERE id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1
)
"""


def distinct_coins_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact distinct coin count with single-register and higher-precision estimates."""
    return distinct.compare_estimates(observations(spark, data_dir))


def sample_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten observations per coin, write the full rows to a table and read it back."""
    sampled_df = sample_per_group(observations(spark, data_dir), "id", ["seq"])
    written_df = replace_table(sampled_df, create_scratch_folder(spark)).table
    return written_df.select(
        "seq", "id", "name", "symbol", F.col("group_rows").alias("coin_records")
    )
