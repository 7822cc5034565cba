"""Market cap totals by coin name, computed from text files and the observations table."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import totals as jobs
from marketlens.operators.duplicates import deduplicate_by_id
from marketlens.operators.noise import NoiseConfig, compute_noised_totals
from marketlens.operators.totals import sum_caps_by_name
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import read_for_json_processing, observations
from marketlens.schemas import TOTAL_COLUMNS
from marketlens.sources.scratch import create_scratch_folder
from marketlens.sources.tables import read_table


def total_market_cap_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market cap by name over all observations, counting each coin once per poll."""
    return sum_caps_by_name(observations(spark, data_dir))


TOTAL_MARKET_CAP_BY_NAME_SQL = """
SELECT name, count(*) AS records, sum(market_cap) FILTER (isfinite(market_cap)) AS total_market_cap
FROM observations GROUP BY name
"""


def totals_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market cap by name over each coin's first row, so repeated polls don't inflate totals."""
    observations_df = observations(spark, data_dir).select("seq", "id", *TOTAL_COLUMNS)
    return sum_caps_by_name(deduplicate_by_id(observations_df))


TOTALS_WITHOUT_REPEATS_SQL = """
SELECT name, count(*) AS records, sum(market_cap) FILTER (isfinite(market_cap)) AS total_market_cap
FROM observations
WHERE id IS NULL OR seq IN (SELECT min(seq) FROM observations GROUP BY id)
GROUP BY name
"""


def noised_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of per-record Laplace noise on each name's market cap total."""
    return compute_noised_totals(observations(spark, data_dir), ["seq"], NoiseConfig())


def total_market_cap_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market cap totals of a JSON Lines export as TSV and read them back."""
    lines_df = read_for_json_processing(spark, data_dir, "record_lines")
    return jobs.total_json_lines(lines_df, create_scratch_folder(spark)).written


TOTAL_MARKET_CAP_FROM_LINES_SQL = rf"""
WITH lines AS (SELECT {sql.strict_json("line")} AS record FROM record_lines),
records AS (SELECT {sql.FIELDS} FROM lines WHERE json_type(record, '$.name') = 'VARCHAR')
SELECT ltrim(name, ' ') AS name, sum(market_cap) AS total_market_cap
FROM records WHERE regexp_full_match(ltrim(name, ' '), '[^\t\r\n]+') GROUP BY 1
"""


def export_name_cap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each observation's name and market cap as TSV and read them back."""
    return jobs.export_pairs(
        observations(spark, data_dir), create_scratch_folder(spark)
    ).written


EXPORT_NAME_CAP_PAIRS_SQL = r"""
SELECT name, market_cap FROM observations
WHERE isfinite(market_cap) AND regexp_full_match(name, '[^\t\r\n]+')
"""


def reduce_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum tab-separated (name, market cap) pairs by name."""
    totals = jobs.total_pair_lines(
        read_table(spark, data_dir, "pair_lines"), create_scratch_folder(spark)
    )
    return totals.table.withColumnRenamed("records", "pairs")


REDUCE_PAIR_LINES_SQL = rf"""
WITH lines AS (SELECT string_split(trim(line, e' \t\r\n'), e'\t') AS parts FROM pair_lines),
pairs AS (
    SELECT parts[1] AS name, {sql.finite_number("parts[2]")} AS cap FROM lines WHERE len(parts) = 2
)
SELECT name, count(*) AS pairs, sum(cap) AS total_market_cap
FROM pairs WHERE cap IS NOT NULL GROUP BY name
"""
