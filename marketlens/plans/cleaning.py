"""Queries that cast string metrics to numbers and count the rows dropped as incomplete."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.cleaning import (
    clean_text_metrics,
    coerce_numbers,
    count_complete_rows,
)
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import observations
from marketlens.schemas import CHART_COLUMNS, METRICS, SIMILARITY_AXES, TOTAL_COLUMNS
from marketlens.sources.tables import read_table

# Required columns for each job type.
JOB_NEEDS = {
    "totals": TOTAL_COLUMNS,
    "similarity": SIMILARITY_AXES,
    "model": METRICS,
    "charts": CHART_COLUMNS,
}


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string metrics to doubles and count the unparseable values in each record."""
    return coerce_numbers(
        read_table(spark, data_dir, "text_records").select("record_no", *METRICS)
    )


COERCE_METRICS_SQL = f"""
SELECT * EXCLUDE (filled),
    (filled - list_count([current_price, market_cap, total_volume, price_change_24h]))::INTEGER
        AS unparsed
FROM (
    SELECT record_no,
        {sql.number("t.current_price")} AS current_price,
        {sql.number("t.market_cap")} AS market_cap,
        {sql.number("t.total_volume")} AS total_volume,
        {sql.number("t.price_change_24h")} AS price_change_24h,
        list_count([t.current_price, t.market_cap, t.total_volume, t.price_change_24h]) AS filled
    FROM text_records t
)
"""


def clean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text records that have a name and four numeric metrics."""
    records_df = read_table(spark, data_dir, "text_records")
    return clean_text_metrics(records_df.select("record_no", *CHART_COLUMNS))


CLEAN_METRICS_SQL = f"""
SELECT * FROM (
    SELECT record_no, name,
        {sql.number("t.current_price")} AS current_price,
        {sql.number("t.market_cap")} AS market_cap,
        {sql.number("t.total_volume")} AS total_volume,
        {sql.number("t.price_change_24h")} AS price_change_24h
    FROM text_records t
)
WHERE COLUMNS(*) IS NOT NULL
"""


def rows_kept_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations each job type keeps and drops when filtering out incomplete rows."""
    return count_complete_rows(observations(spark, data_dir), JOB_NEEDS)


ROWS_KEPT_PER_JOB_SQL = """
WITH verdicts AS (
    SELECT
        name IS NOT NULL AND NOT isnan(market_cap) AS totals,
        NOT isnan(market_cap) AND NOT isnan(total_volume) AS similarity,
        similarity AND NOT isnan(current_price) AND NOT isnan(price_change_24h) AS model,
        model AND name IS NOT NULL AS charts
    FROM observations
),
kept AS (
    SELECT 'totals' AS job, count(*) FILTER (totals) AS kept_rows FROM verdicts
    UNION ALL SELECT 'similarity', count(*) FILTER (similarity) FROM verdicts
    UNION ALL SELECT 'model', count(*) FILTER (model) FROM verdicts
    UNION ALL SELECT 'charts', count(*) FILTER (charts) FROM verdicts
)
SELECT job, kept_rows, (SELECT count(*) FROM observations) - kept_rows AS dropped_rows FROM kept
"""
