"""Market report job: writes the data table for each of the ten charts."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.parallel import run_concurrently
from marketlens.operators import charts
from marketlens.operators.cleaning import complete_rows
from marketlens.operators.messages import readable_records
from marketlens.schemas import CHART_COLUMNS, MESSAGE_ORDER, build_record_schema
from marketlens.sources.tables import create_literal_table
from marketlens.sources.topics import Topic
from marketlens.sources.versions import VersionedFolder, write_table
from marketlens.streaming.feeds import build_message_feed

log = logging.getLogger(__name__)

CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cap_volume": partial(charts.scatter_points, charts=("cap_volume",)),
    "heatmap": charts.heatmap_values,
    "line": charts.line_series,
    "bubble": charts.bubble_points,
    "shares": charts.row_shares,
    "price_density": charts.price_density,
    "cap_histogram": charts.cap_histogram,
    "cap_change": partial(charts.scatter_points, charts=("cap_change",)),
    "radar": charts.radar_profiles,
    "violin": charts.violins,
}

_SUMMARY_SCHEMA = (
    "chart string, chart_rows bigint, records bigint, clean_records bigint"
)


def write_charts(clean_df: DataFrame, output: str) -> dict[str, int]:
    """Write all chart tables as a single new version of `output` and return their row counts."""
    spark = clean_df.sparkSession
    with VersionedFolder(spark, output).new_version() as version_path:

        def write_chart(chart: str) -> int:
            return write_table(CHARTS[chart](clean_df), f"{version_path}/{chart}").rows

        return run_concurrently(
            spark, {chart: partial(write_chart, chart) for chart in CHARTS}
        )


def report_topic(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Drain the topic and write chart tables for all records consumed so far to `folder/charts`.

    Returns one summary row per `chart` written. No charts are written if no record is clean.
    """
    decode = partial(readable_records, schema=build_record_schema(*CHART_COLUMNS))
    records = build_message_feed(spark, topic, folder, decode).drained()
    counts = records.agg(F.count("*"), F.call_function("count", *CHART_COLUMNS)).first()
    log.info("%d records so far, %d of them clean", *counts)
    sequenced_df = records.select(F.struct(*MESSAGE_ORDER).alias("seq"), *CHART_COLUMNS)
    clean_df = complete_rows(sequenced_df, CHART_COLUMNS)
    chart_row_counts = write_charts(clean_df, f"{folder}/charts") if counts[1] else {}
    return create_literal_table(
        spark,
        [(*entry, *counts) for entry in chart_row_counts.items()],
        _SUMMARY_SCHEMA,
    )
