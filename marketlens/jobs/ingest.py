"""One-off ingestion jobs, and the end-to-end pipeline from responses to totals."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.messages import encode_observations
from marketlens.operators.records import typed
from marketlens.operators.responses import get_rejected_elements
from marketlens.operators.totals import sum_caps_by_name
from marketlens.schemas import TOTAL_COLUMNS, build_record_schema
from marketlens.sources.topics import Topic
from marketlens.sources.versions import WriteResult, replace_table
from marketlens.streaming.archiver import build_archiver, read_archive
from marketlens.streaming.producer import publish


def quarantine_rejected(responses_df: DataFrame, output: str) -> WriteResult:
    """Write the response elements that the producer skips to a table, for inspection."""
    return replace_table(get_rejected_elements(responses_df), output)


def replay_observations(observations_df: DataFrame, topic: Topic) -> None:
    """Publish every row of a typed table as a keyed JSON message."""
    topic.publish(encode_observations(observations_df), sender="replay")


def ingest_and_total(
    spark: SparkSession, source: str, topic: Topic, job_dir: str
) -> DataFrame:
    """Publish pending responses, drain the topic, and sum market cap by name over the archive.

    The producer and consumer keep separate checkpoints, in `producer` and `archive` under
    `job_dir`, so each resumes independently.
    """
    publish(spark, source, topic, f"{job_dir}/producer", interval=None)
    build_archiver(spark, topic, f"{job_dir}/archive").drain()
    records_df = read_archive(spark, f"{job_dir}/archive")
    return sum_caps_by_name(typed(records_df, build_record_schema(*TOTAL_COLUMNS)))
