"""Producer that publishes landed market API responses to a topic as keyed messages."""

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.messages import encode_elements
from marketlens.operators.responses import validate_response_elements
from marketlens.schemas import API_RESPONSES_SCHEMA
from marketlens.sources import filesystem
from marketlens.sources.scratch import observe_metrics
from marketlens.sources.tables import stream_parquet
from marketlens.sources.topics import Topic
from marketlens.streaming.deliveries import StreamDeduplicator
from marketlens.streaming.runner import POLL_INTERVAL, JobCounters, StreamJob


def build_producer(responses: DataFrame, topic: Topic, folder: str) -> StreamJob:
    """Build a job that deduplicates responses by poll ID and publishes each valid element.

    Malformed input never fails the job. It is counted as `unusable_bodies` and `skipped_elements`,
    alongside the `published` message count.
    """
    spark = responses.sparkSession
    topic.create(spark)
    sender = filesystem.read_or_create_text_file(
        spark, f"{folder}/sender", uuid.uuid4().hex
    )
    polls = responses.select("poll_id", "fetched_at", "body")
    deduplicator = StreamDeduplicator(
        polls, ["poll_id"], "fetched_at", f"{folder}/ledger"
    )
    counters = JobCounters()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        elements, observation = observe_metrics(
            validate_response_elements(deduplicator.receive_whole(batch_df, batch_id)),
            published=F.count_if("valid"),
            skipped_elements=F.count_if(F.col("pos").isNotNull() & ~F.col("valid")),
            unusable_bodies=F.count_if(~F.col("is_array")),
        )
        if topic.publish(encode_elements(elements.filter("valid")), sender, batch_id):
            counters.report(batch_id, observation.get)

    return StreamJob(
        polls.writeStream.foreachBatch(process_batch), folder, counts=counters
    )


def publish(
    spark: SparkSession,
    source_path: str,
    topic: Topic,
    folder: str,
    interval: str | None = POLL_INTERVAL,
    **source_options: str,
) -> Counter:
    """Run the producer on the Parquet files that land at `source_path`, checkpointing in `folder`.

    If `interval` is `None`, process all available data and then stop.
    """
    responses = stream_parquet(
        spark, source_path, API_RESPONSES_SCHEMA, **source_options
    )
    return build_producer(responses, topic, folder).run(interval)
