"""Ingestion and export queries for API responses, messages, JSON Lines and JSON arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import ingest
from marketlens.operators import responses
from marketlens.operators.messages import decode_messages
from marketlens.operators.records import parse_json_lines, with_parsed_fields
from marketlens.operators.schema_discovery import profile_json_fields
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import (
    read_for_json_processing,
    get_landed_topic,
    observations,
)
from marketlens.schemas import MESSAGE_KEY, QUOTE_SCHEMA, build_record_schema
from marketlens.sources.json_arrays import read_json_arrays, write_json_arrays
from marketlens.sources.scratch import create_scratch_folder
from marketlens.sources.tables import table_path
from marketlens.sources.topics import FolderTopic
from marketlens.streaming.archiver import build_archiver
from marketlens.streaming.producer import publish


def _cast_messages_to_string(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {c: F.col(c).cast("string") for c in ("msg_key", "msg_value")}
    )


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a keyed message for each valid element of each poll and return the messages."""
    scratch_dir = create_scratch_folder(spark)
    topic = FolderTopic(f"{scratch_dir}/topic")
    publish(
        spark, table_path(data_dir, "api_responses"), topic, scratch_dir, interval=None
    )
    messages_df = _cast_messages_to_string(topic.published(spark)).withColumnsRenamed(
        {"msg_offset": "poll_id", "partition_no": "pos"}
    )
    return messages_df.select("poll_id", "pos", "msg_key", "msg_value")


def rejected_response_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the response elements the producer rejects and return the quarantine table."""
    responses_df = read_for_json_processing(spark, data_dir, "api_responses")
    return ingest.quarantine_rejected(responses_df, create_scratch_folder(spark)).table


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's parse outcome and its counts of valid and rejected elements."""
    return responses.poll_outcomes(
        read_for_json_processing(spark, data_dir, "api_responses")
    )


POLL_OUTCOMES_SQL = f"""
WITH polls AS (
    SELECT poll_id, http_status, {sql.strict_json("body")} AS parsed,
        coalesce(json_extract(parsed, '$[*]'), []) AS elements
    FROM (SELECT DISTINCT poll_id, http_status, body FROM api_responses)
)
SELECT poll_id, http_status,
    CASE WHEN parsed IS NULL THEN 'not_json' WHEN json_type(parsed) = 'ARRAY' THEN 'array'
        ELSE 'not_array' END AS outcome,
    len([element FOR element IN elements IF json_exists(element, '$.id')]) AS valid_records,
    len(elements) - valid_records AS rejected_elements
FROM polls
"""


def encode_observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the observations as keyed JSON messages."""
    topic = FolderTopic(create_scratch_folder(spark))
    ingest.replay_observations(
        read_for_json_processing(spark, data_dir, "observations"), topic
    )
    messages_df = _cast_messages_to_string(topic.published(spark))
    return messages_df.select(F.col("msg_offset").alias("seq"), "msg_key", "msg_value")


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed record, reporting any decoding error in `status`."""
    return decode_messages(read_for_json_processing(spark, data_dir, "topic_messages"))


DECODE_TOPIC_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'not_utf8' WHEN record IS NULL THEN 'not_json'
        WHEN NOT readable THEN 'not_object' ELSE 'ok' END AS status,
    id, name, current_price, market_cap, total_volume, price_change_24h
FROM ({sql.MESSAGES})
"""


def drain_topic_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic to an archive and return each readable message's id and full record."""
    archived_df = build_archiver(
        spark, get_landed_topic(data_dir), create_scratch_folder(spark)
    ).drained()
    return with_parsed_fields(archived_df, build_record_schema("id")).select(
        *MESSAGE_KEY, "id", "record"
    )


def responses_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the API responses through the topic and archive, then sum market cap by name."""
    scratch_dir = create_scratch_folder(spark)
    source_path = table_path(data_dir, "api_responses")
    return ingest.ingest_and_total(
        spark, source_path, FolderTopic(f"{scratch_dir}/topic"), scratch_dir
    )


RESPONSES_TO_TOTALS_SQL = f"""
WITH polls AS (SELECT DISTINCT poll_id, body FROM api_responses)
SELECT name, count(*) AS records, sum(market_cap) AS total_market_cap
FROM (SELECT {sql.FIELDS} FROM ({sql.unnest_json_array("polls")}) WHERE json_exists(record, '$.id'))
GROUP BY name
"""


def replace_json_array_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an archive of indented JSON arrays with the observations and read it back."""
    observations_df = observations(spark, data_dir)
    path = create_scratch_folder(spark)
    write_json_arrays(observations_df, path)
    return read_json_arrays(spark, path, observations_df.schema).select(
        "seq", *QUOTE_SCHEMA.names
    )


REPLACE_JSON_ARRAY_ARCHIVE_SQL = """
SELECT seq, id, name,
    CASE WHEN isfinite(current_price) THEN current_price END AS current_price,
    CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap,
    CASE WHEN isfinite(total_volume) THEN total_volume END AS total_volume,
    CASE WHEN isfinite(price_change_24h) THEN price_change_24h END AS price_change_24h
FROM observations
"""


def load_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a JSON Lines export with an explicit nested schema, flagging corrupt lines."""
    schema = build_record_schema(*QUOTE_SCHEMA.names, "roi", "tags")
    return parse_json_lines(
        read_for_json_processing(spark, data_dir, "record_lines"), schema
    ).select(
        "line_id",
        "corrupt",
        *QUOTE_SCHEMA.names,
        F.col("roi.times").alias("roi_times"),
        F.array_size("tags").alias("tag_count"),
    )


LOAD_RECORD_LINES_SQL = rf"""
SELECT line_id, json_type(record) IS DISTINCT FROM 'OBJECT' AS corrupt, {sql.FIELDS},
    {sql.finite_number("(record ->> '$.roi.times')")} AS roi_times,
    CASE WHEN json_type(record, '$.tags') = 'ARRAY'
        THEN json_array_length(record, '$.tags')::INTEGER END AS tag_count
FROM (
    SELECT line_id, {sql.strict_json("line")} AS record FROM record_lines
    WHERE regexp_matches(line, '[^ \t\r\n]')
)
"""


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field path in a JSON Lines export with its value types and their frequencies."""
    return profile_json_fields(
        read_for_json_processing(spark, data_dir, "record_lines")
    )
