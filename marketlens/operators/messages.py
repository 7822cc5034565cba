"""Encode and decode keyed JSON messages. The key is the coin id and the value is the record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions import json_text
from marketlens.operators.records import with_parsed_fields
from marketlens.schemas import (
    MESSAGE_KEY,
    MESSAGE_ORDER,
    QUOTE_SCHEMA,
    build_record_schema,
)

STATUS_OK = "ok"


def encode_elements(elements: DataFrame) -> DataFrame:
    """Encode each valid response element as a message, preserving all its fields.

    The element's position is used as the partition and its poll id as the offset, so re-encoding
    a poll is idempotent.
    """
    key = json_text.parse_object("record", build_record_schema("id"), spelled=["id"])[
        "id"
    ]
    return elements.select(
        _message_columns(F.col("pos"), "poll_id", "fetched_at", key, F.col("record"))
    )


def encode_observations(observations: DataFrame) -> DataFrame:
    """Encode each observation as a message at offset `seq` in partition -1, which no poll uses.

    The payload contains every column except the three ingestion metadata columns.
    """
    value = json_text.to_strict_json(
        observations.drop("seq", "snapshot_id", "observed_at").schema
    )
    return observations.select(
        _message_columns(F.lit(-1), "seq", "observed_at", F.col("id"), value)
    )


def _message_columns(
    partition: Column, offset_col: str, time_col: str, key: Column, value: Column
) -> list[Column]:
    return [
        F.col(offset_col).alias("msg_offset"),
        partition.alias("partition_no"),
        F.col(time_col).alias("msg_time"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def _value_text() -> Column:
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def parse_messages(
    messages: DataFrame, schema: StructType = QUOTE_SCHEMA, *, strict: bool = False
) -> DataFrame:
    """Add the `schema` fields and a `status`: empty, not_utf8, not_json, not_object or ok.

    With `strict`, a message that is not UTF-8 JSON fails the job, reporting its partition and offset.
    """
    error_reason = (
        F.when(F.zeroifnull(F.octet_length("msg_value")) == 0, "empty")
        .when(_value_text().isNull(), "not_utf8")
        .otherwise("not_json")
    )
    status = (
        F.when(F.col("is_object"), STATUS_OK)
        .when(json_text.is_json(_value_text()), "not_object")
        .otherwise(error_reason)
    )
    parsed = with_parsed_fields(messages, schema, _value_text()).withColumn(
        "status", status
    )
    if strict:
        # Validate in a filter so that column pruning cannot remove the check.
        error_template = "unreadable message (%s) in partition %d at offset %d"
        error_expr = F.raise_error(
            F.format_string(error_template, error_reason, *MESSAGE_KEY)
        )
        is_json = F.col("status").isin(STATUS_OK, "not_object")
        parsed = parsed.filter(F.when(is_json, True).otherwise(error_expr))
    return parsed.drop("is_object")


def decode_messages(
    messages: DataFrame, schema: StructType = QUOTE_SCHEMA, *, strict: bool = False
) -> DataFrame:
    """Return the status and `schema` fields of each message, deduplicating redeliveries."""
    decoded = parse_messages(messages, schema, strict=strict)
    return decoded.select(*MESSAGE_KEY, "status", *schema.names).dropDuplicates(
        list(MESSAGE_KEY)
    )


def readable_records(
    messages: DataFrame, schema: StructType = QUOTE_SCHEMA
) -> DataFrame:
    """Return the timestamp, partition, offset and `schema` fields of each JSON object message."""
    parsed = with_parsed_fields(messages, schema, _value_text())
    return parsed.filter("is_object").select(*MESSAGE_ORDER, *schema.names)
