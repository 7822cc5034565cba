"""Test ingestion of API responses, messages and JSON lines against Python's JSON parser."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlens.operators.messages import decode_messages
from marketlens.operators.records import parse_json_lines
from marketlens.plans import ingest
from marketlens.schemas import TOPIC_MESSAGES_SCHEMA
from marketlens.sources.tables import create_literal_table
from tests.support import plain
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def collect_parsed_rows(df, column):
    return [row | {column: plain.parse_json(row[column])} for row in collect_rows(df)]


def is_valid(element):
    return isinstance(element, dict) and "id" in element


def messages(spark, *values):
    rows = [(offset, 0, None, None, value) for offset, value in enumerate(values)]
    return create_literal_table(spark, rows, TOPIC_MESSAGES_SCHEMA).repartition(2)


def test_valid_elements_are_published_unchanged(spark, data_dir):
    expected = [
        {
            "poll_id": poll_id,
            "pos": pos,
            "msg_key": plain.to_text(element["id"]),
            "msg_value": element,
        }
        for (poll_id, pos), element in plain.read_response_elements(data_dir).items()
        if is_valid(element)
    ]
    assert_same_rows(
        collect_parsed_rows(ingest.publish_snapshots(spark, data_dir), "msg_value"),
        expected,
    )


def test_invalid_elements_are_quarantined(spark, data_dir):
    expected = [
        {
            "poll_id": poll_id,
            "pos": pos,
            "kind": plain.JSON_TYPES[type(element)],
            "element": element,
        }
        for (poll_id, pos), element in plain.read_response_elements(data_dir).items()
        if not is_valid(element)
    ]
    rejected_df = ingest.rejected_response_elements(spark, data_dir)
    assert_same_rows(collect_parsed_rows(rejected_df, "element"), expected)


def test_observation_encoding_round_trips(spark, data_dir):
    expected = []
    for row in map(plain.without_non_finite, read_rows(data_dir, "observations")):
        value = {
            k: v
            for k, v in row.items()
            if k not in ("seq", "snapshot_id", "observed_at")
        }
        expected.append({"seq": row["seq"], "msg_key": row["id"], "msg_value": value})
    encoded_df = ingest.encode_observation_messages(spark, data_dir)
    assert_same_rows(collect_parsed_rows(encoded_df, "msg_value"), expected)


def test_valid_messages_are_archived_unchanged_exactly_once(spark, data_dir):
    values = {
        (row["partition_no"], row["msg_offset"]): plain.parse_json(row["msg_value"])
        for row in read_rows(data_dir, "topic_messages")
    }
    expected = [
        dict(
            partition_no=partition,
            msg_offset=offset,
            id=plain.parse_quote(value)["id"],
            record=value,
        )
        for (partition, offset), value in values.items()
        if isinstance(value, dict)
    ]
    archived_df = ingest.drain_topic_to_archive(spark, data_dir)
    assert_same_rows(collect_parsed_rows(archived_df, "record"), expected)


def test_schema_inference_counts_every_field_path(spark, data_dir):
    def walk(path, value):
        yield path, plain.JSON_TYPES[type(value)]
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk(f"{path}.{key}", child)
        elif isinstance(value, list):
            for child in value:
                yield from walk(f"{path}[]", child)

    occurrences, record_counts = Counter(), Counter()
    for row in read_rows(data_dir, "record_lines"):
        if isinstance(record := plain.parse_json(row["line"]), dict):
            fields = [
                field for key, value in record.items() for field in walk(key, value)
            ]
            occurrences.update(fields)
            record_counts.update(set(fields))
    expected = [
        (*field, occurrences[field], record_counts[field]) for field in occurrences
    ]
    assert sorted(ingest.infer_record_schema(spark, data_dir).collect()) == sorted(
        expected
    )


# These values are corrupted on purpose.
@pytest.mark.parametrize(
    ("value", "status"),
    [(b'{"id":', "not_json"), (b'"\xff"', "not_utf8"), (None, "empty")],
)
def test_strict_decoding_raises_on_malformed_message(spark, value, status):
    decoded_df = decode_messages(messages(spark, b"{}", value), strict=True)
    with pytest.raises(
        PySparkException, match=rf"\({status}\) in partition 0 at offset 1"
    ):
        decoded_df.agg(F.count("id")).collect()


def test_strict_decoding_accepts_any_json(spark):
    decoded_df = decode_messages(messages(spark, b"{}", b"[1]"), strict=True)
    assert sorted(row.status for row in decoded_df.collect()) == ["not_object", "ok"]


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    line = '{"id":"a","id":"b","NAME":"n","x":{"k":1,"k":2}}'
    lines_df = create_literal_table(spark, [(line,)], "line string")
    [record] = parse_json_lines(lines_df).collect()
    assert (record.corrupt, record.id, record.name) == (False, "b", None)
