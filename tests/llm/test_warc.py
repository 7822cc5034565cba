"""Tests for WARC reading and writing. Records are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from marketlens.llm.warc import read_warc, write_warc
from marketlens.llm.warc_format import read_records
from tests.llm.samples import make_df, generate_prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 3, 8, 12, tzinfo=UTC)


def make_gzip_member(block, *headers, length=None):
    lines = [
        "WARC/1.0",
        *headers,
        f"content-LENGTH: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def read_statuses(*members):
    return [record.status for record in read_records([b"".join(members)])]


@pytest.mark.parametrize("chunk", [1, 7, 10**6])
def test_records_are_framed_by_content_length_for_any_chunk_size(chunk):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        make_gzip_member(b"inner"),
        generate_prose(0, 8000).encode(),
    ]
    members = [
        make_gzip_member(block, "WARC-Type: resource", "Note: one\r\n two")
        for block in blocks
    ]
    data = b"".join(members)
    records = list(
        read_records(
            data[offset : offset + chunk] for offset in range(0, len(data), chunk)
        )
    )
    assert [(record.status, record.payload) for record in records] == [
        ("ok", b) for b in blocks
    ]
    assert [record.offset for record in records] == [
        0,
        *accumulate(map(len, members[:-1])),
    ]
    assert records[0].headers["note"] == "one two"


def test_digests_are_verified():
    content_type = "Content-Type: application/http"
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    body_digest = f"SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    assert read_statuses(
        make_gzip_member(block, content_type, f"WARC-Payload-Digest: {body_digest}"),
        make_gzip_member(
            block + b"!", content_type, f"WARC-Payload-Digest: {body_digest}"
        ),
        make_gzip_member(block, content_type, f"WARC-Block-Digest: {body_digest}"),
        make_gzip_member(
            block[:-4],
            content_type,
            "WARC-Type: revisit",
            f"WARC-Payload-Digest: {body_digest}",
        ),
        make_gzip_member(block, "WARC-Block-Digest: unheard-of:00"),
    ) == ["ok", "bad_digest", "bad_digest", "ok", "bad_digest"]


def test_corrupt_records_are_reported_without_affecting_valid_records():
    valid = make_gzip_member(b"abc")
    misframed = [make_gzip_member(b"abc", length=n) for n in (2, 4, "x")] + [
        gzip.compress(b"no record")
    ]
    assert read_statuses(valid, *misframed, gzip.compress(b""), valid) == [
        "ok",
        *["bad_frame"] * 4,
        "ok",
    ]
    assert read_statuses(valid, valid[:-1]) == ["ok", "truncated"]
    assert read_statuses(valid, valid[:-8] + bytes(8)) == ["ok", "bad_gzip"]
    assert read_statuses() == []


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 30], ids=["streamed", "fetched"])
def test_pages_round_trip_through_standard_warc(
    spark, any_join, tmp_path, whole_file_bytes
):
    htmls = [
        "é",
        "é",
        "<p>copy</p>",
        "<p>copy</p>",
        "<p>copy</p>",
        "x" * (17 << 20),
        None,
    ]
    pages = [(n, f"http://a.test/{n} é", html) for n, html in enumerate(htmls)]
    output_dir = tmp_path / "my archive"
    write_warc(
        make_df(spark, pages, PAGES_SCHEMA),
        str(output_dir),
        min_revisit_bytes=3,
        captured_at=NOON,
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("part-*")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n"),
        decompressed.count(b"<p>copy</p>"),
    ) == (7, 1)

    records = read_warc(spark, str(output_dir), whole_file_bytes).collect()
    records.sort(key=lambda record: record.headers["page-id"])
    assert {record.status for record in records} == {"ok"}
    assert [record.payload.decode() for record in records] == [
        "é",
        "é",
        "",
        "",
        *htmls[4:6],
        "",
    ]
    revisit = records[2].headers
    response = records[4].headers
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert revisit["warc-payload-digest"] == response["warc-payload-digest"]
    assert revisit["warc-target-uri"] == "http://a.test/2%20%C3%A9"
    assert revisit["warc-date"] == "2025-03-08T12:00:00Z"


def test_reads_externally_written_file_in_order(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        make_gzip_member(b"one")
        + make_gzip_member(b"two")
        + make_gzip_member(b"cut")[:20]
    )
    records_df = (
        read_warc(spark, str(tmp_path)).orderBy("offset").select("status", "payload")
    )
    assert records_df.collect() == [("ok", b"one"), ("ok", b"two"), ("truncated", None)]
