"""Read and write folders of compressed WARC files. One task processes each file sequentially."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.expressions import null_to_empty
from marketlens.llm.frames import with_columns_evaluated_once, with_join_hint
from marketlens.llm.warc_format import (
    gzip_member,
    labelled_digest,
    read_records,
    serialize_record,
)
from marketlens.llm.word_arrays import block_slices
from marketlens.llm.workers import limit_arrow_batch_size

# Extension headers that link records to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = 128 << 20
) -> DataFrame:
    """Read the WARC files under `path`, one row per record. Expects one gzip member per record.

    Each row has the `file`, the member's `offset`, a `status`, the `headers` and `http_headers`
    keyed by lowercase name, and the `payload`. Corrupt records never fail the job: the status is
    `ok`, `bad_digest`, `bad_frame` (no payload), or `bad_gzip` or `truncated` (offset only, and the
    rest of the file is skipped). An empty file or folder produces no rows.

    Spark loads files of up to `whole_file_bytes`. Larger ones are streamed by Arrow in constant
    memory, so they must be on a file system that Arrow supports.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    is_small = F.col("length") <= whole_file_bytes
    large_files = files.where(~is_small).select("path", F.lit(None).cast("binary"))
    sources = files.where(is_small).select("path", "content").union(large_files)
    return sources.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row, with its UTF-8 `html` as the payload. The path must not exist.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is a
    `response` and the others are `revisit` records that refer to it and have no payload. Duplicate
    rows with that id are all responses. Null ids sort first, and null html is treated as empty.
    URLs are percent-encoded where needed and default to `about:blank`. Other columns are ignored.

    The output is standard compressed WARC, but the file names come from Spark's text sink.
    """
    limit_arrow_batch_size(pages.sparkSession)
    payload = null_to_empty("html").cast("binary").alias("payload")
    rows = with_columns_evaluated_once(
        pages.select("page_id", "url", payload), digest=F.unhex(F.sha2("payload", 256))
    )
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records = rows.join(with_join_hint(originals), "digest", "left").select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = records.mapInArrow(partial(_write_members, date=date), "member binary")
    # The text sink commits safely on any file system. `lineSep` restores each member's last byte.
    members.select(F.col("member").cast("string")).write.text(
        path, "none", lineSep="\0"
    )


def _write_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(batch["payload"]):
            records = (
                _build_page_record(date, **page) for page in batch[block].to_pylist()
            )
            members = [_strip_trailing_zero(gzip_member(record)) for record in records]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte, which the text sink writes back as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
    If it is nonzero, an empty member is appended first to supply the zero.
    """
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = labelled_digest(payload)
    is_revisit = refers_to is not None

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = build_record_id(refers_to)
        headers[REFERS_TO_PAGE_ID] = refers_to
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            chunks = (
                [content.as_buffer()] if content.is_valid else _stream_file_chunks(file)
            )
            for record in read_records(chunks):
                rows.append({"file": file, **record._asdict()})
                buffered_bytes += 1024 + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _stream_file_chunks(uri: str) -> Iterator[bytes]:
    filesystem, path = FileSystem.from_uri(
        quote(uri, ":/@").replace("s3a://", "s3://", 1)
    )
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, _BATCH_BYTES), b"")
