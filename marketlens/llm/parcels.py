"""Pack small entries into compressed binary payloads to cut shuffle size to a few bytes per entry.

An entry is a NumPy record with `doc_id` and `start` fields, which would cost about 20 bytes as a
Spark row. Instead, a block's entries with the same `route` (shuffle key) are packed into one row.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.word_arrays import block_slices, mix64, run_start_mask
from marketlens.settings import get_task_count

PACKED_SCHEMA = "route int, entries binary"

# These fields are stored as deltas from the previous entry.
_DELTA_ENCODED_FIELDS = {"doc_id", "version", "start"}

_UNPACK_BATCH_BYTES = 64 << 10


def pack(entries: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per route. Input sorted by `doc_id` and `start` compresses best."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    entries, routes = entries.take(order), routes[order].astype(np.int32)
    route_starts = np.flatnonzero(run_start_mask(routes))
    payloads = [
        _compress(entries[start:end])
        for start, end in pairwise([*route_starts, len(order)])
    ]
    return pa.record_batch(
        {"route": routes[route_starts], "entries": pa.array(payloads, pa.binary())}
    )


def pack_by_document(entries: np.ndarray, num_routes: int) -> pa.RecordBatch:
    """Pack entries by hash of `doc_id`, so all entries of a document share a route."""
    entries = entries.take(np.lexsort((entries["start"], entries["doc_id"])))
    return pack(
        entries, mix64(entries["doc_id"].astype(np.uint64)) % np.uint64(num_routes)
    )


def unpack(payloads: pa.Array | pa.ChunkedArray, entry: np.dtype) -> np.ndarray:
    parts = [_decompress(payload.as_py(), entry).view(np.uint8) for payload in payloads]
    return np.concatenate(parts).view(entry)


def repartition_by_route(packed: DataFrame, num_routes: int) -> DataFrame:
    """Repartition packed rows so that routes are spread evenly across partitions."""
    return packed.repartitionById(
        min(num_routes, 4 * get_task_count(packed.sparkSession)), "route"
    )


def shuffle_and_unpack(
    packed: DataFrame, num_routes: int, entry: np.dtype
) -> DataFrame:
    """Repartition packed rows by route and unpack them into one row per entry."""
    schema = from_arrow_schema(_to_record_batch(np.empty(0, entry)).schema)
    return repartition_by_route(packed, num_routes).mapInArrow(
        partial(_unpack_batches, entry=entry), schema
    )


def to_structured_array(columns, entry: np.dtype) -> np.ndarray:
    """Build a structured array of dtype `entry` from a batch or mapping, matching by field name."""
    return np.asarray(
        np.rec.fromarrays([columns[field] for field in entry.names], entry)
    )


def _to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {field: entries[field].copy() for field in entries.dtype.names}
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], entry: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in block_slices(batch["entries"], _UNPACK_BATCH_BYTES):
            yield _to_record_batch(unpack(batch["entries"][row_slice], entry))


def _compress(entries: np.ndarray) -> bytes:
    """Delta-encode in place and compress by byte plane, so zero high bytes take almost no space."""
    for field in _DELTA_ENCODED_FIELDS.intersection(entries.dtype.names):
        entries[field][1:] = np.diff(entries[field])
    return zstandard.compress(
        entries.view(np.uint8).reshape(len(entries), -1).T.tobytes(), 1
    )


def _decompress(payload: bytes, entry: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        entry.itemsize, -1
    )
    entries = byte_planes.T.copy().view(entry).ravel()
    for field in _DELTA_ENCODED_FIELDS.intersection(entry.names):
        entries[field] = np.cumsum(entries[field])
    return entries
