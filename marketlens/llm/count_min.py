"""A count-min sketch for finding word windows that may occur more than once in a corpus.

The sketch needs roughly as many counters as there are windows, too many for one machine, so it is
sharded by hash. Each block of texts sends every shard a sparse partial sketch: the keys it counted
and their positions. Each shard merges the partial sketches into dense counters and emits the
positions with an estimated count of at least 2. The sketch never underestimates (Cormode and
Muthukrishnan, "An Improved Data Stream Summary", 2005), so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm import parcels
from marketlens.llm.word_arrays import (
    hash_windows,
    hash_words,
    mix64,
    odd_factors,
    parent_indices_and_positions,
    run_start_mask,
    split_words,
    text_blocks,
)

# Sketch depth, and counters per key in each row. The false positive rate is about 1 in 400.
_DEPTH = 4
_COUNTERS_PER_KEY = 4

_BLOCK_BYTES = 4 << 20

_UPDATE_DTYPE = np.dtype(
    [("key", "<u4"), ("count", "u1"), ("doc_id", "<i8"), ("start", "<i4")]
)
_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])


def find_candidate_repeats(texts: DataFrame, window: int, shards: int) -> DataFrame:
    """Return the `doc_id` and `start` of every repeated window, plus a few false positives.

    Counts are pre-aggregated within each block, so a frequent window cannot create a hot shard.
    """
    build_sketches = partial(_build_sparse_sketches, window=window, shards=shards)
    sketches_by_shard = parcels.repartition_by_route(
        texts.mapInArrow(build_sketches, parcels.PACKED_SCHEMA), shards
    ).groupBy("route")
    positions = sketches_by_shard.applyInArrow(
        lambda shard: _merge_shard(shard, shards), parcels.PACKED_SCHEMA
    )
    return parcels.shuffle_and_unpack(positions, shards, _POSITION_DTYPE)


def estimate_counts(
    keys: np.ndarray, counts: np.ndarray, width: int, depth: int
) -> np.ndarray:
    """Build a `depth` x `width` count-min sketch and return the estimated count of each key."""
    hashes = mix64(keys.astype(np.uint64))
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for factor in odd_factors(depth):
        buckets = (((hashes * factor) >> 32) * np.uint64(width) >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _build_sparse_sketches(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        hashes, bounds = hash_windows(hash_words(words), words.bounds, window)
        row_indices, starts = parent_indices_and_positions(np.diff(bounds))
        doc_ids = block["doc_id"].to_numpy()[row_indices]
        counts = _capped_counts(hashes)
        # Later occurrences are known repeats with a zero count, so they can go to any shard.
        is_duplicate = counts == 0
        hashes[is_duplicate] = (
            mix64(doc_ids[is_duplicate].astype(np.uint64) + hashes[:1].sum()) << 32
        )
        updates = {"key": hashes, "count": counts, "doc_id": doc_ids, "start": starts}
        yield parcels.pack(
            parcels.to_structured_array(updates, _UPDATE_DTYPE),
            (hashes >> 32) % np.uint64(shards),
        )


def _capped_counts(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's count, capped at 2, at its first occurrence and 0 at later occurrences."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(run_start_mask(hashes[order]))
    # Tie order varies by CPU, so use each run's lowest index to keep task retries deterministic.
    counts = np.zeros(len(hashes), np.uint8)
    counts[np.minimum.reduceat(order, run_starts)] = np.minimum(
        np.diff(run_starts, append=len(order)), 2
    )
    return counts


def _merge_shard(partial_sketches: pa.Table, num_routes: int) -> pa.Table:
    updates = parcels.unpack(partial_sketches["entries"], _UPDATE_DTYPE)
    counts = updates["count"]
    estimates = estimate_counts(
        updates["key"], counts, _COUNTERS_PER_KEY * len(updates), _DEPTH
    )
    candidates = parcels.to_structured_array(
        updates.compress((estimates >= 2) | (counts == 0)), _POSITION_DTYPE
    )
    return pa.table(parcels.pack_by_document(candidates, num_routes))
