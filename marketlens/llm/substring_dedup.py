"""Substring deduplication: remove passages that already appear in an earlier document.

A count-min sketch first filters out windows that occur only once, which is the common case. A
second pass groups the candidates exactly, by a 128-bit hash, to find each one's earliest document.
The results of both passes are joined to the texts as bitmaps, so a long duplicate passage takes
only a few bytes. If the bitmaps are small enough to broadcast, no text is shuffled. Otherwise,
both joins share one shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.functions.numbers import bit_mask
from marketlens.llm import parcels
from marketlens.llm.count_min import find_candidate_repeats
from marketlens.llm.expressions import total
from marketlens.llm.frames import (
    with_columns_evaluated_once,
    fits_broadcast,
    stashed_columns,
    materialize,
    restore_columns,
    stash_columns,
    with_join_hint,
)
from marketlens.llm.word_arrays import (
    Words,
    block_slices,
    hash_windows,
    hash_words,
    run_start_indices,
    run_start_mask,
    split_words,
    text_blocks,
)
from marketlens.llm.workers import limit_arrow_batch_size
from marketlens.sources.scratch import checkpoint_with_metrics

_KEY = ["doc_id", "version"]
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
_CUT = pa.struct({"text": pa.string(), "spans": _SPANS})
_REPEAT = np.dtype([("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")])

_BLOCK_BYTES = 4 << 20
_PACKED_BATCHES = 100

# Skew threshold: a key whose duplicate rows total more text than this is too large for one task.
_CROWDED_BYTES = 256 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int = 12 << 20
) -> DataFrame:
    """Remove from each `text` the words in any window that also occurs at a smaller `doc_id`.

    A window is `window` consecutive words. All windows are matched against the original input, and
    repeats within a single document are kept. The result contains the remaining `text` with its
    whitespace preserved, the `removed_spans` as `start` and `length` in words, and their total
    length `n_removed`.

    Each input row produces one output row. Null, empty and short texts are unchanged. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns are preserved, unless one of the three output columns overwrites them.
    `shard_bytes` is the amount of text per sketch shard and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    text = F.col("text").cast("string")
    # The version distinguishes different texts that share an id.
    working_columns = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "version": F.xxhash64(text),
        "text": text,
    }
    rows = stash_columns(docs, **working_columns)
    shards = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // shard_bytes + 1
    marked_df = _with_repeats_marked(rows, window, shards)

    @F.arrow_udf(from_arrow_type(_CUT))
    def remove_spans(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        blocks = [
            _remove_marked_spans(texts[part], bitmaps[part], window)
            for part in block_slices(texts)
        ]
        return pa.concat_arrays(blocks)

    affected_text = F.when(F.col("marks").isNotNull(), F.col("text"))
    result = with_columns_evaluated_once(
        marked_df, cut=remove_spans(affected_text, "marks")
    ).select(
        *stashed_columns(marked_df),
        F.coalesce("cut.text", "text").alias("text"),
        F.col("cut.spans").alias("removed_spans"),
        total(F.col("cut.spans.length")).alias("n_removed"),
    )
    return restore_columns(result, "text", "removed_spans", "n_removed")


def _with_repeats_marked(rows: DataFrame, window: int, shards: int) -> DataFrame:
    """Add `marks`, a bitmap of each row's windows found in an earlier document, or null if none."""
    has_id = F.col("doc_id").isNotNull()
    texts = rows.select(*_KEY, "text").where(has_id & F.col("text").isNotNull())
    candidate_windows = find_candidate_repeats(texts.drop("version"), window, shards)
    candidates = materialize(_to_bitmaps(candidate_windows, "doc_id"))

    def verify_candidates(candidate_texts: DataFrame) -> DataFrame:
        return _to_bitmaps(_later_occurrences(candidate_texts, window, shards), *_KEY)

    keys = None if fits_broadcast(candidates) else _distinct_keys_unless_skewed(texts)
    if keys is None:
        repeats = verify_candidates(texts.join(with_join_hint(candidates), "doc_id"))
        return rows.join(with_join_hint(repeats), _KEY, "left")
    # Spark reuses a shuffle only within one plan and for the same columns, so avoid materializing
    # intermediate results and keep the caller's columns separate from the texts.
    distinct_texts = texts.groupBy(*_KEY).agg(F.first("text").alias("text"))
    candidates_by_key = keys.join(with_join_hint(candidates), "doc_id")
    repeats = verify_candidates(
        distinct_texts.join(candidates_by_key.hint("merge"), _KEY)
    )
    marked_df = distinct_texts.join(repeats.hint("merge"), _KEY, "left")
    passthrough_df = rows.withColumn("unkeyed", F.when(~has_id, F.col("text"))).drop(
        "text"
    )
    joined_df = passthrough_df.join(marked_df.hint("merge"), _KEY, "left")
    return joined_df.withColumn("text", F.coalesce("text", "unkeyed"))


def _distinct_keys_unless_skewed(texts: DataFrame) -> DataFrame | None:
    """Return the distinct keys, or None if a skewed key needs plain joins that Spark can split."""
    keys = texts.groupBy(*_KEY).agg(F.sum(F.octet_length("text")).alias("bytes"))
    keys, metrics = checkpoint_with_metrics(keys, most=F.zeroifnull(F.max("bytes")))
    return keys.drop("bytes") if metrics["most"] <= _CROWDED_BYTES else None


def _to_bitmaps(windows: DataFrame, *key: str) -> DataFrame:
    """Aggregate window starts into one `marks` bitmap per key, with 64 `bits` per `cell`."""
    bit = bit_mask(F.col("start") % 64)
    cells = windows.groupBy(*key, F.shiftright("start", 6).alias("cell"))
    bitmap = F.sort_array(F.collect_list(F.struct("cell", "bits")))
    return (
        cells.agg(F.bit_or(bit).alias("bits")).groupBy(*key).agg(bitmap.alias("marks"))
    )


def _decode_bitmaps(bitmaps: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of every marked window, in order."""
    cells, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    rows = np.repeat(
        np.arange(len(bitmaps)), bitmaps.value_lengths().fill_null(0).to_numpy()
    )
    cell_idx, bit_idx = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    return rows[cell_idx], 64 * cells[cell_idx] + bit_idx


def _later_occurrences(
    candidate_texts: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Return the candidate windows that also occur in an earlier document.

    Each block of texts resolves duplicates locally and contributes only its earliest document per
    window to the global comparison. This avoids skew even if a third of the corpus shares a passage.
    """
    occurrences = candidate_texts.mapInArrow(
        partial(_hash_candidates, window=window),
        "high bigint, low bigint, doc_id bigint, version bigint, start int",
    )
    earliest = F.min("doc_id").over(Window.partitionBy("high", "low"))
    is_duplicate = F.col("high").isNull() | (F.col("doc_id") > F.col("earliest"))
    duplicates = (
        occurrences.withColumn("earliest", earliest)
        .where(is_duplicate)
        .select(*_REPEAT.names)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _PACKED_BATCHES)):
            entries = parcels.to_structured_array(pa.Table.from_batches(chunk), _REPEAT)
            yield parcels.pack_by_document(entries, num_buckets)

    return parcels.shuffle_and_unpack(
        duplicates.mapInArrow(pack_batches, parcels.PACKED_SCHEMA), num_buckets, _REPEAT
    )


def _hash_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `high` and `low` halves of each candidate window's 128-bit hash.

    Duplicates already confirmed within their block get a null `high` and their `doc_id` as `low`.
    """
    for block in text_blocks(batches, _BLOCK_BYTES):
        doc_ids = block["doc_id"].to_numpy()
        versions = block["version"].to_numpy()
        _, distinct_rows = np.unique(
            np.stack([doc_ids, versions]), axis=1, return_index=True
        )
        words = split_words(block["text"])
        high, bounds = hash_windows(hash_words(words, seed=1), words.bounds, window)
        low, _ = hash_windows(hash_words(words, seed=2), words.bounds, window)
        rows, starts = _decode_bitmaps(block["marks"])
        keep_mask = (starts < np.diff(bounds)[rows]) & np.isin(rows, distinct_rows)
        rows, starts = rows[keep_mask], starts[keep_mask]
        high, low = (half[bounds[rows] + starts].view(np.int64) for half in (high, low))
        is_local_duplicate = _has_earlier_copy(high, low, doc_ids[rows])
        yield pa.record_batch(
            {
                "high": pa.array(high, mask=is_local_duplicate),
                "low": np.where(is_local_duplicate, doc_ids[rows], low),
                "doc_id": doc_ids[rows],
                "version": versions[rows],
                "start": starts.astype(np.int32),
            }
        )


def _has_earlier_copy(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.lexsort((doc_ids, high))
    earliest = order[
        run_start_indices(run_start_mask(high[order]) | run_start_mask(low[order]))
    ]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > doc_ids[earliest]
    return is_duplicate


def _remove_marked_spans(
    texts: pa.Array, bitmaps: pa.ListArray, window: int
) -> pa.StructArray:
    """Merge marked windows into spans and return each row's remaining text and removed spans.

    The text is null for rows with nothing to remove.
    """
    words = split_words(texts)
    rows, starts = _decode_bitmaps(bitmaps)
    is_span_start = run_start_mask(rows) | (np.diff(starts, prepend=0) > window)
    lengths = starts[np.roll(is_span_start, -1)] + window - starts[is_span_start]
    spans = [[] for _ in range(len(texts))]
    for row, start, length in zip(
        rows[is_span_start].tolist(), starts[is_span_start].tolist(), lengths.tolist()
    ):
        spans[row].append((start, length))
    remaining_texts = [
        _text_without_spans(words, row, row_spans) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]
    return pa.array(list(zip(remaining_texts, spans)), _CUT)


def _text_without_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""
    first_word = words.bounds[row]
    end_word = words.bounds[row + 1]
    segments, position = [], words.text_bounds[row]
    for start, length in spans:
        segments.append(words.data[position : words.starts[first_word + start]])
        if first_word + start + length == end_word:
            return b"".join(segments).rstrip()
        position = words.starts[first_word + start + length]
    return b"".join([*segments, words.data[position : words.text_bounds[row + 1]]])
