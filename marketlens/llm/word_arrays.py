"""Vectorized word splitting and hashing in NumPy, for operators that process Arrow batches.

Ragged lists are stored as one flat array plus an offsets array, `bounds`: list `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in blocks of about this size to limit the size of intermediate arrays.
BLOCK_BYTES = 1 << 20


class Words(NamedTuple):
    """Words delimited by ASCII whitespace, stored as ranges into the texts' UTF-8 bytes."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive rows into slices of about `target_size`. Oversized rows are not split."""
    starts = np.flatnonzero(run_start_mask(counts_to_bounds(sizes)[:-1] // target_size))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `block_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text bounds. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace. Nulls produce no words."""
    data, text_bounds = text_bytes(texts)
    in_word = np.pad((data != 32) & ((data < 9) | (data > 13)), 1)
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def split_at_boundaries(
    data: np.ndarray, is_boundary: np.ndarray, text_bounds: np.ndarray
) -> pa.ListArray:
    """Split each text's bytes without copying. `is_boundary` must be true at all `text_bounds`."""
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return to_lists(words, np.searchsorted(offsets, text_bounds))


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word. Different seeds give independent hashes."""
    uint64_view = np.ndarray(
        len(words.data) + 1, "<u8", np.pad(words.data, (0, 8)), strides=(1,)
    )
    factor = odd_factors(seed + 1)[seed]

    def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        remaining = bytes_left.astype(np.uint64)
        return mix64(
            (uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * factor
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    parents, chunk_indices = parent_indices_and_positions(
        (lengths[long_word_indices] - 1) // 8
    )
    parents = long_word_indices[parents]
    offsets = 8 * (chunk_indices + 1)
    tail_hashes = hash_chunks(
        words.starts[parents] + offsets, lengths[parents] - offsets
    )
    np.add.at(hashes, parents, tail_hashes)
    return hashes


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of `window_size` words. Return the hashes and per-text bounds."""
    counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
    padded = np.pad(hashes, (0, window_size))
    factor = odd_factors(1)[0]
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(window_size):
        combined *= factor
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined[concat_ranges(bounds[:-1], counts)]), counts_to_bounds(counts)


def occurrence_numbers(keys: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each hash, count its earlier occurrences within the same group."""
    composite_keys = keys + groups.astype(np.uint64) * odd_factors(1)[0]
    order = np.argsort(composite_keys)
    is_first = run_start_mask(composite_keys[order])
    # A stable sort is several times slower, so apply it only to the few duplicate keys.
    duplicates = np.sort(order[~(is_first & np.roll(is_first, -1))])
    duplicates = duplicates[np.argsort(composite_keys[duplicates], kind="stable")]
    counts = np.zeros(len(keys), np.uint64)
    counts[duplicates] = np.arange(len(duplicates)) - run_start_indices(
        run_start_mask(composite_keys[duplicates])
    )
    return counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_factors(count: int) -> np.ndarray:
    """Return fixed, uncorrelated odd multipliers, each of which pseudorandomly permutes hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def parent_indices_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and position in that list."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and bounds of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), counts_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )
