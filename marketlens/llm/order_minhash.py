"""Order MinHash, a locality-sensitive hash for edit similarity (Marçais et al., 2019).

A text is represented as a sequence of word shingles, each labelled with its occurrence number. Each
hash samples the first few shingles under a random permutation and combines them in text order. Two
texts collide only if they have the same sampled shingles in the same order.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketlens.llm.word_arrays import (
    counts_to_bounds,
    hash_windows,
    hash_words,
    mix64,
    occurrence_numbers,
    odd_factors,
    concat_ranges,
    split_words,
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_SAMPLED_SENTINEL = np.uint64(2**64 - 1)


class Sequences(NamedTuple):
    """Texts encoded as 32-bit codes of their lowercased words, with a 128-bit digest per text."""

    codes: np.ndarray
    bounds: np.ndarray
    digests: pa.BinaryArray


def word_sequences(texts: pa.Array) -> Sequences:
    words = split_words(pc.utf8_lower(texts))
    hashes = hash_words(words)
    digests = [
        xxhash.xxh3_128_digest(text_hashes)
        for text_hashes in np.split(hashes, words.bounds[1:-1])
    ]
    return Sequences(
        hashes.astype(np.int32), words.bounds, pa.array(digests, pa.binary())
    )


class OrderMinHash(NamedTuple):
    """A sketch of `hashes` independent hashes, each of `sampled` shingles of `shingle_words` words.

    Texts with an edit similarity of 0.8 share two thirds of their combined shingles in order. With
    the defaults, the false negative rate is 2 in 10,000 at 0.8 and 1 in 100 million at 0.9.
    """

    shingle_words: int = 5
    sampled: int = 3
    hashes: int = 24

    def shingles(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ordered shingle hashes and per-text bounds, padding short texts to one shingle."""
        sizes = np.diff(bounds)
        padded_bounds = counts_to_bounds(np.maximum(sizes, self.shingle_words))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], sizes)] = mix64(
            codes.astype(np.uint64)
        )
        return hash_windows(padded, padded_bounds, self.shingle_words)

    def buckets(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of `hashes` LSH bucket ids per text."""
        shingles, bounds = self.shingles(codes, bounds)
        labelled = label_occurrences(shingles, bounds)
        positions = np.arange(bounds[-1], dtype="u8")
        # The trailing zero pads the samples of texts with too few shingles.
        padded = np.append(labelled, np.uint64(0))
        buckets = np.empty((len(bounds) - 1, self.hashes), np.uint64)
        for hash_idx, factor in enumerate(odd_factors(self.hashes)):
            # Store the position in the low 32 bits so that the minimum also gives the argmin.
            sort_keys = (labelled * factor) & ~_LOW_32_BITS_MASK | positions
            sample = np.empty((len(buckets), self.sampled), np.int64)
            for sample_idx in range(self.sampled):
                min_keys = np.minimum.reduceat(sort_keys, bounds[:-1])
                sample[:, sample_idx] = np.minimum(
                    min_keys & _LOW_32_BITS_MASK, len(labelled)
                )
                sort_keys[sample[min_keys != _SAMPLED_SENTINEL, sample_idx]] = (
                    _SAMPLED_SENTINEL
                )
            bucket = np.full(len(buckets), factor)
            for sampled_positions in np.sort(sample, axis=1).T:
                bucket = mix64(bucket + padded[sampled_positions])
            buckets[:, hash_idx] = bucket
        return buckets.view(np.int64)


def label_occurrences(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number in the text, so set operations count repeats."""
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return mix64(shingles + occurrence_numbers(shingles, text_idx))
