"""Split texts into passages and extract language-agnostic numeric features."""

import string

import numpy as np
import pyarrow as pa

from marketlens.llm.word_arrays import (
    counts_to_bounds,
    hash_windows,
    hash_words,
    occurrence_numbers,
    parent_indices_and_positions,
    concat_ranges,
    run_start_mask,
    split_words,
)

# Classes for the byte histogram. Control characters fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    *(char.encode() for char in string.punctuation),
)
_MAX_WORD_LENGTH = 12
_NUM_REPEAT_CLASSES = 3

NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + _NUM_REPEAT_CLASSES + 1


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `NUM_FEATURES` values per passage, and the row bounds of each text.

    Each text is split evenly into passages of at most `passage_words` words; a text with no words
    yields one empty passage. Features are the square roots of the proportions of each byte class,
    each word length and three kinds of word repetition, and of passage length / `passage_words`.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    text_idx, passage_pos = parent_indices_and_positions(passage_counts)
    word_offsets = (
        words.bounds[text_idx]
        + passage_pos * word_counts[text_idx] // passage_counts[text_idx]
    )
    byte_offsets = words.text_bounds[text_idx]
    byte_offsets[passage_pos > 0] = words.starts[word_offsets[passage_pos > 0]]
    passage_sizes = np.diff(word_offsets, append=len(words.starts))

    hashes = hash_words(words)
    passage_idx, word_pos = parent_indices_and_positions(passage_sizes)
    repeat_masks = (
        ~run_start_mask(hashes) & (word_pos > 0),
        occurrence_numbers(hashes, passage_idx) > 0,
        _starts_repeated_trigram(hashes, words.bounds),
    )
    byte_classes = _build_byte_class_table()[words.data]
    proportions = [
        _class_proportions(
            byte_classes,
            len(_BYTE_CLASSES) + 1,
            np.diff(byte_offsets, append=len(words.data)),
        ),
        _class_proportions(
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
            passage_sizes,
        ),
        *(
            _class_proportions(is_repeat, 2, passage_sizes)[:, 1]
            for is_repeat in repeat_masks
        ),
        passage_sizes / passage_words,
    ]
    return np.sqrt(np.column_stack(proportions)).astype(np.float32), counts_to_bounds(
        passage_counts
    )


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        table[list(class_bytes)] = class_id
    return table


def _starts_repeated_trigram(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start a trigram seen earlier in the same text."""
    trigrams, trigram_bounds = hash_windows(hashes, bounds, 3)
    counts = np.diff(trigram_bounds)
    is_repeat = np.zeros(len(hashes), bool)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    is_repeat[concat_ranges(bounds[:-1], counts)] = (
        occurrence_numbers(trigrams, text_idx) > 0
    )
    return is_repeat


def _class_proportions(
    class_ids: np.ndarray, num_classes: int, sizes: np.ndarray
) -> np.ndarray:
    """Return the proportion of each class in consecutive segments of the given `sizes`."""
    bin_idx = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + class_ids
    counts = np.bincount(bin_idx, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]
