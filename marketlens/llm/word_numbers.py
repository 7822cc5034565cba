"""Dictionary-encode words across a stream of texts so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The dictionary is reset once its memory usage exceeds this limit.
_KNOWN_BYTES = 40 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Codes below `known` are existing entries; the rest are new."""

    numbers: np.ndarray
    known: int
    new_words: pa.Array


class WordDictionary:
    def __init__(self):
        self._known = pa.array([], pa.large_binary())

    def number(self, words: pa.LargeBinaryArray) -> EncodedWords:
        known_words = (
            self._known if self._known.nbytes <= _KNOWN_BYTES else self._known[:0]
        )
        encoded = words.dictionary_encode()
        batch_indices = (
            pc.index_in(known_words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        codes = np.full(len(encoded.dictionary), -1, np.int32)
        codes[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        new_words = encoded.dictionary.filter(codes < 0)
        codes[codes < 0] = len(known_words) + np.arange(len(new_words))
        self._known = _concat_arrays(known_words, new_words)
        return EncodedWords(
            codes[encoded.indices.to_numpy()], len(known_words), new_words
        )


class TokenIdCache:
    """Cache of each word's token ids, indexed by its `WordDictionary` code."""

    def __init__(self):
        self._ids = pa.array([], pa.list_(pa.int32()))

    def learn(self, known: int, new_ids: pa.ListArray) -> None:
        self._ids = _concat_arrays(self._ids[:known], new_ids.cast(self._ids.type))

    def spell_out(self, numbers: np.ndarray, bounds: pa.Array) -> pa.ListArray:
        """Return each text's token ids, given the word codes and per-text bounds."""
        ids_by_word = self._ids.take(numbers)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(bounds), ids_by_word.values
        )


def _concat_arrays(values: pa.Array, new_values: pa.Array) -> pa.Array:
    # Release earlier buffers: they are too small to reuse, but the allocator would retain them.
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays([values, new_values])
