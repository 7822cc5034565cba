"""Pre-tokenize texts into words for byte-level BPE. Merges never cross word boundaries."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from marketlens.llm.word_arrays import text_bytes, split_at_boundaries

# The GPT-2 pre-tokenization pattern and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class WordSplitter(NamedTuple):
    """Regex pre-tokenizer with a vectorized fast path for `SPLIT_PATTERN`."""

    pattern: str
    class_of: np.ndarray

    @classmethod
    def of(cls, pattern: str) -> "WordSplitter":
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        class_lookup = np.full(len(code_points), _OTHER, np.uint8)
        for char_class, class_pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _SPACE: r"\s+",
        }.items():
            for match in regex.finditer(class_pattern, characters):
                class_lookup[match.start() : match.end()] = char_class
        return cls(pattern, class_lookup)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into UTF-8 encoded words. Nulls produce an empty list."""
        if self.pattern != SPLIT_PATTERN:
            matches_by_text = (
                regex.finditer(self.pattern, text or "") for text in texts.to_pylist()
            )
            words = [
                [match[0] for match in matches if match[0]]
                for matches in matches_by_text
            ]
            return pa.array(words, pa.list_(pa.large_binary()))
        data, text_bounds = text_bytes(texts)
        return split_at_boundaries(data, self._is_cut(data, text_bounds), text_bounds)

    def _is_cut(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of `SPLIT_PATTERN` match boundaries over byte offsets 0 to `len(data)`."""
        classes = self._classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_bounds] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # The last whitespace character before a word is split off. A plain space joins that word.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        )
        is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
            last_spaces -= is_continuation
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        return is_boundary

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """For each byte, return the class of the character it belongs to."""
        classes = self.class_of[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self.class_of[code_points][
            np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
        ]
        return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
