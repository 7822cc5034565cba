"""Tokenization with a `tokenizers` file, several times faster than encoding whole texts."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from marketlens.llm.word_arrays import text_bytes, split_at_boundaries
from marketlens.llm.word_numbers import TokenIdCache, WordDictionary

# A tokenizer that starts with these steps lowercases, drops whitespace and splits on this
# pattern. No token spans whitespace, so words can be encoded independently.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Up to Latin Extended-A, text is already NFC and all Unicode versions agree on case and category.
_NON_LATIN_PATTERN = "[^\x00-\u017f]"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TextTokenizer:
    """Lazily loaded tokenizer that exactly matches `tokenizers` with `add_special_tokens=False`.

    Word-by-word tokenizers encode and cache each distinct word once. Others encode whole texts.
    """

    def __init__(self, definition: str):
        self._definition, self._loaded = definition, None
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRETOKENIZERS
            and not any(
                token["normalized"] or token["single_word"]
                for token in config["added_tokens"]
            )
            and not re.search(r"\s", "".join(added_tokens))
        )
        self._unusual = re.compile(
            "|".join([_NON_LATIN_PATTERN, *map(re.escape, added_tokens)])
        )
        punctuation = set(string.punctuation).difference(*added_tokens)
        self._is_mark = np.array([chr(byte) in punctuation for byte in range(256)])
        self._numbering = WordDictionary()
        self._word_ids = TokenIdCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        if not self._is_wordwise:
            return pa.array(
                map(self._encode_whole, texts.fill_null("").to_pylist()),
                _TOKEN_IDS_TYPE,
            )
        words = self._words(texts)
        word_indices, known, new_words = self._numbering.number(words.values)
        word_strings = new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        self._word_ids.learn(known, self._encode_words(word_strings))
        return self._word_ids.spell_out(word_indices, words.offsets)

    @property
    def _library(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split at safe token boundaries: before whitespace or punctuation following a letter."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
        lowered = data[:-1] | 0x20
        is_boundary[1:-1] |= (
            (lowered >= ord("a")) & (lowered <= ord("z")) & self._is_mark[data[1:]]
        )
        is_boundary[text_offsets] = True
        return split_at_boundaries(data, is_boundary, text_offsets)

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        needs_fallback = self._unusual.search
        pretokenize = regex.compile(_PRETOKENIZER_PATTERN).findall
        tokenize = self._library.model.tokenize
        symbols = _byte_symbols()
        ids, offsets = [], [0]
        for word in words:
            lowered = word.lstrip(" \n").lower()
            if needs_fallback(word):
                ids += self._encode_whole(word)
            elif lowered.isascii() and lowered.isalpha():
                ids += [token.id for token in tokenize(lowered)]
            else:
                for pretoken in pretokenize(lowered):
                    byte_encoded = (
                        pretoken.encode().decode("latin-1").translate(symbols)
                    )
                    ids += [token.id for token in tokenize(byte_encoded)]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _encode_whole(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids


def _byte_symbols() -> list[int]:
    """Map bytes to byte-level BPE code points: printable ones to themselves, the rest from 256."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        256 + non_printable.index(byte) if byte in non_printable else byte
        for byte in range(256)
    ]
