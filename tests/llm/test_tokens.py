"""Tests for tokenization and packing, using reference libraries and round trips."""

import json
import pickle
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import byte_bpe, queries, word_numbers
from marketlens.llm.packing import pack_documents, write_buckets
from marketlens.llm.tokenizer import TextTokenizer
from marketlens.llm.workers import broadcast_with_code
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, generate_prose

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\ufeff",
    *"''.,!aAbZ019\u0301\u0308ΣςİıẞǄ東😀",
    *["  ", " ", " ", "\n\n", "'s", "'LL", "the", "ing", "<|endoftext|>"],
]


def generate_fuzz_texts(count):
    """Generate synthetic texts rich in characters that tokenizers handle differently."""
    rng = random.Random(7)
    latin_chars = list(map(chr, range(0x250)))
    for _ in range(count):
        alphabet = TEXT_FRAGMENTS + rng.sample(latin_chars, 12)
        yield "".join(rng.choices(alphabet, k=rng.randrange(40)))
    yield from (f"{char} a{char}b {char}{char}." for char in latin_chars)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.tokenizer_path(queries.BYTE_RANKS))


def assert_encodes_like_tiktoken(spark, texts, ranks, pattern=byte_bpe.SPLIT_PATTERN):
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = byte_bpe.encode(make_df(spark, enumerate(texts)), ranks, pattern)
    rows = sorted(
        encoded_df.withColumn(
            "bytes", byte_bpe.decode(F.col("token_ids"), ranks)
        ).collect()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == reference.encode_ordinary(text or ""), text
        assert row.bytes == (text or "").encode()


def test_encode_matches_tiktoken_on_fuzzed_text(spark, ranks):
    long_word = (
        generate_prose(0, 3000)
        .replace(" ", "")
        .replace(",", "")
        .replace(".", "")
        .replace("\n", "")
    )
    prefixes = [long_word[:length] for length in (249, 250, 251, len(long_word))]
    assert_encodes_like_tiktoken(spark, [*generate_fuzz_texts(3000), *prefixes], ranks)


def test_encode_matches_tiktoken_on_ties_and_unreachable_tokens(spark):
    merges = [b"aa", b"bab", b"ab", b"aaa", b"ba", b"abab", b"aab", b"bbbb"]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + merges)
    }
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=n % 300)) for n in range(600)] + [
        "bbbb",
        "a b",
    ]
    assert_encodes_like_tiktoken(spark, texts, ranks, pattern=r"[\s\S]+")


def test_encode_matches_tiktoken_after_word_cache_reset(spark, ranks, monkeypatch):
    monkeypatch.setattr(word_numbers, "_KNOWN_BYTES", 5000)
    monkeypatch.setattr(byte_bpe, "_BLOCK_BYTES", 1000)
    assert_encodes_like_tiktoken(
        spark, [generate_prose(n % 50, 80) for n in range(100)], ranks
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark, [(0, [1, 9, -1, None, 0]), (1, None)], "n int, ids array<int>"
    ).sort("n")
    decoded_df = df.select(byte_bpe.decode(F.col("ids"), {b"\xff": 0, b"ab": 1}))
    assert decoded_df.collect() == [(b"ab\xff",), (None,)]


@pytest.mark.parametrize("file", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    tokenizer_json = Path(queries.tokenizer_path(file)).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(5000)]
    tokenizer = TextTokenizer(tokenizer_json)
    for batch in (texts[:3000], [None], texts[3000:]):
        for text, ids in zip(
            batch, tokenizer.encode(pa.array(batch, pa.string())).to_pylist()
        ):
            assert (
                ids == reference.encode(text or "", add_special_tokens=False).ids
            ), text


def test_broadcast_tokenizer_works_without_package_installed(spark, tmp_path):
    tokenizer = TextTokenizer(
        Path(queries.tokenizer_path(queries.PACKING_TOKENIZER)).read_text()
    )
    broadcast = broadcast_with_code(spark, tokenizer)
    texts = pa.array(["Some words."])
    worker_script = (
        "import pickle, sys; tokenizer = pickle.load(sys.stdin.buffer);"
        "print(tokenizer.encode(pickle.load(sys.stdin.buffer)).tolist())"
    )
    payload = Path(broadcast._path).read_bytes() + pickle.dumps(texts)
    stdout = subprocess.check_output(
        [sys.executable, "-Ec", worker_script], input=payload, cwd=tmp_path
    )
    assert json.loads(stdout) == tokenizer.encode(texts).tolist()


def test_documents_round_trip_through_length_buckets(spark, any_join, tmp_path):
    tokenizer_file = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    texts = ["", "a " * 15, "a " * 38]
    write_buckets(
        pack_documents(make_df(spark, enumerate(texts)), tokenizer_file, 7, 16),
        f"{tmp_path}/out",
    )
    partition_dirs = {path.name for path in (tmp_path / "out").glob("length=*")}
    assert partition_dirs == {f"length={length}" for length in (1, 2, 4, 16)}
    chunks = spark.read.parquet(f"{tmp_path}/out").orderBy("doc_id", "start").collect()
    assert [row.length for row in chunks] == [1, 16, 16, 16, 4, 2, 1]
    assert [row.sequence_id for row in chunks] == [5, 0, 1, 2, 3, 4, 6]
    [token_id] = (
        Tokenizer.from_file(tokenizer_file).encode("a", add_special_tokens=False).ids
    )
    ids = np.frombuffer(b"".join(row.token_ids for row in chunks), "<u4").tolist()
    assert ids == [7, *[token_id] * 15, 7, *[token_id] * 38, 7]


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_df(spark, []), "unread.json", 1, max_length=1000)
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.encode(make_df(spark, []), {b"a": 0})
