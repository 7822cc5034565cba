"""Test fingerprints against a reference implementation and true Jaccard similarity."""

import struct
from statistics import fmean

import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm.fingerprints import OnePermutationMinHash, to_hex
from tests.llm import plain
from tests.llm.samples import (
    CLASHING_NAMES,
    make_df,
    normalise_rows,
    make_edge_case_documents,
    generate_prose,
    with_clashing_columns,
)


def spark_hash(*parts):
    """Compute Spark's xxhash64 as an unsigned value, seeding each part with the previous hash."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_fingerprint(text, layout):
    min_hashes = {}
    for shingle in plain.shingles(text):
        shingle_hash = spark_hash(*map(str.encode, shingle))
        bin_index = shingle_hash * layout.bins >> 64
        min_hashes[bin_index] = min(
            shingle_hash, min_hashes.get(bin_index, shingle_hash)
        )
    packed = 0
    for bin_index in range(layout.bins):
        min_hash = next(
            min_hashes[probe]
            for probe in layout.probe_order(bin_index)
            if probe in min_hashes
        )
        bin_value = (
            spark_hash(struct.pack("<Q", min_hash), struct.pack("<I", bin_index))
            % 2**layout.bits
        )
        packed |= bin_value << bin_index * layout.bits
    shifts = range(0, layout.bins * layout.bits, 64)
    return "".join(f"{(packed >> shift) % 2**64:016x}" for shift in shifts)


def estimate_similarities(spark, layout, pairs):
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = layout.add_to(layout.add_to(pairs_df, "a", "a"), "b", "b")
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select("n", layout.similarity("a", "b")).collect()
        )
    ]


@pytest.mark.parametrize(
    "layout", [OnePermutationMinHash(), OnePermutationMinHash(4, 16)]
)
def test_fingerprints_match_reference(spark, layout):
    docs = make_edge_case_documents()
    fingerprints_df = layout.add_to(with_clashing_columns(make_df(spark, docs)))
    assert fingerprints_df.columns == ["doc_id", "text", *CLASHING_NAMES, "fingerprint"]
    rows = fingerprints_df.select("doc_id", to_hex(F.col("fingerprint"))).collect()
    expected = [(doc_id, reference_fingerprint(text, layout)) for doc_id, text in docs]
    assert normalise_rows(rows) == normalise_rows(expected)
    assert layout.add_to(make_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "layout", [OnePermutationMinHash(), OnePermutationMinHash(256, 1)]
)
@pytest.mark.parametrize("shingles", [15, 900], ids=["sparse", "dense"])
def test_similarity_estimates_are_unbiased(spark, layout, shingles):
    word_lists = [
        [f"{n}-{position}" for position in range(4 * shingles // 3 + 4)]
        for n in range(100)
    ]
    pairs = [
        (" ".join(words[: shingles + 4]), " ".join(words[shingles // 3 :]))
        for words in word_lists
    ]
    estimates = estimate_similarities(spark, layout, pairs)
    assert fmean(estimates) == pytest.approx(0.5, abs=0.02)
    assert fmean(abs(estimate - 0.5) for estimate in estimates) < 0.07


def test_similarity_is_one_for_equal_texts_and_low_for_unrelated_texts(spark):
    pairs = [
        (None, " "),
        ("a  b", "a b"),
        *[(generate_prose(n, n), generate_prose(99 + n, n)) for n in range(2, 60)],
    ]
    estimates = estimate_similarities(spark, OnePermutationMinHash(), pairs)
    assert estimates[:2] == [1, 1] and min(estimates) == 0 and max(estimates[2:]) < 0.1


@pytest.mark.parametrize("settings", [(100, 4), (128, 3), (8, 4), (128, 4, 0)])
def test_rejects_invalid_layout(settings):
    with pytest.raises(ValueError):
        OnePermutationMinHash(*settings)
