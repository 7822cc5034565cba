"""Test substring deduplication against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import substring_dedup
from marketlens.llm.count_min import find_candidate_repeats, estimate_counts
from marketlens.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.samples import (
    CLASHING_NAMES,
    make_df,
    generate_prose,
    with_clashing_columns,
)


@pytest.mark.parametrize("width", [1, 50, 8000])
def test_count_min_sketch_never_underestimates(width):
    keys = np.random.default_rng(0).integers(2000, size=2000)
    counts = keys % 2 + 1
    errors = (
        estimate_counts(keys, counts, width, depth=4) - np.bincount(keys, counts)[keys]
    )
    assert errors.min() >= 0
    assert width < 8000 or np.mean(errors > 0) < 0.01


def test_sketch_finds_all_repeats_with_few_false_positives(spark):
    docs = [
        (n, f"{generate_prose(n, 150)} {generate_prose(-1 - n % 7 - 1000, n % 40)}")
        for n in range(200)
    ]
    windows = {
        (doc_id, start): window
        for doc_id, text in docs
        for start, window in enumerate(
            plain.sliding_windows(plain.split_words(text), 13)
        )
    }
    counts = Counter(windows.values())
    repeats = {position for position, window in windows.items() if counts[window] > 1}
    candidates = set(
        map(tuple, find_candidate_repeats(make_df(spark, docs), 13, shards=6).collect())
    )
    assert (
        repeats
        and repeats <= candidates
        and len(candidates - repeats) < 0.01 * len(windows)
    )


@pytest.mark.parametrize("window", [1, 6])
def test_removes_only_windows_seen_in_earlier_documents(spark, any_join, window):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-(10**15), 10**15), 300)
    vocabulary = ["a", "A", "ab", "a\x00", "long" * 5, "long" * 5 + "er"]
    docs = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(150))))
        for doc_id in doc_ids
    ]
    docs += [
        (n, f"{generate_prose(n, 5)} {generate_prose(-5000, 70)}") for n in range(150)
    ]
    result_df = remove_repeated_passages(
        make_df(spark, docs, partitions=7), window, shard_bytes=30_000
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for (doc_id, text), expected_words in zip(
        docs, plain.remove_duplicate_spans(docs, window)
    ):
        row, words = rows_by_id[doc_id], plain.split_words(text)
        assert (plain.split_words(row.text), row.n_removed) == (
            expected_words,
            len(words) - len(expected_words),
        )
        for start, length in reversed(row.removed_spans):
            del words[start : start + length]
        assert words == expected_words


def test_preserves_remaining_whitespace_and_extra_columns(spark, any_join):
    expected = {
        " x y  z x y z\n": " x y  z x y z\n",
        "one\n\ntwo\tx y\nz  three \n": "one\n\ntwo\tthree \n",
        "x y z start é x y z\n": "start é",
        " x y z ": "",
        "x y": "x y",
        None: None,
    }
    docs_df = with_clashing_columns(make_df(spark, enumerate(expected)))
    rows = remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == list(expected.values())
    assert all(rows[1][name] == 7 for name in CLASHING_NAMES)


@pytest.mark.parametrize("crowded_bytes", [0, 1 << 20])
def test_shuffle_join_preserves_null_and_duplicate_rows(
    spark, configure, monkeypatch, crowded_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(substring_dedup, "_CROWDED_BYTES", crowded_bytes)
    cases = [
        (1, "a b c", "a b c"),
        (1, "a b d", "a b d"),
        *[(2, "a b e", "e")] * 3,
        (2, "f b d", "f"),
        *[(None, "a b g h", "a b g h")] * 2,
        (3, "g h", "g h"),
        (4, None, None),
        (5, "", ""),
        (None, None, None),
    ]
    result_df = remove_repeated_passages(
        make_df(spark, [case[:2] for case in cases]), window=2
    )
    expected = Counter((doc_id, expected_text) for doc_id, _, expected_text in cases)
    assert Counter((row.doc_id, row.text) for row in result_df.collect()) == expected


def test_both_joins_reuse_one_text_shuffle_exchange(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_df(
        spark,
        [
            (n, f"{generate_prose(n, 30)} {generate_prose(-5000, 20)}")
            for n in range(40)
        ],
    )
    with_clashing_columns(docs_df).write.parquet(f"{tmp_path}/docs")
    result_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
    assert sum(row.n_removed >= 20 for row in result_df.collect()) == 39
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("partial_first(text") == 1 and plan.count("[first(text") == 2
    assert plan.count("ReusedExchange") == 1
