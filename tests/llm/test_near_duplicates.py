"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.alignment import banded_distance, is_within_edit_distance
from marketlens.llm.link_search import LinkSearch
from marketlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from marketlens.llm.order_minhash import OrderMinHash, word_sequences
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    normalise_rows,
    generate_prose,
    with_clashing_columns,
)

SYMBOLS = st.lists(st.integers(0, 3), max_size=40)


def buckets(*texts, sketch=OrderMinHash(hashes=400)):
    return sketch.buckets(*word_sequences(pa.array(texts, pa.string()))[:2])


def bucket_match_rate(a, b):
    return np.equal(*buckets(a, b)).mean()


def get_cluster_ids(spark, docs):
    return dict(near_duplicate_classes(make_df(spark, docs)).collect())


@settings(max_examples=1500, deadline=None, database=None)
@given(SYMBOLS, SYMBOLS, st.integers(0, 30), st.integers(1, 9))
def test_banded_distance_is_exact_up_to_limit(a, b, limit, strip_size):
    distance, (shorter, longer) = plain.edit_distance(a, b), map(
        np.array, sorted([a, b], key=len)
    )
    assert min(banded_distance(shorter, longer, limit, strip_size), limit + 1) == min(
        distance, limit + 1
    )
    assert is_within_edit_distance(longer, shorter, limit) == (distance <= limit)


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 6), generate_prose(0, 300), None]
    assert np.array_equal(
        buckets(*texts), np.concatenate([buckets(text) for text in texts])
    )


def test_collision_rate_matches_probability_of_three_shared_shingles_in_order():
    first, second, other = (generate_prose(seed, 600) for seed in range(3))
    assert bucket_match_rate(f"{first} {second}", f"{first.upper()}\n\n{second}") == 1
    assert (
        abs(
            bucket_match_rate(f"{first} {second}", f"{first} {second} {other}")
            - (2 / 3) ** 3
        )
        < 0.08
    )
    assert (
        abs(bucket_match_rate(f"{first} {second}", f"{second} {first}") - 1 / 4) < 0.08
    )
    assert bucket_match_rate(first, f"{first} " * 4) < 0.06
    assert bucket_match_rate(first, other) == 0


def test_clusters_match_brute_force_reference(spark, any_join):
    texts = [*EDGE_CASE_TEXTS]
    boilerplate = generate_prose(50, 90)
    for group in range(6):
        original = generate_prose(group, 60 + 40 * group)
        texts += [
            apply_random_edits(original, 100 * group + n, n % 9)
            for n in range(group % 2, 25)
        ]
    revision = generate_prose(60, 150)
    texts += [
        revision := apply_random_edits(revision, 1000 + step, 3) for step in range(25)
    ]
    texts += [
        f"{generate_prose(200 + n, n % 3 * 9)} {boilerplate} {generate_prose(300 + n, n)}"
        for n in range(60)
    ]
    docs = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    assert get_cluster_ids(spark, docs) == plain.find_duplicate_clusters(docs)


def test_similarity_threshold_is_inclusive(spark):
    first = generate_prose(1, 104).split()
    second = generate_prose(2, 104).split()
    docs = enumerate(map(" ".join, [first, first[:84], second, second[:83]]))
    assert get_cluster_ids(spark, docs) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_alignment_count_is_linear_in_group_size(spark, monkeypatch):
    alignment_counts = []
    original_link = LinkSearch.link

    def spy(search, pairs_df):
        alignment_counts.append(pairs_df.select("node", "pivot").distinct().count())
        original_link(search, pairs_df)

    monkeypatch.setattr(LinkSearch, "link", spy)
    original = generate_prose(0, 150)
    boilerplate = generate_prose(1, 60)
    texts = [apply_random_edits(original, n, 1) for n in range(1000)] + [
        generate_prose(2, 80)
    ] * 1000
    texts += [f"{boilerplate} {generate_prose(10 + n, 40)}" for n in range(1000)]
    expected = [0] * 1000 + [1000] * 1000 + list(range(2000, 3000))
    assert get_cluster_ids(spark, enumerate(texts)) == dict(enumerate(expected))
    assert sum(alignment_counts) < 3 * len(texts)


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 200)
    long_text = generate_prose(2, 30_000)
    expected = [
        (1, text),
        (5, long_text),
        (7, None),
        (9, "one"),
        (9, "two"),
        (None, "three"),
    ]
    duplicates = [
        (1, text),
        (2, apply_random_edits(text, 0, 2)),
        (2, apply_random_edits(text, 0, 2)),
        (8, " "),
    ]
    duplicates += [(None, text), (None, "three")]
    docs_df = with_clashing_columns(
        make_df(
            spark, [*expected, *duplicates, (6, apply_random_edits(long_text, 0, 300))]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert normalise_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == normalise_rows(expected)
