"""Test the quality rules against their definition, and the classifier's held-out accuracy."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import attention_pooling, queries, tables
from marketlens.llm.passage_features import extract_passage_features
from marketlens.llm.quality_classifier import classify, fit_classifier, is_held_out
from marketlens.llm.quality_rules import fit_ngram_ratio, apply_quality_rules
from tests.llm import plain
from tests.llm.samples import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_df,
    generate_low_quality_text,
    generate_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"

CLEAN_DOCS = [(n, generate_prose(n, 200)) for n in range(120)]
LOW_QUALITY_DOCS = [(n, generate_low_quality_text(n, 200)) for n in range(120, 160)]


def test_log_ratio_matches_smoothed_multinomial_reference(spark):
    def ngrams(text):
        return list(pairwise([*plain.split_words(text), ""]))

    target_docs = CLEAN_DOCS[:10]
    raw_docs = [*CLEAN_DOCS[:15], *LOW_QUALITY_DOCS[:4], (900, None)]
    bigrams_df = make_df(
        spark,
        {bigram for _, text in raw_docs for bigram in ngrams(text)},
        "a string, b string",
    )
    hash_rows = bigrams_df.select("a", "b", F.hash("a"), F.hash("a", "b")).collect()
    buckets_by_bigram = {
        (a, b): (unigram_hash % 512, bigram_hash % 512)
        for a, b, unigram_hash, bigram_hash in hash_rows
    }

    def get_buckets(docs):
        return [
            bucket
            for _, text in docs
            for bigram in ngrams(text)
            for bucket in buckets_by_bigram[bigram]
        ]

    target_counts = Counter(get_buckets(target_docs))
    raw_counts = Counter(get_buckets(raw_docs))
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        b: math.log((target_counts[b] + 5) / (raw_counts[b] * scale + 5))
        for b in raw_counts
    }
    expected = {
        doc[0]: fmean([log_ratios[b] for b in get_buckets([doc])] or [0])
        for doc in raw_docs
    }
    model = fit_ngram_ratio(
        make_df(spark, target_docs), make_df(spark, raw_docs), buckets=512
    )
    scored_df = apply_quality_rules(make_df(spark, raw_docs), model).select(
        "doc_id", "log_ratio"
    )
    assert dict(scored_df.collect()) == pytest.approx(expected, abs=5e-4)


def test_rules_reject_low_quality_and_keep_unlabelled_clean_documents(
    spark, sample_dir
):
    labels_df = tables.labels(spark, sample_dir)
    held_out = is_held_out(F.col("doc_id"), folds=2)
    scored_df = queries.score_with_rules(
        tables.read_documents(spark, sample_dir), labels_df.filter(~held_out)
    )
    rows = (
        scored_df.join(labels_df.filter(held_out), "doc_id")
        .filter("n_words >= 50")
        .collect()
    )
    assert fmean(row.kept for row in rows if row.quality) >= 0.99
    assert fmean(row.kept for row in rows if not row.quality) <= 0.15


def test_rules_use_only_text_statistics_when_target_corpus_is_empty(spark):
    texts = [
        generate_prose(1, 49),
        generate_prose(1, 50),
        "a b c " * 10 + generate_prose(1, 30),
        "a b c " * 10 + generate_prose(1, 29),
    ]
    docs_df = with_clashing_columns(make_df(spark, enumerate(texts))).withColumn(
        "KEPT", F.lit("old")
    )
    scored_df = apply_quality_rules(docs_df, fit_ngram_ratio(docs_df.limit(0), docs_df))
    rows = scored_df.filter("kept").orderBy("doc_id").collect()
    assert [(row.doc_id, row.log_ratio) for row in rows] == [(1, 0), (2, 0)]
    assert (
        all(rows[0][name] == 7 for name in CLASHING_NAMES)
        and "KEPT" not in scored_df.columns
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    bounds = np.array([0, 1, 5, 9])
    labels = np.eye(3)[0]
    shapes = (
        weights.shape
        for weights in attention_pooling.init_network(4, 0, hidden=3, gates=2)
    )
    network = attention_pooling.GatedAttention(
        *(rng.normal(size=shape) for shape in shapes)
    )

    def loss():
        scores = network.forward(instances, bounds).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradients in zip(network, network.gradient(instances, bounds, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = loss()
            weights[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 64), generate_prose(1, 65), None]
    batch_features, bounds = extract_passage_features(pa.array(texts), 64)
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()), 64)[0] for text in texts
    ]
    assert np.array_equal(batch_features, np.concatenate(per_text_features))
    assert np.diff(bounds)[-3:].tolist() == [1, 2, 1]


def test_attention_finds_single_low_quality_passage_in_long_document(spark):
    def make_document(n):
        passages = [generate_prose(100 * n + position, 64) for position in range(10)]
        passages[n % 10] = (
            generate_low_quality_text(n // 2, 64) if n % 2 else passages[n % 10]
        )
        return " ".join(" ".join(passage.split()[:64]) for passage in passages)

    docs_df = make_df(spark, [(n, make_document(n)) for n in range(240)])
    model = fit_classifier(
        docs_df, make_df(spark, [(n, 1 - n % 2) for n in range(160)], LABELS_SCHEMA)
    )
    held_out_rows = (
        classify(with_clashing_columns(docs_df), model)
        .filter("doc_id >= 160")
        .collect()
    )
    assert fmean(row.predicted == 1 - row.doc_id % 2 for row in held_out_rows) >= 0.95
    assert all(held_out_rows[0][name] == 7 for name in CLASHING_NAMES)
    low_quality_rows = [row for row in held_out_rows if row.doc_id % 2]
    passages = extract_passage_features(
        pa.array([row.text for row in low_quality_rows]), 64
    )
    top_passage_indices = (
        model.network.forward(*passages).attention.reshape(-1, 10).argmax(axis=1)
    )
    assert (
        fmean(top_passage_indices == [row.doc_id % 10 for row in low_quality_rows])
        >= 0.9
    )


def test_classifier_has_high_recall_per_class_on_held_out_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(tables.labels(spark, sample_dir), "doc_id").collect()
    for label in (0, 1):
        assert (
            fmean(row.predicted == label for row in rows if row.quality == label)
            >= 0.95
        )


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    docs_df = make_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < 120).cast("int").alias("quality")
    )
    flipped_quality = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    baseline_df = queries.score_with_classifier(docs_df, labels_df)
    perturbed_df = queries.score_with_classifier(
        docs_df.repartition(5), labels_df.withColumn("quality", flipped_quality)
    )
    assert sorted(baseline_df.collect()) == sorted(perturbed_df.collect())


def test_scores_default_to_one_half_without_training_examples(spark):
    docs_df = make_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_classifier(
        docs_df, make_df(spark, [(None, 1), (0, None), (999, 0)], LABELS_SCHEMA)
    )
    assert {row[2:] for row in classify(docs_df, model).collect()} == {(0.5, 1)}
