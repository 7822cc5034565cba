"""A multiple-instance quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. Passages are encoded and pooled with gated attention, and the
weighted mean is scored, so one low-quality passage can determine a long document's score. Training
uses a bounded sample; scoring reads every passage of every text and requires no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.attention_pooling import GatedAttention, train
from marketlens.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from marketlens.llm.passage_features import NUM_FEATURES, extract_passage_features
from marketlens.llm.word_arrays import (
    block_slices,
    counts_to_bounds,
    from_lists,
    parent_indices_and_positions,
    text_blocks,
    to_lists,
)
from marketlens.llm.workers import limit_arrow_batch_size


class QualityClassifier(NamedTuple):
    network: GatedAttention
    passage_words: int

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        scores = np.empty(len(texts))
        for block in block_slices(texts):
            passages = extract_passage_features(texts[block], self.passage_words)
            scores[block] = self.network.forward(*passages).scores
        # Round off floating-point noise, since matrix products vary slightly with block shape.
        return scores.round(9)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold; false for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(0)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 5000,
    max_example_passages: int = 32,
    passage_words: int = 64,
    steps: int = 600,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the binary `label_col` of `labels`, joined to `docs` on `doc_id`.

    Training uses at most `max_examples` labelled documents, sampled by hash, and at most
    `max_example_passages` evenly spaced passages from each. The model does not depend on how the
    input is partitioned.

    Null ids and null labels are ignored. For duplicate ids, labels are averaged and the
    lexicographically smallest text is used. With no training examples, every text scores 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg(label_col).alias("label")).dropna()
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
    )
    build_bags = partial(
        _build_training_bags, passage_words=passage_words, most=max_example_passages
    )
    bags = examples.mapInArrow(
        build_bags, "doc_id bigint, label double, features array<float>"
    )
    table = bags.toArrow().sort_by("doc_id")
    features, bounds = from_lists(table["features"].combine_chunks())
    instances = features.reshape(-1, NUM_FEATURES)
    targets = table["label"].to_numpy()
    network = train(instances, bounds // NUM_FEATURES, targets, steps, seed)
    return QualityClassifier(network, passage_words)


def classify(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` in [0, 1] for each full `text`, and `predicted` (1 if >= `threshold`, else 0).

    Scores depend only on the text, so identical texts score the same and null or duplicate ids
    have no effect. A null text is scored as an empty string. Existing `score` and `predicted`
    columns are overwritten; all other columns are preserved.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score_texts(texts))

    limit_arrow_batch_size(docs.sparkSession)
    scored = with_columns_evaluated_once(
        stash_columns(docs, text=F.col("text").cast("string")), score=score("text")
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return restore_columns(
        scored.withColumn("predicted", predicted), "score", "predicted"
    )


def _build_training_bags(
    batches: Iterator[pa.RecordBatch], passage_words: int, most: int
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        features, bounds = extract_passage_features(block["text"], passage_words)
        passage_counts = np.diff(bounds)
        sample_sizes = np.minimum(passage_counts, most)
        bag_idx, positions = parent_indices_and_positions(sample_sizes)
        sampled_features = features[
            bounds[bag_idx]
            + positions * passage_counts[bag_idx] // sample_sizes[bag_idx]
        ]
        feature_lists = to_lists(
            sampled_features.ravel(), counts_to_bounds(sample_sizes) * NUM_FEATURES
        )
        yield block.select(["doc_id", "label"]).append_column("features", feature_lists)
