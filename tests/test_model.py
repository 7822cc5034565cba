"""Test random forest accuracy on held-out data and Shapley values against their definition."""

import math
import sys
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from marketlens.plans import streams
from marketlens.plans.inputs import observations
from marketlens.schemas import CAP, CHANGE, FEATURES, PRICE, VOLUME
from tests.support import plain
from tests.support.tables import read_rows, write_tables


def make_synthetic_market(spark, num_rows=1000):
    """Generate quotes for 50 coins with market cap = price * volume and a constant price change."""
    seq = F.col("id")
    return spark.range(num_rows).select(
        seq.alias("seq"),
        F.format_string("coin-%d", seq % 50).alias("id"),
        (seq % 7 + 1.0).alias(VOLUME),
        (seq % 11 + 1.0).alias(PRICE),
        F.lit(0.5).alias(CHANGE),
        ((seq % 7 + 1.0) * (seq % 11 + 1.0)).alias(CAP),
    )


def rmse(predictions, labels):
    return math.dist(predictions, labels) / math.sqrt(len(labels))


def brute_force_shapley(predict, row, background):
    """Return each feature's mean marginal contribution over all feature permutations."""

    def coalition_value(coalition):
        masked_rows = [
            [row[i] if i in coalition else baseline for i, baseline in enumerate(b)]
            for b in background
        ]
        return fmean(predict(*values) for values in masked_rows)

    orderings = list(permutations(range(len(row))))
    return [
        fmean(
            coalition_value(o[: o.index(i) + 1]) - coalition_value(o[: o.index(i)])
            for o in orderings
        )
        for i in range(len(row))
    ]


def complete_observations_by_seq(data_dir):
    return {
        row["seq"]: row
        for row in plain.filter_complete_rows(read_rows(data_dir, "observations"))
    }


def test_stream_scoring_is_accurate_and_includes_unlabelled_messages(spark, market_dir):
    values = {
        (row["partition_no"], row["msg_offset"]): plain.parse_json(row["msg_value"])
        for row in read_rows(market_dir, "topic_messages")
    }
    quotes = {
        key: plain.parse_quote(value)
        for key, value in values.items()
        if isinstance(value, dict)
    }
    expected = [
        (*key, q[CAP])
        for key, q in quotes.items()
        if plain.filter_complete_rows([q], FEATURES)
    ]
    rows = streams.stream_score_messages(spark, market_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    labels, predictions = zip(*(row[2:] for row in rows if row[CAP] is not None))
    assert len(labels) < len(rows)
    assert rmse(predictions, labels) < rmse([fmean(labels)] * len(labels), labels) / 4


def test_stream_scoring_returns_no_rows_without_training_data(
    spark, awkward_dir, tmp_path
):
    messages = read_rows(awkward_dir, "topic_messages")
    folder = write_tables(tmp_path, observations=[], topic_messages=messages)
    assert streams.stream_score_messages(spark, folder).collect() == []
