"""Test that samples and splits are exact in size, uniform and independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.operators.sampling import random_split, sample, sample_per_group
from marketlens.plans import sketches, streams
from tests.support.tables import read_rows, collect_rows


def observations_by_seq(data_dir):
    return {row["seq"]: row for row in read_rows(data_dir, "observations")}


def test_samples_up_to_ten_rows_per_coin(spark, data_dir):
    observations = observations_by_seq(data_dir)
    coin_counts = Counter(
        row["id"] for row in observations.values() if row["id"] is not None
    )
    sampled_rows = collect_rows(sketches.sample_per_coin(spark, data_dir))
    assert Counter(row["id"] for row in sampled_rows) == {
        coin: min(n, 10) for coin, n in coin_counts.items()
    }
    assert len({row["seq"] for row in sampled_rows}) == len(sampled_rows)
    for row in sampled_rows:
        assert row.pop("coin_records") == coin_counts[row["id"]]
        assert row.items() <= observations[row["seq"]].items()


def test_stream_sample_retains_up_to_ten_rows(spark, data_dir):
    observations = observations_by_seq(data_dir)
    sampled_rows = collect_rows(streams.stream_sample(spark, data_dir))
    assert (
        len({row["seq"] for row in sampled_rows})
        == len(sampled_rows)
        == min(10, len(observations))
    )
    assert all(row.items() <= observations[row["seq"]].items() for row in sampled_rows)


def test_sampling_is_uniform_over_subsets(spark):
    num_groups = 5000
    df = spark.range(5 * num_groups).withColumn("group", F.floor(F.col("id") / 5))
    sampled_df = sample_per_group(df, "group", ["id"], size=2, seed=3)
    subsets_df = sampled_df.groupBy("group").agg(
        F.sort_array(F.collect_list(F.col("id") % 5)).alias("set")
    )
    counts = [row["count"] for row in subsets_df.groupBy("set").count().collect()]
    assert len(counts) == math.comb(5, 2)
    # The chi-squared critical value for nine degrees of freedom at p = 0.001 is about 28.
    assert (
        sum((count - num_groups / 10) ** 2 / (num_groups / 10) for count in counts) < 28
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(10_000)
    sampled_rows = sample(df, ["id"], seed=1).collect()
    assert sample(df.repartition(7), ["id"], seed=1).collect() == sampled_rows
    assert sample(df, ["id"], seed=2).collect() != sampled_rows
    assert sample(df, ["id"]).collect() != sample(df, ["id"]).collect()


@pytest.mark.parametrize(
    ("rows", "held_out"), [(1, 1), (2, 1), (5, 1), (6, 2), (15, 3), (35, 7)]
)
def test_split_rounds_test_size_up(spark, rows, held_out):
    split = random_split(spark.range(rows), ["id"])
    assert (split.train_size, split.test_size) == (rows - held_out, held_out)
    assert split.test(spark.range(rows)).count() == held_out


def test_split_is_independent_of_partitioning_and_search_strategy(spark):
    df = spark.range(60_001)
    single_pass_split = random_split(df, ["id"])
    multi_pass_split = random_split(df.repartition(5), ["id"], sortable_rows=1)
    assert multi_pass_split.test(df).count() == 12_001
    assert df.filter(single_pass_split.is_test != multi_pass_split.is_test).isEmpty()
