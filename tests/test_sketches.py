"""Test Bloom filters, distinct count estimates and totals with added noise."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from marketlens.operators import bloom
from marketlens.operators.bloom import BloomFilter
from marketlens.operators.distinct import compare_estimates
from marketlens.operators.duplicates import flag_probable_duplicates
from marketlens.operators.noise import NoiseConfig
from marketlens.plans import sketches, totals
from marketlens.schemas import CAP
from tests.support import plain
from tests.support.tables import read_rows, collect_rows


def make_coin_ids(spark, start, end):
    return spark.range(start, end).select(F.format_string("coin-%d", "id").alias("id"))


def probe_hit_rate(bloom_filter, ids_df):
    return (
        bloom_filter.probe(ids_df, "found")
        .agg(F.avg(F.col("found").cast("int")))
        .first()[0]
    )


def test_duplicate_flags_match_sequential_bloom_filter(spark):
    distinct_count, error_rate = 1500, 0.4
    coin_id = F.format_string("coin-%d", F.col("id") * 7919 % distinct_count)
    df = (
        spark.range(4000)
        .select(F.col("id").alias("seq"), coin_id.alias("id"))
        .repartition(5)
    )
    block = bloom.block_index(bloom.blocks_needed(distinct_count, error_rate))
    set_bits, expected = set(), []
    for row in sorted(df.select("seq", block, *bloom.bit_masks().values()).collect()):
        bits = {(row[1], word, bit) for word, bit in enumerate(row[2:])}
        expected.append(bits <= set_bits)
        set_bits |= bits

    flags_df = flag_probable_duplicates(df, ["seq"], capacity=10, error_rate=error_rate)
    assert [row.flagged for row in sorted(flags_df.collect())] == expected
    assert 0 < sum(expected[:distinct_count]) < error_rate * distinct_count


def test_bloom_filter_maintains_error_rate_beyond_initial_capacity(spark, tmp_path):
    bloom_filter = BloomFilter(capacity=100, error_rate=0.05)
    for start, end in [(0, 60), (60, 100), (100, 500), (500, 9000), (9000, 20_000)]:
        bloom_filter.add(make_coin_ids(spark, start, end)).save(
            spark, f"{tmp_path}/{end}"
        )
        bloom_filter = BloomFilter.load(spark, f"{tmp_path}/{end}")
    assert len(bloom_filter.layers) == 4
    assert probe_hit_rate(bloom_filter, make_coin_ids(spark, 0, 20_000)) == 1
    assert 0 < probe_hit_rate(bloom_filter, make_coin_ids(spark, 20_000, 80_000)) < 0.05


def test_empty_bloom_filter_matches_no_ids(spark, tmp_path):
    BloomFilter().add(make_coin_ids(spark, 0, 0)).save(spark, str(tmp_path))
    assert (
        probe_hit_rate(
            BloomFilter.load(spark, str(tmp_path)), make_coin_ids(spark, 0, 100)
        )
        == 0
    )


def test_distinct_accuracy_reports_exact_and_estimated_counts(spark, data_dir):
    ids = {row["id"] for row in read_rows(data_dir, "observations")} - {None}
    [row] = sketches.distinct_coins_accuracy(spark, data_dir).collect()
    assert row.distinct_ids == len(ids)
    assert row.single_register_estimate == 2 ** max(
        map(plain.trailing_zeros, ids), default=0
    )
    assert row.close_estimate == pytest.approx(len(ids), rel=0.03)


def test_close_estimate_is_accurate_at_high_cardinality(spark):
    estimate = (
        compare_estimates(make_coin_ids(spark, 0, 300_000)).first().close_estimate
    )
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_total_noise_scales_with_sqrt_of_record_count(spark, data_dir):
    caps_by_name = defaultdict(list)
    for row in plain.filter_complete_rows(read_rows(data_dir, "observations"), [CAP]):
        caps_by_name[row["name"]].append(row[CAP])
    rows = collect_rows(totals.noised_totals_by_name(spark, data_dir))
    assert {row["name"]: row["records"] for row in rows} == {
        name: len(caps_by_name[name]) for name in caps_by_name
    }
    for row in rows:
        assert row["total_market_cap"] == pytest.approx(
            math.fsum(caps_by_name[row["name"]])
        )
        assert row["noised_total"] == row["total_market_cap"] + row["total_noise"]
        assert 0 < abs(row["total_noise"]) < 10 * math.sqrt(row["records"]) + 25
    if len(rows) >= 200:
        assert (
            0.5
            < fmean(row["total_noise"] ** 2 / (2 * row["records"]) for row in rows)
            < 2
        )


def test_noise_config_generates_random_seed_and_omits_it_from_repr():
    config = NoiseConfig()
    assert config.seed != NoiseConfig().seed
    assert str(config.seed) not in repr(config)
    with pytest.raises(ValueError, match="positive"):
        NoiseConfig(epsilon=0)
