"""Query scalability tests: column pruning, predicate pushdown, shuffle counts and data skew."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators.skew import LookupTable, materialise_with_size
from marketlens.plans.catalogue import QUERIES


@pytest.fixture
def plan_of(spark, configure, awkward_dir, capsys):
    """Return a function that explains a query with auto-broadcast off, simulating large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name):
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("coerce_metrics", 0),
        ("clean_metrics", 0),
        ("load_record_lines", 0),
        ("scatter_points", 0),
        ("row_shares", 0),
        ("similarity_buckets", 0),
        ("top_five_rows", 0),
        ("radar_profiles", 0),
        ("archive_sample", 0),
        ("total_market_cap_by_name", 1),
        ("poll_outcomes", 1),
        ("decode_topic_messages", 1),
        ("archive_distinct_estimate", 1),
        ("top_page_per_snapshot", 1),
        ("market_cap_histogram", 1),
        ("similar_point_pairs", 2),
        ("similar_pairs_exact", 6),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loops(
    plan_of, name, shuffles
):
    operators = parse_plan_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_scan_prunes_unused_columns(plan_of):
    plan = plan_of("total_market_cap_by_name")
    assert "ReadSchema: struct<name:string,market_cap:double>" in plan


def test_cleaning_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall("PushedFilters: .*", plan_of("bubble_points"))
    assert (
        "IsNotNull(name)" in pushed_filters
        and "LessThan(market_cap,Infinity)" in pushed_filters
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    operators = parse_plan_operators(plan_of("top_page_per_snapshot"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("hot_key", [-1, None])
def test_large_lookup_join_avoids_partition_skew(spark, configure, hot_key):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 1000)
    df = spark.range(30_000, numPartitions=1).withColumn("key", join_key)
    lookup = LookupTable(df.groupBy("key").agg(F.count("*").alias("records")), ["key"])
    joined_df = lookup.attach(df, ["id"], "left")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("records"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 30_000
    assert max(row[1] for row in partition_stats) < 30_000 / 10


def test_table_with_underestimated_size_is_not_broadcast(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    text = F.repeat(F.col("id").cast("string"), 1000)
    df = spark.range(1000).select("id", text.alias("text"))
    spark.range(10**6).join(
        materialise_with_size(df).broadcast_if_small(), "id"
    ).explain("formatted")
    assert "BroadcastExchange" not in parse_plan_operators(capsys.readouterr().out)
