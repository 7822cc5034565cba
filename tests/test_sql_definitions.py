"""Test that each query with an SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from marketlens.plans.catalogue import QUERIES, get_sql_definition
from marketlens.schemas import METRICS
from tests.support.tables import assert_matches_sql, write_tables

LOOKUP_JOIN_QUERIES = [
    "exact_duplicate_flags",
    "line_series",
    "volume_density_by_name",
    "similar_record_groups",
]
NORMALISING_QUERIES = [
    "heatmap_values",
    "top_five_coins",
    "price_density",
    "market_cap_histogram",
    "volume_density_by_name",
]


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_definition(name)])
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_sql_definition(name)
    )


@pytest.mark.parametrize("name", LOOKUP_JOIN_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(spark, configure, awkward_dir, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_sql_definition(name)
    )


@pytest.mark.parametrize("value", [0.0, 0.1])
@pytest.mark.parametrize("name", NORMALISING_QUERIES)
def test_query_matches_sql_with_constant_metrics(spark, tmp_path, name, value):
    quote = {"id": "a", "name": "A", **dict.fromkeys(METRICS, value)}
    folder = write_tables(
        tmp_path, observations=[quote | {"seq": seq} for seq in range(7)]
    )
    assert_matches_sql(QUERIES[name](spark, folder), folder, get_sql_definition(name))
