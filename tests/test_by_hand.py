"""Tests with hand-computed results for queries otherwise checked only against reference SQL."""

from datetime import timedelta

import pytest

from marketlens.plans import rankings, sketches, totals
from marketlens.schemas import CAP, CHANGE, PRICE, VOLUME
from tests.support.awkward import START
from tests.support.tables import write_tables

# Synthetic rows in arrival order: id, name, hour, price, market cap and volume.
ROWS = [
    ("a", "Alpha", 2, 1.0, 100.0, 10.0),
    ("a", "Alpha", 1, 9.0, 900.0, 90.0),
    ("b", "Beta", None, 4.0, None, 5.0),
    ("b", "Beta", None, 4.0, 400.0, 5.0),
    ("c", "Alpha", 3, 2.0, 100.0, 20.0),
    (None, "Beta", 0, 1.0, 7.0, 1.0),
    (None, "Beta", 0, 1.0, 8.0, 1.0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    observations = [
        {"seq": seq, "snapshot_id": 1, "id": coin_id, "name": name, CHANGE: 0.0}
        | {"observed_at": None if hour is None else START + timedelta(hours=hour)}
        | dict(zip((PRICE, CAP, VOLUME), metrics))
        for seq, (coin_id, name, hour, *metrics) in enumerate(ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("by-hand"), observations=observations)


def test_totals_include_every_observation(spark, folder):
    actual = totals.total_market_cap_by_name(spark, folder).collect()
    assert sorted(actual) == [("Alpha", 3, 1100.0), ("Beta", 4, 415.0)]


def test_deduplicated_totals_keep_first_rows_and_null_ids(spark, folder):
    actual = totals.totals_without_repeats(spark, folder).collect()
    assert sorted(actual) == [("Alpha", 2, 200.0), ("Beta", 3, 15.0)]


def test_top_coins_are_ranked_by_latest_clean_row(spark, folder):
    assert sorted(rankings.top_five_coins(spark, folder).collect()) == [
        (1, "b", "Beta", 400.0, 1.0, 1.0, 0.25),
        (2, "a", "Alpha", 100.0, 0.25, 0.25, 0.5),
        (3, "c", "Alpha", 100.0, 0.5, 0.25, 1.0),
    ]


def test_top_rows_allow_duplicate_coins(spark, folder):
    actual = rankings.top_five_rows(spark, folder).orderBy("place").collect()
    assert [row.seq for row in actual] == [1, 3, 0, 4, 6]


def test_flags_rows_after_first_per_coin_as_duplicates(spark, folder):
    flags_df = sketches.exact_duplicate_flags(spark, folder)
    assert sorted(row.seq for row in flags_df.filter("duplicate").collect()) == [1, 3]
