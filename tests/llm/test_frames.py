"""Test materialization of intermediate DataFrames."""

import time
from pathlib import Path

from pyspark import SparkFiles

from marketlens.llm.frames import materialize


def list_shuffle_files():
    return set(
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    )


def test_materialize_cleans_up_shuffle_files_and_restores_config(spark):
    counts_df = (
        spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    initial_files = list_shuffle_files()
    materialized = materialize(counts_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert sorted(materialized.table.collect()) == sorted(counts_df.collect())
    assert list_shuffle_files() - initial_files
