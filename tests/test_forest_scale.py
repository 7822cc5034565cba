"""Random forest scalability tests: limit copies of the data and trees without changing results."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.jobs import analyses
from marketlens.jobs.archive import Archive
from marketlens.plans import archive
from marketlens.schemas import CAP, FEATURES, METRICS
from marketlens.sources.tables import read_table
from marketlens.sources.text import read_numbered_lines, write_lines
from tests.support.tables import write_tables
from tests.support.traffic import traffic


def make_distinct_quotes(spark, num_rows, features=FEATURES):
    """Generate distinct synthetic quotes whose market cap depends on every feature."""
    feature_columns = {name: F.hash("id", F.lit(name)) / 2.0**31 for name in features}
    quotes_df = (
        spark.range(num_rows)
        .withColumns(feature_columns)
        .withColumnRenamed("id", "seq")
    )
    return quotes_df.withColumn(CAP, F.exp(sum(map(F.col, features))))


@pytest.fixture(scope="module")
def quotes_dir(tmp_path_factory):
    """Write the same 2,000 synthetic quotes as observations, an archive file and JSON lines."""
    values = np.random.default_rng(0).integers(10**6, size=(2000, 4)).tolist()
    quotes = [
        dict(zip(METRICS, row), id=f"coin-{n % 50}") for n, row in enumerate(values)
    ]
    archive_file = {
        "file_id": 0,
        "written_at": datetime(2024, 1, 1),
        "body": json.dumps(quotes),
    }
    return write_tables(
        tmp_path_factory.mktemp("quotes"),
        observations=[quote | {"seq": n} for n, quote in enumerate(quotes)],
        archive_files=[archive_file],
        record_lines=[
            {"line_id": n, "line": json.dumps(quote)} for n, quote in enumerate(quotes)
        ],
    )


def test_archive_analytics_limits_bytes_written(spark, quotes_dir):
    with traffic(spark) as io_metrics:
        rows = archive.archive_analytics_run(spark, quotes_dir).collect()
    assert ("explain", 2000, 3 * 400) in rows
    assert 0 < io_metrics["written_bytes"] < 650 * 2000


def test_archive_explain_limits_bytes_written(spark, quotes_dir):
    with traffic(spark) as io_metrics:
        rows = archive.archive_explain_market_cap(spark, quotes_dir).collect()
    assert [(row.train_rows, row.test_rows) for row in rows] == [(1600, 400)] * 3
    assert 0 < io_metrics["written_bytes"] < 400 * 2000


def test_json_lines_analytics_limits_bytes_written(spark, quotes_dir):
    with traffic(spark) as io_metrics:
        rows = archive.lines_analytics_run(spark, quotes_dir).collect()
    assert sum(row.explained for row in rows) == 400
    assert 0 < io_metrics["written_bytes"] < 750 * 2000


def test_lines_are_stored_compactly_and_metrics_materialised_once(
    spark, quotes_dir, tmp_path
):
    write_lines(read_table(spark, quotes_dir, "record_lines"), f"{tmp_path}/lines")
    with traffic(spark) as numbering_io:
        lines_df = read_numbered_lines(spark, f"{tmp_path}/lines")
    prepared = Archive.of_lines(lines_df).prepared(*METRICS)
    with traffic(spark) as explain_io:
        result = analyses.explain_market_cap(
            prepared, f"{tmp_path}/out", analyses.Tuning(depth=1)
        )
    assert result.rows == 3 * 400
    assert 0 < numbering_io["written_bytes"] < 30 * 2000
    assert 0 < explain_io["written_bytes"] < 45 * 2000
