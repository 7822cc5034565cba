"""Test Kafka jobs using a fake connector with the same columns and options as Spark's.

No broker is used. The address and credential are dummy values.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from marketlens.jobs.ingest import replay_observations
from marketlens.plans.inputs import observations
from marketlens.plans.totals import TOTAL_MARKET_CAP_BY_NAME_SQL
from marketlens.sources.topics import KafkaTopic
from marketlens.streaming.summaries import running_totals
from tests.support.tables import assert_matches_sql

OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.sasl.password": "not-a-secret",
}


@pytest.fixture
def topic(spark, tmp_path):
    """Create a single-partition topic backed by a file that a single task writes."""
    log_path = str(tmp_path / "log.json")
    expected_options = OPTIONS
    sink_fields = (
        "key:binary,value:binary,headers:array<struct<key:string,value:binary>>"
    )

    class Writer(DataSourceWriter):
        def write(self, rows):
            with open(log_path, "a") as file:
                for row in rows:
                    headers = {key: value.decode() for key, value in row.headers}
                    print(json.dumps([row.value.decode(), headers]), file=file)
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            rows = []
            for value, headers in map(
                json.loads, Path(log_path).read_text().splitlines()
            ):
                encoded_headers = [
                    (key, text.encode()) for key, text in headers.items()
                ]
                rows.append(
                    (
                        None,
                        value.encode(),
                        encoded_headers,
                        0,
                        len(rows),
                        datetime.now(UTC),
                    )
                )
            return iter(rows[start["offset"] :]), {"offset": len(rows)}

    class StandIn(DataSource):
        def schema(self):
            return (
                f"struct<{sink_fields},partition:int,offset:bigint,timestamp:timestamp>"
            )

        def expect(self, **options):
            assert all(
                self.options[name] == value
                for name, value in (expected_options | options).items()
            )

        def writer(self, schema, overwrite):
            self.expect(topic="coins")
            assert schema.simpleString() == f"struct<{sink_fields}>"
            return Writer()

        def simpleStreamReader(self, schema):
            self.expect(
                subscribe="coins", startingOffsets="earliest", includeHeaders="true"
            )
            return Reader()

    spark.dataSource.register(StandIn)
    return KafkaTopic("coins", OPTIONS, connector=StandIn.name())


def test_replayed_batch_is_deduplicated(spark, topic, awkward_dir, tmp_path):
    for _ in range(2):
        replay_observations(observations(spark, awkward_dir).coalesce(1), topic)
        totals_df = running_totals(spark, topic, f"{tmp_path}/job").drained()
        assert_matches_sql(totals_df, awkward_dir, TOTAL_MARKET_CAP_BY_NAME_SQL)
    assert len((tmp_path / "log.json").read_text().splitlines()) == 2 * 600


def test_topic_repr_omits_options():
    assert "not-a-secret" not in repr(KafkaTopic("coins", OPTIONS))
