"""Helpers to start streaming queries, drain them, and resume them from checkpoints."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.functions.hashing import fresh_seed
from marketlens.sources import filesystem

log = logging.getLogger(__name__)

# Interval at which collectors poll the market API.
POLL_INTERVAL = "60 seconds"


class JobCounters(Counter):
    """Counters accumulated across a job's batches."""

    def report(self, batch_id: int, counts: Mapping[str, int]) -> None:
        log.info("batch %d: %s", batch_id, counts)
        self.update(counts)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, or to resume from the checkpoint in its folder."""

    writer: DataStreamWriter
    folder: str
    counts: JobCounters = field(default_factory=JobCounters, kw_only=True)

    def start(self, interval: str | None = POLL_INTERVAL) -> StreamingQuery:
        """Trigger a batch every `interval`; if `None`, process all available data and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def run(self, interval: str | None = POLL_INTERVAL) -> Counter:
        """Start the query, wait for it to terminate, and return the counts for this run."""
        initial_counts = self.counts.copy()
        query = self.start(interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.counts - initial_counts

    def drain(self) -> Counter:
        """Process all available data and stop."""
        return self.run(interval=None)


@dataclass(frozen=True)
class StreamTable(StreamJob):
    """A job that maintains a table. `read` returns the table as of the last completed batch."""

    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Process all available data and return the resulting table."""
        self.drain()
        return self.read()


def get_or_create_seed(spark: SparkSession, folder: str) -> int:
    """Return the job's secret seed, generated on the first run and persisted across restarts."""
    return int(
        filesystem.read_or_create_text_file(spark, f"{folder}/seed", str(fresh_seed()))
    )
