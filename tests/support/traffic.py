"""Measure the shuffle and output volume of Spark jobs from the session's task metrics."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def traffic(spark):
    """Yield a counter of `shuffled_rows`, `shuffled_bytes` and `written_bytes`, set on exit."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    totals = Counter()
    sc.addJobTag(job_tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        metrics = jvm_sc.statusStore().lastStageAttempt(stage_id)
        totals.update(
            shuffled_rows=metrics.shuffleWriteRecords(),
            shuffled_bytes=metrics.shuffleWriteBytes(),
            written_bytes=metrics.outputBytes(),
        )
