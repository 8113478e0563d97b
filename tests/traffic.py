"""Test helper for collecting Spark shuffle write metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's ``stages`` and shuffle write ``rows`` and ``bytes``, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                stages=1,
                rows=attempt.shuffleWriteRecords(),
                bytes=attempt.shuffleWriteBytes(),
            )
