"""Collect Spark shuffle and output metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_METRICS = "shuffleWriteRecords", "shuffleWriteBytes", "outputRecords"


@contextmanager
def workload(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the total stage metrics of the block's jobs."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = status_store.lastStageAttempt(stage_id)
        totals.update({name: getattr(stage, name)() for name in _METRICS})
