"""Test helper for collecting Spark task metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows `read` and `shuffled` in a `with` block. The counter is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    job_infos = filter(
        None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    )
    for stage_id in {
        stage_id for job_info in job_infos for stage_id in job_info.stageIds
    }:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
