"""Collect metrics from Spark's status store for the jobs run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage that ran in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().nextJobId()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, sorted(stage_ids)
    )
    stages += [
        stage
        for stage in map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids)
        if stage.numCompleteTasks()
    ]
