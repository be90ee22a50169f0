"""Collect shuffle and memory metrics for the Spark jobs triggered by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_task_memory: int = 0


@contextmanager
def costs_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a `JobMetrics` that is populated from task metrics when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    job_metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield job_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for i in range(tasks.size()):
            task_metrics = tasks.apply(i).taskMetrics().get()
            shuffle_write = task_metrics.shuffleWriteMetrics()
            job_metrics.shuffled_rows += shuffle_write.recordsWritten()
            job_metrics.shuffled_bytes += shuffle_write.bytesWritten()
            job_metrics.most_task_memory = max(
                job_metrics.most_task_memory, task_metrics.peakExecutionMemory()
            )
    assert job_metrics.shuffled_rows, "No task metrics were kept."
