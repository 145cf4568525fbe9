"""Fault injection that simulates repeated loss of the worker holding a job's shuffle files."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_workers(spark: SparkSession, every_nth_job: int = 3) -> Iterator[None]:
    """Report the only worker as removed during some of the jobs that run in this context.

    The scheduler unregisters all shuffle output, which causes fetch failures and reruns the upstream stages.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        failure_count, next_job_id = 0, 0
        while not stop_event.wait(0.02):
            job_id = max(
                spark.sparkContext.statusTracker().getActiveJobsIds(), default=-1
            )
            if job_id >= next_job_id:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
                failure_count = failure_count + 1
                next_job_id = job_id + every_nth_job
        return failure_count

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "No job ran long enough to lose its worker."
