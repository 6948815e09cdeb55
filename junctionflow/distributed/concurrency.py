"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_JOBS = 8


def run_concurrently[R](
    spark: SparkSession, jobs: Iterable[Callable[[], R]]
) -> list[R]:
    """Run jobs in a thread pool so that straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. The first failure is raised.
    """
    with ThreadPoolExecutor(_MAX_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
