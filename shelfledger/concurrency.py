"""Run independent Spark jobs concurrently to make use of idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 4


def map_concurrently(spark: SparkSession, function: Callable, items: Iterable) -> list:
    """Apply ``function`` to each item in a thread pool and return the results in input order.

    A failure is raised only after all calls have finished. Threads inherit the caller's job group
    and tags, so their jobs can be cancelled together with the caller's.
    """
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
    return [future.result() for future in futures]
