"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12

T = TypeVar("T")
R = TypeVar("R")


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group and tags, so they can be cancelled together."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_JOBS, thread_name_prefix="ledgerhouse")
        self._spark = spark

    def submit(self, func: Callable[..., R], /, *args: Any, **kwargs: Any) -> Future[R]:
        """Schedule ``func`` on the next free thread, in submission order."""
        return super().submit(
            inheritable_thread_target(self._spark)(func), *args, **kwargs
        )


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``func`` on every item and return the results in order. All calls finish before the first error is raised."""
    with JobPool(spark) as pool:
        futures = [pool.submit(func, item) for item in items]
    return [future.result() for future in futures]
