"""Improve cluster utilization by running actions concurrently and repartitioning small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cursus.operators.joins import fits_broadcast, estimate_size_in_bytes

MAX_CONCURRENT_ACTIONS = 8
_MIN_BYTES_PER_TASK = 256 * 2**10


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table, otherwise read as one split, to parallelize expensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(parallelism, estimate_size_in_bytes(df) // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions, key)
        if n_partitions > 1 and fits_broadcast(df)
        else df
    )
