"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cursus.runtime.filesystem import FileSystem

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cursus-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint folder and read the result back.

    This truncates the lineage and gives downstream steps column pruning and size statistics. The
    table is deleted when the enclosing :func:`intermediate_scope` exits, or at application exit
    if there is no scope.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    rows.write.parquet(folder, compression=compression)
    cleanup_folders = _scoped_folders.get()
    if cleanup_folders is None:
        FileSystem(spark, folder).remove_at_exit(folder)
    else:
        cleanup_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run :func:`materialize` on the result of ``build``, then delete its intermediate tables."""
    outer_context = copy_context()
    with intermediate_scope(spark):
        return outer_context.run(materialize, build())


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` inside the block."""
    cleanup_folders: list[str] = []
    token = _scoped_folders.set(cleanup_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in cleanup_folders:
            FileSystem(spark, folder).remove(folder)
