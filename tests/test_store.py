"""Tests for store versioning and for intermediate tables on shared storage."""

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import (
    intermediate_scope,
    materialize,
    get_checkpoint_folder,
)
from cursus.sources.store import ConcurrentCommitError, Store
from cursus.sources.tables import create_literal_table, open_tables
from tests.support.compare import assert_same_rows


def facts(spark, *rows):
    return create_literal_table(spark, rows, "year int, value string")


def test_publish_overwrites_table_and_keeps_earlier_versions_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    for size in range(1, 7):
        store.publish({"numbers": spark.range(size)})
        assert store.latest_version() == size
    assert open_tables(spark, tmp_path)["numbers"].count() == 6
    assert store.snapshot(2)["numbers"].count() == 2
    expired_paths = [
        store.snapshot(n).tables["numbers"].parts[0].path for n in range(1, 5)
    ]
    assert store.unused_folders(keep_versions=2) == sorted(expired_paths)


def test_publish_is_atomic_on_write_failure(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish({"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.range(1).filter(F.raise_error(F.lit("disk full")).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.publish({"first": spark.range(5), "second": failing_df})
    assert [table.count() for table in store.snapshot().values()] == [1, 1]


def test_only_one_concurrent_commit_succeeds(spark, tmp_path):
    store = Store(spark, tmp_path)
    base_snapshot = store.snapshot()
    table = store.write(spark.range(1))

    def try_commit():
        try:
            return store.commit(base_snapshot, {"numbers": table}).version
        except ConcurrentCommitError:
            return 0

    assert sorted(run_concurrently(spark, *[try_commit] * 6)) == [0, 0, 0, 0, 0, 1]


def test_concurrent_publishes_all_succeed(spark, tmp_path):
    store = Store(spark, tmp_path)
    names = ["a", "b", "c", "d"]
    run_concurrently(
        spark, *(partial(store.publish, {name: spark.range(1)}) for name in names)
    )
    assert sorted(store.snapshot()) == names


@pytest.mark.parametrize("adopted", [False, True])
def test_replace_partitions_preserves_other_partitions(spark, tmp_path, adopted):
    store = Store(spark, tmp_path)
    df = facts(spark, (2021, "a"), (2022, "b"), (2023, "c"))
    old_table = store.write(df, partition_by=None if adopted else "year")
    new_table = store.write(facts(spark, (2022, "B")), "year")
    table = (
        new_table.only([]).append(old_table).replace_partitions([2022, 2023], new_table)
    )
    store.commit(store.snapshot(), {"facts": table})
    assert_same_rows(store.snapshot()["facts"].collect(), [(2021, "a"), (2022, "B")])


def test_copied_store_reads_from_new_location(spark, tmp_path):
    Store(spark, tmp_path / "here").publish(
        {"facts": facts(spark, (2021, "a"))}, {"facts": "year"}
    )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = open_tables(spark, tmp_path / "there")["facts"]
    assert copied_df.count() == 1
    assert all("/there/" in path for path in copied_df.inputFiles())


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with intermediate_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (outer_df, scoped_df)
        ]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in paths
        )
    assert [path.exists() for path in paths] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
