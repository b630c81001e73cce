"""Tests for the physical plan properties that queries need in order to scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from cursus.catalogue import all_queries
from cursus.jobs.files import explore_files, scan_admission_files
from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.plans import admission_rows, admissions, file_profiles, survey_rows
from cursus.sources.files import FeedFiles
from cursus.sources.landing import Landing
from cursus.sources.tables import open_tables
from tests.support.compare import physical_plan

READ_ONLY_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if ".plans." in query.__module__
}

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_shuffled_columns(plans):
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return set(re.findall(r"(\w+)#", "".join(exchanges)))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_and_python_udfs(
    spark, small_tables, written_plans, name
):
    plans = [
        physical_plan(READ_ONLY_QUERIES[name](spark, small_tables)),
        *written_plans,
    ]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))


@pytest.mark.parametrize(
    "name", ["load_all", "delete_cascade", "stream_admission_upsert"]
)
def test_jobs_avoid_cross_joins_udfs_and_feed_rescans(
    spark, odd_tables, written_plans, name
):
    all_queries()[name](spark, odd_tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", "".join(written_plans)
    )
    for feed in (ADMISSIONS, SURVEYS):
        assert "".join(written_plans).count(f"{feed.table}.parquet") <= 1


@pytest.mark.parametrize("whole_file_bytes", [2**20, 0], ids=["whole", "in_blocks"])
def test_staging_does_not_shuffle_file_content_or_list_paths(
    spark, odd_tables, written_plans, whole_file_bytes
):
    landing = Landing.unpack(open_tables(spark, odd_tables)["feed_files"])
    staged_df = scan_admission_files(
        spark, replace(landing, whole_file_bytes=whole_file_bytes)
    )
    plans = [physical_plan(staged_df), *written_plans]
    assert "stored_as" in get_shuffled_columns(plans)
    assert not get_shuffled_columns(plans) & {"content", "text", "record", "cells"}
    assert "1.csv" not in "".join(plans)


def test_file_profiling_scans_archive_once(spark, odd_tables, written_plans):
    explore_files(spark, odd_tables)
    assert "".join(written_plans).count("feed_files.parquet") == 1
    plan = physical_plan(file_profiles.preview_files(spark, odd_tables))
    assert plan.count("feed_files.parquet") == 1 and not re.search(
        "Join|Exchange", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(admissions.selectivity_ranking(spark, small_tables))
    assert "EqualTo(year,2023)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "pct_women" not in plan
    plan = physical_plan(admission_rows.classify_programme(spark, small_tables))
    assert "ReadSchema: struct<row_id:bigint,code:string,track:string>" in plan


def test_small_dimensions_are_broadcast(spark, small_tables):
    plan = physical_plan(admissions.selectivity_ranking(spark, small_tables), "simple")
    assert re.findall(r"Build\w+", plan) == ["BuildRight"] * 3


def test_window_group_limit_is_applied_before_shuffle(spark, small_tables):
    plan = physical_plan(
        admissions.top_selective_by_academy(spark, small_tables), "simple"
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_staging_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    tables = open_tables(spark, small_tables)
    files = FeedFiles.open(spark, small_tables)
    for feed, transforms in ((ADMISSIONS, admission_rows), (SURVEYS, survey_rows)):
        for df in (tables[feed.table], files.staged(feed)):
            generated_code = physical_plan(transforms.clean(df), "codegen")
            generated_code += physical_plan(transforms.triage(df), "codegen")
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
            assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
