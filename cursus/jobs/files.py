"""Jobs that stage and profile downloaded files."""

import os
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS, Feed
from cursus.plans import file_profiles, headers
from cursus.plans.survey_rows import level_of_degree
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import intermediate_scope, materialize, materialize_result
from cursus.sources.files import FeedFiles, Files
from cursus.sources.landing import Landing
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Source, open_tables


def scan_admission_files(
    spark: SparkSession,
    source: Source | Landing,
    *,
    layout: Feed = ADMISSIONS,
    output: str | None = None,
) -> DataFrame:
    """Read all admission files in a folder into one DataFrame, mapping columns by position.

    If ``source`` is not a landing zone, its archived files are unpacked to one first. Files that
    produce no rows are reported in ``skipped_file``.
    """
    return _scan(Store(spark, output), source, layout)


def scan_survey_files(
    spark: SparkSession,
    source: Source | Landing,
    *,
    layout: Feed = SURVEYS,
    output: str | None = None,
) -> DataFrame:
    """Read all usable survey files in a folder, adding each file's degree and level to its rows.

    If ``source`` is not a landing zone, its archived files are unpacked to one first. Files that
    produce no rows are reported in ``skipped_file``.
    """
    return _scan(Store(spark, output), source, layout).select(
        "file_id",
        "row_no",
        "degree",
        level_of_degree().alias("level"),
        *layout.positions,
    )


def explore_files(
    spark: SparkSession, source: Files, *, output: str | None = None
) -> DataFrame:
    """Profile files before loading, publish the results and return the column profile.

    Publishes ``column_profile``, ``numeric_profile``, ``preview``, ``missing_column``,
    ``common_column``, ``join_candidate`` and ``skipped_file``. The files are read once.
    """
    with intermediate_scope(spark):
        files, summaries = _summarise_files(FeedFiles.open(spark, source))
        return _publish_profiles(Store(spark, output), files, summaries)[
            "column_profile"
        ]


def explore_folder(
    spark: SparkSession, folder: str | os.PathLike, *, output: str | None = None
) -> DataFrame:
    """Profile every file under a folder, regardless of name, and return a per-file summary.

    The summary is published as ``file_summary`` alongside the :func:`explore_files` tables, with
    ``file_id`` as the join key. Nothing is loaded into the warehouse.
    """
    expected_headers = headers.literal_array_by_feed(
        FEEDS, lambda feed: feed.expected_headers
    )
    n_missing_headers = F.zeroifnull(
        F.array_size(F.array_except(expected_headers, "header"))
    )
    with intermediate_scope(spark):
        landing = Landing.discover(spark, os.fspath(folder))
        files, summaries = _summarise_files(FeedFiles.open(spark, landing))
        totals = (
            file_profiles.column_profile(summaries)
            .groupBy("file_id")
            .agg(
                F.count_if(F.col("inferred_type") != "text")
                .cast("int")
                .alias("n_numeric_columns"),
                F.sum("n_missing").alias("n_missing_cells"),
            )
        )
        summary = (
            files.shapes.join(landing.wanted.select("file_id", "n_bytes"), "file_id")
            .join(totals, "file_id", "left")
            .select(
                *("file_id", "file_name", "feed", "n_bytes", "status", "encoding"),
                *("n_columns", "n_rows", "n_numeric_columns", "n_missing_cells"),
                F.when(F.col("status") == "ok", n_missing_headers).alias(
                    "n_expected_missing"
                ),
            )
        )
        published = _publish_profiles(
            Store(spark, output), files, summaries, file_summary=summary
        )
    return published["file_summary"].drop("file_id")


def profile_numeric(
    spark: SparkSession, source: Files, *, output: str | None = None
) -> DataFrame:
    """Compute exact statistics for every numeric column in every file.

    The results are published as ``numeric_profile``, rounded to two decimal places.
    """

    def compute_statistics() -> DataFrame:
        _, summaries = _summarise_files(FeedFiles.open(spark, source))
        return file_profiles.numeric_profile(summaries)

    profile = materialize_result(spark, compute_statistics)
    Store(spark, output).publish({"numeric_profile": _round_profile(profile)})
    return profile


def _summarise_files(files: FeedFiles) -> tuple[FeedFiles, DataFrame]:
    summaries = materialize(file_profiles.summarise_columns(files))
    return (
        replace(files, known_shapes=file_profiles.shapes_from_summaries(summaries)),
        summaries,
    )


def _publish_profiles(
    store: Store, files: FeedFiles, summaries: DataFrame, **extra_tables: DataFrame
) -> Snapshot:
    spark = store.spark

    def write_statistics() -> StoredTable:
        return store.write(_round_profile(file_profiles.numeric_profile(summaries)))

    profile_tables = {
        "column_profile": file_profiles.column_profile(summaries),
        "preview": file_profiles.preview_from_summaries(summaries),
        "missing_column": headers.schema_missing_columns(spark, files).filter(
            "NOT found"
        ),
        "common_column": headers.schema_common_columns(spark, files),
        "join_candidate": headers.schema_join_candidates(spark, files),
    }
    statistics, written, _ = run_concurrently(
        spark,
        write_statistics,
        partial(store.write_all, profile_tables | extra_tables),
        partial(files.report_skipped, store),
    )
    return store.publish_written(written | {"numeric_profile": statistics})


def _scan(store: Store, source: Source | Landing, layout: Feed) -> DataFrame:
    if not isinstance(source, Landing):
        archive = open_tables(store.spark, source)["feed_files"]
        source = Landing.unpack(archive.filter(F.col("feed") == layout.name))
    files = FeedFiles.open(store.spark, source)
    files.report_skipped(store)
    return files.staged(layout)


def _round_profile(profile: DataFrame) -> DataFrame:
    double_cols = [name for name, data_type in profile.dtypes if data_type == "double"]
    return profile.withColumns({name: F.bround(name, 2) for name in double_cols})
