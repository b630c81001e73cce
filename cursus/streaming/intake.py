"""Exactly-once file ingestion from a landing zone into staging tables."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.operators.projection import union_by_name
from cursus.plans import admission_rows, survey_rows
from cursus.runtime.scratch import intermediate_scope, materialize_with_metrics
from cursus.runtime.session import configured
from cursus.sources.files import FeedFiles
from cursus.sources.folders import Folder
from cursus.sources.landing import Landing
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Source, create_literal_table, open_tables
from cursus.streaming import sink
from cursus.streaming.replay import (
    DEFAULT_BATCHES,
    MAX_FILES_PER_BATCH,
    build_file_stream_reader,
    batch_size,
)

log = logging.getLogger(__name__)

LOG_SCHEMA = (
    "file_id bigint, status string, encoding string, n_rows bigint, n_staged bigint"
)

# Each micro-batch has seconds of fixed overhead, so small files are batched up to about this size.
FULL_BATCH_BYTES = 256 * 2**20
# Spark holds a micro-batch's file names in memory and in a single metadata log entry.
MAX_SMALL_FILES_PER_BATCH = 20_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_PATH_PATTERN = "(^|/)[._]"


def start_file_intake(
    landing: Landing,
    store: Store,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append the cleaned rows of new files to ``staged_admission`` and ``staged_survey``.

    Every expected file, valid or not, is recorded in ``intake_log`` in the same commit. Unlisted
    files are tracked in ``pending_file`` and staged by the first run that lists them as expected.
    On startup, each run also stages expected files that Spark's file source skips as hidden.

    Large batches run much faster with the settings from :func:`get_small_file_settings`.
    """
    _ingest_overdue_files(landing, store)
    file_stream = (
        build_file_stream_reader(store.spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing.folder, recursiveFileLookup=True)
        .select(F.substr("path", F.lit(len(landing.location) + 2)).alias("stored_as"))
    )

    def process_batch(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> Mapping[str, StoredTable]:
        return _ingest_files(landing, store, snapshot, batch_df)

    return sink.start(file_stream, store, "file_intake", process_batch, every=every)


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings that reduce the task count for batches of many small files."""
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        "spark.sql.files.openCostInBytes": "256k",
    }


def intake_batch_size(landing: Landing, batches: int) -> int:
    """Return the number of files per micro-batch, allowing more when the files are small."""
    files_df = landing.placed().withColumn(
        "n_bytes", Folder(landing.location).size("stored_as")
    )
    n_files, n_bytes = files_df.agg(F.count("*"), F.sum("n_bytes")).first()
    files_per_full_batch = min(
        FULL_BATCH_BYTES * n_files // (n_bytes or 1), MAX_SMALL_FILES_PER_BATCH
    )
    return batch_size(n_files, batches, max(files_per_full_batch, MAX_FILES_PER_BATCH))


def stream_file_intake(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest the archived files through a landing zone and return the intake log."""
    store = Store(spark, output)
    archive_df = open_tables(spark, source)["feed_files"]
    landing = Landing.unpack(archive_df, store.stream_folder("landing"))
    files_per_batch = intake_batch_size(landing, batches)
    with configured(spark, get_small_file_settings(spark)):
        snapshot = sink.await_and_compact(
            start_file_intake(landing, store, files_per_batch), store
        )
    return (
        snapshot["intake_log"]
        if "intake_log" in snapshot
        else create_literal_table(spark, [], LOG_SCHEMA)
    )


def _ingest_overdue_files(landing: Landing, store: Store) -> None:
    snapshot = store.snapshot()
    expected_df = landing.placed()
    overdue_df = expected_df.filter(F.col("stored_as").rlike(_HIDDEN_PATH_PATTERN))
    if "intake_log" in snapshot:
        unprocessed_df = overdue_df.join(snapshot["intake_log"], "file_id", "left_anti")
        overdue_df = union_by_name(
            [
                unprocessed_df,
                expected_df.join(snapshot["pending_file"], "stored_as", "left_semi"),
            ]
        )
    has_arrived = Folder(landing.location).size("stored_as") > 0
    with intermediate_scope(store.spark):
        names, metrics = materialize_with_metrics(
            overdue_df.select("stored_as").filter(has_arrived), n_files=F.count("*")
        )
        if metrics["n_files"]:
            store.commit(
                snapshot,
                _ingest_files(landing, store, snapshot, names),
                action="take in",
            )


def _ingest_files(
    landing: Landing, store: Store, snapshot: Snapshot, names: DataFrame
) -> dict[str, StoredTable]:
    """Stage the expected files found in ``names`` or ``pending_file``."""
    if "pending_file" in snapshot:
        names = union_by_name([names, snapshot["pending_file"]])
    is_expected = F.isnotnull("file_id")
    arrived_df, metrics = materialize_with_metrics(
        names.distinct().join(landing.placed(), "stored_as", "left"),
        n_pending=F.count_if(~is_expected),
    )
    if metrics["n_pending"]:
        log.warning(
            "unlisted files waiting: %s; see pending_file", metrics["n_pending"]
        )
    files = FeedFiles.open(
        store.spark, replace(landing, wanted=arrived_df.filter(is_expected))
    )
    written = store.write_all(
        {
            "staged_admission": admission_rows.clean(files.staged(ADMISSIONS)),
            "staged_survey": survey_rows.clean(files.staged(SURVEYS)),
            "pending_file": arrived_df.filter(~is_expected).select("stored_as"),
        }
    )
    pending = {"pending_file": written.pop("pending_file")}
    counts_df = (
        union_by_name(
            table.read(store.spark).select("file_id") for table in written.values()
        )
        .groupBy("file_id")
        .agg(F.count("*").alias("n_staged"))
    )
    log_df = files.shapes.select("file_id", "status", "encoding", "n_rows")
    log_df = log_df.join(counts_df, "file_id", "left").fillna({"n_staged": 0})
    return (
        sink.append_to_tables(snapshot, written | {"intake_log": store.write(log_df)})
        | pending
    )
