"""Helpers for reading a feed as a stream."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cursus.model.feeds import INPUT_SCHEMAS, Feed
from cursus.runtime.filesystem import FileSystem
from cursus.sources.store import Snapshot, Store
from cursus.sources.tables import Tables

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 1000

_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 2_000_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def batch_size(n_files: int, batches: int, max_files: int = MAX_FILES_PER_BATCH) -> int:
    """Return the files per micro-batch for the target batch count, capped at ``max_files``."""
    return min(max(math.ceil(n_files / batches), 1), max_files)


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the feed's declared schema."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[feed.table])
        .parquet(folder)
    )


def replay(
    tables: Tables, feed: Feed, store: Store, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a stored feed as a stream, to backfill a streaming job or let it catch up.

    A plain Parquet directory is streamed in place. Other tables cannot be streamed directly,
    so each run incrementally copies their new rows to the store's inbox.
    """
    spark, df = store.spark, tables[feed.table]
    folder = _find_plain_parquet_folder(spark, tables, feed.table)
    if folder:
        n_files = df.select("_metadata.file_path").distinct().count()
    else:
        inbox_dir = store.stream_folder(f"inbox/{feed.table}")
        folder = f"{inbox_dir}/delivered/*"
        n_files = _append_new_rows(df, inbox_dir, batches)
    return read_feed_stream(spark, folder, feed, batch_size(n_files, batches))


def _find_plain_parquet_folder(
    spark: SparkSession, tables: Tables, name: str
) -> str | None:
    if not isinstance(tables, Snapshot):
        return None
    paths = [part.path for part in tables.tables[name].parts]
    is_plain = len(paths) == 1 and paths[0].endswith(f"/{name}.parquet")
    return (
        paths[0]
        if is_plain and FileSystem(spark, paths[0]).is_folder(paths[0])
        else None
    )


def _append_new_rows(df: DataFrame, inbox_dir: str, batches: int) -> int:
    """Atomically append rows with a new ``row_id`` and return the estimated number of new files.

    Files are sized to keep every core busy in each micro-batch.
    """
    spark = df.sparkSession
    delivered_dir = f"{inbox_dir}/delivered"
    fs = FileSystem(spark, inbox_dir)
    fs.make_folder(delivered_dir)
    n_deliveries = len(fs.children(delivered_dir))
    if n_deliveries:
        existing_ids_df = spark.read.schema("row_id bigint").parquet(
            f"{delivered_dir}/*"
        )
        df = df.join(existing_ids_df, "row_id", "left_anti")
    n_rows = df.count()
    if n_deliveries and not n_rows:
        return 0
    rows_per_batch = math.ceil(n_rows / batches) or 1
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(
        max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE, rows_per_batch
    )
    staging_dir = f"{inbox_dir}/draft-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    if not fs.rename(staging_dir, f"{delivered_dir}/{n_deliveries:06d}"):
        raise OSError(f"{staging_dir} could not be delivered")
    return math.ceil(n_rows / rows_per_file)
