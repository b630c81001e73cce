"""Discover and read downloaded files in a landing zone on shared storage."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions import delimited
from cursus.model.feeds import ADMISSIONS, FEEDS, FILE_COLUMNS, SURVEYS
from cursus.operators.joins import lookup
from cursus.operators.sequence import add_row_numbers
from cursus.runtime.filesystem import FileSystem
from cursus.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from cursus.sources.folders import Folder
from cursus.sources.large_files import compute_file_splits
from cursus.sources.tables import create_literal_table

# Files up to this size are read whole; larger files are read in splits of roughly this size.
BLOCK_BYTES = 16 * 2**20
BYTES_PER_TASK = 128 * 2**20

_EXPECTED_FILES_SCHEMA = (
    "file_id bigint, file_name string, feed string, file_year int, degree string"
)
_MIN_BYTES_PER_TASK = 2**20


class FileContents(NamedTuple):
    """Binary contents of a set of files. Every row includes ``FILE_COLUMNS``."""

    # Files read whole. ``content`` is null for missing files.
    whole: DataFrame
    # Large-file metadata: ``encoding``, ``first_record``, ``n_rows`` and ``is_unreadable``.
    outlines: DataFrame | None = None
    # Large-file splits: file metadata, ``content`` and the preceding record count, ``n_before``.
    pieces: DataFrame | None = None


@dataclass(frozen=True)
class Landing:
    """A landing folder and its manifest of expected files."""

    # Manifest with ``FILE_COLUMNS``. Files are located by their relative ``file_name`` unless an
    # optional ``stored_as`` column overrides it. A null ``stored_as`` means the file never arrived.
    wanted: DataFrame
    folder: str
    whole_file_bytes: int = BLOCK_BYTES
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def standard(cls, spark: SparkSession, folder: str, years: Iterable[int]) -> Self:
        """A folder of ``admissions_<year>.csv``, ``survey_master.csv``, ``survey_licence.csv``."""
        files = [
            (f"admissions_{year}.csv", ADMISSIONS.name, year, None) for year in years
        ]
        files += [
            (f"survey_{d}.csv", SURVEYS.name, None, d) for d in ("master", "licence")
        ]
        manifest_rows = ((file_id, *file) for file_id, file in enumerate(files, 1))
        return cls(
            create_literal_table(spark, manifest_rows, _EXPECTED_FILES_SCHEMA), folder
        )

    @classmethod
    def discover(cls, spark: SparkSession, folder: str) -> Self:
        """Discover files recursively, recording ``n_bytes`` and assigning IDs in name order.

        The feed is inferred from the basename's prefix. The year or degree is also extracted from
        the basename when present.
        """
        filesystem = FileSystem(spark, folder)
        if not filesystem.exists(folder):
            raise FileNotFoundError(f"there is no folder {folder}")
        basename = F.substring_index("name", "/", -1)
        feed = F.coalesce(*(F.when(basename.startswith(f.name), f.name) for f in FEEDS))
        year = F.regexp_substr(basename, F.lit("(?<![0-9])20[0-9]{2}(?![0-9])")).cast(
            "int"
        )
        degree = F.regexp_substr(basename, F.lit("master|licence"))
        manifest_df = materialize(
            Folder(filesystem.qualify(folder))
            .listing(spark)
            .select(
                F.col("name").alias("file_name"),
                feed.alias("feed"),
                F.when(feed == ADMISSIONS.name, year).alias("file_year"),
                F.when(feed == SURVEYS.name, degree).alias("degree"),
                "n_bytes",
            )
        )
        return cls(add_row_numbers(manifest_df, ["file_name"], "file_id"), folder)

    @classmethod
    def unpack(cls, archive_df: DataFrame, folder: str | None = None) -> Self:
        """Extract an archive table's files to a folder, by default a new one on shared storage.

        Files are named by ID because the original names may be duplicates or unsafe paths.
        """
        spark = archive_df.sparkSession
        folder = folder or new_scratch_path(spark, "landing")
        filesystem = FileSystem(spark, folder)
        filesystem.make_folder(folder)
        stored_as = F.when(F.isnotnull("content"), F.format_string("%d.csv", "file_id"))
        files_df = archive_df.withColumn("stored_as", stored_as)
        manifest_df = Folder(filesystem.qualify(folder)).writing(
            files_df, "stored_as", "content"
        )
        return cls(materialize(manifest_df), folder)

    @property
    def location(self) -> str:
        """The fully qualified folder path, including its scheme."""
        return FileSystem(self.wanted.sparkSession, self.folder).qualify(self.folder)

    def placed(self) -> DataFrame:
        """Return the manifest's ``FILE_COLUMNS`` and each file's storage path as ``stored_as``."""
        path_col = "stored_as" if "stored_as" in self.wanted.columns else "file_name"
        return self.wanted.select(*FILE_COLUMNS, F.col(path_col).alias("stored_as"))

    def contents(self) -> FileContents:
        """Read every file in the manifest, keeping rows for missing files.

        Only metadata is shuffled; each task reads its own file contents.
        """
        folder = Folder(self.location)
        size = F.zeroifnull("n_bytes")
        files_df, byte_totals = materialize_with_metrics(
            self.placed().withColumn("n_bytes", folder.size("stored_as")),
            in_small=F.sum(F.when(size <= self.whole_file_bytes, size)),
            in_large=F.sum(F.when(size > self.whole_file_bytes, size)),
        )
        small_files_df = (
            files_df.filter(size <= self.whole_file_bytes)
            .repartition(self._tasks_for(byte_totals["in_small"]), "file_id")
            .withColumn(
                "content",
                folder.content("stored_as", F.lit(0), "n_bytes", required=False),
            )
        )
        if not byte_totals["in_large"]:
            return FileContents(small_files_df)

        large_files_df = files_df.filter(size > self.whole_file_bytes)
        n_partitions = self._tasks_for(byte_totals["in_large"])
        splits_df = materialize(
            compute_file_splits(large_files_df, folder, self.block_bytes, n_partitions)
        ).withColumn(
            "piece_bytes", F.when(~F.col("is_unreadable"), F.col("piece_bytes"))
        )
        content = folder.content(
            "stored_as", F.col("start"), "piece_bytes", required=True
        )
        split_columns = ("start", "piece_bytes", "n_before")
        metadata_df = materialize(
            large_files_df.join(splits_df.filter("n_before = 0"), "file_id")
            .repartition(n_partitions, "file_id")
            .withColumn("text", delimited.decode(content, F.col("encoding")))
            .withColumn("first_record", delimited.first_record(F.col("text")))
            .drop("text", *split_columns)
        )
        split_contents_df = (
            lookup(
                splits_df.select("file_id", *split_columns),
                metadata_df,
                "file_id",
                spread="start",
            )
            .repartition(n_partitions, "file_id", "start")
            .withColumn("content", content)
        )
        return FileContents(small_files_df, metadata_df, split_contents_df)

    def _tasks_for(self, n_bytes: int | None) -> int:
        parallelism = self.wanted.sparkSession.sparkContext.defaultParallelism
        n_bytes = n_bytes or 1
        min_tasks = min(parallelism, math.ceil(n_bytes / _MIN_BYTES_PER_TASK))
        return max(min_tasks, math.ceil(n_bytes / BYTES_PER_TASK))
