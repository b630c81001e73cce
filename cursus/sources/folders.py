"""List, read and write files by exact name on the executors.

Spark's file sources skip names starting with ``_`` or ``.``, treat brackets as glob patterns, drop
empty files and keep the full listing in memory. This module represents each file as a DataFrame
row containing its name instead.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTES_PER_BATCH = 8 * 2**20
_LISTING_SCHEMA = "name string, n_bytes bigint"


@dataclass(frozen=True)
class Folder:
    """A folder on an Arrow-supported file system. ``location`` includes the URI scheme."""

    location: str

    def connect(self) -> fs.FileSystem:
        """Return an Arrow file system rooted at this folder."""
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        uri = quote(re.sub("^s3a:", "s3:", self.location), safe=":/@")
        filesystem, root = fs.FileSystem.from_uri(uri)
        return fs.SubTreeFileSystem(root, filesystem)

    def listing(self, spark: SparkSession) -> DataFrame:
        """List every file's relative ``name`` and ``n_bytes``, scanning subfolders in parallel."""

        def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
            def list_folders(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                filesystem = self.connect()
                for batch in batches:
                    yield batch.filter(batch["n_bytes"].is_valid())
                    for name in (
                        batch["name"].filter(batch["n_bytes"].is_null()).to_pylist()
                    ):
                        infos = filesystem.get_file_info(
                            fs.FileSelector(name, recursive=recursive)
                        )
                        rows = [
                            {"name": info.path, "n_bytes": info.size} for info in infos
                        ]
                        yield pa.RecordBatch.from_pylist(rows, batch.schema)

            return entries_df.mapInArrow(list_folders, _LISTING_SCHEMA)

        root_df = spark.range(1, numPartitions=1).selectExpr(
            "'' name", "bigint(null) n_bytes"
        )
        parallelism = spark.sparkContext.defaultParallelism
        top_level_df = expand_folders(root_df, recursive=False).repartition(
            parallelism, "name"
        )
        return expand_folders(top_level_df, recursive=True).filter(
            F.isnotnull("n_bytes")
        )

    def size(self, name: Column | str) -> Column:
        """Return the named file's size in bytes, or null if it is not in the folder."""

        def get_file_sizes(names: pa.Array) -> pa.Array:
            paths = names.to_pylist()
            safe_paths = list(filter(_is_safe_relative_path, paths))
            infos = dict(
                zip(safe_paths, self.connect().get_file_info(safe_paths), strict=True)
            )
            return pa.array(
                (infos[p].size if p in infos else None for p in paths), pa.int64()
            )

        return F.arrow_udf(get_file_sizes, "bigint")(name)

    def content(
        self, name: str, start: Column, size_col: str, *, required: bool
    ) -> Column:
        """Read a byte range. Missing or inaccessible files return null unless ``required``."""

        def read_range(
            filesystem: fs.FileSystem, name: str, start: int, size: int | None
        ) -> bytes | None:
            if size is None:
                return None
            try:
                with filesystem.open_input_file(name) as file:
                    return file.read_at(size, start)
            except (FileNotFoundError, PermissionError):
                if required:
                    raise
                return None

        def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            filesystem = self.connect()
            for batch in batches:
                contents, buffered_bytes = [], 0
                for n_read, request in enumerate(batch.to_pylist(), 1):
                    contents.append(read_range(filesystem, *request.values()))
                    buffered_bytes += len(contents[-1] or b"")
                    if buffered_bytes >= _BYTES_PER_BATCH or n_read == len(batch):
                        yield pa.array(contents, pa.binary())
                        contents, buffered_bytes = [], 0

        return F.arrow_udf(read_batches, "binary")(
            F.struct(name, start.alias("start"), size_col)
        )

    def writing(self, df: DataFrame, name: str, content_col: str) -> DataFrame:
        """Return ``df`` without ``content_col``, which is written to files when the plan executes.

        Existing files are not overwritten, so task retries and reruns are idempotent.
        """

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem = self.connect()
            for batch in batches:
                for target, data in zip(
                    batch[name].to_pylist(), batch[content_col], strict=True
                ):
                    if data.is_valid:
                        _write_if_absent(filesystem, target, data.as_buffer())
                yield batch.drop_columns(content_col)

        return df.mapInArrow(write_batches, df.drop(content_col).schema)


def _is_safe_relative_path(name: str | None) -> bool:
    return bool(name) and "\0" not in name and not {"", ".."} & set(name.split("/"))


def _write_if_absent(filesystem: fs.FileSystem, name: str, content: pa.Buffer) -> None:
    if not _is_safe_relative_path(name):
        raise ValueError(f"{name!r} is no path within the folder")
    if filesystem.get_file_info(name).type == fs.FileType.NotFound:
        if "/" in name:
            filesystem.create_dir(name.rpartition("/")[0])
        temp_path = f".{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, name)
