"""Versioned Parquet storage with atomic multi-table commits.

Each write goes to a new directory under ``<root>/data`` and is invisible until committed. A version
is a small manifest under ``<root>/_versions`` that lists each table's directories and is committed
with a single rename. As a result, readers never see partial changes, failed jobs need no rollback,
earlier versions remain readable, and only the affected partitions are rewritten.
Nothing is ever overwritten or deleted.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cursus.operators.merge import upsert
from cursus.operators.projection import union_by_name
from cursus.runtime.filesystem import FileSystem
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import new_scratch_path

log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. No changes were applied; retry the job."""


class MissingTableError(KeyError):
    """The requested table does not exist in the source."""


@dataclass(frozen=True)
class Part:
    """A Parquet directory or file that belongs to a table."""

    path: str
    # Partition value, if this part contains exactly one partition.
    partition: str | None = None
    # Otherwise, the partition values superseded by later writes.
    retired: Sequence[str] = ()
    # Upsert key, set only on the table's single patch. Its rows override matches in other parts.
    patch_key: Sequence[str] = ()


@dataclass(frozen=True)
class StoredTable:
    """A table defined by a list of parts. Transformations are metadata-only and move no data."""

    schema: StructType
    parts: Sequence[Part] = ()
    partition_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        for part in self.parts:
            if part.patch_key:
                return upsert(
                    self.base().read(spark), self.patch().read(spark), part.patch_key
                )
        scans = defaultdict(list)
        for part in self.parts:
            is_partitioned = self.partition_by and part.partition is not None
            base_path = part.path.rpartition("/")[0] if is_partitioned else None
            scans[base_path, tuple(part.retired)].append(part.path)
        if not scans:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema
            )
            return spark.range(0).select(*null_columns).limit(0)
        return union_by_name(
            self._scan(spark, paths, *scan) for scan, paths in scans.items()
        )

    def base(self) -> Self:
        """Return the table without its patch."""
        return replace(self, parts=[part for part in self.parts if not part.patch_key])

    def patch(self) -> Self:
        """Return the patch as a standalone table."""
        return replace(
            self, parts=[replace(p, patch_key=()) for p in self.parts if p.patch_key]
        )

    def patched(self, rows: Self, key: Sequence[str]) -> Self:
        """Return the base table with the single part of ``rows`` as its patch."""
        (part,) = rows.parts
        return replace(
            self, parts=[*self.base().parts, replace(part, patch_key=list(key))]
        )

    def only(self, partitions: Iterable[object]) -> Self:
        """Return the table pruned to the parts for the given partitions."""
        selected = {str(value) for value in partitions}
        return replace(
            self, parts=[part for part in self.parts if part.partition in selected]
        )

    def without(self, other: Self) -> Self:
        """Return the table without the parts it shares with ``other``."""
        other_paths = {part.path for part in other.parts}
        return replace(
            self, parts=[part for part in self.parts if part.path not in other_paths]
        )

    def append(self, rows: Self) -> Self:
        """Return the table with the parts of ``rows`` appended."""
        column = (
            rows.partition_by
            if rows.partition_by in self.schema.names
            else self.partition_by
        )
        return replace(self, parts=[*self.parts, *rows.parts], partition_by=column)

    def replace_partitions(self, values: Iterable[object], rows: Self) -> Self:
        """Return the table with the given partitions replaced by ``rows``."""
        replaced = {str(value) for value in values}
        retained_parts = [
            (
                part
                if part.partition
                else replace(part, retired=sorted(replaced.union(part.retired)))
            )
            for part in self.parts
            if part.partition not in replaced
        ]
        return replace(self, parts=retained_parts).append(rows)

    def _scan(
        self,
        spark: SparkSession,
        paths: list[str],
        base_path: str | None,
        retired: Sequence[str],
    ) -> DataFrame:
        reader = spark.read.schema(self.schema)
        if base_path:
            return (
                reader.option("basePath", base_path)
                .parquet(*paths)
                .select(*self.schema.names)
            )
        df = reader.parquet(*paths)
        if not retired:
            return df
        data_type = self.schema[self.partition_by].dataType
        excluded_values = [F.lit(value).cast(data_type) for value in retired]
        return df.filter(~F.col(self.partition_by).isin(excluded_values))


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """An immutable view of a set of tables that maps table names to DataFrames."""

    spark: SparkSession
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    version: int = 0
    # Counters committed atomically with the data, such as a stream's last batch ID.
    marks: Mapping[str, int] = field(default_factory=dict)
    # Commit metadata supplied by the writer.
    note: Mapping[str, object] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTableError(
                f"there is no table {name}, only {', '.join(self.tables)}"
            )
        return self.tables[name].read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


class Store:
    """A versioned table store. ``root`` defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._is_unnamed = not root
        root = str(root or new_scratch_path(spark, "store"))
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)

    def latest_version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, which allows binary search."""
        low, high = 0, 1
        while self._files.exists(self._manifest(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, defaulting to the latest. Version 0 has no tables."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark)
        manifest = json.loads(self._files.read_text(self._manifest(version)))
        tables = {
            name: self._decode(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, tables, version, manifest["marks"], manifest["note"]
        )

    def blank(self) -> Snapshot:
        """Return an empty base for a commit that drops all tables and resets all streams."""
        version = self.latest_version()
        return Snapshot(self.spark, version=version, marks={"discarded_up_to": version})

    def stream_folder(self, name: str) -> str:
        """Return the working directory for a stream that writes to this store."""
        return f"{self.root}/streams/{self.snapshot().marks.get('discarded_up_to', 0)}/{name}"

    def write(
        self, rows: DataFrame, partition_by: str | None = None, **options
    ) -> StoredTable:
        """Write rows to a new data directory. They are invisible to readers until committed."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        writer = rows.write.options(**options)
        if partition_by is None:
            writer.parquet(folder)
            return StoredTable(rows.schema, [Part(folder)])
        writer.partitionBy(partition_by).parquet(folder)
        prefix = f"{partition_by}="
        parts = [
            Part(f"{folder}/{child}", child.removeprefix(prefix))
            for child in self._files.children(folder)
            if child.startswith(prefix)
        ]
        return StoredTable(rows.schema, parts, partition_by)

    def write_all(
        self,
        frames: Mapping[str, DataFrame],
        partition_by: Mapping[str, str | None] | None = None,
        **options,
    ) -> dict[str, StoredTable]:
        """Write several tables concurrently with :meth:`write`."""
        partition_cols = partition_by or {}
        writes = (
            partial(self.write, frames[n], partition_cols.get(n), **options)
            for n in frames
        )
        return dict(zip(frames, run_concurrently(self.spark, *writes), strict=True))

    def commit(
        self,
        base: Snapshot,
        changes: Mapping[str, StoredTable],
        marks: Mapping[str, int] | None = None,
        **note: object,
    ) -> Snapshot:
        """Commit ``changes`` on top of ``base`` as the next version. Fail if ``base`` is stale."""
        tables = {**base.tables, **changes}
        marks = {**base.marks, **(marks or {})}
        version = base.version + 1
        commit_id = uuid.uuid4().hex
        entries = {name: self._encode(table) for name, table in tables.items()}
        payload = json.dumps(
            {"id": commit_id, "note": note, "marks": marks, "tables": entries}
        )
        staging_dir = f"{self.root}/_versions/draft-{commit_id}"
        self._files.create_text(f"{staging_dir}/manifest.json", payload)
        # Renaming a directory onto an existing one does not replace it, so the first writer wins.
        manifest_path = self._manifest(version)
        if not self._files.exists(manifest_path):
            self._files.rename(staging_dir, manifest_path.rpartition("/")[0])
        if self._files.read_text(manifest_path) != payload:
            raise ConcurrentCommitError(f"{self.root} already has a version {version}")
        # Warn on the first commit to an auto-generated root so that users can locate the store.
        level = logging.WARNING if self._is_unnamed and version == 1 else logging.INFO
        log.log(level, "committed version %d of %s", version, self.root)
        return Snapshot(self.spark, tables, version, marks, note)

    def publish(
        self,
        frames: Mapping[str, DataFrame],
        partition_by: Mapping[str, str | None] | None = None,
    ) -> Snapshot:
        """Atomically replace the given tables."""
        return self.publish_written(self.write_all(frames, partition_by))

    def publish_written(self, written: Mapping[str, StoredTable]) -> Snapshot:
        """Publish tables that have already been written. See :meth:`publish`."""
        # These tables do not depend on the store's state, so commit conflicts are safe to retry.
        while True:
            with suppress(ConcurrentCommitError):
                return self.commit(self.snapshot(), written, action="publish")

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data directories unreferenced by the last ``keep_versions`` versions, for cleanup.

        Uncommitted writes are also unreferenced, so call this only when no job is writing.
        """
        latest = self.latest_version()
        retained = map(
            self.snapshot, range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        data_dir = f"{self.root}/data/"
        referenced = {
            part.path.removeprefix(data_dir).partition("/")[0]
            for snapshot in retained
            for table in snapshot.tables.values()
            for part in table.parts
        }
        existing = (
            self._files.children(data_dir) if self._files.exists(data_dir) else []
        )
        return [data_dir + name for name in existing if name not in referenced]

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}/manifest.json"

    def _encode(self, table: StoredTable) -> dict[str, object]:
        # Paths under the root are stored as relative paths so the store can be copied or moved.
        parts = [
            replace(p, path=p.path.removeprefix(f"{self.root}/")) for p in table.parts
        ]
        return asdict(replace(table, schema=table.schema.jsonValue(), parts=parts))

    def _decode(self, entry: dict) -> StoredTable:
        parts = [
            Part(
                part["path"],
                part["partition"],
                part["retired"],
                part.get("patch_key", ()),
            )
            for part in entry["parts"]
        ]
        if entry.get("revision_key"):
            raise ValueError(
                f"{self.root} was streamed by version 0.1; stream into a new store"
            )
        parts = [
            p if ":/" in p.path else replace(p, path=f"{self.root}/{p.path}")
            for p in parts
        ]
        return StoredTable(
            StructType.fromJson(entry["schema"]), parts, entry["partition_by"]
        )
