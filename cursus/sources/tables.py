"""Helpers for loading a query's input tables."""

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cursus.model.feeds import INPUT_SCHEMAS
from cursus.model.tables import WAREHOUSE_TABLES
from cursus.runtime.filesystem import FileSystem
from cursus.sources.store import Part, Store, StoredTable

Tables = Mapping[str, DataFrame]
Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a source's tables, keyed by name.

    ``source`` can be a store root (pinned to its latest version), a directory with one
    ``<table>.parquet`` per table, a directory that is both, or a mapping of already open tables.
    """
    if isinstance(source, Mapping):
        return source
    store = Store(spark, os.fspath(source))
    snapshot = store.snapshot()
    return replace(
        snapshot,
        tables={**_discover_folder_tables(spark, store.root), **snapshot.tables},
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so the optimizer knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _discover_folder_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"there are no tables at {folder}")
    table_specs = {name: (schema, None) for name, schema in INPUT_SCHEMAS.items()}
    table_specs |= {
        name: (t.schema, t.partition_by) for name, t in WAREHOUSE_TABLES.items()
    }
    return {
        name: StoredTable(schema, [Part(path)], partition_by)
        for name, (schema, partition_by) in table_specs.items()
        if fs.exists(path := f"{folder}/{name}.parquet")
    }
