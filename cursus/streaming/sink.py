"""Streaming sink that commits each micro-batch to a store exactly once.

Upserts are resolved at write time and merged into the table's patch, which stays small relative to
the base table. The patch is compacted into the base once it grows or the stream catches up.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cursus.operators.joins import fits_broadcast, estimate_size_in_bytes
from cursus.operators.merge import upsert
from cursus.runtime.scratch import intermediate_scope
from cursus.sources.store import Snapshot, Store, StoredTable

# Takes a micro-batch and the preceding snapshot, writes its output, and returns the changed tables.
BatchHandler = Callable[[DataFrame, Snapshot], Mapping[str, StoredTable]]

MAX_PATCH_SHARE = 0.05


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: BatchHandler,
    *,
    output_mode: str = "append",
    every: str | None = None,
    marks: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Start a query that stops once caught up or, if ``every`` is set, triggers at that interval.

    Table changes and the batch ID are committed atomically. On restart, Spark resumes from its
    checkpoint in the store and may replay the last batch, which is detected by its ID and skipped.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot()
        if batch_id <= snapshot.marks.get(progress_key, -1):
            # Stateful operators commit their own state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with intermediate_scope(store.spark):
            changes = batch_handler(batch_df, snapshot)
        updated_marks = {**(marks or {}), progress_key: batch_id}
        store.commit(snapshot, changes, updated_marks, action="stream", stream=name)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.stream_folder(name))
        .trigger(**trigger)
        .start()
    )


def await_and_compact(query: StreamingQuery, store: Store) -> Snapshot:
    """Wait for the query to terminate, then compact patched tables to avoid merge-on-read."""
    query.awaitTermination()
    snapshot = store.snapshot()
    compacted = {
        name: _compact_table(store, t)
        for name, t in snapshot.tables.items()
        if t.patch().parts
    }
    return (
        store.commit(snapshot, compacted, action="fold patches")
        if compacted
        else snapshot
    )


def append_to_tables(
    state: Snapshot, written: Mapping[str, StoredTable]
) -> dict[str, StoredTable]:
    """Return the target tables with the written rows appended, creating any that do not exist."""
    return {
        name: state.tables[name].append(rows) if name in state else rows
        for name, rows in written.items()
    }


def upserted(
    store: Store, state: Snapshot, name: str, rows: DataFrame, key: Sequence[str]
) -> dict[str, StoredTable]:
    """Return the named table with ``rows`` upserted. ``rows`` must be unique on ``key``."""
    if name not in state:
        return {name: store.write(rows)}
    table = state.tables[name]
    patch = store.write(upsert(table.patch().read(store.spark), rows, key))
    table = table.patched(patch, key)
    patch_df = patch.read(store.spark)
    base_df = table.base().read(store.spark)
    if fits_broadcast(patch_df) or estimate_size_in_bytes(
        patch_df
    ) <= MAX_PATCH_SHARE * estimate_size_in_bytes(base_df):
        return {name: table}
    return {name: _compact_table(store, table)}


def _compact_table(store: Store, table: StoredTable) -> StoredTable:
    """Merge the patch into the base table, rewriting only the affected partitions."""
    df = table.read(store.spark)
    partition_col = table.partition_by
    if partition_col is None:
        return replace(table, parts=store.write(df).parts)
    partitions_df = table.patch().read(store.spark).select(partition_col).distinct()
    affected_partitions = [row[partition_col] for row in partitions_df.collect()]
    written = store.write(
        df.filter(F.col(partition_col).isin(affected_partitions)), partition_col
    )
    return table.base().replace_partitions(affected_partitions, written)
