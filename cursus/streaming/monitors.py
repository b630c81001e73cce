"""Running counts over the admission feed.

Spark keeps the counts in streaming state and emits only the updated groups in each micro-batch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cursus.model.feeds import ADMISSIONS
from cursus.plans import admission_rows
from cursus.runtime.scratch import materialize
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Source, open_tables
from cursus.streaming import sink
from cursus.streaming.replay import DEFAULT_BATCHES, replay

_SECONDS_PER_DAY = 86_400


def start_feed_monitor(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_day``: row and error counts by UTC publication date and file year."""
    # Use days since the epoch so the date does not depend on the session time zone.
    epoch_days = F.floor(F.unix_seconds("published_at") / _SECONDS_PER_DAY).cast("int")
    verdict = F.col("verdict")
    counts_df = (
        admission_rows.triage(feed)
        .groupBy(F.date_from_unix_date(epoch_days).alias("day"), "file_year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(verdict == "filtered").alias("n_bad_code"),
            F.count_if(verdict == "rejected").alias("n_invalid"),
            F.count_if(verdict == "accepted").alias("n_valid"),
        )
    )

    def process_batch(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> Mapping[str, StoredTable]:
        return sink.upserted(
            store, snapshot, "feed_day", materialize(batch_df), ["day", "file_year"]
        )

    return sink.start(
        counts_df,
        store,
        "feed_monitor",
        process_batch,
        output_mode="update",
        every=every,
    )


def stream_feed_monitor(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the admission feed and return daily counts of rows, bad codes and invalid rows."""
    store = Store(spark, output)
    feed = replay(open_tables(spark, source), ADMISSIONS, store, batches)
    return sink.await_and_compact(start_feed_monitor(feed, store), store)["feed_day"]


def start_new_institutions(
    feed: DataFrame, institutions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``new_institution``: codes that appear in the feed but not in ``institutions``."""
    code_stats_df = (
        admission_rows.kept(feed)
        .groupBy("code")
        .agg(
            F.min(F.struct("file_year", "row_id", "name")).alias("first_row"),
            F.min("published_at").alias("first_published_at"),
            F.count("*").alias("n_rows"),
        )
        .select(
            "code",
            "first_row.name",
            F.col("first_row.row_id").alias("first_row_id"),
            "first_published_at",
            "n_rows",
        )
    )

    def process_batch(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> Mapping[str, StoredTable]:
        # Join after aggregating to avoid skew: even a large institution is a single row here.
        unmatched_df = materialize(batch_df).join(
            institutions.select("code"), "code", "left_anti"
        )
        return sink.upserted(store, snapshot, "new_institution", unmatched_df, ["code"])

    return sink.start(
        code_stats_df,
        store,
        "new_institutions",
        process_batch,
        output_mode="update",
        every=every,
    )


def stream_new_institutions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the admission feed and return the institution codes missing from the warehouse."""
    tables = open_tables(spark, source)
    store = Store(spark, output)
    feed = replay(tables, ADMISSIONS, store, batches)
    query = start_new_institutions(feed, tables["institution"], store)
    return sink.await_and_compact(query, store)["new_institution"]
