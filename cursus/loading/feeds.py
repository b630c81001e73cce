"""Read feed input from tables or files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.model.feeds import Feed
from cursus.runtime.parallel import repartition_if_small
from cursus.runtime.scratch import materialize
from cursus.sources.files import FeedFiles
from cursus.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Sort keys for arrival order within a source. ``file_id`` is null for rows read from a table.
ARRIVAL_ORDER: Sequence[str] = ("file_id", "row_id")


def feed_rows(
    spark: SparkSession,
    source: Source | FeedFiles,
    feed: Feed,
    position_maps: DataFrame | None = None,
) -> DataFrame | None:
    """Return a feed's raw rows with :data:`ARRIVAL_ORDER` columns, or ``None`` if it is missing."""
    if isinstance(source, FeedFiles):
        # Join strategy depends on size, which is only known for the selected cells once written.
        return materialize(
            source.staged(feed, position_maps).withColumnRenamed("row_no", "row_id")
        )
    tables = open_tables(spark, source)
    if feed.table not in tables:
        log.warning("skipping %s, which is absent", feed.table)
        return None
    return add_arrival_columns(repartition_if_small(tables[feed.table], "row_id"))


def add_arrival_columns(df: DataFrame) -> DataFrame:
    """Add a null ``file_id`` so that table input has all :data:`ARRIVAL_ORDER` columns."""
    return df.withColumn("file_id", F.lit(None).cast("bigint"))
