"""Consecutive global row numbers, without moving the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cursus.runtime.scratch import materialize_with_metrics

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_INDEX_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add the row number column ``name``, starting at ``after + 1``. ``order_by`` must be unique.

    Rows are range-partitioned, numbered within each partition, then offset by the row counts of
    the preceding partitions. The result does not depend on the partition boundaries.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                name: F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
                + (after + 1),
            }
        )
    )
    numbered, metrics = materialize_with_metrics(
        partitioned, last_range=F.max("_range")
    )
    if not metrics["last_range"]:
        return numbered.drop("_range")
    # One row per shuffle partition.
    offsets = (
        numbered.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias(
                "_offset"
            ),
        )
    )
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_range", "_offset")
    )
