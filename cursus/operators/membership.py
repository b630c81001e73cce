"""Membership and equality checks that avoid shuffling the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.operators.projection import union_by_name


def add_membership_flag(
    df: DataFrame, members: DataFrame, key: Column, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true when the row's integer ``key`` exists in ``members``.

    Member keys are broadcast as exact bitmaps, so they must come from a bounded range. This uses
    at most one bit per value in the range, regardless of the number of members.
    """
    bucket = F.bitmap_bucket_number(key)
    position = F.bitmap_bit_position(key)
    bitmaps = members.groupBy(bucket.alias("_bucket")).agg(
        F.bitmap_construct_agg(position).alias("_bitmap")
    )
    byte = F.substr("_bitmap", F.shiftright(position, 3) + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8)
    return (
        df.withColumn("_bucket", bucket)
        .join(F.broadcast(bitmaps), "_bucket", "left")
        .withColumn(flag_column, bit.eqNullSafe(1))
        .drop("_bucket", "_bitmap")
    )


def find_equal_groups(left: DataFrame, right: DataFrame, by: str) -> set[object]:
    """Return the values of ``by`` for which both DataFrames contain the same rows.

    Groups are compared by row count and by sums over 128 bits of each row's SHA-256. The summaries
    are collected to the driver, so ``by`` must have low cardinality.
    """
    checksum = F.sha2(F.to_json(F.struct(*left.columns)), 256)
    hash_parts = [
        F.conv(F.substring("_sum", start, 16), 16, 10).cast("decimal(28,0)")
        for start in (1, 17)
    ]
    summaries = union_by_name(
        df.select(by, checksum.alias("_sum"))
        .groupBy(by)
        .agg(F.count("*"), *map(F.sum, hash_parts))
        for df in (left, right)
    ).collect()
    return {summary[by] for summary in summaries if summaries.count(summary) == 2}
