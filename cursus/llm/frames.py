"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cursus.operators.joins import make_unique_column_name
from cursus.runtime.scratch import materialize_with_metrics

BLOOM_FILTER_WORDS = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the first row for each id, ordered by ``content_column`` with nulls first.

    All rows with a null id are kept. Only the ids are shuffled unless duplicates are found.
    """
    counts_df = (
        df.filter(F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .count()
    )
    if counts_df.filter("count > 1").count() == 0:
        return df
    row_struct = F.struct("*")
    row_column = make_unique_column_name("chosen", df)
    sort_key = F.struct(content_column, row_struct.cast("string"))
    grouped_by_id = df.filter(F.col(id_column).isNotNull()).groupBy(id_column)
    return (
        grouped_by_id.agg(F.min_by(row_struct, sort_key).alias(row_column))
        .select(f"{row_column}.*")
        .union(df.filter(F.col(id_column).isNull()))
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    ``keys_df`` must have exactly one column. Pre-filtering wide rows before a selective join avoids
    shuffling most of them. The Bloom filter has at most ``BLOOM_FILTER_WORDS`` 64-bit words, so it
    can be broadcast for any number of keys. Beyond a few tens of millions of keys, the only effect
    is that more false positives reach the join.
    """

    def compute_index_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (32, 40, 48)
        )
        bits = (F.call_function("shiftleft", one, position) for position in positions)
        return F.pmod(hashed, BLOOM_FILTER_WORDS), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    index_column, bits_column = (
        make_unique_column_name(name, df) for name in ("word", "bits")
    )
    build_index, build_mask = compute_index_and_mask(F.col(*keys_df.columns))
    bloom_df = keys_df.groupBy(build_index.alias(index_column)).agg(
        F.bit_or(build_mask).alias(bits_column)
    )
    probe_index, probe_mask = compute_index_and_mask(key)
    joined_df = df.join(
        F.broadcast(bloom_df), probe_index == F.col(index_column), "left"
    )
    may_match = F.col(bits_column).isNotNull() & (
        F.col(bits_column).bitwiseAND(probe_mask) == probe_mask
    )
    return joined_df.filter(may_match).drop(
        index_column, bits_column
    ), joined_df.filter(~may_match).drop(index_column, bits_column)


def with_exclusive_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_column`` over the preceding rows in each group.

    Rows are range-partitioned by the sort order, so large groups are spread across many tasks.
    Each partition computes a local running total and adds the totals of preceding partitions.
    Group keys must be non-null, and ``order_by`` must be unique within each group.
    """
    partitioned_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        ),
        last_range=F.max("range"),
    )
    partition_keys = [*group_by, "range"]
    local_total = F.sum(value_column).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    ) - F.col(value_column)
    if not metrics["last_range"]:
        return partitioned_df.withColumn("total_before", local_total).drop("range")
    # This aggregate has at most one row per group per shuffle partition.
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(value_column).alias("total")
    )
    offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("range")
    ) - F.col("total")
    return (
        partitioned_df.join(
            totals_df.select(*partition_keys, offset.alias("total_before")),
            partition_keys,
        )
        .withColumn("total_before", F.col("total_before") + local_total)
        .drop("range")
    )
