"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. Here values are
counted first, and the histogram is range-partitioned. Each partition's cumulative weight is offset
by the totals of the preceding partitions, so a large group can span as many tasks as needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cursus.runtime.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(histogram: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per group.

    ``histogram`` has the grouping columns, ``value``, and the value's row count as ``weight``.
    Null values are not counted, but an all-null group still appears in the result.
    """
    n, value = F.max("total_weight"), F.col("value")
    sum_squares = F.sum(F.col("weight") * F.pow(value - F.col("group_mean"), 2))
    stddev = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sqrt(sum_squares / (n - 1))
    )
    return (
        _add_cumulative_weights(histogram, group_by)
        .groupBy(*group_by)
        .agg(
            n.alias("n_values"),
            F.max("group_mean").alias("mean"),
            F.when(n > 1, stddev).alias("stddev"),
            F.min(value).alias("min_value"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def weighted_quartiles(
    histogram: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute weighted quartiles per group.

    Each is the smallest ``value`` whose cumulative ``weight`` reaches that fraction of the total.
    ``extra_aggs`` are additional aggregates over the histogram's rows.
    """
    quartiles = (
        _min_value_where(
            F.col("weight_so_far") >= F.col("total_weight") * quantile
        ).alias(name)
        for name, quantile in QUARTILES.items()
    )
    return (
        _add_cumulative_weights(histogram, group_by)
        .groupBy(*group_by)
        .agg(*extra_aggs, *quartiles)
    )


def _add_cumulative_weights(histogram: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add the cumulative ``weight_so_far``, and the group's ``total_weight`` and ``group_mean``."""
    partitioned = materialize(
        histogram.withColumn(
            "weight", F.when(F.isnull("value"), 0).otherwise(F.col("weight"))
        )
        .repartitionByRange(*group_by, "value")
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*group_by)
    total_weight = F.sum("_weight").over(group_window)
    weight_offset = F.sum("_weight").over(group_window.orderBy("_range")) - F.col(
        "_weight"
    )
    partition_totals = (
        partitioned.groupBy(*group_by, "_range")
        .agg(
            F.sum("weight").alias("_weight"),
            F.sum(F.col("weight") * F.col("value").cast("double")).alias("_sum"),
        )
        .select(
            *group_by,
            "_range",
            weight_offset.alias("_weight_below"),
            total_weight.alias("total_weight"),
            F.try_divide(F.sum("_sum").over(group_window), total_weight).alias(
                "group_mean"
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(partition_totals, [*group_by, "_range"]).withColumn(
        "weight_so_far",
        F.col("_weight_below") + F.sum("weight").over(cumulative_window),
    )


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))


def _interpolate_quantile(quantile: float) -> Column:
    index = (F.col("total_weight") - 1) * quantile
    lower = _min_value_where(F.col("weight_so_far") > F.floor(index))
    upper = _min_value_where(F.col("weight_so_far") > F.ceil(index))
    return lower + (upper - lower) * F.max(index - F.floor(index))
