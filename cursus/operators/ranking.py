"""Ranking and top-k operators that never sort an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cursus.operators.joins import lookup

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order. Each task keeps only its local top ``k``."""
    return df.orderBy(*order_by).limit(k)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark limits each group to ``n`` rows per task before the shuffle, as long as ``n`` is within
    ``windowGroupLimitThreshold``. Above that, a first pass over salted groups does the same.
    """

    def keep_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= n
        )

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = keep_top_n(df, *group_by, F.pmod(F.hash(*df.columns), n_salts))
    return keep_top_n(df, *group_by)


def top_k_capped(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    max_per_group: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows overall, with at most ``max_per_group`` from any one group."""
    candidates = top_per_group(df, group_by, order_by, max_per_group, "_position").drop(
        "_position"
    )
    return top_k(candidates, order_by, k)


def rank_by_counting(
    df: DataFrame, group_by: Sequence[str], value_column: str, spread: str
) -> DataFrame:
    """Add ``rank`` by ascending value, with gaps after ties, and the group size ``n_ranked``.

    Each rank is one plus the number of rows with a lower value. It is computed from a histogram, so
    the rows are never sorted or shuffled by group. ``value_column`` must have low cardinality, such
    as the 10,001 possible percentages. ``spread`` is used for salting, as in :func:`lookup`.
    """
    group_window = Window.partitionBy(*group_by)
    ranks = (
        df.groupBy(*group_by, value_column)
        .count()
        .select(
            *group_by,
            value_column,
            (
                F.sum("count").over(group_window.orderBy(value_column))
                - F.col("count")
                + 1
            ).alias("rank"),
            F.sum("count").over(group_window).alias("n_ranked"),
        )
    )
    return lookup(df, ranks, [*group_by, value_column], spread=spread, computed=True)


def add_lag_columns(
    df: DataFrame, series_key: Sequence[str], period_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from each series' previous available period, even across gaps.

    Each series has one row per period, so the window size is bounded by the number of periods.
    """
    window = Window.partitionBy(*series_key).orderBy(period_column)
    return df.withColumns(
        {f"previous_{name}": F.lag(name).over(window) for name in columns}
    )
