"""Deduplication and upserts that rely on explicit ordering columns, not on execution order."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.operators.joins import make_unique_column_name
from cursus.operators.membership import add_membership_flag

# 32 MiB at one bit per key.
MAX_BITMAP_KEYS = 2**28


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``.

    Uses an aggregate instead of a window so each task reduces a hot key to one row before the
    shuffle.
    """
    return _deduplicate_by_key(F.min_by, df, key, order_by)


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Nulls sort lowest."""
    return _deduplicate_by_key(F.max_by, df, key, order_by)


def get_new_records(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each key not already in ``stored`` (insert-if-absent)."""
    return keep_first(incoming, key, order_by).join(
        stored.select(*key), list(key), "left_anti"
    )


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``stored`` merged with ``updates``, which must have at most one row per key.

    An update overwrites every column it contains, even with null. Other columns keep their
    stored value, and are null in inserted rows.
    """
    key = list(key)
    if set(updates.columns) == set(stored.columns):
        # An anti join can broadcast a small batch, which avoids shuffling the stored table.
        unchanged = stored.join(updates.select(*key), key, "left_anti")
        return unchanged.unionByName(updates).select(*stored.columns)
    update_columns = [column for column in updates.columns if column not in key]
    merged = stored.join(
        updates.select(*key, F.struct(*update_columns).alias("_update")), key, "full"
    )
    current = F.coalesce("_update", F.struct(*update_columns))
    return merged.withColumns(
        {column: current[column] for column in update_columns}
    ).drop("_update")


def upsert_by_integer_key(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run :func:`upsert` optimised for integer key columns, such as a sequential id and a year.

    The updated keys are broadcast as an exact bitmap, so neither table's rows are shuffled. Falls
    back to a join if the stored keys span more than :data:`MAX_BITMAP_KEYS` values.
    """
    bounds = stored.agg(*(F.array(F.min(name), F.max(name)) for name in key)).first()
    range_sizes = [math.inf if low is None else high - low + 1 for low, high in bounds]
    if math.prod(range_sizes) > MAX_BITMAP_KEYS or set(updates.columns) != set(
        stored.columns
    ):
        return upsert(stored, updates, key)
    in_range_updates, key_index = updates, F.lit(0)
    for name, (low, high), size in zip(key, bounds, range_sizes, strict=True):
        in_range_updates = in_range_updates.filter(F.col(name).between(low, high))
        key_index = key_index * size + (F.col(name).cast("bigint") - low)
    replaced_flag = make_unique_column_name("replaced", stored)
    unchanged = add_membership_flag(
        stored, in_range_updates, key_index + 1, replaced_flag
    ).filter(~F.col(replaced_flag))
    return unchanged.select(*stored.columns).unionByName(updates)


def filter_newer_than_stored(
    df: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is new or whose ``order_by`` is higher than the stored row's.

    ``df`` must have one row per key.
    """
    matched = stored.join(df.select(*key), list(key), "left_semi")
    stored_versions = matched.select(*key, F.struct(*order_by).alias("_stored"))
    is_newer = F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
    return (
        df.join(stored_versions, list(key), "left").filter(is_newer).select(*df.columns)
    )


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_kept")
    )
    return deduplicated.select(
        *(name if name in key else f"_kept.{name}" for name in df.columns)
    )
