"""Database-style constraint checks, implemented as DataFrame operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.functions.numbers import parse_decimal
from cursus.model.tables import Field
from cursus.operators.projection import transform_columns, evaluated_once


def cast_and_validate_measures(
    df: DataFrame, fields: Sequence[Field], *normalizers: Callable[[Column], Column]
) -> DataFrame:
    """Cast string columns to their field types and flag out-of-range values.

    ``normalizers`` convert each value to plain numeric notation. A measure is rounded, then checked
    against its bounds; if it fails, it is set to null and listed in ``reasons``. Non-numeric text
    becomes null and passes validation. ``reasons`` is null for a valid row.
    """
    fields = sorted(fields, key=lambda field: field.name)
    scales = [field.places for field in fields]

    def parse_with_scale(value: Column, index: Column) -> Column:
        scale = F.get(F.lit(scales), index)
        return F.coalesce(
            *(F.when(scale == n, parse_decimal(value, n)) for n in set(scales))
        )

    rounded = transform_columns(
        df, [field.name for field in fields], *normalizers, parse_with_scale
    )
    in_bounds = {f.name: F.col(f.name).between(*f.bounds) for f in fields}
    failures = F.concat_ws(",", *(F.when(~in_bounds[f.name], f.name) for f in fields))
    return evaluated_once(
        rounded, "reasons", F.nullif(failures, F.lit(""))
    ).withColumns(
        {
            f.name: F.when(in_bounds[f.name], F.col(f.name).cast(f.data_type))
            for f in fields
        }
    )


def build_violation_conditions(field: Field) -> dict[str, Column]:
    """Map each of a field's constraints to a condition that is true when it is violated."""
    value = F.col(field.name)
    conditions = {}
    if field.required:
        conditions["required"] = value.isNull()
    if field.bounds:
        conditions["bounds"] = ~value.between(*field.bounds)
    if field.max_length:
        conditions["max_length"] = F.length(value) > field.max_length
    if field.allowed:
        conditions["allowed"] = ~value.isin(*field.allowed)
    return conditions


def count_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicate keys, returning ``(repeated_key, has_null, n_keys, n_rows)``.

    Each duplicate key gets its own row, serialized as JSON. Unique keys are aggregated into one
    summary row, and keys containing a null into another.
    """
    has_null = F.array_contains(F.array(*(F.isnull(column) for column in key)), True)
    duplicate_key = F.when((F.col("count") > 1) & ~has_null, F.to_json(F.struct(*key)))
    return (
        df.groupBy(*key)
        .count()
        .groupBy(duplicate_key.alias("repeated_key"), has_null.alias("has_null"))
        .agg(F.count("*").alias("n_keys"), F.sum("count").alias("n_rows"))
    )


def count_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Count orphaned foreign keys, ignoring nulls, and return ``(orphan_value, n_rows)``.

    Each value missing from ``parent_key`` gets its own row, cast to string. All matched values are
    aggregated into one row with a null ``orphan_value``.
    """
    key_counts = (
        child.groupBy(F.col(foreign_key).alias("value"))
        .count()
        .filter(F.isnotnull("value"))
    )
    parent_values = parent.select(F.col(parent_key).alias("known")).distinct()
    orphan_value = F.when(F.isnull("known"), F.col("value").cast("string"))
    return (
        key_counts.join(parent_values, F.col("value") == F.col("known"), "left")
        .groupBy(orphan_value.alias("orphan_value"))
        .agg(F.sum("count").alias("n_rows"))
    )
