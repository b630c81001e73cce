"""Row-level operators: filters, classification, column renaming and unions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.model.rules import KeywordRules


def evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    repeats expensive parsing for every reference. A generator blocks this predicate pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def unpack_array(rows: DataFrame, values: Column, columns: Sequence[str]) -> DataFrame:
    """Unpack an array into ``columns``, evaluating the array only once."""
    elements = {name: F.get("_values", index) for index, name in enumerate(columns)}
    return evaluated_once(rows, "_values", values).withColumns(elements).drop("_values")


def transform_columns(
    rows: DataFrame, columns: Sequence[str], *transforms: Callable[..., Column]
) -> DataFrame:
    """Apply ``transforms`` to columns of the same type; each may also take the column's index.

    One lambda over an array keeps the plan small. Repeating a long expression per column would
    compile to a method that is too large for the JVM to optimise, and run three times slower.
    """
    return unpack_array(
        rows, reduce(F.transform, transforms, F.array(*columns)), columns
    )


def classify(rows: DataFrame, **targets: KeywordRules) -> DataFrame:
    """Add one column per keyword argument with the first matching rule's label, or the default."""
    lowercase_columns = {
        column: f"_lower_{column}"
        for rules in targets.values()
        for column in rules.columns
    }

    def build_label(rules: KeywordRules) -> Column:
        cases = []
        for label, keywords in rules.rules:
            conditions = (
                F.contains(lowercase_columns[column], F.lit(keyword.lower()))
                for column in keywords
                for keyword in keywords[column]
            )
            cases.append(F.when(reduce(or_, conditions), label))
        return F.coalesce(*cases, F.lit(rules.default))

    return (
        rows.withColumns(
            {alias: F.lower(column) for column, alias in lowercase_columns.items()}
        )
        .withColumns({target: build_label(rules) for target, rules in targets.items()})
        .drop(*lowercase_columns.values())
    )


def filter_reliable(
    rows: DataFrame,
    size_column: str,
    min_size: int,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Keep rows with a sample size of at least ``min_size`` and non-null ``required_columns``."""
    filtered = rows.filter(F.col(size_column) >= min_size)
    return reduce(
        lambda df, column: df.filter(F.isnotnull(column)), required_columns, filtered
    )


def drop_placeholder_rows(rows: DataFrame, **placeholders: str) -> DataFrame:
    """Drop rows in which any of the given columns is null or equals its placeholder."""
    for column, placeholder in placeholders.items():
        rows = rows.filter(F.col(column) != placeholder)
    return rows


def apply_optional_filters(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply equality filters, skipping any whose value is ``None`` or an empty string."""
    for column, value in filters.items():
        if value not in (None, ""):
            rows = rows.filter(F.col(column) == value)
    return rows


def filter_selected_values(
    rows: DataFrame, column: str, selected: Sequence[str] | None, default_count: int
) -> DataFrame:
    """Keep rows whose ``column`` value is in ``selected``.

    If ``selected`` is ``None``, use the first ``default_count`` distinct values in sort order.
    """
    if selected is not None:
        return rows.filter(F.col(column).isin(*selected))
    default_values = rows.select(column).distinct().orderBy(column).limit(default_count)
    return rows.join(F.broadcast(default_values), column, "left_semi")


def select_with_display_names(
    rows: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Select and rename the columns in ``display_names``."""
    return rows.select(*display_names).toDF(*display_names.values())


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast every decimal column to double, which reporting tools handle better."""
    decimal_columns = [
        name for name, data_type in rows.dtypes if data_type.startswith("decimal")
    ]
    return rows.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
