"""Jobs that validate rows against the warehouse constraints and publish the violations."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.model.tables import WAREHOUSE_TABLES
from cursus.operators.constraints import (
    build_violation_conditions,
    count_duplicate_keys,
    count_orphans,
)
from cursus.operators.projection import cast_decimals_to_double, union_by_name
from cursus.plans import admission_rows, survey_rows
from cursus.runtime.scratch import materialize
from cursus.sources.store import Store
from cursus.sources.tables import Source, create_literal_table, open_tables

# Natural keys of the warehouse tables and the raw feeds.
NATURAL_KEYS = {
    **{name: table.key for name, table in WAREHOUSE_TABLES.items()},
    ADMISSIONS.table: ("code", "label", "file_year"),
    SURVEYS.table: ("name", "discipline", "degree", "survey_year", "situation"),
}

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    **{
        f"{table.name}.{field.name}": f"{field.parent}.{field.name}"
        for table in WAREHOUSE_TABLES.values()
        for field in table.fields
        if field.parent
    },
    "admission_feed.file_year": "campaign.year",
    "admission_feed.code": "institution.code",
    "survey_feed.code": "institution.code",
}


def validate_admissions(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Round the measures of each clean admission row and check them against their bounds.

    Publishes ``admission_valid`` and ``admission_invalid``; the latter keeps the raw cells.
    """
    triaged_df = admission_rows.triage(open_tables(spark, source)[ADMISSIONS.table])
    output_cols = (
        "file_year",
        "code",
        *admission_rows.TEXT_COLUMNS,
        *ADMISSIONS.measures,
    )
    validated_df = _publish_valid_and_invalid(
        Store(spark, output), "admission", triaged_df, output_cols
    )
    return cast_decimals_to_double(
        validated_df.select("row_id", "valid", "reasons", *ADMISSIONS.measures)
    )


def validate_surveys(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Round the measures of each clean survey row and check them against their bounds.

    Publishes ``survey_valid`` and ``survey_invalid``; the latter keeps the raw cells.
    """
    triaged_df = survey_rows.triage(open_tables(spark, source)[SURVEYS.table])
    integer_measures = ("respondents", "median_salary")
    measures = (*integer_measures, "employment_rate", "pct_managerial", "pct_full_time")
    output_cols = ("survey_year", "level", "name", "label", *measures)
    validated_df = _publish_valid_and_invalid(
        Store(spark, output), "survey", triaged_df, output_cols
    )
    return cast_decimals_to_double(
        validated_df.select("row_id", "valid", "reasons", *measures)
    )


def validate_unique(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count duplicate natural keys in each table and feed, and publish them as ``repeated_key``."""
    tables = open_tables(spark, source)
    names = [name for name in NATURAL_KEYS if name in tables]
    key_counts = materialize(
        union_by_name(
            count_duplicate_keys(tables[n], NATURAL_KEYS[n]).withColumn(
                "table_name", F.lit(n)
            )
            for n in names
        )
    )
    is_duplicate = F.isnotnull("repeated_key")
    is_non_null = ~F.col("has_null")
    duplicates = key_counts.filter(is_duplicate).select(
        "table_name", "repeated_key", "n_rows"
    )
    Store(spark, output).publish({"repeated_key": duplicates})
    rows_per_key = F.when(is_duplicate, F.col("n_rows")).when(is_non_null, 1)
    summary = key_counts.groupBy("table_name").agg(
        F.sum("n_rows").alias("n_rows"),
        _sum_where(~is_non_null, "n_rows").alias("n_null_keys"),
        _sum_where(is_non_null, "n_keys").alias("n_keys"),
        F.count_if(is_duplicate).alias("n_repeated_keys"),
        F.max(rows_per_key).alias("max_rows"),
    )
    return _fill_missing_groups(summary, "table_name", names)


def validate_references(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count orphaned values for each foreign key, and publish them as ``orphan_value``."""
    tables = open_tables(spark, source)
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.partition(".")[0] in tables]

    def check_foreign_key(fk: str) -> DataFrame:
        (child, child_col), (parent, parent_col) = fk.split("."), FOREIGN_KEYS[
            fk
        ].split(".")
        counts = count_orphans(tables[child], child_col, tables[parent], parent_col)
        return counts.select(F.lit(fk).alias("link"), "*")

    key_counts = materialize(union_by_name(map(check_foreign_key, foreign_keys)))
    is_orphan = F.isnotnull("orphan_value")
    Store(spark, output).publish({"orphan_value": key_counts.filter(is_orphan)})
    summary = key_counts.groupBy("link").agg(
        F.sum("n_rows").alias("n_checked"),
        _sum_where(is_orphan, "n_rows").alias("n_orphans"),
        F.count_if(is_orphan).alias("n_orphan_values"),
    )
    return _fill_missing_groups(summary, "link", foreign_keys)


def validate_constraints(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count violations of each column constraint: not null, range, length and allowed values.

    Parquet enforces none of them, so externally produced tables need this check. The keys of
    the violating rows are published as ``broken_rule``.
    """
    tables = open_tables(spark, source)
    rules = {
        name: {
            f"{name}.{field.name}.{rule}": is_violated
            for field in table.fields
            for rule, is_violated in build_violation_conditions(field).items()
        }
        for name, table in WAREHOUSE_TABLES.items()
    }

    def find_violations(name: str) -> DataFrame:
        violated_rules = F.array(
            *(F.when(is_violated, rule) for rule, is_violated in rules[name].items())
        )
        key = F.to_json(F.struct(*NATURAL_KEYS[name])).alias("key")
        invalid_df = tables[name].filter(reduce(or_, rules[name].values()))
        return invalid_df.select(
            F.explode(F.array_compact(violated_rules)).alias("rule"), key
        )

    published = Store(spark, output).publish(
        {"broken_rule": union_by_name(map(find_violations, rules))}
    )
    summary = published["broken_rule"].groupBy("rule").agg(F.count("*").alias("n_rows"))
    return _fill_missing_groups(
        summary, "rule", [rule for name in rules for rule in rules[name]]
    )


def _publish_valid_and_invalid(
    store: Store, name: str, triaged_df: DataFrame, output_cols: tuple[str, ...]
) -> DataFrame:
    """Write accepted and rejected rows in one pass and commit them as two tables."""
    status = F.col("verdict")
    raw_cells = F.when(status == "rejected", F.col("cells")).alias("cells")
    df = triaged_df.filter(status.isin("accepted", "rejected"))
    df = df.select("row_id", *output_cols, "reasons", raw_cells, status)
    written = store.write(df, partition_by="verdict")
    store.commit(
        store.snapshot(),
        {
            f"{name}_valid": written.only(["accepted"]),
            f"{name}_invalid": written.only(["rejected"]),
        },
        action="validate",
    )
    return written.read(store.spark).withColumn("valid", status == "accepted")


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)))


def _fill_missing_groups(
    summary: DataFrame, column: str, names: list[str]
) -> DataFrame:
    """Add a zero-filled row for each group in ``names`` that is missing from ``summary``."""
    all_groups = create_literal_table(
        summary.sparkSession, ([name] for name in names), f"{column} string"
    )
    return all_groups.join(summary, column, "left").fillna(0)
