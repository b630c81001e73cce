"""Post-write warehouse summaries shared by several jobs."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.model.tables import HEADCOUNT_COLUMNS, WAREHOUSE_TABLES
from cursus.operators.projection import union_by_name
from cursus.sources.store import Snapshot
from cursus.sources.tables import Tables
from cursus.sources.warehouse import SYNTHETIC_CODE_PREFIX

FACT_TOTALS = ("n_admissions", "total_admitted", "n_outcomes", "total_respondents")


def headcount(table_name: str) -> Column:
    """Return an aggregate that sums a fact table's headcount column, or 0 for a dimension."""
    total = (
        F.sum(HEADCOUNT_COLUMNS[table_name])
        if table_name in HEADCOUNT_COLUMNS
        else F.lit(0).cast("bigint")
    )
    return F.zeroifnull(total).alias("headcount")


def table_sizes(tables: Tables) -> DataFrame:
    """Return ``(table_name, n_rows, headcount)`` for each of the six warehouse tables."""
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            headcount(name),
        )
        for name in WAREHOUSE_TABLES
    )


def table_partition_sizes(tables: Tables) -> DataFrame:
    """Return ``(table_name, slice, n_rows, headcount)``, with fact tables split by campaign year."""
    years = tables["campaign"].select("year").distinct()

    def compute_sizes(name: str) -> DataFrame:
        aggregates = (F.count("*").alias("n_rows"), headcount(name))
        if name not in HEADCOUNT_COLUMNS:
            return tables[name].agg(F.lit("all").alias("slice"), *aggregates)
        by_year = years.join(
            tables[name].groupBy("year").agg(*aggregates), "year", "left"
        ).fillna(0)
        return by_year.select(
            F.col("year").cast("string").alias("slice"), "n_rows", "headcount"
        )

    return union_by_name(
        compute_sizes(name).select(F.lit(name).alias("table_name"), "*")
        for name in ("institution", "programme", *HEADCOUNT_COLUMNS)
    )


def with_fact_totals(df: DataFrame, tables: Tables, join_key: str) -> DataFrame:
    """Join :data:`FACT_TOTALS` on ``year`` or ``programme_id``, using 0 where no facts match."""
    facts = union_by_name(
        [
            tables["admission"].select(
                join_key, F.lit(1).alias("admission"), "admitted"
            ),
            tables["outcome"].select(
                join_key, F.lit(1).alias("outcome"), "respondents"
            ),
        ]
    )
    totals = (
        facts.groupBy(join_key).sum(*facts.columns[1:]).toDF(join_key, *FACT_TOTALS)
    )
    return df.join(totals, join_key, "left").fillna(0, list(FACT_TOTALS))


def flag_new_rows(before: Snapshot, after: Snapshot) -> Tables:
    """Return the tables in ``after``, adding ``is_new_<table>`` to institutions and programmes.

    Institutions also get ``institution_ref``: their code, or ``new:<name>`` if a survey load has
    just created them, since a new synthetic code is not yet meaningful to users.
    """

    def with_new_flag(name: str) -> DataFrame:
        added_df = after.tables[name].without(before.tables[name]).read(after.spark)
        subsets = ((before[name], False), (added_df, True))
        return union_by_name(
            df.withColumn(f"is_new_{name}", F.lit(is_new)) for df, is_new in subsets
        )

    is_new_synthetic = F.col("is_new_institution") & F.col("code").startswith(
        SYNTHETIC_CODE_PREFIX
    )
    ref = F.when(is_new_synthetic, F.concat(F.lit("new:"), "name")).otherwise(
        F.col("code")
    )
    institutions = with_new_flag("institution").withColumn("institution_ref", ref)
    return ChainMap(
        {"institution": institutions, "programme": with_new_flag("programme")}, after
    )
