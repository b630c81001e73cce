"""Dry runs that report which facts a load would insert, update or leave unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.loading import surveys
from cursus.loading.feeds import add_arrival_columns
from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.operators.joins import lookup
from cursus.operators.merge import keep_last
from cursus.operators.projection import cast_decimals_to_double, union_by_name
from cursus.plans import admission_rows
from cursus.plans.admission_rows import FEED_KEY
from cursus.plans.snowflake import with_dimensions
from cursus.sources.tables import Source, open_tables
from cursus.sources.warehouse import campaign_years


def admission_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Report which facts the admission load would insert, update or leave unchanged."""
    tables = open_tables(spark, source)
    accepted = admission_rows.accepted(tables[ADMISSIONS.table], campaign_years(tables))
    stored = with_dimensions(tables["admission"], tables, institution=True)
    latest = admission_rows.get_latest_records(accepted)
    return _diff_against_stored(
        latest, stored, FEED_KEY, ADMISSIONS.measures, ["access_rate"]
    )


def outcome_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Report which facts the survey load would insert, update or leave unchanged.

    An institution that the load would create appears as ``new:<name>``.
    """
    tables = open_tables(spark, source)
    digest = surveys.digest(tables, add_arrival_columns(tables[SURVEYS.table]))
    mentions = surveys.extract_survey_mentions(digest)
    matched, unmatched = surveys.split_matched_names(mentions, tables["institution"])
    codes = tables["institution"].select(
        "institution_id", F.col("code").alias("institution_ref")
    )
    references = union_by_name(
        [
            lookup(matched, codes, "institution_id", spread="name"),
            unmatched.withColumn("institution_ref", F.concat(F.lit("new:"), "founder")),
        ]
    ).select("name", "institution_ref")
    key = ["institution_ref", "label", "year"]
    rows = lookup(mentions, references, "name", spread="turn", computed=True)
    latest = keep_last(
        surveys.explode_facts(rows, "institution_ref", "label"), key, ["turn"]
    )
    stored = with_dimensions(tables["outcome"], tables, institution=True)
    return _diff_against_stored(
        latest.withColumn("row_id", F.col("turn.row_id")),
        stored.withColumnRenamed("code", "institution_ref"),
        key,
        SURVEYS.measures,
        ["employment_rate", "median_salary"],
    )


def _diff_against_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    output_measures: Sequence[str],
) -> DataFrame:
    old = F.col("old")
    changed = F.concat_ws(
        ",", *(F.when(~old[m].eqNullSafe(F.col(m)), m) for m in sorted(measures))
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(changed == "", "unchanged")
        .otherwise("updated")
    )
    value_columns: list[Column] = []
    for measure in output_measures:
        value_columns += [
            old[measure].alias(f"old_{measure}"),
            F.col(measure).alias(f"new_{measure}"),
        ]
    stored = stored.select(*key, F.struct(*measures).alias("old"))
    return cast_decimals_to_double(
        incoming.join(stored, list(key), "left").select(
            *key,
            "row_id",
            change_type.alias("change"),
            F.when(change_type == "updated", changed).alias("changed_columns"),
            *value_columns,
        )
    )
