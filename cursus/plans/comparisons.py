"""Reports comparing admissions with graduate outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.means import (
    rate_mean,
    mean_to_double,
    weighted_mean,
    integer_mean,
)
from cursus.model.tables import DEFAULT_REPORT_YEAR
from cursus.operators.projection import union_by_name
from cursus.plans.outcomes import get_comparable_facts
from cursus.plans.snowflake import with_dimensions
from cursus.sources.tables import Source, Tables, open_tables


def institution_scorecard(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return one row per institution with its admission and employment metrics for ``year``."""
    tables = open_tables(spark, source)
    metrics = (
        with_dimensions(
            _union_admissions_and_outcomes(tables).filter(F.col("year") == year), tables
        )
        .groupBy("institution_id")
        .agg(
            F.count_if("is_admission").alias("n_admissions"),
            F.sum("applications").alias("total_applications"),
            F.sum("admitted").alias("total_admitted"),
            weighted_mean("access_rate", "applications").alias("access_rate"),
            F.count_if(~F.col("is_admission")).alias("n_outcomes"),
            weighted_mean("employment_rate", "respondents").alias("employment_rate"),
            weighted_mean("median_salary", "respondents").alias("median_salary"),
        )
    )
    return (
        tables["institution"]
        .select("institution_id", "code")
        .join(metrics, "institution_id", "left")
        .fillna(
            0, ["n_admissions", "total_applications", "total_admitted", "n_outcomes"]
        )
    )


def selectivity_vs_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate institutions' access rates with their graduate salaries, per study field."""
    tables = open_tables(spark, source)
    pairs = (
        with_dimensions(_union_admissions_and_outcomes(tables), tables)
        .groupBy("institution_id", "field_id", "year")
        .agg(
            mean_to_double(rate_mean("access_rate")).alias("rate"),
            mean_to_double(integer_mean("median_salary")).alias("salary"),
        )
        .dropna()
    )
    # Spark's ``corr`` raises an error on a constant column.
    has_variance = (F.min("rate") < F.max("rate")) & (F.min("salary") < F.max("salary"))
    pearson = F.covar_pop("rate", "salary") / (
        F.stddev_pop("rate") * F.stddev_pop("salary")
    )
    field_stats = pairs.groupBy("field_id").agg(
        F.count("*").alias("n_pairs"),
        F.avg("rate").alias("avg_access_rate"),
        F.avg("salary").alias("avg_median_salary"),
        F.when(has_variance, pearson).alias("correlation"),
    )
    field_codes = tables["study_field"].select(
        "field_id", F.col("code").alias("field_code")
    )
    return field_codes.join(field_stats, "field_id").drop("field_id")


def _union_admissions_and_outcomes(tables: Tables) -> DataFrame:
    """Union admission facts and reliable outcomes so they share one join and aggregation."""
    return union_by_name(
        [
            tables["admission"].withColumn("is_admission", F.lit(True)),
            get_comparable_facts(tables).withColumn("is_admission", F.lit(False)),
        ]
    )
