"""Queries on survey feed data the warehouse omits: actual survey years and the second horizon."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.model.feeds import SURVEYS
from cursus.model.rules import DISCIPLINE_FIELD, KeywordRules
from cursus.operators.merge import keep_last
from cursus.operators.projection import classify, filter_reliable
from cursus.plans import survey_rows
from cursus.plans.outcomes import MIN_RESPONDENTS_TO_COMPARE, employment_trend
from cursus.sources.tables import Source, open_tables

COHORT_KEY = ["name", "label", "level", "survey_year"]


def survey_cohort_trend(
    spark: SparkSession, source: Source, *, rules: KeywordRules = DISCIPLINE_FIELD
) -> DataFrame:
    """Compute employment and salary trends by actual survey year.

    Reads the feed because the warehouse maps survey years onto a few campaign years.
    """
    feed = open_tables(spark, source)[SURVEYS.table]
    cohorts = classify(
        _get_latest_responses(feed, survey_rows.FIRST_HORIZON), field_code=rules
    )
    return employment_trend(cohorts, ["field_code", "level"], "survey_year").select(
        "field_code",
        "level",
        "survey_year",
        "n_observations",
        "avg_employment_rate",
        "avg_median_salary",
        "delta_rate",
        "delta_salary",
    )


def survey_horizon_gain(
    spark: SparkSession, source: Source, *, rules: KeywordRules = DISCIPLINE_FIELD
) -> DataFrame:
    """Compute the mean employment and salary gain of the same cohorts from 18 to 30 months."""
    feed = open_tables(spark, source)[SURVEYS.table]
    early, late = (
        filter_reliable(
            _get_latest_responses(feed, horizon),
            "respondents",
            MIN_RESPONDENTS_TO_COMPARE,
        )
        for horizon in (survey_rows.FIRST_HORIZON, survey_rows.SECOND_HORIZON)
    )
    late = late.select(
        *COHORT_KEY, F.struct("employment_rate", "median_salary").alias("late")
    )

    def mean_gain(measure: str) -> Column:
        gain = F.col("late")[measure] - F.col(measure)
        return F.try_divide(F.sum(gain).cast("double"), F.count(gain))

    return (
        classify(early.join(late, COHORT_KEY), field_code=rules)
        .groupBy("field_code", "level")
        .agg(
            F.count("*").alias("n_pairs"),
            mean_gain("employment_rate").alias("employment_gain"),
            mean_gain("median_salary").alias("salary_gain"),
        )
    )


def _get_latest_responses(feed: DataFrame, horizon: str) -> DataFrame:
    """Return the latest valid row for each cohort at the given horizon."""
    valid = survey_rows.validate_measures(survey_rows.kept(feed, horizon)).filter(
        F.isnull("reasons")
    )
    measures = ("respondents", "employment_rate", "median_salary")
    return keep_last(
        valid.select(*COHORT_KEY, "row_id", "discipline", *measures),
        COHORT_KEY,
        ["row_id"],
    )
