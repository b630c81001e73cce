"""Warehouse queries for graduate employment and salaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.means import (
    rate_mean,
    round_mean,
    round_mean_difference,
    integer_mean,
)
from cursus.functions.scores import employment_score
from cursus.functions.text import cut
from cursus.model.tables import OTHER
from cursus.operators.merge import keep_first
from cursus.operators.projection import (
    cast_decimals_to_double,
    filter_reliable,
    drop_placeholder_rows,
)
from cursus.operators.quantiles import weighted_quartiles
from cursus.operators.ranking import top_k_capped, add_lag_columns
from cursus.plans.snowflake import with_dimensions
from cursus.sources.tables import Source, Tables, open_tables

# Minimum sample sizes for a survey fact to be included.
MIN_RESPONDENTS_TO_COMPARE = 30
MIN_RESPONDENTS_FOR_KPIS = 20
MIN_RESPONDENTS_FOR_TRENDS = 5

TOP_PROGRAMMES_PER_FIELD = 3
_SCORE_DETAIL_COLUMNS = (
    "field",
    "level",
    "employment_rate",
    "median_salary",
    "pct_managerial",
    "pct_full_time",
    "respondents",
)


def get_comparable_facts(tables: Tables, *required_cols: str) -> DataFrame:
    """Return survey facts with enough respondents to compare and values in ``required_cols``."""
    return filter_reliable(
        tables["outcome"], "respondents", MIN_RESPONDENTS_TO_COMPARE, required_cols
    )


def outcome_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of employment KPIs across all years; all are 0 if no facts qualify."""
    facts = open_tables(spark, source)["outcome"]
    facts = filter_reliable(
        facts, "respondents", MIN_RESPONDENTS_FOR_KPIS, ["employment_rate"]
    )
    measures = ("employment_rate", "median_salary", "pct_managerial", "pct_full_time")
    return facts.agg(
        F.count("*").alias("n_measures"), *map(_rounded_mean, measures)
    ).fillna(0)


def salary_order() -> list[Column]:
    """Return the sort order for :func:`salary_by_field`: highest salary first."""
    return [F.desc("avg_median_salary"), F.asc("field"), F.asc_nulls_last("sector")]


def salary_by_field(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate salary and employment per study field. Salary is the mean of programme medians."""
    measures = ("median_salary", "employment_rate", "pct_managerial", "pct_full_time")
    return (
        _comparable_salaries(open_tables(spark, source))
        .groupBy("field", "sector")
        .agg(F.count("*").alias("n_programmes"), *map(_rounded_mean, measures))
        .orderBy(*salary_order())
    )


def salary_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute salary quartiles per field and year, weighting programmes by respondent count."""
    histogram = (
        _comparable_salaries(open_tables(spark, source))
        .groupBy("field", "year", F.col("median_salary").alias("value"))
        .agg(F.count("*").alias("facts"), F.sum("respondents").alias("weight"))
    )
    return weighted_quartiles(
        histogram,
        ["field", "year"],
        F.sum("facts").alias("n_facts"),
        F.sum("weight").alias("total_respondents"),
    )


def employment_trend(
    df: DataFrame, group_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Compute mean employment rate and salary per group, with period-over-period changes."""
    means = (
        filter_reliable(df, "respondents", MIN_RESPONDENTS_FOR_TRENDS)
        .groupBy(*group_cols, period_col)
        .agg(
            F.count("*").alias("n_observations"),
            rate_mean("employment_rate").alias("rate"),
            integer_mean("median_salary").alias("salary"),
        )
    )
    rate, salary = F.col("rate"), F.col("salary")
    return add_lag_columns(means, group_cols, period_col, ["rate", "salary"]).select(
        *group_cols,
        period_col,
        round_mean(rate, 1).alias("avg_employment_rate"),
        round_mean(salary, 0).alias("avg_median_salary"),
        "n_observations",
        round_mean_difference(rate, F.col("previous_rate"), 1).alias("delta_rate"),
        round_mean_difference(salary, F.col("previous_salary"), 0).alias(
            "delta_salary"
        ),
    )


def outcome_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean employment rate and salary per field and survey year, with their changes."""
    tables = open_tables(spark, source)
    facts = with_dimensions(tables["outcome"], tables, field=True)
    return employment_trend(facts, ["field"], "year").orderBy("field", "year")


def score_composite(spark: SparkSession, source: Source) -> DataFrame:
    """Score every survey fact on its employment rate, salary and managerial share."""
    facts = open_tables(spark, source)["outcome"]
    return facts.select("programme_id", "year", employment_score().alias("score"))


def score_order() -> list[Column | str]:
    """Return a descending score order, with tie-breakers that make it deterministic."""
    return [-F.col("score"), "code", "label", "year"]


def get_best_scores(tables: Tables) -> DataFrame:
    """Return the reliable fact with the top ``score`` per institution name and programme label."""
    facts = get_comparable_facts(tables, "employment_rate", "median_salary")
    enriched = with_dimensions(facts, tables, institution=True, field=True)
    scored = drop_placeholder_rows(enriched, field=OTHER).select(
        "name",
        "label",
        "code",
        "year",
        *_SCORE_DETAIL_COLUMNS,
        employment_score().alias("score"),
    )
    return keep_first(scored, ["name", "label"], score_order())


def best_programme_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest employment score and its year for every reliably surveyed programme.

    Unlike :func:`top_outcome_programmes`, this includes programmes with any field or none, and
    does not merge institutions that share a name. Ties are broken by earliest year.
    """
    tables = open_tables(spark, source)
    scores = get_comparable_facts(tables, "employment_rate", "median_salary").select(
        "programme_id", "year", employment_score().alias("score")
    )
    best_scores = keep_first(scores, ["programme_id"], [-F.col("score"), "year"])
    enriched = with_dimensions(
        best_scores, tables, institution=True, field=True, field_optional=True
    )
    return enriched.withColumnRenamed("name", "institution").select(
        "programme_id", "institution", "label", "code", "year", "field", "score"
    )


def get_top_scoring_programmes(tables: Tables, limit: int) -> DataFrame:
    """Return the rows for :func:`top_outcome_programmes`, including the sort columns."""
    top_programmes = top_k_capped(
        get_best_scores(tables),
        ["field"],
        score_order(),
        TOP_PROGRAMMES_PER_FIELD,
        limit,
    )
    return cast_decimals_to_double(top_programmes).withColumns(
        {
            "institution": cut("name", 55),
            "programme": F.concat(cut("name", 40), F.lit(" — "), cut("label", 40)),
        }
    )


def top_outcome_programmes(
    spark: SparkSession, source: Source, *, limit: int = 15
) -> DataFrame:
    """Return the programmes with the highest employment scores, at most three per study field."""
    top_programmes = get_top_scoring_programmes(open_tables(spark, source), limit)
    return top_programmes.select(
        "institution", "programme", *_SCORE_DETAIL_COLUMNS, "score"
    )


def _comparable_salaries(tables: Tables) -> DataFrame:
    facts = get_comparable_facts(tables, "median_salary")
    return with_dimensions(facts, tables, field=True)


def _rounded_mean(measure: str) -> Column:
    """Return the mean, rounding salaries to whole euros and percentages to one decimal place."""
    is_salary = measure == "median_salary"
    mean = (
        round_mean(integer_mean(measure), 0)
        if is_salary
        else round_mean(rate_mean(measure), 1)
    )
    return mean.alias(f"avg_{measure}")
