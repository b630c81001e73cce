"""Warehouse queries on selectivity and admitted students."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cursus.functions.means import (
    merge_means,
    rate_mean,
    round_mean,
    round_mean_difference,
)
from cursus.functions.text import cut
from cursus.model.tables import (
    DEFAULT_REPORT_YEAR,
    FIRST_CAMPAIGN_YEAR,
    LABEL_PLACEHOLDER,
    OTHER,
)
from cursus.operators.projection import (
    filter_reliable,
    apply_optional_filters,
    drop_placeholder_rows,
)
from cursus.operators.ranking import (
    rank_by_counting,
    top_k,
    top_per_group,
    add_lag_columns,
)
from cursus.plans.snowflake import with_dimensions
from cursus.sources.tables import Source, Tables, open_tables
from cursus.sources.warehouse import campaign_years

# Rates are unreliable for small samples, so rankings require more than 10 or 50 applications.
MIN_APPLICATIONS_NATIONAL = 11
MIN_APPLICATIONS_ACADEMY = 51

# Most selective first; the last two columns break ties deterministically.
SELECTIVITY_ORDER = ("access_rate", "code", "label")


def get_rankable_facts(tables: Tables, *, institution: bool = True) -> DataFrame:
    """Return admission facts with a positive rate, enough applications and no placeholders."""
    facts = filter_reliable(
        tables["admission"], "applications", MIN_APPLICATIONS_NATIONAL
    )
    facts = facts.filter(F.col("access_rate") > 0)
    rows = with_dimensions(facts, tables, institution=institution, field=True)
    return drop_placeholder_rows(
        rows, label=LABEL_PLACEHOLDER, field=OTHER, level=OTHER
    )


def selectivity_ranking(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_REPORT_YEAR,
    field: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the most selective programmes of a year, each ranked within its study field."""
    facts = apply_optional_filters(
        get_rankable_facts(open_tables(spark, source)), year=year, field=field
    )
    # Any row that outranks a top-k row is also in the top k, so ranking after the limit is safe.
    rank = F.rank().over(Window.partitionBy("field_id").orderBy("access_rate"))
    return (
        top_k(facts, SELECTIVITY_ORDER, limit)
        .withColumn("selectivity_rank", rank.cast("bigint"))
        .orderBy(*SELECTIVITY_ORDER)
        .select(
            cut("name", 60).alias("institution"),
            "academy",
            "field",
            "level",
            cut("label", 80).alias("programme"),
            F.col("access_rate").cast("double"),
            "admitted",
            "applications",
            "selectivity_rank",
            "year",
        )
    )


def selectivity_ranks_all(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every eligible programme by selectivity within its study field and year."""
    facts = get_rankable_facts(open_tables(spark, source), institution=False)
    ranked = rank_by_counting(
        facts, ["field_id", "year"], "access_rate", spread="programme_id"
    )
    return ranked.select(
        "programme_id",
        "year",
        "field",
        F.col("access_rate").cast("double"),
        F.col("rank").alias("selectivity_rank"),
        "n_ranked",
    )


def top_selective_by_academy(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_REPORT_YEAR,
    per_academy: int = 3,
) -> DataFrame:
    """Return the most selective programmes in each academy for a year."""
    tables = open_tables(spark, source)
    facts = with_dimensions(_get_facts_for_year(tables, year), tables, institution=True)
    facts = filter_reliable(
        facts, "applications", MIN_APPLICATIONS_ACADEMY, ["access_rate", "academy"]
    )
    return (
        top_per_group(facts, ["academy"], SELECTIVITY_ORDER, per_academy, "rank")
        .select(
            "academy",
            F.col("rank").cast("bigint"),
            cut("label", 70).alias("programme"),
            cut("name", 50).alias("institution"),
            F.col("access_rate").cast("double"),
            "applications",
            "level",
        )
        .orderBy("academy", "rank")
    )


def admission_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate admissions, applications and mean access rate by field and year, with deltas."""
    tables = open_tables(spark, source)
    yearly = (
        with_dimensions(
            tables["admission"].filter(F.isnotnull("admitted")), tables, field=True
        )
        .groupBy("field", "year")
        .agg(
            F.sum("admitted").alias("total_admitted"),
            F.sum("applications").alias("total_applications"),
            rate_mean("access_rate").alias("rate"),
        )
    )
    return (
        add_lag_columns(yearly, ["field"], "year", ["total_admitted", "rate"])
        .select(
            "field",
            "year",
            "total_admitted",
            round_mean(F.col("rate"), 2).alias("avg_access_rate"),
            "total_applications",
            (F.col("total_admitted") - F.col("previous_total_admitted")).alias(
                "delta_admitted"
            ),
            round_mean_difference(F.col("rate"), F.col("previous_rate"), 2).alias(
                "delta_rate"
            ),
        )
        .orderBy("field", "year")
    )


def level_profiles(tables: Tables) -> DataFrame:
    """Compute the mean profile of admitted students for each year and degree level."""
    rate_columns = ("access_rate", "pct_women", "pct_scholarship", "pct_honours")
    return (
        with_dimensions(tables["admission"], tables)
        .groupBy("year", "level")
        .agg(
            F.count("*").alias("n_programmes"),
            *(
                round_mean(rate_mean(column), 1).alias(f"avg_{column}")
                for column in rate_columns
            ),
            F.sum("admitted").alias("total_admitted"),
        )
    )


def level_order() -> list[Column]:
    """Return the sort order for :func:`level_profiles` within a year: most selective first."""
    return [F.asc_nulls_last("avg_access_rate"), F.asc("level")]


def admitted_profile_by_level(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return a year's admitted-student profile (gender, scholarships, honours) per degree level."""
    profiles = level_profiles(open_tables(spark, source))
    return profiles.filter(F.col("year") == year).drop("year").orderBy(*level_order())


def admission_kpis(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the five KPIs of a campaign as one row; all are 0 for a year without facts."""
    tables = open_tables(spark, source)
    return _institution_totals(_get_facts_for_year(tables, year), tables).agg(
        *_kpi_aggregates()
    )


def admission_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up each year's KPIs to academy, region and country level."""
    tables = open_tables(spark, source)
    geo_columns = ["region", "academy"]
    scope = (
        F.when(F.isnull("region"), "country")
        .when(F.isnull("academy"), "region")
        .otherwise("academy")
    )
    return (
        _institution_totals(tables["admission"], tables)
        .fillna(LABEL_PLACEHOLDER, geo_columns)
        .groupingSets(
            [["year", *geo_columns], ["year", "region"], ["year"]], "year", *geo_columns
        )
        .agg(*_kpi_aggregates())
        .withColumn("scope", scope)
        .fillna("all", geo_columns)
        .selectExpr("year", "scope", "* EXCEPT (year, scope)")
    )


def programme_yearly_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each programme's change in demand and selectivity since its previous campaign."""
    facts = open_tables(spark, source)["admission"]
    lag_columns = ["year", "applications", "admitted", "access_rate"]

    def delta(measure: str, data_type: str) -> Column:
        return (F.col(measure) - F.col(f"previous_{measure}")).cast(data_type)

    return add_lag_columns(facts, ["programme_id"], "year", lag_columns).select(
        "programme_id",
        "year",
        "previous_year",
        delta("applications", "bigint").alias("delta_applications"),
        delta("admitted", "bigint").alias("delta_admitted"),
        delta("access_rate", "double").alias("delta_rate"),
    )


def programme_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Count programmes opened, closed and continued between consecutive campaigns, per level."""
    tables = open_tables(spark, source)
    years = campaign_years(tables)

    def year_bitmask(year: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), year - FIRST_CAMPAIGN_YEAR)

    def offered_in(year: Column) -> Column:
        return F.col("years_offered").bitwiseAND(year_bitmask(year)) != 0

    def count_programmes(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    year_pairs = F.lit([list(pair) for pair in pairwise(years)]).cast(
        "array<array<int>>"
    )
    was_offered = offered_in(F.col("step")[0])
    is_offered = offered_in(F.col("step")[1])
    return (
        tables["admission"]
        .filter(F.col("year").isin(years))
        .groupBy("programme_id")
        .agg(F.bit_or(year_bitmask(F.col("year"))).alias("years_offered"))
        .transform(with_dimensions, tables)
        .groupBy("level", "years_offered")
        .count()
        .withColumn("step", F.explode(year_pairs))
        .filter(was_offered | is_offered)
        .groupBy("level", F.col("step")[1].alias("year"))
        .agg(
            count_programmes(is_offered & ~was_offered).alias("n_opened"),
            count_programmes(was_offered & ~is_offered).alias("n_closed"),
            count_programmes(was_offered & is_offered).alias("n_continued"),
        )
    )


def _get_facts_for_year(tables: Tables, year: int) -> DataFrame:
    return tables["admission"].filter(F.col("year") == year)


def _institution_totals(facts: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate facts by institution and year, and join the institution dimension.

    Each programme has one fact per year and each institution has one location, so exact distinct
    counts at any higher level reduce to plain sums and counts of these rows.
    """
    return (
        with_dimensions(facts, tables)
        .groupBy("institution_id", "year")
        .agg(
            F.count("*").alias("programmes"),
            F.sum("applications").alias("applications"),
            F.sum("admitted").alias("admitted"),
            rate_mean("access_rate").alias("rate"),
        )
        .join(tables["institution"], "institution_id")
    )


def _kpi_aggregates() -> list[Column]:
    kpis = {
        "n_programmes": F.sum("programmes"),
        "n_institutions": F.count("*"),
        "total_applications": F.sum("applications"),
        "total_admitted": F.sum("admitted"),
        "avg_access_rate": round_mean(merge_means("rate"), 1),
    }
    return [F.zeroifnull(kpi).alias(name) for name, kpi in kpis.items()]
