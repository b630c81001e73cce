"""Jobs that publish tables for dashboards and reporting tools.

Each job reads a single warehouse snapshot and overwrites its output tables in one commit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cursus.functions.text import cut
from cursus.loading.stages import run_stage
from cursus.model.tables import ADMISSION, DEFAULT_REPORT_YEAR, FACT_KEY, OUTCOME, Table
from cursus.operators.projection import (
    cast_decimals_to_double,
    select_with_display_names,
    union_by_name,
    filter_selected_values,
)
from cursus.operators.ranking import SortOrder, top_per_group
from cursus.plans import admissions, linking, outcomes
from cursus.plans.snowflake import with_dimensions
from cursus.runtime.scratch import intermediate_scope
from cursus.sources.store import Store
from cursus.sources.tables import Source, Tables, open_tables
from cursus.sources.warehouse import Warehouse, campaign_years

RANKING_LENGTHS = range(10, 51)
DEFAULT_TREND_FIELDS = 5

HEADINGS = {
    "position": "Position",
    "year": "Year",
    "level": "Level",
    "field": "Field",
    "sector": "Sector",
    "academy": "Academy",
    "institution": "Institution",
    "programme": "Programme",
    "n_programmes": "Programmes",
    "n_measures": "Measures",
    "applications": "Applications",
    "admitted": "Admitted",
    "total_admitted": "Total admitted",
    "access_rate": "Access rate (%)",
    "avg_access_rate": "Mean access rate (%)",
    "avg_pct_women": "Women (%)",
    "avg_pct_scholarship": "Scholarship holders (%)",
    "avg_pct_honours": "Top honours (%)",
    "employment_rate": "Employment rate (%)",
    "avg_employment_rate": "Mean employment rate (%)",
    "median_salary": "Median salary (EUR)",
    "avg_median_salary": "Mean median salary (EUR)",
    "pct_managerial": "Managerial jobs (%)",
    "avg_pct_managerial": "Mean managerial jobs (%)",
    "avg_pct_full_time": "Full-time jobs (%)",
    "score": "Score",
}

_PROFILE_SHARES = ["avg_pct_women", "avg_pct_scholarship", "avg_pct_honours"]
_OUTCOME_KPIS = [
    "n_measures",
    "avg_employment_rate",
    "avg_median_salary",
    "avg_pct_managerial",
]


@dataclass(frozen=True)
class ReportSection:
    """One table on a report page. ``rows`` is a small DataFrame with a ``position`` column."""

    rows: DataFrame
    # Dimension columns describing each row; the first is used as the item name.
    labels: Sequence[str]
    metrics: Sequence[str]

    @property
    def headings(self) -> dict[str, str]:
        return {
            name: HEADINGS[name] for name in ("position", *self.labels, *self.metrics)
        }


def report_overview(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_REPORT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish ``overview``: the admission and employment KPIs for the home page."""
    tables = open_tables(spark, source)
    sections = {
        "admissions": admissions.admission_kpis(spark, tables, year=year),
        "outcomes": outcomes.outcome_kpis(spark, tables).select(_OUTCOME_KPIS),
    }
    kpis = union_by_name(
        df.unpivot(F.lit(name).alias("section"), df.columns, "metric", "value")
        for name, df in sections.items()
    )
    return Store(spark, output).publish({"overview": kpis})["overview"]


def report_admissions(
    spark: SparkSession,
    source: Source,
    *,
    ranking_length: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Publish the admissions page for every campaign year; return its metrics in long format."""
    if ranking_length not in RANKING_LENGTHS:
        raise ValueError(f"the ranking must have 10 to 50 rows, not {ranking_length}")
    tables = open_tables(spark, source)
    in_campaign = F.col("year").isin(campaign_years(tables))
    profiles = (
        admissions.level_profiles(tables).filter(in_campaign).fillna(0, _PROFILE_SHARES)
    )
    trend = admissions.admission_trend(spark, tables).filter(in_campaign)
    ranking = top_per_group(
        admissions.get_rankable_facts(tables).filter(in_campaign),
        ["year"],
        admissions.SELECTIVITY_ORDER,
        ranking_length,
    ).withColumns({"programme": cut("label", 80), "institution": cut("name", 60)})
    sections = {
        "profile": ReportSection(
            _with_position(profiles, admissions.level_order(), per=["year"]),
            ["level", "year"],
            ["n_programmes", "total_admitted", "avg_access_rate", *_PROFILE_SHARES],
        ),
        "trend": ReportSection(
            _with_position(trend, ["field"], per=["year"]),
            ["field", "year"],
            ["total_admitted", "avg_access_rate"],
        ),
        "ranking": ReportSection(
            cast_decimals_to_double(ranking),
            ["programme", "year", "institution", "academy", "level"],
            ["access_rate", "applications", "admitted"],
        ),
    }
    metrics = _publish_page(Store(spark, output), "admissions", sections)
    return metrics.select("year", "section", "position", "item", "metric", "value")


def report_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    trend_fields: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the graduate-employment page; return its metrics in long format.

    The trend is filtered to the field labels in ``trend_fields``, by default the first five.
    """
    tables = open_tables(spark, source)
    trend = filter_selected_values(
        outcomes.outcome_trend(spark, tables),
        "field",
        trend_fields,
        DEFAULT_TREND_FIELDS,
    )
    sections = {
        "kpis": ReportSection(
            outcomes.outcome_kpis(spark, tables).withColumn("position", F.lit(1)),
            [],
            _OUTCOME_KPIS,
        ),
        "salary": ReportSection(
            _with_position(
                outcomes.salary_by_field(spark, tables), outcomes.salary_order()
            ),
            ["field", "sector"],
            [
                "n_programmes",
                "avg_median_salary",
                "avg_pct_managerial",
                "avg_pct_full_time",
            ],
        ),
        "trend": ReportSection(
            _with_position(trend, ["field", "year"]),
            ["field", "year"],
            ["avg_median_salary", "avg_employment_rate"],
        ),
        "top": ReportSection(
            _with_position(
                outcomes.get_top_scoring_programmes(tables, limit=15),
                outcomes.score_order(),
            ),
            ["programme", "institution", "field"],
            ["employment_rate", "median_salary", "pct_managerial", "score"],
        ),
    }
    metrics = _publish_page(Store(spark, output), "outcomes", sections)
    return metrics.select("section", "position", "item", "year", "metric", "value")


def report_filter_options(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish ``filter_option``: the years and study fields for which each page has facts."""
    tables = open_tables(spark, source)

    def get_page_options(page: str, facts: DataFrame) -> DataFrame:
        distinct_df = (
            with_dimensions(facts, tables, field=True)
            .select("year", "field")
            .distinct()
        )
        string_df = distinct_df.withColumn("year", F.col("year").cast("string"))
        return string_df.unpivot(
            F.lit(page).alias("page"), ["year", "field"], "filter", "option"
        )

    pages = {"admissions": tables["admission"], "outcomes": tables["outcome"]}
    options = union_by_name(
        get_page_options(page, facts) for page, facts in pages.items()
    )
    return Store(spark, output).publish({"filter_option": options.distinct()})[
        "filter_option"
    ]


def export_admission_mart(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish ``admission_mart``: admission facts joined to all dimensions, partitioned by year."""
    return _publish_mart(Store(spark, output), open_tables(spark, source), ADMISSION)


def export_outcome_mart(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish ``outcome_mart``: survey facts joined to all dimensions, partitioned by year."""
    return _publish_mart(Store(spark, output), open_tables(spark, source), OUTCOME)


def export_programme_guide(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish ``programme_guide``: admissions with their best survey match, partitioned by year."""
    name = "programme_guide"
    with intermediate_scope(spark):
        guide = linking.programme_guide(open_tables(spark, source))
        return Store(spark, output).publish({name: guide}, {name: "year"})[name]


def refresh_admission_trend(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the admission feed and, once that is committed, republish ``admission_trend``."""
    target = Warehouse.open(spark, source, warehouse)
    run_stage(target, source, "admissions")
    trend = admissions.admission_trend(spark, target.snapshot())
    published = Store(spark, output).publish({"admission_trend": trend})
    return published["admission_trend"].orderBy("field", "year")


def refresh_salary_by_field(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the full load and, once that is committed, republish ``salary_by_field``."""
    target = Warehouse.open(spark, source, warehouse)
    run_stage(target, source)
    salaries = outcomes.salary_by_field(spark, target.snapshot())
    published = Store(spark, output).publish({"salary_by_field": salaries})
    return published["salary_by_field"].orderBy(*outcomes.salary_order())


def _publish_mart(store: Store, tables: Tables, fact: Table) -> DataFrame:
    facts = tables[fact.name].filter(F.col("year").isin(campaign_years(tables)))
    mart = with_dimensions(facts, tables, institution=True, field=True).select(
        *FACT_KEY,
        "code",
        F.col("name").alias("institution"),
        *("city", "department", "region", "academy", "kind"),
        F.col("label").alias("programme"),
        *("level", "field", "sector"),
        *fact.measures,
    )
    name = f"{fact.name}_mart"
    return store.publish({name: cast_decimals_to_double(mart)}, {name: "year"})[name]


def _with_position(
    df: DataFrame, order: SortOrder, per: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to an aggregated report (at most a few rows per field, level and year)."""
    window = Window.partitionBy(*per).orderBy(*order)
    return df.withColumn("position", F.row_number().over(window))


def _publish_page(
    store: Store, page: str, sections: Mapping[str, ReportSection]
) -> DataFrame:
    """Publish each section as ``<page>_<section>`` and read them back in long format."""
    published = store.publish(
        {
            f"{page}_{name}": select_with_display_names(s.rows, s.headings)
            for name, s in sections.items()
        }
    )

    def unpivot_section(name: str, section: ReportSection) -> DataFrame:
        id_cols = [F.lit(name).alias("section"), "position"]
        id_cols += [F.col(label).alias("item") for label in section.labels[:1]]
        id_cols += [label for label in section.labels if label == "year"]
        df = published[f"{page}_{name}"].toDF(*section.headings)
        return df.unpivot(id_cols, list(section.metrics), "metric", "value")

    return union_by_name(
        unpivot_section(name, section) for name, section in sections.items()
    )
