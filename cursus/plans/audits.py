"""Data quality audits that report how feed rows are, or would be, handled by a load."""

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.numbers import from_french, number
from cursus.functions.text import cut
from cursus.model.feeds import ADMISSIONS, SURVEYS, Feed
from cursus.model.rules import DISCIPLINE_FIELD, TRACK_FIELD, KeywordRules
from cursus.model.tables import INSTITUTION, INSTITUTION_ATTRIBUTES, WAREHOUSE_TABLES
from cursus.operators.projection import classify, evaluated_once, union_by_name
from cursus.plans import admission_rows, survey_rows
from cursus.plans.admission_rows import FEED_KEY
from cursus.plans.verdicts import source_name, verdict_counts
from cursus.runtime.parallel import run_concurrently
from cursus.sources.tables import Source, create_literal_table, open_tables
from cursus.sources.warehouse import campaign_years


def audit_table_counts(
    spark: SparkSession,
    source: Source,
    *,
    names: Sequence[str] = tuple(WAREHOUSE_TABLES),
) -> DataFrame:
    """Return the row count of each warehouse table, or the error if the count failed."""
    tables = open_tables(spark, source)

    def count_rows(name: str) -> tuple[str, int | None, str | None]:
        if name not in tables:
            return name, None, "the table does not exist"
        try:
            return name, tables[name].count(), None
        except (PySparkException, Py4JJavaError) as error:
            return (
                name,
                None,
                str(getattr(error, "java_exception", error)).partition("\n")[0],
            )

    counts = run_concurrently(spark, *(partial(count_rows, name) for name in names))
    return create_literal_table(
        spark, counts, "table_name string, n_rows bigint, error string"
    )


def audit_load_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the filtered, out-of-campaign, rejected and accepted rows per source file."""
    tables = open_tables(spark, source)
    admissions = admission_rows.triage(tables[ADMISSIONS.table], campaign_years(tables))
    surveys = survey_rows.triage(tables[SURVEYS.table])
    verdicts = union_by_name(
        rows.select(source_name(feed), "verdict")
        for feed, rows in ((ADMISSIONS, admissions), (SURVEYS, surveys))
    )
    return verdicts.groupBy("source").agg(
        F.count("*").alias("n_read"), *verdict_counts()
    )


def audit_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected rows by source file, measure and the raw value that failed validation."""
    tables = open_tables(spark, source)

    def get_invalid_values(feed: Feed, validated: DataFrame) -> DataFrame:
        raw_values = F.array(*(f"cells.{measure}" for measure in feed.measures))
        by_measure = F.map_from_arrays(F.lit(list(feed.measures)), raw_values)
        return (
            validated.filter(F.col("verdict") == "rejected")
            .withColumn("measure", F.explode(F.split("reasons", ",")))
            .select(
                source_name(feed),
                "measure",
                by_measure[F.col("measure")].alias("raw_value"),
            )
        )

    admissions = admission_rows.triage(tables[ADMISSIONS.table], campaign_years(tables))
    surveys = survey_rows.triage(tables[SURVEYS.table])
    rejections = union_by_name(
        [
            get_invalid_values(ADMISSIONS, admissions),
            get_invalid_values(SURVEYS, surveys),
        ]
    )
    return rejections.groupBy(*rejections.columns).agg(F.count("*").alias("n_rows"))


def audit_unparsed_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """List raw values that cleaning turns into null, recovering any French-formatted numbers."""
    tables = open_tables(spark, source)
    filtered_feeds = (
        (ADMISSIONS, admission_rows.kept(tables[ADMISSIONS.table])),
        (SURVEYS, survey_rows.kept(tables[SURVEYS.table])),
    )
    unpivoted = union_by_name(
        rows.unpivot(
            F.lit(feed.name).alias("feed"), list(feed.measures), "measure", "raw_value"
        )
        for feed, rows in filtered_feeds
    )
    raw = F.col("raw_value")
    return (
        unpivoted.filter(raw.isNotNull() & number(raw).isNull())
        .groupBy("feed", "measure", "raw_value")
        .agg(F.count("*").alias("n_rows"))
        .transform(evaluated_once, "recovered", number(from_french(raw)))
        .filter((F.col("feed") == ADMISSIONS.name) | F.isnull("recovered"))
    )


def classifier_disagreement(
    spark: SparkSession,
    source: Source,
    *,
    track_rules: KeywordRules = TRACK_FIELD,
    discipline_rules: KeywordRules = DISCIPLINE_FIELD,
) -> DataFrame:
    """Find subjects that the admission and survey rules classify into different fields."""
    tables = open_tables(spark, source)
    tracks = admission_rows.kept(tables[ADMISSIONS.table]).select("track")
    disciplines = survey_rows.kept(tables[SURVEYS.table]).select("discipline")
    subjects = (
        tracks.union(disciplines)
        .dropna()
        .groupBy(F.lower("track").alias("subject"))
        .agg(F.count("*").alias("n_rows"))
        .transform(evaluated_once, "track", F.col("subject"))
        .withColumn("discipline", F.col("track"))
    )
    return (
        classify(subjects, admission_field=track_rules, survey_field=discipline_rules)
        .filter(F.col("admission_field") != F.col("survey_field"))
        .select("subject", "admission_field", "survey_field", "n_rows")
    )


def overwritten_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys with multiple valid rows.

    Also report the applications and admissions discarded by last-write-wins deduplication.
    """
    tables = open_tables(spark, source)

    def sum_discarded(measure: str) -> Column:
        value = F.zeroifnull(measure)
        return (F.sum(value * F.col("copies")) - F.max_by(value, "row_id")).alias(
            f"lost_{measure}"
        )

    return (
        admission_rows.accepted(tables[ADMISSIONS.table], campaign_years(tables))
        .groupBy(*FEED_KEY, *ADMISSIONS.measures)
        .agg(F.count("*").alias("copies"), F.max("row_id").alias("row_id"))
        .groupBy(*FEED_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.max("row_id").alias("kept_row_id"),
            sum_discarded("applications"),
            sum_discarded("admitted"),
        )
        .filter(F.col("n_rows") > 1)
    )


def institution_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored names and locations that have since changed in the feed; loads ignore these."""
    tables = open_tables(spark, source)

    def latest_non_null(attribute: str) -> Column:
        value = cut(attribute, INSTITUTION[attribute].max_length).alias("feed_value")
        versioned_value = F.when(
            F.isnotnull(attribute), F.struct("file_year", "row_id", value)
        )
        return F.max(versioned_value).alias(attribute)

    attributes = list(INSTITUTION_ATTRIBUTES)
    stored = tables["institution"].unpivot(
        ["institution_id", "code"], attributes, "attribute", "stored_value"
    )
    return (
        admission_rows.kept(tables[ADMISSIONS.table])
        .groupBy("code")
        .agg(*map(latest_non_null, attributes))
        .unpivot("code", attributes, "attribute", "latest")
        .join(stored, ["code", "attribute"])
        .select(
            "institution_id",
            "attribute",
            "stored_value",
            "latest.feed_value",
            "latest.row_id",
        )
        .filter(F.isnotnull("feed_value") & ~F.equal_null("stored_value", "feed_value"))
    )
