"""Row-level staging transformations for the admission feed, for both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.numbers import number, parse_integer
from cursus.functions.text import fill_and_truncate, is_institution_code, strip, tidy
from cursus.model.feeds import ADMISSIONS
from cursus.model.rules import INSTITUTION_KIND, TRACK_FIELD, TRACK_LEVEL, KeywordRules
from cursus.model.tables import (
    ADMISSION,
    INSTITUTION_ATTRIBUTES,
    LABEL_PLACEHOLDER,
    PROGRAMME,
)
from cursus.operators.constraints import cast_and_validate_measures
from cursus.operators.merge import keep_last
from cursus.operators.projection import classify, transform_columns, evaluated_once
from cursus.sources.tables import Source, open_tables

TEXT_COLUMNS = (*INSTITUTION_ATTRIBUTES, "track", "label")

# Natural key of a fact in the feed, used before surrogate keys are assigned.
FEED_KEY = ("code", "label", "year")


def kept(feed: DataFrame) -> DataFrame:
    """Return rows with a well-formed institution code, with text normalized and measures raw."""
    return _clean_feed(feed).filter(is_institution_code(F.col("code")))


def clean(feed: DataFrame) -> DataFrame:
    """Return the :func:`kept` rows with measures parsed but not rounded or validated."""
    rows = transform_columns(kept(feed), ADMISSIONS.measures, number)
    return rows.withColumn(
        "row_year", F.coalesce(parse_integer(F.col("row_year")), "file_year")
    )


def triage(feed: DataFrame, campaign_years: Sequence[int] | None = None) -> DataFrame:
    """Cast measures to their warehouse types and add a validation ``verdict`` to every row.

    The first matching verdict applies: ``filtered`` (malformed code), ``bad_year`` (the file's year
    is not in ``campaign_years``, if given), ``rejected`` (see ``reasons``), otherwise ``accepted``.
    The ``cells`` struct preserves the raw input values.
    """
    rows = _clean_feed(feed.withColumn("cells", F.struct(*ADMISSIONS.positions)))
    verdict = F.when(~is_institution_code(F.col("code")), "filtered")
    if campaign_years is not None:
        in_campaign = F.isnotnull("file_year") & F.col("file_year").isin(
            *campaign_years
        )
        verdict = verdict.when(~in_campaign, "bad_year")
    verdict = verdict.when(F.isnotnull("reasons"), "rejected").otherwise("accepted")
    validated = cast_and_validate_measures(
        rows, [ADMISSION[measure] for measure in ADMISSIONS.measures]
    )
    return validated.withColumn("verdict", verdict)


def add_feed_key(rows: DataFrame) -> DataFrame:
    """Add the :data:`FEED_KEY` to normalized rows. The year comes from the file, not the row."""
    label = fill_and_truncate("label", LABEL_PLACEHOLDER, PROGRAMME["label"].max_length)
    return rows.withColumns({"label": label, "year": F.col("file_year")})


def accepted(feed: DataFrame, campaign_years: Sequence[int]) -> DataFrame:
    """Return the key, ``row_id`` and typed measures of each row that a load would accept."""
    rows = triage(feed.filter(F.col("file_year").isin(*campaign_years)))
    return add_feed_key(rows.filter(F.col("verdict") == "accepted")).select(
        *FEED_KEY, "row_id", *ADMISSIONS.measures
    )


def get_latest_records(accepted_rows: DataFrame) -> DataFrame:
    """Return the latest accepted row for each key. Duplicates are overwritten, never summed."""
    return keep_last(accepted_rows, FEED_KEY, ["row_id"])


def clean_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Drop admission rows with malformed codes, normalize text and parse measures as numbers."""
    rows = clean(open_tables(spark, source)[ADMISSIONS.table])
    return rows.select(
        "row_id", "file_year", "row_year", "code", *TEXT_COLUMNS, *ADMISSIONS.measures
    )


def classify_institution(
    spark: SparkSession, source: Source, *, rules: KeywordRules = INSTITUTION_KIND
) -> DataFrame:
    """Infer the institution kind of each admission row from its name and track."""
    rows = kept(open_tables(spark, source)[ADMISSIONS.table])
    return classify(rows, kind=rules).select("row_id", "code", "kind")


def classify_programme(
    spark: SparkSession,
    source: Source,
    *,
    level_rules: KeywordRules = TRACK_LEVEL,
    field_rules: KeywordRules = TRACK_FIELD,
) -> DataFrame:
    """Infer the degree level and study field of each admission row from its track."""
    rows = kept(open_tables(spark, source)[ADMISSIONS.table])
    classified = classify(rows, level=level_rules, field_code=field_rules)
    return classified.select("row_id", "level", "field_code")


def _clean_feed(feed: DataFrame) -> DataFrame:
    rows = evaluated_once(feed, "code", strip("code"))
    return rows.withColumns({name: tidy(name) for name in TEXT_COLUMNS})
