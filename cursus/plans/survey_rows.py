"""Stage the graduate survey feed with row-level transforms that support batch and streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.numbers import from_french, number, parse_integer
from cursus.functions.text import fill_and_truncate
from cursus.functions.years import nearest_year
from cursus.model.feeds import SURVEYS
from cursus.model.rules import DISCIPLINE_FIELD, KeywordRules
from cursus.model.tables import (
    INSTITUTION,
    LABEL_PLACEHOLDER,
    NAME_PLACEHOLDER,
    OUTCOME,
    PROGRAMME,
)
from cursus.operators.constraints import cast_and_validate_measures
from cursus.operators.projection import classify, transform_columns, evaluated_once
from cursus.sources.tables import Source, open_tables
from cursus.sources.warehouse import campaign_years

# Graduates are surveyed twice. The warehouse stores only the first survey, from 2010 onward.
FIRST_HORIZON = "18 mois"
SECOND_HORIZON = "30 mois"
FIRST_SURVEY_YEAR = 2010

MASTER = "Master"
LICENCE = "Licence Pro"


def level_of_degree() -> Column:
    """Map the source file's ``degree`` to a programme level."""
    return F.when(F.col("degree") == "master", MASTER).otherwise(LICENCE)


def load_order() -> Column:
    """Return the primary sort key for a load, which orders Master-level rows first."""
    return (F.col("level") != MASTER).alias("after_masters")


def kept(feed: DataFrame, horizon: str = FIRST_HORIZON) -> DataFrame:
    """Filter to one horizon and valid years, adding ``level`` and ``label``. Measures stay raw."""
    return _add_label_columns(feed.filter(_is_at_horizon(horizon))).filter(
        _has_usable_year()
    )


def clean(feed: DataFrame) -> DataFrame:
    """Parse the measures of the :func:`kept` rows as numbers, without rounding or validation."""
    return transform_columns(kept(feed), SURVEYS.measures, from_french, number)


def validate_measures(rows: DataFrame) -> DataFrame:
    """Cast measures to their storage types and record constraint violations in ``reasons``."""
    return cast_and_validate_measures(
        rows, [OUTCOME[measure] for measure in SURVEYS.measures], from_french
    )


def triage(feed: DataFrame) -> DataFrame:
    """Cast measures to their storage types and assign every row a validation ``verdict``.

    The verdict is the first match among ``filtered`` (different horizon), ``bad_year``,
    ``rejected`` and ``accepted``. Rows marked ``bad_year`` or ``rejected`` include ``reasons``.
    The ``cells`` struct preserves the raw input values.
    """
    df = validate_measures(
        _add_label_columns(feed.withColumn("cells", F.struct(*SURVEYS.positions)))
    )
    is_invalid_year = ~_has_usable_year()
    verdict = (
        F.when(~_is_at_horizon(FIRST_HORIZON), "filtered")
        .when(is_invalid_year, "bad_year")
        .when(F.isnotnull("reasons"), "rejected")
        .otherwise("accepted")
    )
    reasons_with_year = F.when(
        is_invalid_year, F.concat_ws(",", "reasons", F.lit("survey_year"))
    )
    reasons = F.coalesce(reasons_with_year, "reasons")
    return df.withColumns({"verdict": verdict, "reasons": reasons})


def clean_surveys(spark: SparkSession, source: Source) -> DataFrame:
    """Return 18-month survey rows from 2010 on, with default names and French numbers parsed."""
    cleaned_df = clean(open_tables(spark, source)[SURVEYS.table])
    return cleaned_df.select(
        "row_id", "survey_year", "level", "name", "label", *SURVEYS.measures
    )


def classify_discipline(
    spark: SparkSession, source: Source, *, rules: KeywordRules = DISCIPLINE_FIELD
) -> DataFrame:
    """Map each survey row's discipline to a study field using keyword rules."""
    surveys_df = kept(open_tables(spark, source)[SURVEYS.table])
    return classify(surveys_df, field_code=rules).select("row_id", "field_code")


def join_nearest_year(spark: SparkSession, source: Source) -> DataFrame:
    """Match each survey row to the nearest campaign year and compute the gap in years."""
    tables = open_tables(spark, source)
    survey_year = F.col("survey_year")
    year = F.col("year")
    return (
        kept(tables[SURVEYS.table])
        .withColumn("year", nearest_year(survey_year, campaign_years(tables)))
        .filter(year.isNotNull())
        .select("row_id", survey_year, year, (survey_year - year).alias("gap"))
    )


def _add_label_columns(feed: DataFrame) -> DataFrame:
    df = evaluated_once(feed, "survey_year", parse_integer(from_french("survey_year")))
    return df.withColumns(
        {
            "level": level_of_degree(),
            "name": fill_and_truncate(
                "name", NAME_PLACEHOLDER, INSTITUTION["name"].max_length
            ),
            "label": fill_and_truncate(
                "discipline", LABEL_PLACEHOLDER, PROGRAMME["label"].max_length
            ),
        }
    )


def _is_at_horizon(horizon: str) -> Column:
    return F.isnotnull("situation") & F.col("situation").contains(horizon)


def _has_usable_year() -> Column:
    return F.zeroifnull("survey_year") >= FIRST_SURVEY_YEAR
