"""Record linkage between surveyed disciplines and admission programmes.

A survey may use "Droit" where admissions use "Licence - Droit - parcours européen". These are
loaded as separate programmes, so the course's admission and outcome facts share no join key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.scores import employment_score
from cursus.functions.text import words
from cursus.model.tables import FACT_KEY, LABEL_PLACEHOLDER, OTHER
from cursus.operators.joins import lookup
from cursus.operators.merge import keep_first, keep_last
from cursus.operators.projection import cast_decimals_to_double, union_by_name
from cursus.plans.outcomes import get_comparable_facts
from cursus.plans.snowflake import with_dimensions
from cursus.runtime.scratch import materialize
from cursus.sources.tables import Source, Tables, open_tables

# French function words and degree names, which say nothing about the subject of a programme.
STOP_WORDS = (
    "a",
    "au",
    "aux",
    "d",
    "de",
    "des",
    "du",
    "en",
    "et",
    "l",
    "la",
    "le",
    "les",
    "pour",
    "bts",
    "but",
    "cpge",
    "licence",
    "master",
)


def link_survey_programmes(spark: SparkSession, source: Source) -> DataFrame:
    """Link surveyed disciplines to admission programmes, with the latest facts for each side.

    A programme surveyed under its own label links to itself. Any other links to a discipline at
    the same institution whose subject words all occur in its label, ignoring case, accents and
    order. Candidates are ranked by highest word count, then same level, then same field.
    ``word_share`` is the fraction of the programme's words covered by the discipline. An
    unmatched discipline produces one row with a null ``programme_id``.
    """
    programmes = materialize(_programmes_with_facts(open_tables(spark, source)))
    has_admission = F.isnotnull("admission")
    has_outcome = F.isnotnull("outcome")
    programme_cols = ("programme_id", "label", "level", "field_id", "words")
    self_links = programmes.filter(has_outcome).withColumns(
        {f"survey_{name}": F.col(name) for name in programme_cols}
    )
    disciplines = self_links.drop(*programme_cols, "admission")
    candidates = _match_disciplines_to_programmes(
        disciplines, programmes.filter(has_admission & ~has_outcome).drop("outcome")
    )
    same_level = F.col("level") == F.col("survey_level")
    same_field = F.equal_null("field_id", "survey_field_id")
    match_order = [
        -F.size("survey_words"),
        ~same_level,
        ~same_field,
        "survey_programme_id",
    ]
    word_share = F.try_divide(F.array_size("survey_words"), F.array_size("words"))
    best_matches = keep_first(candidates, ["programme_id"], match_order)
    links = union_by_name([best_matches, self_links.filter(has_admission)]).select(
        "survey_programme_id",
        "programme_id",
        "label",
        F.coalesce(F.round(word_share, 3), F.lit(1.0)).alias("word_share"),
        same_level.alias("same_level"),
        same_field.alias("same_field"),
        "admission",
    )
    links = materialize(links)
    linked = lookup(links, disciplines, "survey_programme_id", spread="programme_id")
    linked_ids = links.select("survey_programme_id").distinct()
    return union_by_name(
        [linked, disciplines.join(linked_ids, "survey_programme_id", "left_anti")]
    ).select(
        "institution_id",
        "survey_programme_id",
        F.col("survey_label").alias("discipline"),
        "programme_id",
        "label",
        "word_share",
        "same_level",
        "same_field",
        "admission.*",
        "outcome.*",
    )


def programme_guide(tables: Tables) -> DataFrame:
    """Left-join each admission fact to one reliable survey fact from the same or an earlier year.

    Candidates come from the linked disciplines and are ranked by highest ``word_share``, then
    by latest survey year.
    """
    facts = tables["admission"]
    links = link_survey_programmes(facts.sparkSession, tables).filter(
        F.isnotnull("programme_id")
    )
    links = materialize(
        links.select("programme_id", "survey_programme_id", "word_share")
    )
    surveys = get_comparable_facts(tables).select(
        F.col("programme_id").alias("survey_programme_id"),
        F.col("year").alias("outcome_year"),
        *("employment_rate", "median_salary", "respondents"),
        employment_score().alias("score"),
    )
    candidates = (
        lookup(links, surveys, "survey_programme_id", spread="programme_id")
        .join(facts.select(*FACT_KEY), "programme_id")
        .filter(F.col("outcome_year") <= F.col("year"))
    )
    match_order = [-F.col("word_share"), -F.col("outcome_year"), "survey_programme_id"]
    best_matches = keep_first(candidates, FACT_KEY, match_order).drop("word_share")
    return cast_decimals_to_double(
        with_dimensions(facts, tables, institution=True)
        .select(*FACT_KEY, "code", "label", "applications", "admitted", "access_rate")
        .join(best_matches, list(FACT_KEY), "left")
    )


def extract_subject_words(label_col: str) -> Column:
    """Return a label's distinct words without stop words, or null for a placeholder label."""
    subject_words = F.array_except(words(label_col), F.lit(list(STOP_WORDS)))
    return F.when(~F.col(label_col).isin(LABEL_PLACEHOLDER, OTHER), subject_words)


def _programmes_with_facts(tables: Tables) -> DataFrame:
    def get_latest_facts(table: str, *measures: str) -> DataFrame:
        metrics = F.struct(F.col("year").alias(f"{table}_year"), *measures).alias(table)
        facts = cast_decimals_to_double(tables[table]).select(
            "programme_id", "year", metrics
        )
        return keep_last(facts, ["programme_id"], ["year"]).drop("year")

    return (
        tables["programme"]
        .withColumn("words", extract_subject_words("label"))
        .join(
            get_latest_facts("admission", "access_rate", "admitted"),
            "programme_id",
            "left",
        )
        .join(
            get_latest_facts("outcome", "employment_rate", "median_salary"),
            "programme_id",
            "left",
        )
    )


def _match_disciplines_to_programmes(
    disciplines: DataFrame, programmes: DataFrame
) -> DataFrame:
    """Return the pairs in which the programme contains all of the discipline's words.

    Each discipline's rarest word within its institution is the blocking key for the join.
    """
    join_key = ["institution_id", "word"]
    programme_words = programmes.withColumn("word", F.explode("words"))
    frequencies = materialize(programme_words.groupBy(*join_key).count())
    # Deduplicate disciplines that would match the same programmes and rank equally.
    dedup_key = ["institution_id", "survey_words", "survey_level", "survey_field_id"]
    deduplicated = keep_first(
        disciplines.select("survey_programme_id", *dedup_key).withColumn(
            "survey_words", F.array_sort("survey_words")
        ),
        dedup_key,
        ["survey_programme_id"],
    )
    discipline_words = lookup(
        deduplicated.withColumn("word", F.explode("survey_words")),
        frequencies,
        join_key,
        "left",
        spread="survey_programme_id",
    )
    rarest_words = keep_first(
        discipline_words, ["survey_programme_id"], ["count", "word"]
    )
    candidates = lookup(
        programme_words, rarest_words, join_key, spread="programme_id", computed=True
    )
    return candidates.filter(F.size(F.array_except("survey_words", "words")) == 0)
