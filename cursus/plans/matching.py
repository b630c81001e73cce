"""Entity resolution: match feed rows to stored institutions and programmes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.text import cut, is_institution_code, strip
from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS
from cursus.model.tables import INSTITUTION
from cursus.operators.components import connected_components
from cursus.operators.containment import find_first_substring_match
from cursus.operators.joins import fits_broadcast, lookup
from cursus.operators.projection import union_by_name
from cursus.operators.similarity import find_most_similar
from cursus.plans import admission_rows, survey_rows
from cursus.runtime.scratch import materialize
from cursus.sources.tables import Source, Tables, open_tables

# A surveyed name matches an institution whose full name contains its prefix of this length.
PROBE_LENGTH = 25


def match_names(names: DataFrame, institutions: DataFrame) -> DataFrame:
    """Add the ``probe`` prefix and earliest matching ``institution_id``, if any, to distinct names.

    Matching is case-insensitive; no other normalisation is applied.
    """
    probes = materialize(names.withColumn("probe", F.lower(cut("name", PROBE_LENGTH))))
    stored_names = institutions.select("institution_id", F.lower("name").alias("text"))
    matches = find_first_substring_match(probes, stored_names, "institution_id")
    return lookup(probes, matches, "probe", "left", spread="name", computed=True)


def join_name_contains(spark: SparkSession, source: Source) -> DataFrame:
    """Match each institution name in the surveys to a stored institution by substring."""
    tables = open_tables(spark, source)
    codes = tables["institution"].select("institution_id", "code")
    return lookup(
        _match_surveyed_names(tables), codes, "institution_id", "left", spread="name"
    ).select("name", "n_rows", "institution_id", "code")


def name_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each survey row's name match against its institution code, which loads ignore."""
    tables = open_tables(spark, source)
    id_by_name = F.col("id_by_name")
    id_by_code = F.col("id_by_code")
    names = _match_surveyed_names(tables).select(
        "name", F.col("institution_id").alias("id_by_name")
    )
    codes = tables["institution"].select(
        "code", F.col("institution_id").alias("id_by_code")
    )
    df = survey_rows.kept(tables[SURVEYS.table]).withColumn("code", strip("code"))
    df = lookup(df, names, "name", "left", spread="row_id", computed=True)
    match_status = (
        F.when(id_by_name == id_by_code, "agree")
        .when(id_by_name != id_by_code, "conflict")
        .when(id_by_name.isNotNull(), "name_only")
        .when(id_by_code.isNotNull(), "code_only")
        .otherwise("unmatched")
    )
    return lookup(df, codes, "code", "left", spread="row_id").select(
        "row_id", id_by_name, id_by_code, match_status.alias("verdict")
    )


def similar_institution_names(
    spark: SparkSession, source: Source, *, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match unmatched survey names to the most similar stored institution.

    This finds typos and missing accents that would cause a load to create a duplicate institution.
    """
    tables = open_tables(spark, source)
    lower_name = F.lower("name").alias("text")
    names = _match_surveyed_names(tables)
    unmatched = materialize(
        names.filter(F.isnull("institution_id")).select("name", lower_name)
    )
    stored_names = tables["institution"].select(
        lower_name, F.col("institution_id").alias("id")
    )
    return unmatched.join(
        find_most_similar(unmatched, stored_names, threshold), "text"
    ).select("name", F.col("id").alias("institution_id"), "similarity")


def join_key_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the existing institution and programme ids, if any, for each admission row."""
    tables = open_tables(spark, source)
    df = admission_rows.add_feed_key(admission_rows.kept(tables[ADMISSIONS.table]))
    codes = tables["institution"].select("code", "institution_id")
    programmes = tables["programme"].select("institution_id", "label", "programme_id")
    df = lookup(
        df.select("row_id", "code", "label"), codes, "code", "left", spread="row_id"
    )
    if not fits_broadcast(programmes):
        # Materialize so that hot key detection does not recompute the first join.
        df = materialize(df)
    df = lookup(df, programmes, ["institution_id", "label"], "left", spread="row_id")
    status = (
        F.when(F.isnull("institution_id"), "no_institution")
        .when(F.isnull("programme_id"), "no_programme")
        .otherwise("matched")
    )
    return df.select("row_id", "institution_id", "programme_id", status.alias("status"))


def institutions_in_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored institutions referenced by the admission feed, which a load may affect."""
    tables = open_tables(spark, source)
    codes = admission_rows.kept(tables[ADMISSIONS.table]).select("code").distinct()
    return (
        tables["institution"]
        .join(codes, "code", "left_semi")
        .select(*INSTITUTION.columns)
    )


def institution_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group institution codes connected by shared names: branches, renames and duplicates."""
    aliases = materialize(_codes_and_names(open_tables(spark, source)).distinct())
    valid_aliases = aliases.filter(~F.col("name").isin("", "nan"))
    # Link each code to the lowest code with the same name to avoid generating all pairs.
    hubs = (
        valid_aliases.groupBy("name")
        .agg(F.min("code").alias("hub"), F.count("*").alias("n_codes"))
        .filter(F.col("n_codes") > 1)
    )
    edges = lookup(valid_aliases, hubs, "name", spread="code", computed=True).select(
        "code", "hub"
    )
    members = connected_components(edges).withColumnRenamed("node", "code")
    groups = members.groupBy("component").agg(
        F.min("code").alias("group_code"), F.count("*").alias("group_size")
    )
    grouped_codes = lookup(members, groups, "component", spread="code", computed=True)
    return (
        aliases.select("code")
        .distinct()
        .join(grouped_codes, "code", "left")
        .select(
            "code",
            F.coalesce("group_code", "code").alias("group_code"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _match_surveyed_names(tables: Tables) -> DataFrame:
    df = survey_rows.kept(tables[SURVEYS.table])
    names = df.groupBy("name").agg(F.count("*").alias("n_rows"))
    return match_names(names, tables["institution"])


def _codes_and_names(tables: Tables) -> DataFrame:
    normalised_cols = (
        strip("code").alias("code"),
        F.lower(strip("name")).alias("name"),
    )
    feed_pairs = union_by_name(
        tables[feed.table].select(*normalised_cols) for feed in FEEDS
    )
    valid_pairs = feed_pairs.filter(is_institution_code(F.col("code")))
    return union_by_name([tables["institution"].select(*normalised_cols), valid_pairs])
