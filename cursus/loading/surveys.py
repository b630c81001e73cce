"""Load surveys: resolve institutions by name, then create programmes, then merge facts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.functions.years import nearest_year
from cursus.loading.changes import (
    AGGREGATE_CODEC,
    CommitGuard,
    FeedAggregate,
    SourceReport,
    commit_source,
    aggregate_by_programme,
    with_field_id,
    write_changes,
)
from cursus.loading.feeds import ARRIVAL_ORDER
from cursus.model.feeds import SURVEYS
from cursus.model.rules import Classifiers
from cursus.model.tables import FACT_KEY, INSTITUTION_ATTRIBUTES, PROGRAMME
from cursus.operators.absorption import assign_canonical_names
from cursus.operators.joins import fits_broadcast, lookup
from cursus.operators.membership import add_membership_flag
from cursus.operators.merge import keep_first
from cursus.operators.projection import classify, union_by_name
from cursus.operators.sequence import add_row_numbers
from cursus.plans import survey_rows
from cursus.plans.matching import match_names
from cursus.plans.verdicts import is_quarantined
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import materialize, materialize_with_metrics
from cursus.sources.store import Snapshot
from cursus.sources.tables import Tables
from cursus.sources.warehouse import (
    MADE_UP_CODE_DIGITS,
    SYNTHETIC_CODE_PREFIX,
    Warehouse,
    campaign_years,
    code_number,
    last_issued,
)

NEEDS = ("institution", "programme", "outcome", "study_field", "campaign")
NEW_INSTITUTION_KIND = "Université"

# In load order. Any degree other than master is loaded as licence.
SOURCES = ("survey_master", "survey_licence")

# Bitmap size for hashed survey labels. Collisions only let extra programmes pass the pre-filter.
_LABEL_SLOTS = 2**22


@dataclass(frozen=True)
class NameResolution:
    """The result of resolving survey names to institutions."""

    # ``name``, ``institution_id`` and ``resolution``: ``stored``, ``absorbed`` or ``created``.
    names: DataFrame
    # Newly created institutions, each with its ``source``.
    institutions: DataFrame


def digest(tables: Tables, feed: DataFrame) -> FeedAggregate:
    """Aggregate the feed by name and label, with one fact per degree and campaign year."""
    years = campaign_years(tables)
    rows = add_load_order(survey_rows.triage(feed)).withColumns(
        {"year": nearest_year(F.col("survey_year"), years), "source": _source()}
    )
    aggregated = aggregate_by_programme(
        rows,
        "name",
        slots=list(product(SOURCES, years or [None])),
        first_row=F.struct("turn", "discipline"),
        fact=F.struct("turn", *SURVEYS.measures),
        is_rejected=is_quarantined(),
    )
    return FeedAggregate(materialize(aggregated, AGGREGATE_CODEC), "survey_quarantine")


def extract_survey_mentions(feed: FeedAggregate) -> DataFrame:
    """Return each ``name`` and ``label`` in the feed with its earliest ``turn`` and ``facts``."""
    return feed.rows.filter(F.isnotnull("name")).select(
        "name", "label", "first_row.*", "facts"
    )


def explode_facts(mentions: DataFrame, *columns: str) -> DataFrame:
    """Explode facts that have a campaign into rows of ``columns``, ``turn``, ``year`` and measures."""
    return mentions.select(*columns, F.inline("facts")).filter(F.isnotnull("year"))


def apply(
    warehouse: Warehouse,
    snapshot: Snapshot,
    feed: FeedAggregate,
    classifiers: Classifiers,
    guard: CommitGuard | None = None,
) -> tuple[Snapshot, Sequence[SourceReport]]:
    """Commit the master rows of an aggregated feed, then the licence rows."""
    mentions = extract_survey_mentions(feed)
    last_ids = last_issued(snapshot)
    resolution, reports = run_concurrently(
        snapshot.spark,
        lambda: resolve_names(mentions, snapshot, last_ids),
        feed.reports,
    )
    resolved = materialize(
        attach_stored_ids(mentions, resolution, snapshot), AGGREGATE_CODEC
    )
    new_programmes = build_new_programmes(resolved, snapshot, last_ids, classifiers)
    outcomes, changed_years = _merge_outcomes_by_source(
        resolved, new_programmes, snapshot
    )
    rejections = feed.new_rejections(snapshot)
    written = write_changes(
        warehouse, resolution.institutions, new_programmes, rejections, outcomes
    )
    inserts = {name: written[name] for name in written if name not in outcomes}
    reports = [
        replace(report, years=changed_years[report.source]) for report in reports
    ]
    reports.sort(key=lambda report: SOURCES.index(report.source))
    for report in reports:
        facts = {"outcome": written[report.source]} if report.years else {}
        snapshot = commit_source(warehouse, snapshot, report, inserts | facts, guard)
    return snapshot, reports


def degree() -> Column:
    """Normalize a feed row's degree to ``master``, or ``licence`` for any other value."""
    return F.when(F.col("degree") == "master", "master").otherwise("licence")


def add_load_order(rows: DataFrame) -> DataFrame:
    """Add ``turn``, the sort key that defines the load order."""
    return rows.withColumn("turn", F.struct(survey_rows.load_order(), *ARRIVAL_ORDER))


def split_matched_names(
    mentions: DataFrame, institutions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split names into matched (with ``institution_id``) and unmatched (with ``founder``).

    Equivalent to processing names sequentially by earliest ``turn``. ``founder`` is the canonical
    name for a name that matches no existing institution: an earlier canonical name if one matches,
    otherwise the name itself.
    """
    names = mentions.groupBy("name").agg(F.min("turn").alias("turn"))
    is_unmatched = F.isnull("institution_id")
    match_results, metrics = materialize_with_metrics(
        match_names(names, institutions), n_unknown=F.count_if(is_unmatched)
    )
    unmatched = match_results.filter(is_unmatched).withColumn("text", F.lower("name"))
    if metrics["n_unknown"]:
        unmatched = materialize(
            assign_canonical_names(unmatched).select("name", "turn", "founder")
        )
    else:
        unmatched = unmatched.select("name", "turn", F.col("name").alias("founder"))
    return match_results.filter(~is_unmatched), unmatched


def resolve_names(
    mentions: DataFrame, tables: Tables, last_ids: Mapping[str, int]
) -> NameResolution:
    """Resolve survey names to institutions, creating new ones where needed.

    Each canonical name from :func:`split_matched_names` is assigned an unused id and code.
    """
    matched, unmatched = split_matched_names(mentions, tables["institution"])
    is_canonical = F.col("name") == F.col("founder")
    canonical_names = add_row_numbers(
        unmatched.filter(is_canonical).select("name", "turn"), ["turn"], "serial"
    )
    code = F.format_string(
        f"{SYNTHETIC_CODE_PREFIX}%0{MADE_UP_CODE_DIGITS}d", "code_number"
    )
    new_institutions = _assign_code_numbers(
        canonical_names, tables["institution"], last_ids["code_number"]
    ).select(
        (F.col("serial") + last_ids["institution_id"]).alias("institution_id"),
        code.alias("code"),
        "name",
        *(
            F.lit(None).cast("string").alias(c)
            for c in INSTITUTION_ATTRIBUTES
            if c != "name"
        ),
        F.lit(NEW_INSTITUTION_KIND).alias("kind"),
        _source(),
    )
    canonical_ids = new_institutions.select(
        F.col("name").alias("founder"), "institution_id"
    )
    resolved = union_by_name(
        [
            matched.withColumn("resolution", F.lit("stored")),
            lookup(unmatched, canonical_ids, "founder", spread="name").withColumn(
                "resolution", F.when(is_canonical, "created").otherwise("absorbed")
            ),
        ]
    )
    return NameResolution(
        resolved.select("name", "institution_id", "resolution"), new_institutions
    )


def attach_stored_ids(
    mentions: DataFrame, resolution: NameResolution, snapshot: Snapshot
) -> DataFrame:
    """Replace ``name`` with ``institution_id`` and add the existing ``programme_id``, if any."""
    names = resolution.names.select("name", "institution_id")
    existing = snapshot["programme"].select(*PROGRAMME.key, "programme_id")
    if not fits_broadcast(existing):
        # Programmes whose label is in no survey cannot match, so filter them out before the shuffle.
        label_bucket = F.pmod(F.xxhash64("label"), _LABEL_SLOTS) + 1
        existing = (
            add_membership_flag(existing, mentions, label_bucket, "wanted")
            .filter("wanted")
            .drop("wanted")
        )
    rows = lookup(mentions, names, "name", spread="turn", computed=True).drop("name")
    return lookup(rows, existing, PROGRAMME.key, "left", spread="turn")


def build_new_programmes(
    resolved: DataFrame,
    snapshot: Snapshot,
    last_ids: Mapping[str, int],
    classifiers: Classifiers,
) -> DataFrame:
    """Build a programme from the first row of each new (institution, discipline) pair."""
    unmatched = resolved.filter(F.isnull("programme_id"))
    candidates = unmatched.select(*PROGRAMME.key, "turn", "discipline")
    level = F.when(F.col("turn.after_masters"), survey_rows.LICENCE).otherwise(
        survey_rows.MASTER
    )
    first_rows = keep_first(candidates, PROGRAMME.key, ["turn"]).withColumn(
        "level", level
    )
    rows = classify(first_rows, field_code=classifiers.discipline_field).drop(
        "discipline"
    )
    with_ids = add_row_numbers(rows, ["turn"], "programme_id", last_ids["programme_id"])
    return with_field_id(with_ids, snapshot).withColumn("source", _source())


def _source() -> Column:
    master, licence = SOURCES
    return (
        F.when(F.col("turn.after_masters"), licence).otherwise(master).alias("source")
    )


def _assign_code_numbers(
    new_institutions: DataFrame, existing: DataFrame, highest: int
) -> DataFrame:
    """Assign sequential code numbers after ``highest``, wrapping around to fill unused gaps."""
    n_codes = 10**MADE_UP_CODE_DIGITS
    n_new = new_institutions.count()
    if highest + n_new < n_codes:
        return new_institutions.withColumn("code_number", F.col("serial") + highest)
    unused_codes = (
        existing.sparkSession.range(n_codes)
        .toDF("code_number")
        .join(existing.select(code_number()).dropna(), "code_number", "left_anti")
        .withColumn("distance", F.pmod(F.col("code_number") - highest - 1, n_codes))
    )
    with_codes = materialize(
        new_institutions.join(
            add_row_numbers(unused_codes, ["distance"], "serial"), "serial"
        )
    )
    if with_codes.count() < n_new:
        raise ValueError(
            f"{n_new} new institutions need more made-up codes than are left"
        )
    return with_codes


def _merge_outcomes_by_source(
    resolved: DataFrame, new_programmes: DataFrame, tables: Tables
) -> tuple[dict[str, DataFrame], dict[str, list[int]]]:
    """Return, per source, the post-merge facts of the years it changes, and the list of those years.

    If applying both sources reproduces the existing facts, neither reports a change. A single full
    outer join yields every version of each fact, including unchanged ones, so each is shuffled once.
    """
    new_ids = new_programmes.select(*PROGRAMME.key, "programme_id")
    unmatched = resolved.filter(F.isnull("programme_id")).drop("programme_id")
    with_ids = (
        resolved.filter(F.isnotnull("programme_id")),
        lookup(unmatched, new_ids, PROGRAMME.key, "left", spread="turn"),
    )
    measures = F.struct(*SURVEYS.measures)
    load_order = F.col("turn")
    non_measure_columns = [
        name for name in tables["outcome"].columns if name not in SURVEYS.measures
    ]
    master, licence = SOURCES

    def collect_changed_years(old_column: str, new_column: str) -> Column:
        years = F.collect_set(
            F.when(~F.equal_null(old_column, new_column), F.col("year"))
        )
        return F.sort_array(years)

    versions, metrics = materialize_with_metrics(
        union_by_name(explode_facts(df, "programme_id") for df in with_ids)
        .groupBy(*FACT_KEY)
        .agg(
            F.max_by(measures, F.when(~load_order["after_masters"], load_order)).alias(
                master
            ),
            F.max_by(measures, load_order).alias(licence),
        )
        .join(
            tables["outcome"].select(*non_measure_columns, measures.alias("stored")),
            list(FACT_KEY),
            "full",
        )
        .withColumns({source: F.coalesce(source, "stored") for source in SOURCES}),
        **{
            new: collect_changed_years(old, new)
            for old, new in pairwise(("stored", *SOURCES))
        },
        in_the_end=collect_changed_years("stored", licence),
    )
    changed_years = {
        source: list(metrics[source]) if metrics["in_the_end"] else []
        for source in SOURCES
    }
    outcomes = {}
    for source in filter(changed_years.get, SOURCES):
        is_changed = F.col("year").isin(changed_years[source])
        facts = versions.filter(is_changed & F.isnotnull(source)).select(
            *non_measure_columns, f"{source}.*"
        )
        outcomes[source] = facts.select(*tables["outcome"].columns)
    return outcomes, changed_years
