"""Load admissions: new institutions and programmes from the earliest rows, facts from the latest."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.functions.text import cut, institution_code_to_ordinal, is_institution_code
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
from cursus.model.feeds import ADMISSIONS
from cursus.model.rules import Classifiers
from cursus.model.tables import FACT_KEY, INSTITUTION, INSTITUTION_ATTRIBUTES, PROGRAMME
from cursus.operators.joins import fits_broadcast, lookup
from cursus.operators.membership import find_equal_groups, add_membership_flag
from cursus.operators.merge import get_new_records, upsert_by_integer_key
from cursus.operators.projection import classify, union_by_name
from cursus.operators.sequence import add_row_numbers
from cursus.plans import admission_rows
from cursus.plans.snowflake import programmes
from cursus.plans.verdicts import source_name
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import materialize
from cursus.sources.store import Snapshot
from cursus.sources.warehouse import Warehouse, campaign_years, last_issued

log = logging.getLogger(__name__)

NEEDS = ("institution", "programme", "admission", "study_field", "campaign")
PROGRAMME_KEY = ["code", "label"]
CREATION_ORDER = ("year", *ARRIVAL_ORDER)
# A row's arrival order plus its institution and programme attributes.
DIMENSION_COLUMNS = (*ARRIVAL_ORDER, *INSTITUTION_ATTRIBUTES, "track")


@dataclass(frozen=True)
class NewDimensions:
    """Institutions and programmes to insert, with their assigned ids."""

    institutions: DataFrame
    programmes: DataFrame


def digest(snapshot: Snapshot, feed: DataFrame) -> FeedAggregate:
    """Aggregate the feed to one row per programme.

    Existing programmes carry their ``programme_id``; new ones keep their natural key and first row.
    """
    years = campaign_years(snapshot)
    code = F.col("code")
    rows = admission_rows.add_feed_key(admission_rows.triage(feed, years))
    institution = F.struct(*INSTITUTION_ATTRIBUTES)
    if not fits_broadcast(feed):
        # Existing institutions are never updated, so their attributes need not be shuffled.
        existing = snapshot["institution"].filter(is_institution_code(code))
        rows = add_membership_flag(
            rows, existing, institution_code_to_ordinal(code), "is_stored"
        )
        institution = F.when(~F.col("is_stored"), institution)
    aggregated = aggregate_by_programme(
        rows.withColumn("source", source_name(ADMISSIONS)),
        "code",
        slots=[(_source(year), year) for year in years or [None]],
        first_row=F.struct(*CREATION_ORDER, "track", institution.alias("institution")),
        fact=F.struct(*ARRIVAL_ORDER, *ADMISSIONS.measures),
        is_rejected=F.col("verdict") == "rejected",
    )
    is_new = F.isnotnull("code") & F.isnull("programme_id")
    new_only_columns = {
        name: F.when(is_new, F.col(name)) for name in (*PROGRAMME_KEY, "first_row")
    }
    with_ids = with_stored_programme_id(aggregated, feed, snapshot).withColumns(
        new_only_columns
    )
    return FeedAggregate(materialize(with_ids, AGGREGATE_CODEC), "admission_quarantine")


def apply(
    warehouse: Warehouse,
    snapshot: Snapshot,
    feed: FeedAggregate,
    classifiers: Classifiers,
    guard: CommitGuard | None = None,
) -> tuple[Snapshot, Sequence[SourceReport]]:
    """Commit each campaign year of an aggregated feed separately, in ascending order."""
    (new_dims, facts), reports, changed_years = run_concurrently(
        snapshot.spark,
        lambda: compute_changes(snapshot, feed, classifiers),
        feed.reports,
        lambda: _find_changed_years(snapshot, feed),
    )
    reports = [
        replace(r, years=[changed_years[r.source]]) if r.source in changed_years else r
        for r in reports
    ]
    is_changed = F.col("year").isin(*changed_years.values())
    existing = snapshot["admission"].filter(is_changed)
    updates = facts.filter(is_changed)
    written = write_changes(
        warehouse,
        new_dims.institutions,
        new_dims.programmes,
        feed.new_rejections(snapshot),
        (
            {"admission": upsert_by_integer_key(existing, updates, FACT_KEY)}
            if changed_years
            else {}
        ),
    )
    for report in reports:
        if report.n_accepted or report.n_rejected:
            snapshot = commit_source(warehouse, snapshot, report, written, guard)
        else:
            log.warning(
                "skipping a year without a campaign or without usable rows, %s", report
            )
    return snapshot, reports


def compute_changes(
    snapshot: Snapshot, feed: FeedAggregate, classifiers: Classifiers
) -> tuple[NewDimensions, DataFrame]:
    """Return a feed's new dimension rows (even from invalid rows) and its latest valid facts."""
    unmatched = feed.rows.filter(F.isnotnull("code") & F.isnull("programme_id"))
    first_rows = (
        unmatched.select(*PROGRAMME_KEY, "first_row.*", "first_row.institution.*")
        .withColumn("source", F.concat_ws("_", F.lit(ADMISSIONS.name), "year"))
        .drop("institution")
    )
    new_dims = build_new_dimensions(first_rows, snapshot, classifiers)
    # Materialize the new programmes so each consumer does not recompute the institution join.
    new_programmes = new_dims.programmes.select(*PROGRAMME.columns, "code", "source")
    new_dims = replace(
        new_dims, programmes=materialize(new_programmes, AGGREGATE_CODEC)
    )
    new_ids = new_dims.programmes.select(*PROGRAMME_KEY, "programme_id")
    with_ids = (
        feed.rows.filter(F.isnotnull("programme_id")),
        unmatched.drop("programme_id").join(new_ids, PROGRAMME_KEY),
    )
    return new_dims, union_by_name(map(_extract_facts, with_ids))


def with_stored_programme_id(
    rows: DataFrame, feed: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Left-join the existing ``programme_id`` to feed rows already reduced to a few per programme."""
    if fits_broadcast(snapshot["programme"]) or not fits_broadcast(feed):
        existing = programmes(snapshot, institution=True)
    else:
        # Broadcast a small feed, such as a micro-batch, to avoid shuffling the large dimensions.
        feed_keys = admission_rows.add_feed_key(admission_rows.kept(feed)).select(
            *PROGRAMME_KEY
        )
        resolved_keys = snapshot["institution"].join(
            F.broadcast(feed_keys.distinct()), "code"
        )
        existing = snapshot["programme"].join(
            F.broadcast(resolved_keys), list(PROGRAMME.key)
        )
    return rows.join(
        existing.select(*PROGRAMME_KEY, "programme_id"), PROGRAMME_KEY, "left"
    )


def build_new_dimensions(
    first_rows: DataFrame, snapshot: Snapshot, classifiers: Classifiers
) -> NewDimensions:
    """Build each new programme from its first row, along with any missing institutions."""
    last_ids = last_issued(snapshot)
    institutions, new_programmes = run_concurrently(
        snapshot.spark,
        lambda: new_institutions(first_rows, snapshot, last_ids, classifiers),
        lambda: _build_new_programmes(first_rows, last_ids, classifiers),
    )
    institution_ids = union_by_name(
        df.select("code", "institution_id")
        for df in (snapshot["institution"], institutions)
    )
    with_ids = lookup(
        with_field_id(new_programmes, snapshot),
        institution_ids,
        "code",
        spread="programme_id",
    )
    return NewDimensions(institutions, with_ids)


def new_institutions(
    mentions: DataFrame,
    snapshot: Snapshot,
    last_ids: Mapping[str, int],
    classifiers: Classifiers,
) -> DataFrame:
    """Build an institution from the first row of each new code, assigning ids in that order."""
    candidates = mentions.drop("label")
    first_rows = get_new_records(
        candidates, snapshot["institution"], ["code"], CREATION_ORDER
    )
    truncated = {
        name: cut(name, INSTITUTION[name].max_length) for name in INSTITUTION_ATTRIBUTES
    }
    rows = classify(first_rows, kind=classifiers.institution_kind).withColumns(
        truncated
    )
    rows = rows.drop("track").fillna({"name": ""})
    return add_row_numbers(
        rows, CREATION_ORDER, "institution_id", last_ids["institution_id"]
    )


def _source(year: int | None) -> str:
    return f"{ADMISSIONS.name}_{year}"


def _extract_facts(digested: DataFrame) -> DataFrame:
    # Row numbers within files cannot be compared with the ids of rows that are streamed in later.
    row_id = F.when(F.isnull("file_id"), F.col("row_id")).alias("row_id")
    facts = digested.select("programme_id", F.inline("facts"))
    return facts.select(*FACT_KEY, *ADMISSIONS.measures, row_id)


def _find_changed_years(snapshot: Snapshot, feed: FeedAggregate) -> dict[str, int]:
    """Map each source that has new or updated facts to its year.

    A year with a new programme has changed, and a year whose loaded facts equal the feed's has
    not. Only the remaining years need a row-level anti join.
    """
    facts = _extract_facts(feed.rows)
    existing = snapshot["admission"]
    year = F.col("year")
    has_new_programme = dict(
        facts.groupBy(year).agg(F.bool_or(F.isnull("programme_id"))).collect()
    )
    changed_years = set(filter(has_new_programme.get, has_new_programme))
    if years_to_check := has_new_programme.keys() - changed_years:
        sides = (facts, existing.filter(F.isnotnull("row_id")))
        years_to_check -= find_equal_groups(
            *(df.filter(year.isin(*years_to_check)) for df in sides), "year"
        )
    if years_to_check:
        payload = F.struct(*ADMISSIONS.measures, "row_id").alias("figures")
        new, old = (df.filter(year.isin(*years_to_check)) for df in (facts, existing))
        new = new.select(*FACT_KEY, payload)
        old = old.select(*FACT_KEY, payload)
        changed_facts = new.join(old, old.columns, "left_anti")
        changed_years |= {
            row.year for row in changed_facts.select(year).distinct().collect()
        }
    return {_source(value): value for value in sorted(changed_years)}


def _build_new_programmes(
    first_rows: DataFrame, last_ids: Mapping[str, int], classifiers: Classifiers
) -> DataFrame:
    rows = classify(
        first_rows, level=classifiers.track_level, field_code=classifiers.track_field
    )
    rows = rows.drop("track", *INSTITUTION_ATTRIBUTES)
    return add_row_numbers(
        rows, CREATION_ORDER, "programme_id", last_ids["programme_id"]
    )
