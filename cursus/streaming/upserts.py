"""Streaming upserts for the fact tables.

Each fact records its source feed row. A batch overwrites a fact only with a row that is later in
feed order, regardless of arrival order, so late and duplicate rows never overwrite newer data.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cursus.functions.years import nearest_year
from cursus.jobs.loads import admissions_by_natural_key
from cursus.loading import admissions
from cursus.loading.changes import find_new_rows
from cursus.loading.feeds import add_arrival_columns
from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.model.rules import STANDARD_CLASSIFIERS, Classifiers
from cursus.model.tables import FACT_KEY, INSTITUTION, PROGRAMME
from cursus.operators.joins import lookup
from cursus.operators.merge import keep_last, filter_newer_than_stored
from cursus.operators.projection import cast_decimals_to_double
from cursus.plans import survey_rows
from cursus.plans.matching import match_names
from cursus.plans.verdicts import get_quarantined_rows
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import materialize, materialize_with_metrics
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Source, Tables, open_tables
from cursus.sources.warehouse import Warehouse, campaign_years
from cursus.streaming import sink
from cursus.streaming.replay import DEFAULT_BATCHES, replay

OUTCOME_KEY = ("institution_id", "label", "year")
OUTCOME_ORDER = ("after_masters", "row_id")


def start_admission_upsert(
    feed: DataFrame,
    warehouse: Warehouse,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert admissions, committing each batch's dimensions, facts and quarantined rows together.

    Dimensions are insert-only, so a row's attributes come from the first batch that references it.
    """

    def process_batch(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> Mapping[str, StoredTable]:
        digest = admissions.digest(snapshot, add_arrival_columns(batch_df))
        new_dimensions, facts = admissions.compute_changes(
            snapshot, digest, classifiers
        )
        newer_facts = filter_newer_than_stored(
            materialize(facts), snapshot["admission"], FACT_KEY, ["row_id"]
        )
        rows_to_append = digest.new_rejections(snapshot) | {
            INSTITUTION.name: new_dimensions.institutions.select(*INSTITUTION.columns),
            PROGRAMME.name: new_dimensions.programmes.select(*PROGRAMME.columns),
        }
        updated, added = run_concurrently(
            warehouse.spark,
            partial(
                sink.upserted, warehouse, snapshot, "admission", newer_facts, FACT_KEY
            ),
            partial(warehouse.write_all, rows_to_append),
        )
        return updated | sink.append_to_tables(snapshot, added)

    return sink.start(feed, warehouse, "admission_upsert", process_batch, every=every)


def stream_admission_upsert(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the admission feed into the warehouse; return the resulting admission facts."""
    target = Warehouse.open(spark, source, warehouse)
    feed = replay(open_tables(spark, source), ADMISSIONS, target, batches)
    return admissions_by_natural_key(
        sink.await_and_compact(start_admission_upsert(feed, target), target)
    )


def start_outcome_upsert(
    feed: DataFrame, dimensions: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert survey rows into ``latest_outcome`` for the institutions in ``dimensions``.

    Rows with an unmatched name are written unchanged to ``parked_survey_row`` for reprocessing by
    a full load, which can create institutions. Invalid rows go to ``invalid_survey_row``.
    ``matched_name`` caches each name's match until the institution dimension changes.
    """
    institutions = dimensions["institution"]
    (institutions_hash,) = institutions.agg(
        F.bit_xor(F.xxhash64("institution_id", "name"))
    ).first()
    year = nearest_year(F.col("survey_year"), campaign_years(dimensions))
    id_columns = ("row_id", "published_at", "degree")
    triaged = survey_rows.triage(feed).select(
        "*", year.alias("year"), survey_rows.load_order()
    )

    def process_batch(
        batch_df: DataFrame, snapshot: Snapshot
    ) -> Mapping[str, StoredTable]:
        rows = materialize(batch_df)
        valid_rows = rows.filter(F.col("verdict") == "accepted")
        match_cache = _update_matched_names(
            store, snapshot, valid_rows, institutions, institutions_hash or 0
        )
        current_matches = match_cache.read(store.spark).filter(
            F.col("edition") == (institutions_hash or 0)
        )
        enriched_rows = lookup(valid_rows, current_matches, "name", spread="row_id")
        facts = enriched_rows.select(*OUTCOME_KEY, *OUTCOME_ORDER, *SURVEYS.measures)
        latest = keep_last(facts.dropna(subset=OUTCOME_KEY), OUTCOME_KEY, OUTCOME_ORDER)
        if "latest_outcome" in snapshot:
            stored = snapshot["latest_outcome"]
            latest = filter_newer_than_stored(
                materialize(latest), stored, OUTCOME_KEY, OUTCOME_ORDER
            )
        rejected_rows = find_new_rows(
            snapshot,
            parked_survey_row=enriched_rows.filter(F.isnull("institution_id")).select(
                *id_columns, "cells.*"
            ),
            invalid_survey_row=get_quarantined_rows(rows, *id_columns),
        )
        updated, added = run_concurrently(
            store.spark,
            partial(
                sink.upserted, store, snapshot, "latest_outcome", latest, OUTCOME_KEY
            ),
            partial(store.write_all, rejected_rows),
        )
        return (
            updated
            | sink.append_to_tables(snapshot, added)
            | {"matched_name": match_cache}
        )

    loadable = triaged.filter(F.col("verdict") != "filtered")
    return sink.start(loadable, store, "outcome_upsert", process_batch, every=every)


def stream_outcome_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the survey feed; return the latest outcomes of known institutions by discipline."""
    tables = open_tables(spark, source)
    store = Store(spark, output)
    feed = replay(tables, SURVEYS, store, batches)
    snapshot = sink.await_and_compact(start_outcome_upsert(feed, tables, store), store)
    return cast_decimals_to_double(snapshot["latest_outcome"]).select(
        *OUTCOME_KEY,
        "row_id",
        *(
            "employment_rate",
            "pct_managerial",
            "pct_full_time",
            "median_salary",
            "respondents",
        ),
    )


def _update_matched_names(
    store: Store,
    snapshot: Snapshot,
    rows: DataFrame,
    institutions: DataFrame,
    institutions_hash: int,
) -> StoredTable:
    """Match names in ``rows`` not yet cached for this hash and append them to ``matched_name``."""
    names = rows.select(
        "name", F.lit(institutions_hash).cast("bigint").alias("edition")
    )
    new_names, metrics = materialize_with_metrics(
        find_new_rows(snapshot, matched_name=names)["matched_name"],
        n_names=F.count("*"),
    )
    if "matched_name" in snapshot and not metrics["n_names"]:
        return snapshot.tables["matched_name"]
    matches = store.write(match_names(new_names, institutions).drop("probe"))
    return sink.append_to_tables(snapshot, {"matched_name": matches})["matched_name"]
