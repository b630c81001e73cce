"""Entry point for loading feeds into the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.loading import admissions, surveys
from cursus.loading.changes import CommitGuard, FeedAggregate, SourceReport
from cursus.loading.feeds import feed_rows
from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS, Feed
from cursus.model.rules import STANDARD_CLASSIFIERS, Classifiers
from cursus.plans.audits import audit_table_counts
from cursus.runtime.scratch import intermediate_scope
from cursus.sources.files import FeedFiles, Files
from cursus.sources.landing import Landing
from cursus.sources.store import Snapshot
from cursus.sources.warehouse import Warehouse, WarehouseUnavailableError

log = logging.getLogger(__name__)

# Feeds per stage, in load order: surveys are matched to institutions inserted by admissions.
STAGES = {
    "all": (ADMISSIONS.name, SURVEYS.name),
    "admissions": (ADMISSIONS.name,),
    "surveys": (SURVEYS.name,),
    "report": (),
}
_FEED_LOADERS = {ADMISSIONS.name: admissions, SURVEYS.name: surveys}


def run_stage(
    warehouse: Warehouse,
    source: Files,
    stage: str = "all",
    *,
    years: Sequence[int] | None = None,
    degrees: Sequence[str] | None = None,
    layouts: Sequence[Feed] = FEEDS,
    position_maps: DataFrame | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
    guard: CommitGuard | None = None,
) -> list[SourceReport]:
    """Load a stage's feeds from tables or files, then log the row count of every table.

    ``years`` filters admissions and ``degrees`` filters surveys; excluded rows are ignored
    entirely. Files are parsed using their feed's entry in ``layouts``, unless overridden by a row
    in ``position_maps``; see :meth:`FeedFiles.staged`.

    A missing feed is logged and skipped. Loading is idempotent, so an interrupted load can be
    resumed by rerunning it.
    """
    if stage not in STAGES:
        raise ValueError(f"the stage must be one of {', '.join(STAGES)}, not {stage!r}")
    required_tables = {
        table for name in STAGES[stage] for table in _FEED_LOADERS[name].NEEDS
    }
    if missing_tables := required_tables - warehouse.snapshot().keys():
        raise WarehouseUnavailableError(
            f"the warehouse lacks {', '.join(sorted(missing_tables))}"
        )
    spark = warehouse.spark
    feeds = {feed.name: feed for feed in (*FEEDS, *layouts)}
    filters = {
        ADMISSIONS.name: (F.col("file_year"), years),
        SURVEYS.name: (surveys.degree(), degrees),
    }

    def aggregate_feed(name: str, snapshot: Snapshot) -> FeedAggregate | None:
        df, (column, values) = (
            feed_rows(spark, source, feeds[name], position_maps),
            filters[name],
        )
        if df is None:
            return None
        return _FEED_LOADERS[name].digest(
            snapshot, df if values is None else df.filter(column.isin(*values))
        )

    reports = []
    with intermediate_scope(spark):
        if isinstance(source, Landing | FeedFiles):
            source = FeedFiles.open(spark, source)
            source.report_skipped(warehouse)
        snapshot = warehouse.snapshot()
        for name in STAGES[stage]:
            # Aggregate each feed just before loading it, so an aborted load wastes no shuffle.
            if aggregate := aggregate_feed(name, snapshot):
                snapshot, feed_reports = _FEED_LOADERS[name].apply(
                    warehouse, snapshot, aggregate, classifiers, guard
                )
                reports += feed_reports
    requested_sources = {
        f"{name}_{tag}" for name in STAGES[stage] for tag in filters[name][1] or ()
    }
    for missing_source in sorted(
        requested_sources - {report.source for report in reports}
    ):
        log.warning("skipping %s, which has no rows", missing_source)
    _log_table_counts(snapshot)
    return reports


def _log_table_counts(snapshot: Snapshot) -> None:
    if not log.isEnabledFor(logging.INFO):
        return
    for table, n_rows, error in audit_table_counts(snapshot.spark, snapshot).collect():
        if error:
            log.error("%s cannot be counted: %s", table, error)
        else:
            log.info("%s has %s rows", table, n_rows)
