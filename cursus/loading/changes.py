"""Feed aggregation and per-source commit logic shared by the admission and survey loads."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.loading.feeds import ARRIVAL_ORDER
from cursus.model.tables import INSTITUTION, PROGRAMME
from cursus.operators.joins import fits_broadcast, lookup
from cursus.operators.membership import find_equal_groups
from cursus.operators.projection import union_by_name
from cursus.plans.verdicts import VERDICTS, verdict_counts
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Tables

log = logging.getLogger(__name__)

# Pre-commit hook called with the source name; raising aborts the load before that commit.
CommitGuard = Callable[[str], None]

# Compression codec for intermediate or stored tables that are about as large as the feed.
AGGREGATE_CODEC = "zstd"


@dataclass(frozen=True)
class SourceReport:
    """Row counts by validation result for the files of one year or degree."""

    source: str
    n_read: int
    n_kept: int
    n_bad_year: int
    n_rejected: int
    n_accepted: int
    # Campaign years whose facts are changed by the accepted rows.
    years: Sequence[int] = ()

    def __str__(self) -> str:
        return (
            f"{self.source}: {self.n_read} rows read, {self.n_kept} kept, {self.n_accepted} "
            f"accepted, {self.n_rejected} rejected, {self.n_bad_year} outside the years"
        )


@dataclass(frozen=True)
class FeedAggregate:
    """An aggregated feed with everything a load needs, so later steps never re-read the input."""

    # Output of :func:`aggregate_by_programme`.
    rows: DataFrame
    quarantine_table: str

    def new_rejections(self, tables: Tables) -> dict[str, DataFrame]:
        """Return rejected rows that are not yet quarantined, keyed by quarantine table name."""
        name = self.quarantine_table
        rejected = self.rows.filter(F.isnotnull("rejection")).select(
            "source", "rejection.arrival.*", "rejection.reasons", "rejection.cells.*"
        )
        if name not in tables:
            return {name: rejected}
        existing = tables[name]
        if not fits_broadcast(existing):
            is_changed = ~F.col("source").isin(
                *find_equal_groups(rejected, existing, "source")
            )
            rejected = rejected.filter(is_changed)
            existing = existing.filter(is_changed)
        return find_new_rows({name: existing}, **{name: rejected})

    def reports(self) -> list[SourceReport]:
        """Return row counts by verdict for each file year or degree."""
        count_columns = [f"n_{verdict}" for verdict in VERDICTS]
        accepted = self.rows.select(F.inline("accepted")).filter(
            F.col("n_accepted") > 0
        )
        not_accepted = self.rows.filter(F.isnotnull("source")).select(
            "source", *count_columns
        )
        totals = (
            union_by_name([not_accepted, accepted])
            .fillna(0)
            .groupBy("source")
            .sum(*count_columns)
        )
        return [
            SourceReport(
                source, n_filtered + sum(kept_counts), sum(kept_counts), *kept_counts
            )
            for source, n_filtered, *kept_counts in sorted(totals.collect())
        ]


def aggregate_by_programme(
    validated: DataFrame,
    institution_key: str,
    slots: Sequence[tuple[str, int | None]],
    first_row: Column,
    fact: Column,
    is_rejected: Column,
) -> DataFrame:
    """Aggregate rows with ``source`` and ``year`` columns by ``label`` and ``institution_key``.

    Each output row holds the minimum ``first_row`` and, in ``facts``, the maximum accepted ``fact``
    for each (source, year) in ``slots``, with ``year`` added. Both structs must therefore start
    with their sort keys. ``accepted`` holds the input row count for each fact.

    Rows that are not accepted are counted by ``source`` with a null institution key. Among those,
    rows that failed validation stay separate, and only they keep their raw cells in ``rejection``.
    """
    verdict = F.col("verdict")
    should_load = F.col("loads")
    slot = F.col("slot")
    is_accepted = verdict == "accepted"
    is_quarantined = is_rejected & ~should_load
    # Emit a rejected row for both loading and quarantine, as it may be its programme's first row.
    load_flags = (
        F.when(is_accepted, F.lit([True]))
        .when(verdict == "rejected", F.lit([True, False]))
        .otherwise(F.lit([False]))
    )
    fact_key_hash = F.when(
        verdict == "rejected", F.xxhash64(institution_key, "label", "year")
    )
    count_key = F.concat_ws(
        "/",
        "source",
        F.when(is_rejected, F.concat_ws("/", *ARRIVAL_ORDER, fact_key_hash)),
    )
    slot_index = F.coalesce(
        *(
            F.when((F.col("source") == source) & F.col("year").eqNullSafe(year), index)
            for index, (source, year) in enumerate(slots)
        )
    )
    rejection = F.struct(F.struct(*ARRIVAL_ORDER).alias("arrival"), "reasons", "cells")
    # The aggregation sorts its input, so drop or null out every unneeded value first.
    projected = validated.withColumn("loads", F.explode(load_flags)).select(
        F.when(should_load, F.col("label")).otherwise(count_key).alias("label"),
        F.when(should_load, F.col(institution_key)).alias(institution_key),
        F.when(should_load, first_row).alias("first_row"),
        F.when(is_accepted, fact).alias("fact"),
        F.when(is_accepted, slot_index).alias("slot"),
        F.when(is_quarantined, rejection).alias("rejection"),
        *(
            F.when(~should_load, F.col(name)).alias(name)
            for name in ("source", "verdict")
        ),
    )
    latest_facts = (
        F.max(F.when(slot == index, F.col("fact"))).withField(
            "year", F.lit(year).cast("int")
        )
        for index, (_, year) in enumerate(slots)
    )
    accepted_counts = (
        F.struct(
            F.lit(source).alias("source"), F.count_if(slot == index).alias("n_accepted")
        )
        for index, (source, _) in enumerate(slots)
    )
    # Grouping by label first keeps equal labels adjacent in the shuffle, which compresses well.
    # Using only these two keys lets a later join on them avoid a second shuffle.
    return projected.groupBy("label", institution_key).agg(
        F.min("first_row").alias("first_row"),
        F.array_compact(F.array(*latest_facts)).alias("facts"),
        F.array(*accepted_counts).alias("accepted"),
        *(F.max(name).alias(name) for name in ("source", "rejection")),
        *verdict_counts(),
    )


def find_new_rows(tables: Tables, **candidates: DataFrame) -> dict[str, DataFrame]:
    """Return, for each named table, the distinct candidate rows that it does not yet contain."""
    return {
        name: (
            df.subtract(tables[name].select(*df.columns))
            if name in tables
            else df.distinct()
        )
        for name, df in candidates.items()
    }


def with_field_id(programmes: DataFrame, tables: Tables) -> DataFrame:
    """Look up ``field_id`` by ``field_code``, leaving it null for unmatched codes."""
    field_ids = tables["study_field"].select(
        F.col("code").alias("field_code"), "field_id"
    )
    return lookup(programmes, field_ids, "field_code", "left", spread="programme_id")


def write_changes(
    store: Store,
    institutions: DataFrame,
    programmes: DataFrame,
    rejections: Mapping[str, DataFrame],
    facts: Mapping[str, DataFrame],
) -> dict[str, StoredTable]:
    """Write new dimension rows and rejections partitioned by ``source``, and facts by ``year``."""
    inserts = {
        INSTITUTION.name: institutions.select(*INSTITUTION.columns, "source"),
        PROGRAMME.name: programmes.select(*PROGRAMME.columns, "source"),
        **rejections,
    }
    partition_columns = dict.fromkeys(inserts, "source") | dict.fromkeys(facts, "year")
    # The partitioned write sorts anyway, and sorted ids compress better in files and later shuffles.
    sorted_facts = {
        name: facts[name].sortWithinPartitions("year", "programme_id") for name in facts
    }
    return store.write_all(
        {**inserts, **sorted_facts}, partition_columns, compression=AGGREGATE_CODEC
    )


def commit_source(
    store: Store,
    snapshot: Snapshot,
    report: SourceReport,
    written: Mapping[str, StoredTable],
    guard: CommitGuard | None = None,
) -> Snapshot:
    """Commit one source's partitions of the ``written`` tables.

    Appends its dimension rows and rejections, and overwrites the fact partitions of changed years.
    """
    changes = {}
    for name, table in written.items():
        current = snapshot.tables.get(name, table.only([]))
        if table.partition_by == "year":
            changes[name] = current.replace_partitions(
                report.years, table.only(report.years)
            )
        else:
            changes[name] = current.append(table.only([report.source]))
    if guard:
        guard(report.source)
    committed = store.commit(snapshot, changes, action="load", **asdict(report))
    log.info("loaded %s", report)
    return committed
