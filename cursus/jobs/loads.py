"""Jobs that load the feeds into the warehouse."""

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.jobs.readback import (
    FACT_TOTALS,
    flag_new_rows,
    table_sizes,
    table_partition_sizes,
    with_fact_totals,
)
from cursus.loading.stages import run_stage
from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS, Feed
from cursus.model.rules import STANDARD_CLASSIFIERS, Classifiers
from cursus.model.tables import ADMISSION, CAMPAIGN, OUTCOME, Table
from cursus.operators.projection import cast_decimals_to_double, union_by_name
from cursus.plans import column_maps
from cursus.plans.admission_rows import FEED_KEY
from cursus.plans.snowflake import programmes, with_dimensions
from cursus.runtime.scratch import intermediate_scope
from cursus.sources.files import FeedFiles
from cursus.sources.landing import Landing
from cursus.sources.tables import Source, Tables, open_tables
from cursus.sources.warehouse import Warehouse, campaign_years, validate_campaign_years

log = logging.getLogger(__name__)


class SimulatedLoadFailure(RuntimeError):
    """Failure injected by :func:`load_restart` to test recovery."""


def admissions_by_natural_key(tables: Tables) -> DataFrame:
    """Return admission facts with institution codes and programme labels instead of ids."""
    facts = with_dimensions(tables["admission"], tables, institution=True)
    return cast_decimals_to_double(facts.select(*FEED_KEY, *ADMISSIONS.measures))


def load_admissions(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    landing: Landing | None = None,
    years: Sequence[int] | None = None,
    layouts: Sequence[Feed] = FEEDS,
    position_maps: DataFrame | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Load the admission feed, or the files in ``landing``; return all admission facts.

    See :func:`~cursus.loading.stages.run_stage` for the remaining options.
    """
    target = Warehouse.open(spark, source, warehouse)
    read_options = {
        "layouts": layouts,
        "position_maps": position_maps,
        "classifiers": classifiers,
    }
    run_stage(target, landing or source, "admissions", years=years, **read_options)
    return admissions_by_natural_key(target.snapshot())


def load_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    landing: Landing | None = None,
    degrees: Sequence[str] | None = None,
    layouts: Sequence[Feed] = FEEDS,
    position_maps: DataFrame | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Load the survey feed, or the files in ``landing``; return the resulting outcome facts.

    See :func:`~cursus.loading.stages.run_stage` for the remaining options.
    """
    target = Warehouse.open(spark, source, warehouse)
    before = target.snapshot()
    read_options = {
        "layouts": layouts,
        "position_maps": position_maps,
        "classifiers": classifiers,
    }
    run_stage(target, landing or source, "surveys", degrees=degrees, **read_options)
    return _facts_by_natural_key(flag_new_rows(before, target.snapshot()), OUTCOME)


def load_all(
    spark: SparkSession,
    source: Source,
    *,
    stage: str = "all",
    warehouse: str | None = None,
    landing: Landing | None = None,
    years: Sequence[int] | None = None,
    degrees: Sequence[str] | None = None,
    layouts: Sequence[Feed] = FEEDS,
    position_maps: DataFrame | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Run a load stage (the full load by default); return each table's size before and after.

    The stages are ``all``, ``admissions``, ``surveys`` and ``report``, which loads nothing. See
    :func:`~cursus.loading.stages.run_stage` for the remaining options.
    """
    target = Warehouse.open(spark, source, warehouse)
    before = target.snapshot()
    read_options = {
        "layouts": layouts,
        "position_maps": position_maps,
        "classifiers": classifiers,
    }
    run_stage(
        target, landing or source, stage, years=years, degrees=degrees, **read_options
    )
    sizes_before = table_sizes(before).select(
        "table_name", F.col("n_rows").alias("rows_before")
    )
    return sizes_before.join(table_sizes(target.snapshot()), "table_name")


def load_one_source(
    spark: SparkSession,
    source: Source,
    *,
    year: int | None = 2022,
    degree: str | None = "master",
    warehouse: str | None = None,
    landing: Landing | None = None,
) -> DataFrame:
    """Load one admission year, then one survey degree; return the table sizes after each.

    Use this to load a corrected file: all other feed rows are ignored. Pass ``None`` for
    ``year`` or ``degree`` to load only the other.
    """
    phases = {}
    if year is not None:
        phases[f"{ADMISSIONS.name}_{year}"] = "admissions"
    if degree is not None:
        phases[f"{SURVEYS.name}_{degree}"] = "surveys"
    if not phases:
        raise ValueError("name a year or a degree to load")
    target = Warehouse.open(spark, source, warehouse)
    sizes = []
    for phase, stage in phases.items():
        run_stage(target, landing or source, stage, years=[year], degrees=[degree])
        sizes.append(
            table_partition_sizes(target.snapshot()).select(
                F.lit(phase).alias("phase"), "*"
            )
        )
    return union_by_name(sizes)


def load_drifted_files(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    landing: Landing | None = None,
    layouts: Sequence[Feed] = FEEDS,
    proposals: DataFrame | None = None,
) -> DataFrame:
    """Load files with schema drift using per-file column position maps; return all facts.

    ``proposals`` has a ``proposed_position`` per ``file_id`` and ``column_name``, as returned by
    ``repair_column_maps``. By default positions come from headers only: if an expected header has
    moved, the file is mapped by header and columns with a missing header are left null. The
    applied maps are published as ``position_map``.

    Without ``landing``, the files archived in ``source`` are unpacked to a directory first.
    """
    target = Warehouse.open(spark, source, warehouse)
    before = target.snapshot()
    with intermediate_scope(spark):
        landing = landing or Landing.unpack(open_tables(spark, source)["feed_files"])
        files = FeedFiles.open(spark, landing).inspected()
        if proposals is None:
            proposals = column_maps.propose_positions_by_header(files, layouts)
        mappings = target.publish({"position_map": proposals})["position_map"]
        counts = mappings.agg(
            F.count_distinct("file_id"), F.count_if(F.isnull("proposed_position"))
        )
        log.warning(
            "files read by a position map: %d, columns left null: %d", *counts.first()
        )
        run_stage(
            target,
            files,
            layouts=layouts,
            position_maps=column_maps.position_maps(mappings),
        )
    tables = flag_new_rows(before, target.snapshot())
    return union_by_name(
        _facts_by_natural_key(tables, fact).select(
            F.lit(fact.name).alias("table_name"), "*"
        )
        for fact in (ADMISSION, OUTCOME)
    )


def load_restart(
    spark: SparkSession, source: Source, *, failing_year: int = 2022
) -> DataFrame:
    """Test recovery on a copy of the warehouse: interrupt a load, resume it, then rerun it.

    The first run fails when the admissions of ``failing_year`` are written but not yet committed.
    Returns the table sizes visible to a new reader after each of the three runs.
    """

    def inject_failure(pending_batch: str) -> None:
        # Later years and surveys sort after this batch, so the load fails even if the year is empty.
        if pending_batch >= f"{ADMISSIONS.name}_{failing_year}":
            raise SimulatedLoadFailure(pending_batch)

    root = Warehouse.open(spark, source).root
    phase_sizes = []
    for phase, pre_commit_hook in (
        ("stopped", inject_failure),
        ("resumed", None),
        ("repeated", None),
    ):
        with suppress(SimulatedLoadFailure):
            run_stage(Warehouse(spark, root), source, guard=pre_commit_hook)
        sizes = table_sizes(open_tables(spark, root))
        phase_sizes.append(sizes.select(F.lit(phase).alias("phase"), "*"))
    return union_by_name(phase_sizes)


def add_campaign_year(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2024,
    warehouse: str | None = None,
) -> DataFrame:
    """Add a campaign year, load its pending rows, and return fact totals per year."""
    validate_campaign_years([year])
    target = Warehouse.open(spark, source, warehouse)
    snapshot = target.snapshot()
    if year not in campaign_years(snapshot):
        next_id = F.zeroifnull(F.max("campaign_id")) + 1
        new_campaign = (
            snapshot["campaign"].agg(next_id, F.lit(year)).toDF(*CAMPAIGN.columns)
        )
        updated_table = snapshot.tables["campaign"].append(target.write(new_campaign))
        target.commit(
            snapshot, {"campaign": updated_table}, action="open campaign", year=year
        )
    run_stage(target, source)
    tables = target.snapshot()
    return with_fact_totals(tables["campaign"].select("year"), tables, "year")


def rebuild_from_files(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    landing: Landing | None = None,
) -> DataFrame:
    """Reset the warehouse and reload it from landing files; return each programme's totals.

    Without ``landing``, the files archived in ``source`` are unpacked to a directory first.
    """
    source_tables = open_tables(spark, source)
    landing = landing or Landing.unpack(source_tables["feed_files"])
    target = Warehouse(spark, warehouse)
    initial_snapshot = target.reset(
        source_tables["study_field"], source_tables["campaign"]
    )
    run_stage(target, landing)
    tables = flag_new_rows(initial_snapshot, target.snapshot())
    programmes_df = programmes(
        tables, institution=True, field=True, field_optional=True
    )
    return with_fact_totals(programmes_df, tables, "programme_id").select(
        "institution_ref",
        "label",
        F.col("name").alias("institution_name"),
        "level",
        "field_code",
        *FACT_TOTALS,
    )


def _facts_by_natural_key(tables: Tables, fact: Table) -> DataFrame:
    facts = with_dimensions(tables[fact.name], tables, institution=True)
    return cast_decimals_to_double(
        facts.select("institution_ref", "label", "year", *fact.measures)
    )
