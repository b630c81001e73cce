"""Jobs that insert institution and programme dimension rows from a feed, leaving facts as is."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.jobs.readback import flag_new_rows
from cursus.loading import admissions, surveys
from cursus.loading.feeds import add_arrival_columns
from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.model.rules import STANDARD_CLASSIFIERS, Classifiers
from cursus.model.tables import INSTITUTION_ATTRIBUTES, WAREHOUSE_TABLES
from cursus.operators.joins import lookup
from cursus.operators.merge import keep_first
from cursus.plans import admission_rows, survey_rows
from cursus.plans.snowflake import programmes
from cursus.runtime.scratch import intermediate_scope, materialize
from cursus.sources.store import Snapshot
from cursus.sources.tables import Source, Tables, open_tables
from cursus.sources.warehouse import Warehouse, campaign_years, last_issued


def merge_institutions(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Insert new institutions from the admission feed and return all institutions."""
    target = Warehouse.open(spark, source, warehouse)
    snapshot = target.snapshot()
    feed = open_tables(spark, source)[ADMISSIONS.table]
    candidates = _extract_admission_dimension_rows(feed, snapshot).drop("label")
    with intermediate_scope(spark):
        new_rows = admissions.new_institutions(
            candidates, snapshot, last_issued(snapshot), classifiers
        )
        tables = _append_dimension_rows(target, snapshot, {"institution": new_rows})
    return tables["institution"].select(
        "code",
        "institution_id",
        *INSTITUTION_ATTRIBUTES,
        "kind",
        F.col("is_new_institution").alias("is_new"),
    )


def merge_programmes(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Insert new programmes from the admission feed and return all programmes.

    Any missing parent institutions are inserted in the same commit.
    """
    target = Warehouse.open(spark, source, warehouse)
    snapshot = target.snapshot()
    feed = open_tables(spark, source)[ADMISSIONS.table]
    candidates = _extract_admission_dimension_rows(feed, snapshot)
    deduplicated = keep_first(
        candidates, admissions.PROGRAMME_KEY, admissions.CREATION_ORDER
    )
    unmatched = admissions.with_stored_programme_id(
        deduplicated, feed, snapshot
    ).filter(F.isnull("programme_id"))
    with intermediate_scope(spark):
        new_dims = admissions.build_new_dimensions(
            materialize(unmatched), snapshot, classifiers
        )
        tables = _append_dimension_rows(
            target,
            snapshot,
            {"institution": new_dims.institutions, "programme": new_dims.programmes},
        )
    return _list_programmes(tables, "code")


def resolve_or_create(
    spark: SparkSession, source: Source, *, warehouse: str | None = None
) -> DataFrame:
    """Match or create an institution for each survey name and return how each was resolved."""
    target = Warehouse.open(spark, source, warehouse)
    snapshot = target.snapshot()
    resolution = surveys.resolve_names(
        _extract_survey_dimension_rows(spark, source), snapshot, last_issued(snapshot)
    )
    institutions = _append_dimension_rows(
        target, snapshot, {"institution": resolution.institutions}
    )["institution"]
    institution_lookup = institutions.withColumnRenamed("name", "institution_name")
    return lookup(
        resolution.names, institution_lookup, "institution_id", spread="name"
    ).select("name", "resolution", "institution_ref", "institution_name", "code")


def merge_survey_programmes(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    classifiers: Classifiers = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Insert a programme for each new institution and discipline pair in the survey feed.

    Institutions for unmatched names are inserted in the same commit. Returns all programmes.
    """
    target = Warehouse.open(spark, source, warehouse)
    snapshot = target.snapshot()
    candidates = _extract_survey_dimension_rows(spark, source).select(
        "name", "label", "turn", "level", "discipline"
    )
    with intermediate_scope(spark):
        deduplicated = materialize(keep_first(candidates, ["name", "label"], ["turn"]))
        last_ids = last_issued(snapshot)
        resolution = surveys.resolve_names(deduplicated, snapshot, last_ids)
        rows_with_ids = surveys.attach_stored_ids(deduplicated, resolution, snapshot)
        new_rows = surveys.build_new_programmes(
            rows_with_ids, snapshot, last_ids, classifiers
        )
        tables = _append_dimension_rows(
            target,
            snapshot,
            {"institution": resolution.institutions, "programme": new_rows},
        )
    return _list_programmes(tables, "institution_ref")


def _extract_admission_dimension_rows(feed: DataFrame, snapshot: Snapshot) -> DataFrame:
    campaign_rows = feed.filter(F.col("file_year").isin(campaign_years(snapshot)))
    valid_rows = admission_rows.kept(add_arrival_columns(campaign_rows))
    return admission_rows.add_feed_key(valid_rows).select(
        *admission_rows.FEED_KEY, *admissions.DIMENSION_COLUMNS
    )


def _extract_survey_dimension_rows(spark: SparkSession, source: Source) -> DataFrame:
    feed = add_arrival_columns(open_tables(spark, source)[SURVEYS.table])
    return surveys.add_load_order(survey_rows.kept(feed))


def _append_dimension_rows(
    target: Warehouse, snapshot: Snapshot, new_rows: Mapping[str, DataFrame]
) -> Tables:
    written = target.write_all(
        {
            name: rows.select(*WAREHOUSE_TABLES[name].columns)
            for name, rows in new_rows.items()
        }
    )
    updated_tables = {
        name: snapshot.tables[name].append(rows) for name, rows in written.items()
    }
    return flag_new_rows(
        snapshot, target.commit(snapshot, updated_tables, action="add dimension rows")
    )


def _list_programmes(tables: Tables, institution_col: str) -> DataFrame:
    return programmes(tables, institution=True, field=True, field_optional=True).select(
        institution_col,
        "label",
        "programme_id",
        "level",
        "field_code",
        F.col("is_new_programme").alias("is_new"),
    )
