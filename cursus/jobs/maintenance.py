"""Jobs that create, rewrite and delete from a warehouse."""

import logging
from dataclasses import replace
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.text import strip
from cursus.jobs.readback import headcount
from cursus.model.seeds import CAMPAIGNS, STUDY_FIELDS
from cursus.model.tables import CAMPAIGN, STUDY_FIELD, WAREHOUSE_TABLES, Table
from cursus.operators.joins import lookup
from cursus.operators.projection import union_by_name
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import intermediate_scope, materialize
from cursus.sources.store import StoredTable
from cursus.sources.tables import Source, Tables, create_literal_table, open_tables
from cursus.sources.warehouse import Warehouse, last_issued

log = logging.getLogger(__name__)


def warehouse_init(
    spark: SparkSession, source: Source | None = None, *, warehouse: str | None = None
) -> DataFrame:
    """Create or reset a warehouse, and return its columns with their types and row counts.

    Study fields and campaigns are seeded from ``source``, or from the defaults if it is omitted.
    """
    seeds = (
        _build_default_seeds(spark) if source is None else open_tables(spark, source)
    )
    target = Warehouse(spark, warehouse)
    target.reset(seeds["study_field"], seeds["campaign"])
    snapshot = target.snapshot()
    columns = create_literal_table(
        spark,
        (
            (name, column.name, column.dataType.simpleString(), not column.nullable)
            for name, table in snapshot.tables.items()
            for column in table.schema
            if not column.metadata.get("bookkeeping")
        ),
        "table_name string, column_name string, data_type string, required boolean",
    )
    counts = union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in snapshot.items()
    )
    return columns.join(counts, "table_name")


def publish_warehouse(
    spark: SparkSession, tables: Source, root: str | None = None
) -> Warehouse:
    """Write all six tables as a new warehouse version. Republishing in place compacts it."""
    source_tables = open_tables(spark, tables)
    target = Warehouse(spark, root)
    written = target.write_tables(
        {name: source_tables[name] for name in WAREHOUSE_TABLES}
    )
    target.commit(target.snapshot(), written, action="publish")
    return target


def warehouse_write(
    spark: SparkSession, source: Source, *, warehouse: str | None = None
) -> DataFrame:
    """Publish six tables as one warehouse version; return row and null counts per table and year.

    The data is written once and the same files are then published a second time, so the counts
    also confirm that a new version overwrites the previous one instead of appending to it.
    """
    target = publish_warehouse(spark, source, warehouse)
    target.publish_written(
        {name: target.snapshot().tables[name] for name in WAREHOUSE_TABLES}
    )
    published = target.snapshot()
    return union_by_name(
        _compute_partition_stats(published[name], table)
        for name, table in WAREHOUSE_TABLES.items()
    )


def delete_cascade(
    spark: SparkSession, source: Source, *, warehouse: str | None = None
) -> DataFrame:
    """Delete the institutions in ``closure_requests``, cascading to their programmes and facts.

    All four tables are updated in one commit, which records their deleted row counts. Only the
    affected parts are rewritten. Returns each table's remaining row counts by institution or
    programme id.
    """
    target = Warehouse.open(spark, source, warehouse)
    snapshot = target.snapshot()
    closure_codes = open_tables(spark, source)["closure_requests"].select(
        strip("code").alias("code")
    )
    with intermediate_scope(spark):
        matched_institutions = snapshot["institution"].join(
            closure_codes.distinct(), "code", "left_semi"
        )
        institution_ids = materialize(matched_institutions.select("institution_id"))
        matched_programmes = lookup(
            snapshot["programme"],
            institution_ids,
            "institution_id",
            spread="programme_id",
        )
        programme_ids = materialize(matched_programmes.select("programme_id"))
        ids_to_delete = {"institution": institution_ids}
        ids_to_delete |= dict.fromkeys(
            ("programme", "admission", "outcome"), programme_ids
        )
        last_issued_ids, *results = run_concurrently(
            spark,
            partial(last_issued, snapshot),
            *(
                partial(_delete_rows_by_id, target, snapshot.tables[name], ids)
                for name, ids in ids_to_delete.items()
            ),
        )
    updated_tables, deleted_counts = (
        dict(zip(ids_to_delete, values, strict=True)) for values in zip(*results)
    )
    after = target.commit(
        snapshot,
        updated_tables,
        last_issued_ids,
        action="delete",
        deleted=deleted_counts,
    )
    log.info("rows deleted: %s", deleted_counts)
    return union_by_name(
        after[name]
        .groupBy(F.lit(name).alias("table_name"), F.col(ids.columns[0]).alias("id"))
        .agg(F.count("*").alias("n_rows"))
        for name, ids in ids_to_delete.items()
    )


def _delete_rows_by_id(
    target: Warehouse, table: StoredTable, ids: DataFrame
) -> tuple[StoredTable, int]:
    """Delete rows matching ``ids``; return the updated table and the deleted row count."""
    # A patch can override rows in any part, so a patched table's parts are rewritten together.
    part_groups = (
        [table.parts]
        if table.patch().parts
        else [[part] for part in table.parts] or [[]]
    )
    tagged_df = union_by_name(
        replace(table, parts=parts)
        .read(target.spark)
        .withColumn("group", F.lit(group_id))
        for group_id, parts in enumerate(part_groups)
    )
    deleted_counts = dict(
        tagged_df.join(ids, ids.columns, "left_semi").groupBy("group").count().collect()
    )
    if not deleted_counts:
        return table, 0
    affected = replace(
        table,
        parts=[
            part
            for group_id in sorted(deleted_counts)
            for part in part_groups[group_id]
        ],
    )
    remaining_df = affected.read(target.spark).join(ids, ids.columns, "left_anti")
    return table.without(affected).append(
        target.write(remaining_df, table.partition_by)
    ), sum(deleted_counts.values())


def _build_default_seeds(spark: SparkSession) -> Tables:
    return {
        "study_field": create_literal_table(spark, STUDY_FIELDS, STUDY_FIELD.schema),
        "campaign": create_literal_table(spark, CAMPAIGNS, CAMPAIGN.schema),
    }


def _compute_partition_stats(df: DataFrame, table: Table) -> DataFrame:
    partition_cols = [table.partition_by] if table.partition_by else []
    n_non_null = reduce(add, map(F.count, table.columns))
    stats = df.groupBy(*partition_cols).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") * len(table.columns) - n_non_null).alias("n_nulls"),
        headcount(table.name),
    )
    partition_value = (
        F.col(partition_cols[0]).cast("string") if partition_cols else F.lit("all")
    )
    return stats.select(
        F.lit(table.name).alias("table_name"),
        partition_value.alias("slice"),
        "n_rows",
        "n_nulls",
        "headcount",
    )
