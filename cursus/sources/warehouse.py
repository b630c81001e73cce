"""Versioned storage for the six tables of the warehouse model."""

from collections.abc import Iterable
from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.model.tables import CAMPAIGN, WAREHOUSE_TABLES, Table
from cursus.operators.projection import union_by_name
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Source, Tables, create_literal_table, open_tables

SYNTHETIC_CODE_PREFIX = "I"
MADE_UP_CODE_DIGITS = 7
_SEQUENCE_NAMES = ("institution_id", "code_number", "programme_id")


class WarehouseUnavailableError(RuntimeError):
    """The warehouse is missing or incomplete."""


class Warehouse(Store):
    """A store with all six model tables in every version. Fact tables are partitioned by year."""

    @classmethod
    def open(cls, spark: SparkSession, source: Source, root: str | None = None) -> Self:
        """Open a warehouse for writing.

        If none exists at ``root``, initialize it from the six tables of ``source``. Tables that
        are already stored are referenced in place and are never copied or modified.
        """
        warehouse = cls(spark, root)
        if warehouse.latest_version():
            return warehouse
        tables = open_tables(spark, source)
        names = [name for name in WAREHOUSE_TABLES if name in tables]
        if not names:
            raise WarehouseUnavailableError(
                f"there is no warehouse at {root or source}"
            )
        if isinstance(tables, Snapshot):
            referenced = {name: tables.tables[name] for name in names}
            sequences = {
                name: mark
                for name, mark in tables.marks.items()
                if name in _SEQUENCE_NAMES
            }
            warehouse.commit(Snapshot(spark), referenced, sequences, action="adopt")
        else:
            copied = warehouse.write_tables({name: tables[name] for name in names})
            warehouse.commit(Snapshot(spark), copied, action="adopt")
        return warehouse

    def write_tables(
        self, frames: Tables, *, by_year: bool = True
    ) -> dict[str, StoredTable]:
        """Conform full warehouse tables to the model and write them without committing."""
        models = {name: WAREHOUSE_TABLES[name] for name in frames}
        written = self.write_all(
            {
                name: _conform_to_schema(frames[name], model)
                for name, model in models.items()
            },
            {name: model.partition_by for name, model in models.items() if by_year},
        )
        return {
            name: replace(
                written[name], schema=model.schema, partition_by=model.partition_by
            )
            for name, model in models.items()
        }

    def reset(self, study_fields: DataFrame, campaigns: DataFrame) -> Snapshot:
        """Commit a version with the given study fields and campaigns and all other tables empty."""
        frames = {
            n: create_literal_table(self.spark, [], t.schema)
            for n, t in WAREHOUSE_TABLES.items()
        }
        frames |= {"study_field": study_fields, "campaign": campaigns}
        years = campaign_years(frames)
        # Write unpartitioned so that even empty tables produce a file containing their schema.
        written = self.write_tables(frames, by_year=False)
        return self.commit(self.blank(), written, action="reset", years=years)


def campaign_years(tables: Tables) -> list[int]:
    """Return the campaign years in ascending order. Range validation keeps the list small."""
    min_year, max_year = CAMPAIGN["year"].bounds
    # Collecting one more row than the range allows is enough to detect an out-of-range year.
    years_df = tables["campaign"].select("year").distinct().orderBy("year")
    years = [row.year for row in years_df.take(max_year - min_year + 2)]
    validate_campaign_years(years)
    return years


def validate_campaign_years(years: Iterable[int | None]) -> None:
    """Raise ``ValueError`` if any year is null or outside the campaign table's bounds."""
    min_year, max_year = CAMPAIGN["year"].bounds
    for year in years:
        if year is None or not min_year <= year <= max_year:
            raise ValueError(
                f"a campaign year must lie from {min_year} to {max_year}, not {year}"
            )


def code_number() -> Column:
    """Extract the numeric part of a synthetic institution code, or null for any other code."""
    pattern = rf"(?<=^{SYNTHETIC_CODE_PREFIX})[0-9]{{{MADE_UP_CODE_DIGITS}}}\z"
    return F.regexp_substr("code", F.lit(pattern)).cast("bigint").alias("code_number")


def last_issued(state: Snapshot) -> dict[str, int]:
    """Return the highest ``institution_id``, ``programme_id`` and ``code_number`` issued, or 0.

    Deletes persist these high-water marks in ``marks``, so the IDs of deleted rows are not reused.
    """
    id_cols = {
        "institution": ["institution_id", code_number()],
        "programme": ["programme_id"],
    }
    ids_df = union_by_name(
        state[name].select(id_cols[name]) for name in id_cols if name in state
    )
    max_ids = ids_df.agg(*(F.max(name).alias(name) for name in ids_df.columns)).first()
    return {
        name: max(max_ids[name] or 0, state.marks.get(name, 0))
        for name in ids_df.columns
    }


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    missing_fields = [
        f for f in table.fields if f.bookkeeping and f.name not in rows.columns
    ]
    filled_df = rows.withColumns(
        {f.name: F.lit(None).cast(f.data_type) for f in missing_fields}
    )
    return filled_df.select(*(F.col(f.name).cast(f.data_type) for f in table.fields))
