"""Read semicolon-delimited files with mixed encodings and column counts into DataFrames.

Each file, or split of a large file, is decoded, parsed and projected in a single task.
"""

import logging
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions import delimited
from cursus.model.feeds import FEEDS, FILE_COLUMNS, MISSING_TOKENS, Feed
from cursus.operators.joins import lookup
from cursus.operators.projection import evaluated_once, unpack_array, union_by_name
from cursus.runtime.parallel import repartition_if_small
from cursus.runtime.scratch import materialize
from cursus.sources.landing import FileContents, Landing
from cursus.sources.store import Store
from cursus.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Number of records transposed into columns per batch.
RECORDS_PER_RUN = 500

_SHAPE_COLUMNS = (*FILE_COLUMNS, "status", "encoding", "header", "n_columns", "n_rows")


@dataclass(frozen=True)
class FeedFiles:
    """A set of expected feed files. Unusable files get a status instead of failing the job."""

    contents: FileContents
    known_shapes: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: "Files") -> Self:
        """Open a landing zone or ``feed_files`` archive. An existing instance is returned as is."""
        if isinstance(source, cls):
            return source
        if isinstance(source, Landing):
            return cls(source.contents())
        archive_df = open_tables(spark, source)["feed_files"]
        return cls(FileContents(repartition_if_small(archive_df, "file_id")))

    @cached_property
    def shapes(self) -> DataFrame:
        """File metadata with ``status``, ``encoding``, ``header``, ``n_columns`` and ``n_rows``."""
        if self.known_shapes is not None:
            return self.known_shapes
        large_dfs = (
            []
            if self.contents.outlines is None
            else [_add_shape_columns(self.contents.outlines)]
        )
        return union_by_name(
            df.select(*_SHAPE_COLUMNS) for df in (self._whole_texts, *large_dfs)
        )

    def inspected(self) -> Self:
        """Return these files with :attr:`shapes` materialized for repeated access."""
        if self.known_shapes is not None:
            return self
        return replace(self, known_shapes=materialize(self.shapes))

    @cached_property
    def usable(self) -> DataFrame:
        """The :attr:`shapes` metadata of the files that can be loaded."""
        return self.shapes.filter(_is_usable())

    def columns(self) -> DataFrame:
        """Return the column catalogue, with one row per header cell of each usable file."""
        header_cell = F.posexplode("header").alias("position", "column_name")
        return self.usable.select("file_id", "feed", "n_rows", header_cell)

    def cells(self) -> DataFrame:
        """Return ``(file_id, row_no, position, value)`` for each non-missing cell with a header."""
        cells_with_header = F.slice("cells", 1, F.col("n_columns"))
        return (
            _split(self._texts)
            .select(
                "file_id",
                "row_no",
                F.posexplode(cells_with_header).alias("position", "value"),
            )
            .withColumn("value", delimited.unquote(F.col("value")))
            .filter(_has_value(F.col("value")))
        )

    def head(self, n_rows: int) -> DataFrame:
        """Return ``(file_id, row_no, header, values)`` for each file's first ``n_rows`` records.

        Missing values are null.
        """
        leading_df = self._texts.filter(F.col("n_before") <= n_rows).withColumn(
            "text", delimited.leading_records(F.col("text"), n_rows + 1)
        )
        df = _split(leading_df).filter(F.col("row_no") <= n_rows)
        return df.select(
            "file_id", "row_no", "header", _values(F.col("cells")).alias("values")
        )

    def column_runs(self) -> DataFrame:
        """Transpose each batch of records into one ``values`` array per column.

        Missing values are null. Batches are keyed by ``file_id`` and ``first_row``, and columns by
        ``position`` and ``column_name``. One row per file also carries its ``shape`` metadata; for
        an unusable file, that row has no column data.
        """
        has_header = F.col("n_before") == 0
        position = F.col("position")
        first_index = has_header.cast("int")
        last_index = F.greatest(F.array_size("records") - 1, first_index)
        batches = F.transform(
            F.sequence(first_index, last_index, F.lit(RECORDS_PER_RUN)),
            lambda offset: F.struct(
                (F.col("n_before") + offset).alias("first_row"),
                F.slice("records", offset + 1, RECORDS_PER_RUN).alias("run"),
            ),
        )
        columns = F.transform(
            F.when(_is_usable(), F.col("header")),
            lambda name, i: F.struct(
                i.alias("position"),
                name.alias("column_name"),
                _values(F.transform("run", lambda cells: F.get(cells, i))).alias(
                    "values"
                ),
            ),
        )
        records = F.when(_is_usable(), delimited.records(F.col("text")))
        is_first_in_file = (
            has_header & (F.col("first_row") == 1) & (F.zeroifnull(position) == 0)
        )
        return (
            evaluated_once(self._texts, "records", records)
            .select(*_SHAPE_COLUMNS, "n_before", F.inline(batches))
            .transform(evaluated_once, "run", F.transform("run", delimited.raw_cells))
            .select(*_SHAPE_COLUMNS, "n_before", "first_row", F.inline_outer(columns))
            .withColumn("shape", F.when(is_first_in_file, F.struct(*_SHAPE_COLUMNS)))
            .select("file_id", "first_row", position, "column_name", "values", "shape")
        )

    def staged(self, feed: Feed, position_maps: DataFrame | None = None) -> DataFrame:
        """Return a feed's records with ``file_id``, ``row_no``, tag and columns mapped by position.

        ``position_maps`` can override ``positions`` per ``file_id`` with a map from column name to
        position. Columns missing from an override are null.
        """
        texts_df = self._texts.filter(F.col("feed") == feed.name)
        positions = F.lit(list(feed.positions.values()))
        if position_maps is not None:
            ordered_positions = F.array(
                *(F.col("positions")[name] for name in feed.positions)
            )
            overrides_df = position_maps.select(
                "file_id", ordered_positions.alias("positions")
            )
            texts_df = lookup(
                texts_df, overrides_df, "file_id", "left", spread="n_before"
            )
            positions = F.coalesce("positions", positions)
        n_columns = F.col("n_columns")
        selected_cells = F.transform(
            positions, lambda i: F.when(i < n_columns, F.get("cells", i))
        )
        staged_df = unpack_array(
            _split(texts_df), _values(selected_cells), list(feed.positions)
        )
        return staged_df.select("file_id", "row_no", feed.tag, *feed.positions)

    def report_skipped(self, store: Store) -> None:
        """Publish unusable files to the ``skipped_file`` table and log a warning per status."""
        skipped_df = self.shapes.filter(~_is_usable()).select(*FILE_COLUMNS, "status")
        published_df = store.publish({"skipped_file": skipped_df})["skipped_file"]
        for status, n_files in sorted(published_df.groupBy("status").count().collect()):
            log.warning(
                "%s files skipped: %s; see skipped_file in %s",
                status,
                n_files,
                store.root,
            )

    @cached_property
    def _texts(self) -> DataFrame:
        """One row per whole file or split: file metadata, decoded ``text`` and ``n_before``."""
        text_dfs = [self._whole_texts]
        if self.contents.pieces is not None:
            decoded = delimited.decode(F.col("content"), F.col("encoding"))
            text_dfs.append(
                _add_shape_columns(self.contents.pieces).withColumn("text", decoded)
            )
        return union_by_name(
            df.select(*_SHAPE_COLUMNS, "n_before", "text") for df in text_dfs
        )

    @cached_property
    def _whole_texts(self) -> DataFrame:
        content, text = F.col("content"), F.col("text")
        df = evaluated_once(
            self.contents.whole, "encoding", delimited.detect_encoding(content)
        )
        df = df.withColumn("text", delimited.decode(content, F.col("encoding")))
        df = evaluated_once(df, "text", delimited.strip_bom(text))
        n_rows = F.greatest(F.size(delimited.records(text)) - 1, F.lit(0))
        return _add_shape_columns(
            df.select(
                *FILE_COLUMNS,
                "text",
                "encoding",
                delimited.first_record(text).alias("first_record"),
                F.when(text.isNotNull(), n_rows).cast("bigint").alias("n_rows"),
                F.lit(0).cast("bigint").alias("n_before"),
                F.lit(False).alias("is_unreadable"),
            )
        )


# Source types accepted by :meth:`FeedFiles.open`.
Files = Source | Landing | FeedFiles


def _is_usable() -> Column:
    return F.col("status") == "ok"


def _add_shape_columns(files_df: DataFrame) -> DataFrame:
    header = F.transform(delimited.raw_cells(F.col("first_record")), delimited.unquote)
    min_columns = F.coalesce(
        *(F.when(F.col("feed") == f.name, f.min_columns) for f in FEEDS)
    )
    n_columns = F.when(F.isnotnull("encoding"), F.zeroifnull(F.array_size("header")))
    status = (
        F.when(F.isnull("encoding"), "absent")
        .when(F.col("is_unreadable"), "unreadable")
        .when(n_columns == 0, "empty")
        .when(n_columns < min_columns, "too_narrow")
        .otherwise("ok")
    )
    return (
        evaluated_once(files_df, "header", header)
        .withColumns({"n_columns": n_columns, "status": status})
        .drop("first_record")
    )


def _split(texts_df: DataFrame) -> DataFrame:
    """Parse usable files into one row per data record, with ``row_no`` and raw ``cells``."""
    indexed_records = F.posexplode(delimited.records(F.col("text"))).alias(
        "index", "record"
    )
    records_df = (
        texts_df.filter(_is_usable())
        .select("*", indexed_records)
        .withColumn("row_no", F.col("n_before") + F.col("index"))
        .filter(F.col("row_no") > 0)
    )
    return evaluated_once(records_df, "cells", delimited.raw_cells(F.col("record")))


def _has_value(cell: Column) -> Column:
    return ~cell.isin(*MISSING_TOKENS)


def _values(raw_cells: Column) -> Column:
    cells = F.transform(raw_cells, delimited.unquote)
    return F.transform(cells, lambda cell: F.when(_has_value(cell), cell))
