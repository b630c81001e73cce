"""Profiling of downloaded files: status, row previews, column profiles and numeric statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.numbers import is_integer, number
from cursus.operators.projection import evaluated_once
from cursus.operators.quantiles import describe
from cursus.plans.feed_profiles import NO_EXAMPLE
from cursus.sources.files import FeedFiles, Files

FILE_COLUMN_KEY = ["file_id", "position"]
PREVIEW_ROWS = 3


def scan_file_status(spark: SparkSession, source: Files) -> DataFrame:
    """Report whether each requested file can be loaded, with its encoding and size."""
    shapes = FeedFiles.open(spark, source).shapes
    return shapes.select("file_id", "status", "encoding", "n_columns", "n_rows")


def preview_files(
    spark: SparkSession, source: Files, *, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first records of every usable file, one row per cell with its column name."""
    return (
        FeedFiles.open(spark, source)
        .head(n_rows)
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .select(
            "file_id",
            F.col("row_no").cast("int"),
            "position",
            "column_name",
            F.get("values", "position").alias("value"),
        )
    )


def summarise_columns(files: FeedFiles) -> DataFrame:
    """Summarise each run from :meth:`FeedFiles.column_runs` for profiling, in a single pass.

    Only an example and the preview cells are retained as raw text. ``numbers`` is null if the
    run contains any non-numeric value.
    """
    runs = evaluated_once(files.column_runs(), "filled", F.array_compact("values"))
    runs = evaluated_once(
        runs, "numbers", F.array_compact(F.transform("filled", number))
    )
    has_text = F.size("numbers") < F.size("filled")
    n_preview_rows = F.greatest(PREVIEW_ROWS + 1 - F.col("first_row"), F.lit(0)).cast(
        "int"
    )
    return runs.select(
        *FILE_COLUMN_KEY,
        "column_name",
        "first_row",
        "shape",
        F.size("values").alias("n_rows"),
        F.size("filled").alias("n_filled"),
        has_text.alias("has_text"),
        F.forall("filled", is_integer).alias("all_integers"),
        F.get("filled", 0).alias("example"),
        F.slice("values", 1, n_preview_rows).alias("previewed"),
        F.when(~has_text, F.col("numbers")).alias("numbers"),
    )


def shapes_from_summaries(summaries: DataFrame) -> DataFrame:
    """Derive :attr:`FeedFiles.shapes` from :func:`summarise_columns` output."""
    return summaries.filter(F.isnotnull("shape.status")).select("shape.*")


def preview_from_summaries(summaries: DataFrame) -> DataFrame:
    """Derive the :func:`preview_files` rows from :func:`summarise_columns` output."""
    row_no = (F.col("first_row") + F.col("index")).cast("int").alias("row_no")
    cells = summaries.select("*", F.posexplode("previewed").alias("index", "value"))
    return cells.select("file_id", row_no, "position", "column_name", "value")


def column_profile(summaries: DataFrame) -> DataFrame:
    """Derive each column's type, missing count and example from :func:`summarise_columns`."""
    n_rows = F.sum("n_rows")
    n_missing = n_rows - F.sum("n_filled")
    inferred_type = (
        F.when((n_rows == 0) | F.bool_or("has_text"), "text")
        .when((n_missing == 0) & F.bool_and("all_integers"), "integer")
        .otherwise("float")
    )
    example = F.min_by("example", F.when(F.isnotnull("example"), F.col("first_row")))
    return (
        summaries.filter(F.isnotnull("position"))
        .groupBy(*FILE_COLUMN_KEY, "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            n_rows.alias("n_rows"),
            n_missing.alias("n_missing"),
            _percentage(n_missing, n_rows).alias("pct_missing"),
            F.coalesce(example, F.lit(NO_EXAMPLE)).alias("example"),
        )
    )


def numeric_profile(summaries: DataFrame) -> DataFrame:
    """Compute exact statistics for every numeric column from :func:`summarise_columns` output."""
    histogram = (
        summaries.select(*FILE_COLUMN_KEY, F.explode("numbers").alias("value"))
        .groupBy(*FILE_COLUMN_KEY, "value")
        .agg(F.count("*").alias("weight"))
    )
    return (
        column_profile(summaries)
        .filter(F.col("inferred_type") != "text")
        .select(*FILE_COLUMN_KEY, "column_name")
        .join(describe(histogram, FILE_COLUMN_KEY), FILE_COLUMN_KEY, "left")
        .fillna({"n_values": 0})
    )


def _percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-even to one place, using decimals to keep ties exact."""
    unrounded = F.try_divide(
        part.cast("decimal(14,0)") * 100, total.cast("decimal(14,0)")
    )
    return F.bround(unrounded, 1).cast("double")
