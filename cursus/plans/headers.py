"""Schema checks that compare headers across files and against the expected headers."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.text import cut
from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS, Feed
from cursus.operators.merge import keep_first
from cursus.sources.files import FeedFiles, Files

# A header counts as similar to a missing one if it contains that header's prefix of this length.
SIMILAR_PREFIX_LENGTH = 4


def schema_missing_columns(
    spark: SparkSession, source: Files, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Check each file for the expected headers and suggest similar names for missing ones."""
    is_present = F.array_contains("header", F.col("expected"))
    prefix = F.lower(cut("expected", SIMILAR_PREFIX_LENGTH))
    similar = F.array_join(
        F.filter("header", lambda name: F.lower(name).contains(prefix)), "|"
    )
    return (
        FeedFiles.open(spark, source)
        .usable.withColumn(
            "expected",
            F.explode(literal_array_by_feed(feeds, lambda feed: feed.expected_headers)),
        )
        .select(
            "file_id",
            "expected",
            is_present.alias("found"),
            F.nullif(F.when(~is_present, similar), F.lit("")).alias("similar"),
        )
    )


def schema_common_columns(spark: SparkSession, source: Files) -> DataFrame:
    """Return the column names shared by admission and survey files, ignoring case."""
    names = F.array_distinct(F.transform("header", F.lower))
    return (
        FeedFiles.open(spark, source)
        .usable.select("feed", F.explode(names).alias("column_name"))
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("feed") == ADMISSIONS.name).alias("n_admission_files"),
            F.count_if(F.col("feed") == SURVEYS.name).alias("n_survey_files"),
        )
        .filter(F.least("n_admission_files", "n_survey_files") > 0)
    )


def schema_join_candidates(
    spark: SparkSession, source: Files, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Find candidate join keys between feeds: columns whose names suggest a subject of study."""
    hints = literal_array_by_feed(feeds, lambda feed: feed.subject_hints)
    return (
        FeedFiles.open(spark, source)
        .usable.select(
            "feed", F.explode(F.array_distinct("header")).alias("column_name")
        )
        .filter(F.exists(hints, lambda hint: F.lower("column_name").contains(hint)))
        .groupBy("feed", "column_name")
        .agg(F.count("*").alias("n_files"))
    )


def schema_drift(
    spark: SparkSession, source: Files, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Report unexpected headers in columns that are loaded by position without validation."""
    headers = compare_loaded_headers(FeedFiles.open(spark, source), feeds)
    return headers.filter(~F.equal_null("found_name", "usual_name")).select(
        "file_id", "position", "usual_name", "found_name", "moved_to"
    )


def compare_loaded_headers(files: FeedFiles, feeds: Sequence[Feed]) -> DataFrame:
    """Return ``found_name``, ``usual_name`` and ``moved_to`` for each file and loaded position.

    Names are lower-cased. ``moved_to`` is the usual name's position in the file, or null if absent.
    """
    headers = (
        files.usable.select(
            "file_id", "feed", F.transform("header", F.lower).alias("names")
        )
        .withColumn(
            "position",
            F.explode(
                literal_array_by_feed(feeds, lambda feed: feed.positions.values())
            ),
        )
        .withColumn("found_name", F.get("names", "position"))
    )
    moved_to = F.nullifzero(F.array_position("names", F.col("usual_name"))) - 1
    # Small enough to broadcast: one row per feed and position.
    usual_headers = F.broadcast(get_most_common_headers(headers))
    return headers.join(usual_headers, ["feed", "position"]).withColumn(
        "moved_to", moved_to.cast("int")
    )


def get_most_common_headers(headers: DataFrame) -> DataFrame:
    """Return the most frequent ``found_name`` per feed and position, as ``usual_name``."""
    counts = (
        headers.dropna(subset="found_name")
        .groupBy("feed", "position", "found_name")
        .count()
    )
    most_common = keep_first(
        counts, ["feed", "position"], [-F.col("count"), "found_name"]
    )
    return most_common.select(
        "feed", "position", F.col("found_name").alias("usual_name")
    )


def literal_array_by_feed(
    feeds: Sequence[Feed], get_values: Callable[[Feed], Iterable[object]]
) -> Column:
    """Build an expression that selects a literal array based on the row's ``feed``."""
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.lit(list(get_values(feed))))
            for feed in feeds
        )
    )
