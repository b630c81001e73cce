"""Propose corrected column positions for files affected by schema drift."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cursus.functions.numbers import clamp, from_french, number
from cursus.functions.text import words
from cursus.model.feeds import ADMISSIONS, FEEDS, Feed
from cursus.operators.joins import lookup
from cursus.operators.merge import keep_first
from cursus.operators.projection import evaluated_once
from cursus.plans.headers import compare_loaded_headers
from cursus.runtime.scratch import materialize
from cursus.sources.files import FeedFiles, Files
from cursus.sources.tables import create_literal_table

# Weights of the signals in a candidate's match score, and the minimum score to accept it.
PROFILE_WEIGHT = 0.4
VOCABULARY_WEIGHT = 0.4
HEADER_WEIGHT = 0.3
POSITION_WEIGHT = 0.3
MIN_CONFIDENCE = 0.5

_FEED_POSITION_KEY = ["feed", "position"]
_FILE_COLUMN_KEY = ["file_id", "position"]
_PROFILE_FEATURES = ("numeric", "magnitude", "length")


def repair_column_maps(
    spark: SparkSession, source: Files, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Propose a complete position map for every file that differs from the usual layout.

    ``evidence`` records how each column was matched:

    - ``in_place`` or ``moved``: matched by its most common header.
    - ``renamed``: matched to a header that is rare in the feed. Candidates are scored on value
      profile and vocabulary overlap with the same column in other files, header similarity, and
      distance from the position implied by the preceding column.
    - ``missing``: no match was found, and ``proposed_position`` is null.
    """
    files = FeedFiles.open(spark, source).inspected()
    headers = materialize(compare_loaded_headers(files, feeds).drop("names"))
    in_place = F.equal_null("found_name", "usual_name")
    file_window = Window.partitionBy("file_id")
    shift = F.col("by_name") - F.col("position")
    last_known_shift = F.last(shift, ignorenulls=True).over(
        file_window.orderBy("position")
    )
    drifted = (
        headers.withColumn("by_name", _header_matched_position())
        .withColumns(
            {
                "has_drifted": ~F.bool_and(in_place).over(file_window),
                "likely_position": F.col("position") + F.zeroifnull(last_known_shift),
            }
        )
        .filter("has_drifted")
    )
    inferred = _infer_missing_positions(
        files, drifted.filter(F.isnull("by_name")), headers.filter(in_place)
    )
    evidence = (
        F.when(in_place, "in_place")
        .when(F.isnotnull("by_name"), "moved")
        .when(F.isnotnull("candidate"), "renamed")
        .otherwise("missing")
    )
    return (
        drifted.join(inferred, ["file_id", "position"], "left")
        .join(F.broadcast(_column_names(spark, feeds)), _FEED_POSITION_KEY)
        .select(
            "file_id",
            "feed",
            "column_name",
            F.col("position").alias("usual_position"),
            F.coalesce("by_name", "candidate").alias("proposed_position"),
            F.nvl2("by_name", "usual_name", "header").alias("header"),
            evidence.alias("evidence"),
            F.nvl2("by_name", F.lit(1.0), clamp(F.round("score", 3), 0, 1)).alias(
                "confidence"
            ),
        )
    )


def scan_repaired_files(
    spark: SparkSession, source: Files, *, layout: Feed = ADMISSIONS
) -> DataFrame:
    """Stage one feed's files, using the proposed positions to realign shifted columns."""
    files = FeedFiles.open(spark, source).inspected()
    proposals = repair_column_maps(spark, files, feeds=[layout])
    return files.staged(layout, materialize(position_maps(proposals)))


def position_maps(proposals: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_column_maps` rows into the ``(file_id, positions)`` loads expect."""
    entries = F.sort_array(F.collect_list(F.struct("column_name", "proposed_position")))
    return proposals.groupBy("file_id").agg(
        F.map_from_entries(entries).alias("positions")
    )


def propose_positions_by_header(
    files: FeedFiles, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Propose positions by header match only, for files in which a usual header has moved.

    ``proposed_position`` is null when the file lacks the column's usual header.
    """
    has_moved = F.bool_or(_header_matched_position() != F.col("position")).over(
        Window.partitionBy("file_id")
    )
    return (
        compare_loaded_headers(files, feeds)
        .withColumn("has_moved", has_moved)
        .filter("has_moved")
        .join(
            F.broadcast(_column_names(files.shapes.sparkSession, feeds)),
            _FEED_POSITION_KEY,
        )
        .select(
            "file_id",
            "column_name",
            _header_matched_position().alias("proposed_position"),
        )
    )


def _header_matched_position() -> Column:
    in_place = F.equal_null("found_name", "usual_name")
    return F.when(in_place, F.col("position")).otherwise(F.col("moved_to"))


def _column_names(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    rows = (
        (feed.name, pos, name) for feed in feeds for name, pos in feed.positions.items()
    )
    return create_literal_table(
        spark, rows, "feed string, position int, column_name string"
    )


def _infer_missing_positions(
    files: FeedFiles, unmatched: DataFrame, conforming: DataFrame
) -> DataFrame:
    """Return the best ``candidate`` position per unmatched column, using each at most once."""
    value_stats = materialize(_summarise_column_values(files))
    baseline_values = lookup(
        value_stats,
        conforming.select("feed", *_FILE_COLUMN_KEY),
        _FILE_COLUMN_KEY,
        spread="text",
    )
    rare_headers = materialize(_find_rare_headers(files))
    candidate_values = lookup(
        value_stats, rare_headers, _FILE_COLUMN_KEY, "left_semi", spread="text"
    )
    # Small enough to broadcast: one row per feed and position.
    baseline_profiles = baseline_values.groupBy(*_FEED_POSITION_KEY).agg(
        _mean_profile().alias("typical")
    )
    candidate_profiles = candidate_values.groupBy(*_FILE_COLUMN_KEY).agg(
        _mean_profile().alias("looks"), F.sum("n").alias("n_cells")
    )
    candidates = rare_headers.join(
        candidate_profiles, _FILE_COLUMN_KEY, "left"
    ).withColumnRenamed("position", "candidate")
    scored = (
        unmatched.join(F.broadcast(baseline_profiles), _FEED_POSITION_KEY, "left")
        .join(candidates, "file_id")
        .join(
            _count_vocabulary_matches(candidate_values, baseline_values),
            ["file_id", "candidate", *_FEED_POSITION_KEY],
            "left",
        )
        .select(*_FILE_COLUMN_KEY, "candidate", "header", _match_score().alias("score"))
        .filter(F.col("score") >= MIN_CONFIDENCE)
    )
    match_order = [-F.col("score"), "position", "candidate"]
    best_per_candidate = keep_first(scored, ["file_id", "candidate"], match_order)
    return keep_first(best_per_candidate, _FILE_COLUMN_KEY, match_order)


def _match_score() -> Column:
    distance = reduce(
        add,
        (
            F.abs(F.col(f"looks.{name}") - F.col(f"typical.{name}"))
            for name in _PROFILE_FEATURES
        ),
    )
    return (
        # Candidates in a file with no rows get a neutral profile score.
        PROFILE_WEIGHT * F.coalesce(F.exp(-distance), F.lit(0.5))
        + VOCABULARY_WEIGHT * F.zeroifnull(F.col("n_familiar") / F.col("n_cells"))
        + HEADER_WEIGHT * _edit_similarity("header", "usual_name")
        + POSITION_WEIGHT / (1 + F.abs(F.col("candidate") - F.col("likely_position")))
    )


def _find_rare_headers(files: FeedFiles) -> DataFrame:
    """Return columns whose lower-cased ``header`` occurs in at most half of the feed's files."""
    header = F.lower("column_name").alias("header")
    columns = files.columns().select("file_id", "feed", "position", header)
    file_counts = files.usable.groupBy("feed").agg(F.count("*").alias("n_files"))
    # Small enough to broadcast: headers found in over half of the files number at most twice
    # the columns per file.
    common_headers = (
        columns.groupBy("feed", "header")
        .count()
        .join(F.broadcast(file_counts), "feed")
        .filter(F.col("count") * 2 > F.col("n_files"))
    )
    return columns.join(
        F.broadcast(common_headers), ["feed", "header"], "left_anti"
    ).drop("feed")


def _summarise_column_values(files: FeedFiles) -> DataFrame:
    """Count cells (``n``) and sum their profile features per column and distinct text value.

    All numeric values of a column are grouped into one row with a null ``text``.
    """
    numeric_value = F.col("figure")
    return (
        evaluated_once(files.cells(), "figure", number(from_french("value")))
        .groupBy(
            *_FILE_COLUMN_KEY,
            F.when(numeric_value.isNull(), F.col("value")).alias("text"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count(numeric_value).alias("numeric"),
            F.zeroifnull(F.sum(F.log10(1 + F.abs(numeric_value)))).alias("magnitude"),
            F.sum(F.log10(F.length("value"))).alias("length"),
        )
    )


def _mean_profile() -> Column:
    """Aggregate profile features into a struct of means, scaled so a difference of 1 is large."""
    return F.struct(
        *((F.sum(name) / F.sum("n")).alias(name) for name in _PROFILE_FEATURES)
    )


def _count_vocabulary_matches(
    candidate_values: DataFrame, baseline_values: DataFrame
) -> DataFrame:
    """Count each candidate's cells whose text is in the baseline vocabulary of each position."""
    vocabulary = baseline_values.select(*_FEED_POSITION_KEY, "text").dropna().distinct()
    candidate_texts = candidate_values.withColumnRenamed("position", "candidate")
    return (
        lookup(candidate_texts, vocabulary, "text", spread="file_id", computed=True)
        .groupBy("file_id", "candidate", *_FEED_POSITION_KEY)
        .agg(F.sum("n").alias("n_familiar"))
    )


def _edit_similarity(left_col: str, right_col: str) -> Column:
    """Return the Levenshtein similarity from 0 to 1, ignoring accents and punctuation."""
    left, right = (F.array_join(words(name), "") for name in (left_col, right_col))
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return 1 - F.levenshtein(left, right) / max_length
