"""Text quality scoring using cumulative-link ordinal regression on graded ratings."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cursus.llm.batches import offsets_to_parent_indices
from cursus.llm.cumulative_link import SparseRows, fit_cumulative_link
from cursus.llm.frames import read_table
from cursus.llm.grading import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    N_FEATURES,
    TextGrader,
    count_features,
    sample_training_data,
)
from cursus.llm.hashing import splitmix64
from cursus.llm.words import Words

# A word shape keeps punctuation and collapses each run of letters or digits to one symbol.
_SHAPE_RUNS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "9"}
_REPEATED_WORD_FEATURE = 1


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    rating: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    penalty: float = 0.01,
) -> TextGrader:
    """Fit a quality model with any number of grades on ``(doc_id, text)`` and ``(doc_id, <rating>)``.

    The training sample is limited by ``max_rows`` and ``max_bytes``; see
    :func:`~cursus.llm.grading.sample_training_data`. Without labels every grade is 0.
    """
    features, ratings = sample_training_data(
        documents, labels, rating, style_features, max_rows, max_bytes
    )
    return TextGrader(
        style_features, fit_cumulative_link(features, ratings, N_FEATURES, penalty)
    )


def with_quality(
    rows: DataFrame,
    grader: TextGrader,
    text: str = "text",
    *,
    keep_from_grade: float = 1,
    keep_from_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and the ``kept`` flag without a shuffle.

    The tail probability is the probability of a grade of at least ``keep_from_grade``. Each row is
    scored independently on its full text, so duplicates are preserved and get the same score. Null
    or blank texts get the lowest grade. Existing columns with these three names are replaced; all
    others are kept.
    """
    grade = grader.grade(text, keep_from_grade)
    return rows.withColumns(
        {
            "expected_grade": grade["expected_grade"],
            "tail_probability": grade["tail_probability"],
            "kept": grade["tail_probability"] >= keep_from_probability,
        }
    )


def style_features(texts: pa.Array) -> SparseRows:
    """Return square-root relative frequencies of words, shapes, shape bigrams and doubled words."""
    words = Words.split(texts)
    shapes = words.distinct
    for pattern, symbol in _SHAPE_RUNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_hashes = splitmix64(words.hashes(shapes))
    bigram_hashes = splitmix64(splitmix64(shape_hashes[:-1]) + shape_hashes[1:])
    bigram_hashes[words.codes[:-1] == words.codes[1:]] = _REPEATED_WORD_FEATURE
    text_indices = offsets_to_parent_indices(words.offsets)
    is_same_text = text_indices[:-1] == text_indices[1:]
    counts = count_features(
        [words.hashes(), shape_hashes, bigram_hashes[is_same_text]],
        [text_indices, text_indices, text_indices[1:][is_same_text]],
        len(texts),
    )
    lengths = np.diff(words.offsets)[offsets_to_parent_indices(counts.offsets)]
    return replace(counts, values=np.sqrt(counts.values / lengths))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected quality grade and whether it passes the quality filter."""
    documents = read_table(spark, source, "documents")
    grader = fit_quality(documents, read_table(spark, source, "labels"))
    return with_quality(documents, grader).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )
