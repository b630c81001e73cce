"""Toxicity scoring using cumulative-link ordinal regression on word features."""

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

STEM_LETTERS = 5
# Assumes a false negative (keeping toxic text) costs three times as much as a false positive.
TOXICITY_THRESHOLD = 0.25

_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"
_MIN_LENGTH = 50
_REFERENCE_LENGTH = 256
_PRIOR_PSEUDOCOUNT = 4
_Z_SCORE_THRESHOLD = 3


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    severity: str = "toxic",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    penalty: float = 0.01,
) -> TextGrader:
    """Fit a toxicity model on ``(doc_id, text)`` documents and ``(doc_id, <severity>)`` labels.

    Supports any number of severity grades. The training sample is capped by ``max_rows`` and
    ``max_bytes``; see :func:`~cursus.llm.grading.sample_training_data`. With no labels, the
    predicted severity is always 0.
    """
    features, ratings = sample_training_data(
        documents, labels, severity, word_features, max_rows, max_bytes
    )
    model = fit_cumulative_link(features, ratings, N_FEATURES, penalty, _severity_lift)
    return TextGrader(word_features, model)


def with_toxicity(
    rows: DataFrame,
    grader: TextGrader,
    text: str = "text",
    *,
    toxic_from_grade: float = 1,
    reject_from_probability: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``expected_severity``, ``toxic_probability`` and a ``toxic`` flag without a shuffle.

    Each row is scored independently on its full text, so duplicates are kept and score the same.
    Null or blank text gets the lowest severity. Existing columns with those three names are
    overwritten; all others are preserved.
    """
    prediction = grader.grade(text, toxic_from_grade)
    return rows.withColumns(
        {
            "expected_severity": prediction["expected_grade"],
            "toxic_probability": prediction["tail_probability"],
            "toxic": prediction["tail_probability"] >= reject_from_probability,
        }
    )


def drop_toxic(
    rows: DataFrame,
    grader: TextGrader,
    text: str = "text",
    *,
    toxic_from_grade: float = 1,
    reject_from_probability: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Filter out rows that :func:`with_toxicity` would flag, leaving the columns unchanged."""
    probability = grader.grade(text, toxic_from_grade)["tail_probability"]
    return rows.filter(probability < reject_from_probability)


def word_features(texts: pa.Array) -> SparseRows:
    """Build hashed features from lowercased words and stems, stripping surrounding punctuation.

    Length normalization is deliberately weak, so an insult is still detected in a long text.
    """
    words = Words.split(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _EDGE_PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS)
    text_indices = offsets_to_parent_indices(words.offsets)
    hashes = [words.hashes(normalized), splitmix64(words.hashes(stems))]
    counts = count_features(hashes, [text_indices, text_indices], len(texts))
    length_norm = (_REFERENCE_LENGTH / (np.diff(words.offsets) + _MIN_LENGTH)) ** 0.25
    return replace(
        counts,
        values=np.sqrt(counts.values)
        * length_norm[offsets_to_parent_indices(counts.offsets)],
    )


def _severity_lift(rows: SparseRows, ratings: np.ndarray, n_columns: int) -> np.ndarray:
    """Compute each feature's prior scale from its overrepresentation at or above any grade.

    Only a few words signal toxicity. Without this prior, the model would overfit to the many
    harmless words in each training text, and their weights would accumulate in any long text.
    """
    doc_freq = np.bincount(rows.columns, minlength=n_columns)
    scales = np.zeros(n_columns)
    for grade in np.unique(ratings)[1:]:
        is_positive = np.repeat(ratings >= grade, np.diff(rows.offsets))
        base_rate = (is_positive.sum() + 0.5) / (len(is_positive) + 1)
        n_positive = np.bincount(rows.columns[is_positive], minlength=n_columns)
        excess = np.maximum(n_positive - base_rate * doc_freq, 0)
        noise_floor = _Z_SCORE_THRESHOLD**2 * doc_freq * base_rate * (1 - base_rate)
        max_excess = (doc_freq + _PRIOR_PSEUDOCOUNT) * (1 - base_rate)
        scales = np.maximum(scales, (excess**2 - noise_floor) / max_excess**2)
    return scales


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return the expected severity, toxicity probability and toxic flag for each document."""
    documents = read_table(spark, source, "documents")
    grader = fit_toxicity(documents, read_table(spark, source, "labels"))
    return with_toxicity(documents, grader).select(
        "doc_id", "expected_severity", "toxic_probability", "toxic"
    )
