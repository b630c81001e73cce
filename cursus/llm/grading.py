"""Grade texts with a cumulative-link model over hashed features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.llm.batches import to_list_array, map_texts, lengths_to_offsets
from cursus.llm.cumulative_link import CumulativeLinkModel, SparseRows
from cursus.llm.frames import deduplicate_by_id

N_FEATURES = 1 << 20
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 32 << 20

FeatureExtractor = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class TextGrader:
    """A fitted model and the feature extractor it was trained with."""

    features: FeatureExtractor
    model: CumulativeLinkModel

    def grade(self, text: Column | str, min_grade: float) -> Column:
        """Predict ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

        Text that is null or has no words gets the lowest grade with probability 1.
        """
        level = np.searchsorted(self.model.grades, min_grade)

        def predict(texts: pa.Array) -> pa.Array:
            rows = self.features(texts)
            tail_probs = self.model.tail_probabilities(rows)
            tail_probs[np.diff(rows.offsets) == 0, 1:] = 0
            columns = [
                self.model.expected_grades(tail_probs),
                tail_probs[:, level : level + 1].sum(axis=1),
            ]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        return map_texts(
            predict, text, "expected_grade double, tail_probability double"
        )


def count_features(
    hashes: Sequence[np.ndarray], text_indices: Sequence[np.ndarray], n_texts: int
) -> SparseRows:
    """Count hashed features per text, given the hash and text index of each occurrence."""
    columns = (np.concatenate(hashes) % np.uint64(N_FEATURES)).astype(np.int64)
    flat_indices, counts = np.unique(
        np.concatenate(text_indices) * N_FEATURES + columns, return_counts=True
    )
    offsets = np.searchsorted(flat_indices, np.arange(n_texts + 1) * N_FEATURES)
    return SparseRows(flat_indices % N_FEATURES, counts, offsets)


def sample_training_data(
    documents_df: DataFrame,
    labels_df: DataFrame,
    rating_column: str,
    feature_extractor: FeatureExtractor,
    max_rows: int,
    max_bytes: int,
) -> tuple[SparseRows, np.ndarray]:
    """Return features and ratings for a deterministic random sample of the labelled documents.

    The sample is capped at ``max_rows`` rows and ``max_bytes`` in total; texts are never truncated.
    Labels with a null id, no finite rating or no matching document are ignored. Labels are
    deduplicated, so each distinct rating of a document counts once.
    """
    texts_df = deduplicate_by_id(
        documents_df.select("doc_id", "text"), "doc_id", "text"
    )
    ratings_df = (
        labels_df.select("doc_id", F.col(rating_column).cast("double").alias("rating"))
        .filter(F.abs("rating") < float("inf"))
        .distinct()
    )
    candidates = (
        texts_df.select(
            "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")
        )
        .filter(F.col("n_bytes") <= max_bytes)
        .join(ratings_df, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "rating")
        .limit(max_rows)
        .toArrow()
    )
    n_selected = np.searchsorted(
        np.cumsum(candidates["n_bytes"].to_numpy()), max_bytes, "right"
    )
    selected_df = documents_df.sparkSession.createDataFrame(candidates[:n_selected])
    sample = (
        texts_df.join(F.broadcast(selected_df), "doc_id")
        .select(
            "doc_id", "rating", _extract_sparse_features(feature_extractor).alias("row")
        )
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("rating", "ascending")])
    )
    columns, values = sample["row"].combine_chunks().flatten()
    offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
    rows = SparseRows(
        columns.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return rows, sample["rating"].to_numpy()


def _extract_sparse_features(feature_extractor: FeatureExtractor) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = feature_extractor(texts)
        flat_arrays = (rows.columns.astype(np.int32), rows.values.astype(np.float32))
        list_arrays = [to_list_array(array, rows.offsets) for array in flat_arrays]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    return map_texts(
        extract_features, "text", "columns array<int>, values array<float>"
    )
