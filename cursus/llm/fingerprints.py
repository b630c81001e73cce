"""FracMinHash (scaled MinHash) sketches of texts.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Sketch size grows
with text length, and the same shingles are sampled from every text. Sketches can therefore be
merged by union and, unlike fixed-size sketches, can estimate the containment of a short text in
a very long one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.llm.batches import to_list_array, lengths_to_offsets, summarise_texts
from cursus.llm.words import SHINGLE_WORDS, shingle_sets
from cursus.operators.joins import lookup
from cursus.runtime.scratch import materialize

DEFAULT_SAMPLE_FRACTION = 1 / 8


def fingerprint(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    width: int = SHINGLE_WORDS,
) -> Column:
    """Return the sketch of the full text: an ascending array of non-negative 63-bit shingle hashes.

    The result depends only on the text: duplicate texts get identical sketches, other columns are
    ignored and empty input gives empty output. Null or blank text has an empty sketch, and so may
    text with not many more than ``1 / fraction`` shingles.
    """
    max_hash = np.uint64(_hash_threshold(fraction))

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hash_sets = (
            shingles >> np.uint64(1) for shingles in shingle_sets(texts, width)
        )
        sketches = [
            hashes[: np.searchsorted(hashes, max_hash, "right")] for hashes in hash_sets
        ]
        offsets = lengths_to_offsets(np.array(list(map(len, sketches))))
        return to_list_array(np.concatenate(sketches).astype(np.int64), offsets)

    return summarise_texts(compute_sketches, text, "array<long>")


def downsample_sketch(sketch: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` of the hash range."""
    return F.filter(sketch, lambda value: value <= _hash_threshold(fraction))


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity. Identical sketches return 1, even if both are empty."""
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(
        F.try_divide(F.size(left) + F.size(right), union_size) - 1, F.lit(1.0)
    )


def serialise_sketch(sketch: Column | str) -> Column:
    """Serialise a sketch as a comma-separated string, for formats that do not support arrays."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.array_join(sketch.cast("array<string>"), ",")


def containment_in_corpus(
    documents_df: DataFrame,
    corpus_df: DataFrame,
    *,
    id_column: str = "doc_id",
    sketch: str = "sketch"
) -> DataFrame:
    """Return ``(doc_id, containment)``, the fraction of each document's hashes in ``corpus_df``.

    Corpus sketches are merged into a distributed table of hashes, so no task has to hold them all.
    Rows with the same id, including null, are aggregated. An empty sketch has null containment.
    """
    corpus_hashes_df = materialize(
        corpus_df.select(
            F.explode(sketch).alias("hash"), F.lit(True).alias("is_known")
        ).distinct()
    )
    document_hashes_df = materialize(
        documents_df.select(
            F.col(id_column).alias("doc_id"), F.explode_outer(sketch).alias("hash")
        )
    )
    return (
        lookup(document_hashes_df, corpus_hashes_df, "hash", "left", spread="doc_id")
        .groupBy("doc_id")
        .agg(F.try_divide(F.count("is_known"), F.count("hash")).alias("containment"))
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie above 0 and not above 1")
    return max(int(fraction * 2**63) - 1, 0)
