"""Circulant MinHash (Li and Li, ICML 2022) signatures and LSH banding.

All coordinates derive from two permutations of the hash universe. The first permutes the shingles,
and coordinate ``k`` is their minimum under the second, shifted circularly by ``k``. A shingle's
values for all coordinates are therefore contiguous in memory and are looked up instead of hashed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession

from cursus.llm.batches import (
    WorkerSingleton,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from cursus.llm.hashing import splitmix64
from cursus.llm.words import shingle_sets

N_COORDINATES = 256
HASH_UNIVERSE_SIZE = 1 << 22
MAX_FALSE_NEGATIVE_RATE = 1e-5

_SHINGLE_BATCH_SIZE = 256


class CirculantMinHash:
    def __init__(
        self,
        seed: int,
        n_coordinates: int = N_COORDINATES,
        universe: int = HASH_UNIVERSE_SIZE,
    ):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(np.arange(universe, dtype=np.uint32))
        self.order = rng.permutation(np.arange(universe, dtype=np.uint32))
        wrapped = np.concatenate((self.order[-n_coordinates:], self.order[:-1]))
        self._shifts = sliding_window_view(wrapped, n_coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty shingle set, ordered by shift starting at 1."""
        indices = self.scatter[shingles % np.uint64(len(self.scatter))]
        min_hashes = self._shifts[indices[0]]
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            values = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
            min_hashes = np.minimum(min_hashes, values.min(axis=0))
        return min_hashes[::-1]


def rows_per_band(similarity: float) -> int:
    """Return the largest band size that meets ``MAX_FALSE_NEGATIVE_RATE`` at ``similarity``, or 1."""
    return max(
        (
            rows
            for rows in range(1, N_COORDINATES + 1)
            if (1 - similarity**rows) ** (N_COORDINATES // rows)
            <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def sketch(
    spark: SparkSession, text: str, similarity: float, width: int, seed: int
) -> Column:
    """Return a struct of ``n_shingles``, ``set_key`` and LSH ``buckets`` for each text.

    ``set_key`` is a 128-bit hash of the shingle set. Texts without words have no buckets.
    """
    minhash = WorkerSingleton(spark, CirculantMinHash, seed)
    band_rows = rows_per_band(similarity)
    n_bands = N_COORDINATES // band_rows

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        sizes = np.array(list(map(len, sets)), np.int64)
        signatures = [
            minhash.get().signature(shingles) for shingles in sets if len(shingles)
        ]
        coordinates = np.array(signatures, np.uint32).reshape(-1, N_COORDINATES)
        buckets = splitmix64(np.arange(n_bands))
        for row in range(band_rows):
            buckets = splitmix64(
                buckets + coordinates[:, row : n_bands * band_rows : band_rows]
            )
        return pa.StructArray.from_arrays(
            [
                sizes,
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                to_list_array(
                    buckets.ravel().astype(np.int64),
                    lengths_to_offsets(sizes > 0) * n_bands,
                ),
            ],
            ["n_shingles", "set_key", "buckets"],
        )

    return map_texts(
        compute_sketches, text, "n_shingles long, set_key binary, buckets array<long>"
    )
