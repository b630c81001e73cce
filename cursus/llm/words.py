"""Word tokenization and shingling for a batch of texts, using flat arrays."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cursus.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_boundaries,
)
from cursus.llm.hashing import hash_bytes, splitmix64

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    def hashes(self, vocabulary: pa.Array | None = None) -> np.ndarray:
        """Return the hash of each word, using ``vocabulary`` instead of ``distinct`` if given."""
        vocabulary = self.distinct if vocabulary is None else vocabulary
        return hash_bytes(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False))[
            self.codes
        ]


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad after each text so that shingles do not cross text boundaries.
    pad_offsets = width * np.arange(len(texts) + 1)
    padded = np.zeros(len(words.codes) + pad_offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(words.codes))
        + pad_offsets[offsets_to_parent_indices(words.offsets)]
    ] = words.hashes()
    shingles = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[position : position - width]
    shingles = splitmix64(shingles)

    sets = []
    for start, stop in pairwise((words.offsets + pad_offsets).tolist()):
        n_words = stop - start - width
        text_shingles = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(text_shingles[find_run_boundaries(text_shingles)[:-1]])
    return sets
