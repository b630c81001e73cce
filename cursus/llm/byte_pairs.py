"""Byte-level byte-pair encoding (BPE) and decoding using a merge rank table.

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash resolves
pre-tokens that are in the vocabulary. The rest are merged from their bytes, lowest rank first,
using a heap over a linked list, so even a multi-megabyte pre-token takes ``O(n log n)`` time.
"""

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    iter_row_slices,
)
from cursus.llm.frames import read_table
from cursus.llm.hashing import PerfectHash, hash_bytes
from cursus.llm.token_ids import (
    ID_TYPE,
    CachingSegmentEncoder,
    to_ids_array,
    ids_type,
    resolve_tokenizer_path,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the public rank files were built for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """Column expressions that encode and decode using the ranks in a ``.tiktoken`` file.

    The expressions are row-wise and need no shuffle: duplicate rows get identical results, empty
    input gives empty output and other columns are ignored. There are no special tokens. The file
    is read once, in the constructor. Letter and digit classes follow the Unicode version of the
    ``regex`` package, so recently added characters may split differently in other libraries.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | Path):
        lines = map(
            bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_file} must give every single byte a rank")
        self._encoder = WorkerSingleton(
            spark, lambda table: CachingSegmentEncoder(_TwoTierEncoder(table)), ranks
        )
        self._tokens = WorkerSingleton(spark, _build_decode_table, ranks)

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode the full text as token ids, array or ``packed``. Null or empty text has no ids."""
        encoder = self._encoder
        return map_texts(
            lambda texts: to_ids_array(*encoder.get().encode(texts), packed),
            text,
            ids_type(packed),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, in array or packed form, to bytes.

        Null input is treated as empty. A null or unknown id decodes to the replacement character.
        """
        vocab = self._tokens

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                flat_ids, offsets = _flatten_ids(batch)
                for row_slice in iter_row_slices(np.diff(offsets) * ID_TYPE.itemsize):
                    bounds = offsets[row_slice.start : row_slice.stop + 1]
                    yield _decode_ids(
                        vocab.get(),
                        flat_ids[bounds[0] : bounds[-1]],
                        bounds - bounds[0],
                    )

        return F.arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of the ``token_ids`` from :meth:`encode` and their ``decoded`` bytes.

        This uses one Python worker per task, whereas separate encode and decode calls use two.
        """
        encoder, vocab = self._encoder, self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder.get().encode(texts)
            columns = [
                to_ids_array(ids, offsets, packed),
                _decode_ids(vocab.get(), ids, offsets),
            ]
            return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        return map_texts(
            encode_and_decode, text, f"token_ids {ids_type(packed)}, decoded binary"
        )


class _TwoTierEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        keys = hash_bytes(ranks)
        self._index = PerfectHash.build(keys)
        slot_order = np.argsort(self._index.slots(keys))
        self._slot_tokens = np.array(list(ranks), object)[slot_order]
        self._slot_ranks = np.array(list(ranks.values()), ID_TYPE)[slot_order]
        self._split = regex.compile(SPLIT_PATTERN).findall

    def __call__(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches, segment_ends = [], [0]
        for segment in segments:
            matches += self._split(segment)
            segment_ends.append(len(matches))
        pre_tokens = np.array(list(map(str.encode, matches)), object)
        slots = self._index.slots(hash_bytes(pre_tokens))
        is_miss = self._slot_tokens[slots] != pre_tokens
        merged_ids = [
            merge_bytes(pre_token, self._ranks) for pre_token in pre_tokens[is_miss]
        ]

        lengths = np.ones(len(pre_tokens), np.int64)
        lengths[is_miss] = list(map(len, merged_ids))
        ids = np.repeat(self._slot_ranks[slots], lengths)
        ids[np.repeat(is_miss, lengths)] = list(chain.from_iterable(merged_ids))
        return ids, lengths_to_offsets(lengths)[segment_ends]


def merge_bytes(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to ``pre_token``, lowest rank and then leftmost first; return token ids.

    Each span is identified by its start offset. Heap entries invalidated by a merge are skipped
    when popped (lazy deletion): their pair of spans no longer ends at the recorded offset.
    """
    size, get_rank = len(pre_token), ranks.get
    next_start = list(range(1, size + 3))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pre_token[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], prev_start[end], next_start[middle] = end, start, size + 1
        if (
            start > 0
            and (rank := get_rank(pre_token[prev_start[start] : end])) is not None
        ):
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return ids


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Map ids to tokens. Unused ranks and one trailing entry map to the replacement character."""
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decode_ids(vocab: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data, token_offsets = flatten_bytes(vocab.take(np.minimum(ids, len(vocab) - 1)))
    return to_binary_array(data, token_offsets[offsets])


def _flatten_ids(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(batch.type):
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        return batch.flatten().fill_null(-1).to_numpy().astype(
            np.uint64
        ), lengths_to_offsets(lengths)
    data, offsets = flatten_bytes(batch.fill_null(b""))
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("packed ids must be four bytes each")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def token_round_trips(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE, tokenizer_folder))
    return (
        read_table(spark, source, "documents")
        .select("doc_id", codec.round_trip("text", packed=True).alias("trip"))
        .select(
            "doc_id",
            (F.length("trip.token_ids") / ID_TYPE.itemsize)
            .cast("long")
            .alias("n_tokens"),
            F.sha2("trip.token_ids", 256).alias("ids_sha256"),
            F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )
