"""What the byte-level encoders share: encoding each distinct word once, and columns of ids.

Their split pattern never looks back, and never lets a match run on from other text into white space
or from a letter into punctuation. So a text may be cut there into segments, mostly one word with
its leading space, and the ids of the text are those of its segments in a row.
"""

import os
import sys
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cursus.llm.batches import to_binary_array, flatten_bytes, to_list_array
from cursus.llm.hashing import hash_bytes

ID_TYPE = np.dtype("<u4")
MAX_CACHED_SEGMENTS = 1 << 21

_BYTES_PER_SEGMENT = 20
_SLOTS_PER_SEGMENT = 2

# Takes segments; returns their ids in a row and the offsets of each segment's ids.
EncodeSegments = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def ids_type(packed: bool) -> str:
    """Packed ids are little-endian unsigned 32-bit integers in a binary value."""
    return "binary" if packed else "array<int>"


def to_ids_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if packed:
        return to_binary_array(ids.astype(ID_TYPE, copy=False), offsets)
    return to_list_array(ids.astype(np.int32), offsets)


class CachingSegmentEncoder:
    """Encodes texts through ``encode_segments``, which sees only segments not met lately."""

    def __init__(
        self, encode_segments: EncodeSegments, capacity: int = MAX_CACHED_SEGMENTS
    ):
        self._encode_segments = encode_segments
        self._segments = _BinaryArena(capacity)
        self._ids = _BinaryArena(capacity)
        # By the hash of a segment, its place on the shelves. A place may be outdated, so a segment
        # counts as known only if it is really there.
        self._places = np.zeros(_SLOTS_PER_SEGMENT * capacity, np.int32)
        self._may_end_space = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
            *leading, last = space.encode()
            self._may_end_space[leading[-1] if leading else slice(None), last] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids."""
        data, text_offsets = flatten_bytes(texts)
        cuts = self._cuts(data, text_offsets)
        segments = to_binary_array(data, cuts).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        offsets = byte_offsets[np.searchsorted(cuts, text_offsets)] // ID_TYPE.itemsize
        return ids.view(ID_TYPE), offsets

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[spaces] = ~self._may_end_space[data[spaces - 2], data[spaces - 1]]
        stops = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        is_cut[stops] = (data[stops - 1] >= ord("a")) & (data[stops - 1] <= ord("z"))
        is_cut[text_offsets] = True
        return np.flatnonzero(is_cut)

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        plain = segments.to_numpy(zero_copy_only=False)
        slots = hash_bytes(plain) % np.uint64(len(self._places))
        places = np.minimum(self._places[slots], self._segments.size - 1)
        is_known = np.asarray(pc.equal(self._segments.take(places), segments))
        known = np.flatnonzero(is_known)
        unknown = np.flatnonzero(~is_known)
        packed = self._ids.take(places[known])
        if len(unknown):
            new = to_binary_array(
                *self._encode_segments(list(map(bytes.decode, plain[unknown])))
            )
            packed = pa.concat_arrays([packed, new]).take(
                np.argsort(np.append(known, unknown))
            )
            self._remember(segments.take(unknown), new, slots[unknown])
        return packed

    def _remember(self, segments: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        if self._segments.has_room(segments) and self._ids.has_room(ids):
            self._places[slots] = self._segments.size + np.arange(len(slots))
            self._segments.extend(segments)
            self._ids.extend(ids)
        else:
            self._segments.size = self._ids.size = 1


class _BinaryArena:
    """Binary values side by side in memory of a fixed size. The first one is always empty."""

    def __init__(self, capacity: int):
        self._data = np.empty(_BYTES_PER_SEGMENT * capacity, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self.size = 1

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(places)

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._offsets[self.size]
        has_places = self.size + len(values) < len(self._offsets)
        return has_places and values.total_values_length <= free_bytes

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        end = self._offsets[self.size]
        self._data[end : end + len(data)] = data
        self._offsets[self.size : self.size + len(offsets)] = end + offsets
        self.size += len(values)
