"""64-bit hash functions for arrays, and a minimal perfect hash over the resulting keys."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import xxhash

KEYS_PER_BUCKET = 2


def hash_bytes(values: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """A hash-and-displace bijection from ``size`` distinct 64-bit keys to ``0 .. size - 1``.

    Keys are hashed into small buckets. A bucket's pilot is either a seed that maps all its keys to
    free slots or, if negative, the bitwise complement of its only key's slot. Storage is two bytes
    per key. Unknown keys also map to a slot, so callers must check the key stored there.
    """

    pilots: np.ndarray
    size: int

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        size = len(keys)
        if len(np.unique(keys)) < size:
            raise ValueError("the keys of a perfect hash must be distinct")
        buckets = bucket_indices(keys, size)
        bucket_sizes = np.bincount(buckets, minlength=bucket_count(size))
        pilots = np.zeros(len(bucket_sizes), np.int32)
        is_occupied = np.zeros(size, bool)
        bucket_order = np.argsort(buckets)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            key_indices = bucket_order[
                bucket_sizes[buckets[bucket_order]] == bucket_size
            ].reshape(-1, bucket_size)
            pilots[buckets[key_indices[:, 0]]] = _find_pilots(
                keys[key_indices], is_occupied
            )
        pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        return cls(pilots, size)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return slot_indices(
            keys, self.pilots[bucket_indices(keys, self.size)], self.size
        )


def bucket_count(size: int) -> int:
    return size // KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (splitmix64(keys) % np.uint64(bucket_count(size))).astype(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    displaced_slots = splitmix64(splitmix64(keys) ^ splitmix64(pilots)) % np.uint64(
        max(size, 1)
    )
    return np.where(pilots < 0, ~pilots, displaced_slots.astype(np.int64))


def _find_pilots(bucket_keys: np.ndarray, is_occupied: np.ndarray) -> np.ndarray:
    """Find collision-free pilots for equal-sized buckets, given one bucket per row.

    Each seed is tried on all pending buckets at once. ``is_occupied`` is updated in place.
    """
    pilots = np.zeros(len(bucket_keys), np.int32)
    pending = np.arange(len(bucket_keys))
    slot_to_key = np.empty(len(is_occupied), np.int64)
    while len(pending):
        slots = slot_indices(
            bucket_keys[pending], pilots[pending, None], len(is_occupied)
        )
        key_indices = np.arange(slots.size).reshape(slots.shape)
        slot_to_key[slots] = key_indices
        is_placed = (~is_occupied[slots] & (slot_to_key[slots] == key_indices)).all(
            axis=1
        )
        is_occupied[slots[is_placed]] = True
        pending = pending[~is_placed]
        pilots[pending] += 1
    return pilots
