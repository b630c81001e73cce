"""Shifted Hilbert curves over random projections of a vector space."""

from dataclasses import dataclass

import numpy as np

N_AXES = 10
BITS_PER_AXIS = 6

# Quantise the data to half of each axis to leave room for the shift.
_CELLS = 1 << (BITS_PER_AXIS - 1)


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve defined by projection ``axes``, per-axis quantile bins and a grid ``shift``.

    Nearby points can be far apart on a curve if they straddle a coarse cell boundary. Using
    different axes and a different shift moves those boundaries.
    """

    axes: np.ndarray
    cell_edges: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        axes, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], N_AXES)))
        cell_edges = np.quantile(sample @ axes, np.arange(1, _CELLS) / _CELLS, axis=0).T
        return cls(axes, cell_edges, rng.integers(_CELLS, size=(len(cell_edges), 1)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.array(
            list(map(np.searchsorted, self.cell_edges, (vectors @ self.axes).T))
        )
        return hilbert_keys(cells + self.shift, BITS_PER_AXIS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells`` (Skilling, 2004)."""
    cells = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in cells:
            is_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_upper_half, 0, (cells[0] ^ axis) & low_mask)
            cells[0] ^= np.where(is_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    # The bits, interleaved level by level, now form the Gray code of the key.
    keys = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in cells:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
