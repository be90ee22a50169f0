"""Shifted Hilbert curves through low-dimensional projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

from colsight.llm.vectors import compute_principal_axes, generate_random_rotation

AXES = 12
BITS_PER_AXIS = 5
_PRINCIPAL_AXES = 64
# The curve bisects space one axis at a time, so the first axes separate neighbours the most.
_CROSSED_AXES = 9


@dataclass(frozen=True)
class HilbertCurve:
    """A projection matrix and the grid cell boundaries along each projected axis."""

    projection: np.ndarray
    borders: np.ndarray

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each unit vector's grid cell."""
        return hilbert_index(self._cells(unit_vectors), BITS_PER_AXIS)

    def probe_keys(self, unit_vectors: np.ndarray, num_probes: int) -> list[np.ndarray]:
        """Return up to `num_probes` key arrays, starting with the vectors' own keys.

        The remaining probes are the cells across the nearest boundaries. A neighbour on the other
        side of a coarse boundary is far away on the curve, but close to the cell just across that
        boundary (based on Lv et al., "Multi-probe LSH", VLDB 2007).
        """
        cells = self._cells(unit_vectors)
        midpoint = 2 ** (BITS_PER_AXIS - 1)
        margins = np.abs(unit_vectors @ self.projection - self.borders[:, midpoint - 1])
        subsets = np.arange(2 ** min(_CROSSED_AXES, len(cells)))
        axis_masks = subsets >> np.arange(len(cells))[:, None] & 1
        nearest = np.argsort(margins @ axis_masks, kind="stable")[:, :num_probes]
        opposite_cells = midpoint - (cells >= midpoint)
        probes = (
            np.where(axis_masks[:, subset], opposite_cells, cells)
            for subset in nearest.T
        )
        return [hilbert_index(probe, BITS_PER_AXIS) for probe in probes]

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.array(
            list(map(np.searchsorted, self.borders, (unit_vectors @ self.projection).T))
        )


def fit_curves(sample: np.ndarray, num_curves: int, seed: int) -> list[HilbertCurve]:
    """Fit curves to random projections of the principal subspace of a sample of unit vectors.

    Grid lines follow the sample's quantiles, so cells are roughly balanced. Each curve shifts its
    grid along the diagonal by a different offset, so points separated by a coarse boundary on one
    curve stay close on others (Liao et al., "High dimensional similarity search with space
    filling curves", ICDE 2001).
    """
    rng = np.random.default_rng(seed)
    axes = compute_principal_axes(sample - sample.mean(axis=0), _PRINCIPAL_AXES)
    grid = np.arange(1, 2**BITS_PER_AXIS) / 2**BITS_PER_AXIS
    curves = []
    for curve_index in range(num_curves):
        projection = axes @ generate_random_rotation(rng, axes.shape[1])[:, :AXES]
        # The points span two thirds of each axis, leaving one third for the shift.
        shift = (curve_index + 0.5) / num_curves / 3
        levels = ((grid - shift) * 1.5).clip(0, 1)
        curves.append(
            HilbertCurve(projection, np.quantile(sample @ projection, levels, axis=0).T)
        )
    return curves


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of cell coordinates, with `bits` bits per axis.

    See Skilling, "Programming the Hilbert curve", 2004: undo each level's rotations and
    reflections, interleave the bits, and decode the result as a Gray code.
    """
    cells = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in cells:
            is_set = axis >> level & 1
            swap_bits = (cells[0] ^ axis) & low_mask * (1 - is_set)
            cells[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits
    index = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in cells:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
