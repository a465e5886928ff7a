"""Sort keys based on randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections at each level, then
    decode the Gray code.
    """
    axes = list(cells.astype(np.int64).T.copy())
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            high_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - high_bit)
            axes[0] ^= swap_mask | low_mask * high_bit
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each over its own random projection.

    Each curve's shift moves the cell boundaries at which nearby points get distant keys.
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int
    ) -> HilbertCurves:
        """Generate random curves. The sample of unit vectors is used only to centre and scale the projections."""
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        projections = np.linalg.qr(
            rng.normal(size=(n_curves, width, min(n_axes, width)))
        )[0]
        centre = sample.sum(axis=0) / (len(sample) + 1)
        std_dev = np.sqrt(
            ((((sample - centre) @ projections) ** 2).sum(axis=1) + 1 / width)
            / (len(sample) + 1)
        )
        return cls(
            centre,
            projections / std_dev[:, None, :],
            rng.uniform(0, 0.25, std_dev.shape),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        n_axes = self.projections.shape[2]
        bits = min(KEY_BITS // n_axes, 30)
        # tanh maps the roughly Gaussian coordinates near-uniformly onto [0, 0.75], leaving 0.25 for the shift.
        points = (
            0.375
            * (1 + np.tanh(0.85 * (unit_vectors - self.centre) @ self.projections))
            + self.shifts[:, None, :]
        )
        cells = (points * (1 << bits)).astype(np.int64).reshape(-1, n_axes)
        return hilbert_keys(cells, bits).reshape(len(self.shifts), -1).T
