"""Parity sketches of shingle sets.

Every shingle flips one bit, chosen by its hash. Shingles that two sets share flip the same bits, so the Hamming
distance of two sketches is at most the size of the sets' symmetric difference (Mitzenmacher, Pagh and Pham, "Efficient
estimation for high similarities using odd sketches", WWW 2014). A sketch is split into segments and has two forms:

- a 64-bit *signature* per segment, the XOR of its bit positions, used as a join key to find equal segments;
- the *bits* themselves, folded to 16 per segment. Folding can only cancel differences, so the bound still holds.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, exists, lit, when

from caremill.llm.shingles import splitmix64

BITS_PER_SEGMENT = 16

_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class Sketcher:
    """Builds parity sketches for a Jaccard threshold of ``numerator / denominator``.

    Sets are compared within size *bands*, because both sketches of a pair must have the same length. A pair is
    compared in the band of its smaller set. Bands are wide enough that a set is sketched for its own band and at most
    one other.
    """

    numerator: int
    denominator: int
    band_starts: tuple[int, ...]

    @classmethod
    def for_threshold(cls, threshold: float) -> Sketcher:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        band_starts = [1]
        while band_starts[-1] <= _MAX_SET_SIZE:
            band_starts.append(
                int(band_starts[-1] * max(Fraction(3, 2), 1 / ratio)) + 1
            )
        return cls(ratio.numerator, ratio.denominator, tuple(band_starts))

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can have matches. The empty set has none."""
        if not size:
            return range(0)
        min_match_size = -(-size * self.numerator // self.denominator)
        return range(
            bisect_right(self.band_starts, min_match_size) - 1,
            bisect_right(self.band_starts, size),
        )

    def band_count(self, size: Column) -> Column:
        """Return the number of bands that :meth:`bands` gives for a non-empty set."""

        def can_match_lower_band(start: Column) -> Column:
            return (start <= size) & (
                (start - 1) * self.denominator >= size.cast("long") * self.numerator
            )

        return 1 + exists(lit(list(self.band_starts)), can_match_lower_band).cast("int")

    def slack(self, size: Column, band: Column) -> Column:
        """Return the maximum symmetric difference between a set of this size and any of its matches in ``band``.

        In the band below its own, a set is compared only with that band's smaller sets. The bound for larger matches
        would exceed the band's segment count, and unrelated sets would then be grouped by their empty segments.
        """
        size = size.cast("long")
        gap = self.denominator - self.numerator
        band_max_size = lit(list(self.band_starts))[band + 1] - 1
        own_band_slack = call_function("div", size * gap, lit(self.numerator))
        lower_band_slack = call_function(
            "div", (size + band_max_size) * gap, lit(self.denominator + self.numerator)
        )
        return when(size > band_max_size, lower_band_slack).otherwise(own_band_slack)

    def allows(
        self, difference: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether two sets with this symmetric difference and combined size meet the threshold."""
        return difference * (self.denominator + self.numerator) <= total_size * (
            self.denominator - self.numerator
        )

    def segments(self, band: int) -> int:
        """Return the number of segments per sketch in ``band``.

        This exceeds the number in which a matching pair can differ, so by the pigeonhole principle matches share a
        segment. An extra 25% lets the join skip segments that are empty or contain only boilerplate.
        """
        slack = (
            (self.band_starts[band + 1] - 1)
            * (self.denominator - self.numerator)
            // self.numerator
        )
        return (slack * 5 // 16 + 3) * 4

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        n_segments = self.segments(band)
        signatures = _empty_signatures(band, n_segments).copy()
        np.bitwise_xor.at(signatures, hash_to_slot(shingles, n_segments), shingles)
        return signatures

    def bits(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the folded sketch, packed into 64-bit words."""
        n_bits = self.segments(band) * BITS_PER_SEGMENT
        return np.packbits(
            np.bincount(hash_to_slot(shingles, n_bits), minlength=n_bits) & 1
        ).view(np.uint64)


@lru_cache(maxsize=32)
def _empty_signatures(band: int, n_segments: int) -> np.ndarray:
    return splitmix64(
        np.arange(n_segments, dtype=np.uint64) + np.uint64((band + 1) << 40)
    )


def hash_to_slot(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to the index of one of ``n_slots`` equal-width ranges."""
    return (((hashes >> 32) * np.uint64(n_slots)) >> 32).astype(np.intp)
