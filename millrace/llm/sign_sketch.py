"""Sign sketches (SimHash): 32-byte signatures for vectors of any dimension (Charikar, 2002).

Each bit records which side of a random hyperplane the vector lies on. For two vectors, each bit
differs independently with probability angle / pi. The Hamming distance is therefore binomially
distributed, and the false negative rate for a similar pair is known exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SKETCH_BITS = 256


@dataclass(frozen=True)
class SignSketchFilter:
    """Accepts vector pairs whose sketches have a Hamming distance of at most `most_apart`."""

    most_apart: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, threshold: float, missed: float, seed: int = 0
    ) -> SignSketchFilter:
        """Build the strictest filter with a false negative rate <= `missed` at cosine `threshold`."""
        p_mismatch = math.acos(threshold) / math.pi
        tail_prob = 0.0
        for distance in range(SKETCH_BITS, 0, -1):
            tail_prob += (
                math.comb(SKETCH_BITS, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (SKETCH_BITS - distance)
            )
            if tail_prob > missed:
                return cls(distance, seed)
        return cls(0, seed)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's sketch as a row of 64-bit words."""
        rng = np.random.default_rng([self.seed, vectors.shape[1], SKETCH_BITS])
        sign_bits = vectors @ rng.standard_normal((vectors.shape[1], SKETCH_BITS)) > 0
        return np.packbits(sign_bits, axis=1).view(np.int64)

    def passes(self, sketches: np.ndarray) -> np.ndarray:
        """Return a pairwise boolean matrix marking candidates within the Hamming distance limit."""
        distances = np.zeros((len(sketches), len(sketches)), np.uint16)
        for word in sketches.view(np.uint64).T.copy():
            distances += np.bitwise_count(word[:, None] ^ word)
        return distances <= self.most_apart
