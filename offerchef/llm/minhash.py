"""MinHash permutations and LSH band selection for a target recall."""

import math
from dataclasses import dataclass

import numpy as np

from offerchef.llm.arrays import Ragged, combine, mix


def permutations(count: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of well-mixed 64-bit hashes."""
    return mix(np.arange(count)) | 1


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets collide if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def with_rows(cls, rows: int, similarity: float, recall: float) -> "Banding":
        """Choose the fewest bands that achieve ``recall`` at the given Jaccard similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        miss_prob = 1 - similarity**rows
        return cls(
            math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1,
            rows,
        )

    @classmethod
    def tuned(cls, similarity: float, recall: float, n_hashes: int = 64) -> "Banding":
        """Find the most selective banding that achieves ``recall`` in about ``n_hashes`` hashes."""
        best = cls.with_rows(1, similarity, recall)
        while True:
            candidate = cls.with_rows(best.rows + 1, similarity, recall)
            if candidate.bands * candidate.rows > n_hashes:
                return best
            best = candidate

    def chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Ragged) -> Ragged:
        """Compute one bucket key per band for each set of hashes."""
        keys = np.zeros((self.bands, len(sets)), np.int64)
        for i, multiplier in enumerate(permutations(self.bands * self.rows)):
            min_hashes = sets.like(sets.values * multiplier).reduce(np.minimum)
            keys[i // self.rows] = combine(keys[i // self.rows], min_hashes)
        return Ragged(keys.T.ravel(), np.full(len(sets), self.bands))
