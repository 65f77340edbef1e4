"""MinHash locality-sensitive hashing (LSH): signatures are split into bands so that similar sets collide."""

import math
from typing import NamedTuple

import numpy as np

from chatshelf.llm.arrays import mix64
from chatshelf.llm.texts import ShingleSets

RECALL = 0.995
MAX_HASHES = 100


class Banding(NamedTuple):
    """LSH parameters for a signature of ``bands * rows`` hashes. Two sets collide if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = RECALL, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at the given similarity."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity collide."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, sets: ShingleSets) -> np.ndarray:
        """Return one row per set with a hash of each band, seeded by the band index. All sets must be non-empty."""
        shingles = sets.shingles.view(np.uint64)
        # Shingles are already hashed, so an odd multiplier is enough to permute them.
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).view(np.uint64) | 1
        ).reshape(self.bands, self.rows)
        hashes = np.empty((len(sets.sizes), self.bands), np.int64)
        for band in range(self.bands):
            band_hash = np.full(len(sets.sizes), band)
            for multiplier in multipliers[band]:
                band_hash = mix64(
                    band_hash.view(np.uint64)
                    + np.minimum.reduceat(shingles * multiplier, sets.bounds[:-1])
                )
            hashes[:, band] = band_hash
        return hashes
