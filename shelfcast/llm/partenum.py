"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

The feature domain is hashed into partitions, and each partition into `parts`. A signature hashes a set's
elements in one subset of `parts - tolerated` parts of a partition. Two sets that differ in at most `tolerated`
elements of a partition agree on one of its subsets, and there are enough partitions that similar sets always
have such a partition. The partition count depends on the size band, so a set near the upper bound of its
band also gets signatures for the next band.

Two refinements make the filter more selective without introducing false negatives. Prefix filtering orders
signatures by descending element count and keeps only enough to guarantee a match, so near-empty signatures
are rare. The prefix is then extended with spare signatures, so each set can later drop that many of its most
frequent ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from shelfcast.llm.texts import splitmix64

_MAX_PARTS = 24


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard `threshold`. `slack` is the number of spare signatures per allowed difference."""

    threshold: Fraction
    parts: int = 3
    tolerated: int = 1
    slack: float = 0.3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerated < self.parts:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and tolerated must be below parts"
            )

    def sign(self, elements: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (band, signatures) for each size band of a set of 64-bit hashes. An empty set yields nothing.

        Two sets at or above the threshold share more than `spare(band)` signatures in at least one band.
        """
        size = len(elements)
        if not size:
            return
        max_distance = self._max_differences(size)
        # Band b covers sizes in [2^(b-1), 2^b). A pair is matched in the band of its larger set.
        for band in range(size.bit_length(), (size + max_distance).bit_length() + 1):
            n_spare = self.spare(band)
            min_partitions = math.ceil(
                (self._max_differences(1 << band) + n_spare + 1) / (self.tolerated + 1)
            )
            # Use 50% more partitions so there are well-populated signatures to choose from even at the top of the band.
            signatures, counts = self._enumerate(
                elements, band, partitions=min_partitions + min_partitions // 2
            )
            yield band, self._fullest(signatures, counts, max_distance + n_spare)

    def sign_fully(
        self, elements: np.ndarray, band: int, max_distance: int
    ) -> np.ndarray:
        """Return all signatures, using the fewest partitions that guarantee a match within Hamming `max_distance`."""
        return self._enumerate(
            elements, band, math.ceil((max_distance + 1) / (self.tolerated + 1))
        )[0].ravel()

    def spare(self, band: int) -> int:
        return int(self.slack * self._max_differences(1 << (band - 1)))

    def _max_differences(self, size: int) -> int:
        """Return the maximum Hamming distance from a set of this size to a similar set, attained by a superset."""
        return size * self.threshold.denominator // self.threshold.numerator - size

    @cached_property
    def _subsets(self) -> np.ndarray:
        return np.array(
            list(combinations(range(self.parts), self.parts - self.tolerated))
        )

    @cached_property
    def _costs(self) -> np.ndarray:
        """Minimum number of additional differences needed to invalidate each successive signature of a partition."""
        n_subsets, subset_size = self._subsets.shape
        invalidated = [
            n_subsets - math.comb(self.parts - distance, subset_size)
            for distance in range(self.tolerated + 1)
        ]
        return np.bincount(invalidated, minlength=n_subsets)

    def _enumerate(
        self, elements: np.ndarray, band: int, partitions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and element count for every subset of every partition."""
        n_parts = partitions * self.parts
        part_ids = (elements % n_parts).astype(np.intp)
        # A part's hash is the sum of its element hashes plus a salt that identifies the part.
        hashes = splitmix64(np.arange(n_parts, dtype=np.uint64) + (band << 48))
        np.add.at(hashes, part_ids, splitmix64(elements))
        counts = np.bincount(part_ids, minlength=n_parts)

        def sum_by_subset(values: np.ndarray) -> np.ndarray:
            grid = values.reshape(partitions, self.parts)
            return sum(
                grid.take(part_indices, axis=1) for part_indices in self._subsets.T
            )

        return sum_by_subset(hashes), sum_by_subset(counts)

    def _fullest(
        self, signatures: np.ndarray, counts: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Return the shortest prefix, by descending element count, that `max_distance` differences cannot fully invalidate.

        The order depends only on signature content, so both prefixes of a similar pair include their first shared signature.
        """
        order = np.lexsort((signatures.ravel(), -counts.ravel()))
        ranks = np.empty_like(order)
        costs = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        costs[np.sort(ranks.reshape(signatures.shape), axis=1)] = self._costs
        return signatures.take(
            order[: np.searchsorted(costs.cumsum(), max_distance, side="right") + 1]
        )


def select_widest_scheme(
    threshold: Fraction, max_distance: int, effort: int
) -> PartEnum:
    """Select the scheme with the highest domain coverage per signature, within `effort` times the minimum signature count."""
    candidates = []
    for tolerated in range(min(max_distance + 1, _MAX_PARTS)):
        partitions = math.ceil((max_distance + 1) / (tolerated + 1))
        for parts in range(tolerated + 1, _MAX_PARTS + 1):
            n_signatures = partitions * math.comb(parts, tolerated)
            if n_signatures <= max(effort, 1) * (max_distance + 1):
                candidates.append(
                    (
                        -Fraction(parts - tolerated, parts * partitions),
                        n_signatures,
                        parts,
                        tolerated,
                    )
                )
    return PartEnum(threshold, *min(candidates)[2:])
