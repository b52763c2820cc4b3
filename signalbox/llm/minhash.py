"""MinHash signatures with Bayesian early pruning of candidate pairs.

Two signatures match at each position with probability equal to the Jaccard similarity of their
texts. After each group of positions is compared, a pair is pruned if the posterior probability that
its similarity reaches the threshold is below the tolerance (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from signalbox.llm.text_arrays import (
    RaggedArray,
    sizes_to_offsets,
    mix64,
    hash_shingles,
)

SIGNATURE_VALUE_BYTES = 2


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match texts whose word shingles have a Jaccard similarity of at least ``threshold``.

    ``tolerance`` is the posterior below which a pair is pruned. It also bounds the probability that
    a pair at the threshold shares no LSH band. Signatures have ``hashes`` values, which are
    compared ``step`` at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    hashes: int = 160
    step: int = 32

    @cached_property
    def band_values(self) -> int:
        """The largest LSH band width within the tolerance, which minimizes false positives."""
        for width in range(self.hashes, 0, -1):
            if (1 - self.threshold**width) ** (self.hashes // width) <= self.tolerance:
                return width
        raise ValueError("This threshold and tolerance need more hashes.")

    @cached_property
    def needed_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared."""
        return {
            num_compared: sum(
                prob < self.tolerance for prob in self.posteriors(num_compared)[:-1]
            )
            for num_compared in range(self.step, self.hashes + 1, self.step)
        }

    def posteriors(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each possible number of matches.

        Under a uniform prior this is the tail of a beta distribution, which is a binomial sum.
        """
        trials, p = num_compared + 1, self.threshold
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return list(accumulate(terms))

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's MinHash signature as bytes, or null if the text has no words."""
        shingles = hash_shingles(texts, self.shingle_words)
        nonempty = np.flatnonzero(shingles.sizes)
        values = shingles.values.astype(np.uint32) | 1
        offsets = shingles.bounds[nonempty]
        min_hashes = np.zeros((len(texts), self.hashes), np.uint32)
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for i, multiplier in enumerate(multipliers):
            min_hashes[nonempty, i] = np.minimum.reduceat(values * multiplier, offsets)
        truncated = (min_hashes >> 1).astype("<u2")
        return pa.array(
            [row.tobytes() for row in truncated], pa.binary(), mask=shingles.sizes == 0
        )

    def matrix(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode binary signatures into a matrix with one signature per row."""
        return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            -1, self.hashes
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that remain after Bayesian pruning."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.needed_matches.items():
            values = signatures[:, num_compared - self.step : num_compared]
            matches += np.count_nonzero(
                values[left[active]] == values[right[active]], axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active

    def exact(
        self, texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of texts.

        Both texts in a pair must contain words, and ``left`` must be sorted in ascending order.
        """
        shingles = hash_shingles(texts, self.shingle_words)
        vocab, codes = np.unique(shingles.values, return_inverse=True)
        shingle_sets = [
            _sorted_unique(row_codes)
            for row_codes in RaggedArray(codes, shingles.bounds).lists()
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        overlap = np.zeros(len(left), np.int64)
        in_left = np.zeros(len(vocab), np.int32)
        for row, start, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            candidates = right[start : start + count]
            in_left[shingle_sets[row]] = 1
            hits = in_left[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            overlap[start : start + count] = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1]
            )
            in_left[shingle_sets[row]] = 0
        return overlap / (sizes[left] + sizes[right] - overlap)


def _sorted_unique(codes: np.ndarray) -> np.ndarray:
    sorted_codes = np.sort(codes)
    return sorted_codes[np.diff(sorted_codes, prepend=-1) != 0]
