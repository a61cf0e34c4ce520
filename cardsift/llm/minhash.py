"""Compute shingle sets and MinHash signatures, and compare a bounded number of them within a task."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from cardsift.llm.arrays import (
    RangeHasher,
    sort_and_deduplicate_lists,
    run_start_mask,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from cardsift.llm.words import split_words

# The low byte of an LSH bucket key holds its band index.
BAND_MASK = 0xFF
_SIGNATURE_MISS_CHANCE = 1e-6
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is 6 in a million.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent <= 100 and 0 < self.bands <= BAND_MASK + 1):
            raise ValueError("threshold_percent must lie in 1..100 and bands in 1..256")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of signature values that near duplicates share with very high probability."""
        n = self.bands * self.band_rows
        p = self.threshold_percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf < _SIGNATURE_MISS_CHANCE for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A text shorter than a shingle counts as one shingle."""
        words = split_words(texts, lower=True)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + (widths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = RangeHasher(words.hashes()).between(
            starts, starts + np.repeat(widths, counts)
        )
        return sort_and_deduplicate_lists(mix64(hashes), counts_to_offsets(counts))

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum value under each multiply-add hash function."""
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.bands * self.band_rows, 2)
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles.astype(np.uint32)
        minima = np.zeros((len(coefficients), len(offsets) - 1), np.uint32)
        hashes = np.empty_like(keys)
        starts = offsets[non_empty]
        for row, (multiplier, increment) in zip(
            minima, (coefficients | [1, 0]).astype(np.uint32)
        ):
            np.multiply(keys, multiplier, out=hashes)
            hashes += increment
            row[non_empty] = np.minimum.reduceat(hashes, starts)
        return np.ascontiguousarray(minima.T)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        hashes = np.zeros((len(minima), self.bands), np.uint64)
        for row in range(self.band_rows):
            hashes = mix64(hashes + minima[:, row :: self.band_rows])
        return (hashes.view(np.int64) & ~BAND_MASK) | np.arange(self.bands)

    def plausible(
        self, signatures: np.ndarray, labels: np.ndarray, earlier_buckets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the signatures that are similar to a signature with a different label.

        Pairs that share a bucket in an earlier band are skipped because that band handles them. This check needs
        the bucket keys: signature values are truncated, so a signature band can match by chance.
        """
        by_function = np.ascontiguousarray(signatures.T)
        matches = by_function[:, :, None] == by_function[:, None, :]
        is_candidate = (
            matches.sum(axis=0, dtype=np.uint16) >= self.least_agreement
        ) & (labels[:, None] != labels)
        if earlier_buckets.size and is_candidate.any():
            by_band = np.ascontiguousarray(earlier_buckets.T)
            is_candidate &= (by_band[:, :, None] != by_band[:, None, :]).all(axis=0)
        return is_candidate.any(axis=1)

    def groups(self, texts: pa.Array) -> np.ndarray:
        """Link texts by exact Jaccard similarity and return the lowest index in each text's connected component."""
        shingles, offsets = self.shingle_sets(texts)
        intersections = _count_shared_shingles(shingles, offsets)
        sizes = np.diff(offsets)
        adjacency = 100 * intersections >= self.threshold_percent * (
            sizes[:, None] + sizes - intersections
        )
        np.fill_diagonal(adjacency, True)
        labels = adjacency.argmax(axis=1)
        while not np.array_equal(
            new_labels := np.where(adjacency, labels, len(texts)).min(axis=1), labels
        ):
            labels = new_labels[new_labels]
        return labels


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of different sets.

    Multiplies the incidence matrix by its transpose, one chunk of columns at a time.
    """
    order = shingles.argsort()
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_parent_indices(offsets)[order[is_shared]]
    columns = is_first[is_shared].cumsum() - 1
    intersections = np.zeros((len(offsets) - 1,) * 2, np.int64)
    splits = np.flatnonzero(run_start_mask(columns // _MATRIX_COLUMNS))
    for chunk_rows, chunk_columns in zip(
        np.split(rows, splits)[1:], np.split(columns % _MATRIX_COLUMNS, splits)[1:]
    ):
        incidence = np.zeros((len(intersections), chunk_columns[-1] + 1), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
