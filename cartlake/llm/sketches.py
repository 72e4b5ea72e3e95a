"""Word shingling, fast similarity sketches for LSH, and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from cartlake.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64

Count = TypeVar("Count", int, np.ndarray, Column)

# Number of low hash bits in a sketch entry. The high bits hold the pass index, so earlier passes take precedence.
_VALUE_BITS = 48
# Enough samples per bin to fill a sketch in a single batch about 90% of the time.
_SAMPLES_PER_BIN = 7
_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    With the default LSH bands, the false negative rate for a pair exactly at the threshold is about 5e-6.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 4

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words` words
        forms a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (hashes ^ (hashes >> 29))[:-1] * GOLDEN_GAMMA + word_hashes[
                offset:
            ]
        hashes = np.sort(hashes)
        return hashes[find_run_starts(hashes)]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of the sketch, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        sketch = compute_fast_sketch(shingles, self.bands * self.band_width)
        positional_hashes = mix64(
            sketch + np.arange(len(sketch), dtype=np.uint64) * GOLDEN_GAMMA
        )
        return positional_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def is_reached(self, intersection_size: Count, total_size: Count) -> Count:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sets meet the similarity threshold."""
        return self.is_reached(
            len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def spanning_links(
        self, sets: Sequence[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph, as pairs of indices into `sets`.

        Sets with the same label in `components` are treated as already connected.
        """
        sizes = np.array([len(members) for members in sets])
        is_similar = self.is_reached(
            _count_pairwise_overlaps(sets), sizes[:, None] + sizes
        )
        components = components.copy()
        for node in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            neighbors = np.flatnonzero(
                is_similar[node] & (components != components[node])
            )
            if len(neighbors):
                neighbor_components, first_indices = np.unique(
                    components[neighbors], return_index=True
                )
                components[np.isin(components, neighbor_components)] = components[node]
                yield from ((node, neighbor) for neighbor in neighbors[first_indices])


def compute_fast_sketch(elements: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the fast similarity sketch of a non-empty set (Dahlgaard, Knudsen and Thorup, 2017).

    Each pass assigns every element to a bin, and each bin keeps the minimum value from its earliest pass. The first
    `num_bins` passes choose bins by hash; the next `num_bins` each target one bin, so no bin stays empty. Entries
    of two sketches match with probability equal to the sets' Jaccard similarity, with the same concentration
    bounds as independent MinHashes at far lower cost.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    sketch = np.full(num_bins, empty_sentinel, np.uint64)
    passes_per_batch = -(-_SAMPLES_PER_BIN * num_bins // len(elements))
    for first_pass in range(0, 2 * num_bins, passes_per_batch):
        passes = np.arange(
            first_pass,
            min(first_pass + passes_per_batch, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + (passes + 1) * GOLDEN_GAMMA)
        hashed_bins = ((hashes >> _VALUE_BITS) * num_bins) >> (64 - _VALUE_BITS)
        target_bins = np.where(passes < num_bins, hashed_bins, passes % num_bins)
        values = (passes << _VALUE_BITS) | (hashes & ((1 << _VALUE_BITS) - 1))
        np.minimum.at(sketch, target_bins.ravel().view(np.int64), values.ravel())
        if sketch.max() != empty_sentinel:
            break
    return sketch


def _count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using incidence matrix products.

    Only elements that occur in multiple sets are counted, so the diagonal does not hold the set sizes.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    counts = np.diff(find_run_starts(elements[order]), append=len(order))
    set_ids = set_ids[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for first_column in range(0, len(counts), _SHINGLES_PER_MATMUL):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _SHINGLES_PER_MATMUL]
        )
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_MATMUL, len(counts) - first_column)),
            np.float32,
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
