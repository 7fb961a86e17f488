"""Word shingle sets stored as sorted hash arrays, and pairwise comparison within a similarity join tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from floodmark.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    to_bytes_list,
    concat_ranges,
    split_words,
    is_run_start,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_bytes_list(words.dictionary)), np.uint64
    )
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes[words.indices.to_numpy()]
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[step : step - width]
    ends = starts[:-1] + np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[is_run_start(values)] for values in sorted_hashes]


def build_bitmap_signature(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a bitmap in which each shingle sets one bit. ``num_bits`` must be a power of two, at least 64."""
    bitmap = np.zeros(num_bits, bool)
    bitmap[(shingles >> np.uint64(24)).view(np.int64) & (num_bits - 1)] = True
    return np.packbits(bitmap).view(np.uint64)


def fold(signature: np.ndarray, num_bits: int) -> np.ndarray:
    """OR-fold a signature down to ``num_bits``, equivalent to building it at that width."""
    return np.bitwise_or.reduce(signature.reshape(-1, num_bits // 64))


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Compute the intersection size of two sorted arrays by merging them."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


class Tile:
    """Shingle sets sorted by size, with equal-width signatures. Sets with the same label are already connected."""

    def __init__(
        self,
        sizes: Sequence[int],
        signatures: Sequence[np.ndarray],
        labels: Sequence[int],
        threshold: Fraction,
    ):
        self._sizes = np.array(sizes)
        self._signatures = np.array(signatures)
        self._labels = np.array(labels)
        self._least, self._of = threshold.as_integer_ratio()
        self._reach = np.searchsorted(
            self._sizes * self._least, self._sizes * self._of, "right"
        )

    def contenders(self) -> np.ndarray:
        """Return the indices of candidate sets, whose signature may match a set with a different label."""
        is_candidate = np.zeros(len(self._sizes), bool)
        for i in range(len(is_candidate) - 1):
            candidates = self._strangers(i)
            candidates = self._bounded(
                i,
                (
                    candidates[~is_candidate[candidates]]
                    if is_candidate[i]
                    else candidates
                ),
            )
            is_candidate[candidates] = True
            is_candidate[i] |= len(candidates) > 0
        return np.flatnonzero(is_candidate)

    def links(
        self, sets: Sequence[np.ndarray], every: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs with their Jaccard similarity: all pairs if ``every``, otherwise a spanning forest."""
        labels = self._labels
        for i in range(len(sets) - 1):
            for j in self._bounded(i, self._strangers(i)).tolist():
                if labels[j] == labels[i]:
                    continue
                common = intersection_size(sets[i], sets[j])
                total_size = len(sets[i]) + len(sets[j])
                if self._is_similar(common, total_size):
                    if not every:
                        labels[labels == labels[j]] = labels[i]
                    yield i, j, common / (total_size - common)

    def _strangers(self, index: int) -> np.ndarray:
        """Return the indices of later sets that pass the size filter and are not yet connected to ``index``."""
        return (
            index
            + 1
            + (
                self._labels[index + 1 : self._reach[index]] != self._labels[index]
            ).nonzero()[0]
        )

    def _bounded(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Prune candidates by an overlap upper bound: each differing signature bit implies an unshared shingle."""
        if not len(candidates):
            return candidates
        hamming_distances = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[index]
        ).sum(axis=1, dtype=np.int64)
        total_sizes = self._sizes[candidates] + self._sizes[index]
        return candidates[
            self._is_similar((total_sizes - hamming_distances) // 2, total_sizes)
        ]

    def _is_similar(self, common, total_size):
        return common * self._of >= (total_size - common) * self._least
