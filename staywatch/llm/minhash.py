"""Per-text shingle sets and MinHash signatures, and pairwise comparison within a block of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from staywatch.llm.arrays import distinct, run_starts
from staywatch.llm.texts import TextKernel

# Maximum probability that the signature prefilter rejects a pair whose similarity is exactly at the threshold.
PREFILTER_MISS_PROBABILITY = 1e-6

# Batch sizes: shingles per hashing step, and shingle columns per matrix product.
SHINGLES_AT_ONCE, COLUMNS_AT_ONCE = 512, 8_192

# An odd number close to 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Texts are near-duplicates if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair with similarity ``s`` collides in none of the LSH ``bands`` with probability ``(1 - s**rows)**bands``.
    With the defaults, that is 5 in a million at the threshold and 5 in 100 million at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                f"Need a threshold above 0 and at most 1, and positive sizes, got {self}."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_agreement(self) -> int:
        """Return how many signature values must match for a pair to be verified, based on the binomial tail."""
        n = self.hashes
        p = Fraction(self.threshold)
        miss_probability = 0
        for num_matches in range(n):
            miss_probability += (
                math.comb(n, num_matches)
                * p**num_matches
                * (1 - p) ** (n - num_matches)
            )
            if miss_probability > PREFILTER_MISS_PROBABILITY:
                return num_matches
        return n

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than ``shingle_words`` is a single shingle."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        shingles = word_hashes[: len(words) - width + 1]
        for shift in range(1, width):
            shingles = (
                shingles ^ shingles >> np.uint64(32)
            ) * _HASH_MULTIPLIER + word_hashes[shift : shift + len(shingles)]
        return distinct(shingles)

    def signer(self) -> TextKernel:
        """Return a kernel that computes each text's shingle count, 128-bit shingle set digest and MinHash signature."""
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, self.hashes, 1), np.uint64
        )
        multipliers |= np.uint64(1)

        def compute_signature(text: str) -> tuple[int, bytes, bytes]:
            shingles = self.shingles(text)
            min_hashes = np.full(self.hashes, 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), SHINGLES_AT_ONCE):
                hash_values = multipliers * shingles[start : start + SHINGLES_AT_ONCE]
                hash_values += offsets
                np.minimum(min_hashes, hash_values.min(axis=1), out=min_hashes)
            # Keep the low 32 bits, which identify the shingle. The high bits of a minimum are mostly zero.
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                min_hashes.astype("<u4").tobytes(),
            )

        return lambda texts: list(map(compute_signature, texts))

    def linked(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of shingle sets whose Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)
        threshold = self.exact_threshold
        return (
            intersections * threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * threshold.numerator
        )


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as the set-by-shingle matrix times its transpose, skipping unshared shingles."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    frequencies = np.diff(run_starts(shingles[order]), append=len(shingles))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    offset = 0
    for start in range(0, len(frequencies), COLUMNS_AT_ONCE):
        counts = frequencies[start : start + COLUMNS_AT_ONCE]
        columns = np.repeat(np.arange(len(counts)), counts)
        presence = np.zeros((len(shingle_sets), len(counts)), np.float32)
        presence[set_indices[offset : offset + len(columns)], columns] = 1
        intersections += (presence @ presence.T).astype(np.int64)
        offset += len(columns)
    np.fill_diagonal(intersections, sizes)
    return intersections


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component. ``adjacency`` must be symmetric with a true diagonal."""
    labels = np.arange(len(adjacency))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels
