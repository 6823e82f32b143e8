"""Sparse TF-IDF vectors of hashed character n-grams, and spherical k-means clustering."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.texts import (
    build_character_class_table,
    to_code_points,
    iter_text_chunks,
)

_SPACE = ord(" ")

# Fibonacci hashing: multiplying by 2^32 / golden ratio gives well-mixed high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseVector(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity to each column of ``centroids``, assuming unit vectors."""
        return self.weights @ centroids.take(self.buckets, axis=0)


class NgramCounter:
    """Counts the character n-grams of lowercased text in ``2^bucket_bits`` hash buckets.

    Words are runs of letters and combining marks. Everything between them collapses to one space,
    so digits and punctuation are ignored while n-grams still capture word boundaries.
    """

    def __init__(self, longest_ngram: int, bucket_bits: int):
        self._longest = longest_ngram
        self._bits = bucket_bits
        is_letter = build_character_class_table([r"[\p{L}\p{M}]"]) == 0
        self._folded = np.where(
            is_letter, np.arange(len(is_letter), dtype=np.uint32), _SPACE
        )

    def counts(self, text: str) -> np.ndarray:
        """Return the n-gram count per bucket over the full ``text``."""
        chunk_buckets = (self._buckets(chunk) for chunk in iter_text_chunks(text))
        counts = np.bincount(next(chunk_buckets), minlength=1 << self._bits)
        for buckets in chunk_buckets:
            counts += np.bincount(buckets, minlength=1 << self._bits)
        return counts

    def vector(self, text: str, idf: np.ndarray) -> SparseVector:
        """Return the L2-normalised TF-IDF vector, using sublinear term frequencies."""
        counts = self.counts(text)
        buckets = np.flatnonzero(counts > 0)
        weights = (1 + np.log(counts[buckets], dtype=np.float32)) * idf[buckets]
        return SparseVector(
            buckets.astype(np.int32), weights / (np.linalg.norm(weights) or 1)
        )

    def _buckets(self, text: str) -> np.ndarray:
        code_points = self._folded.take(to_code_points(f" {text.lower()} "))
        is_letter = code_points != _SPACE
        code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
        hashes = code_points * _HASH_MULTIPLIER
        ngram_hashes = [hashes[code_points != _SPACE]]
        for offset in range(1, self._longest):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        return np.concatenate(ngram_hashes) >> (32 - self._bits)


def cluster_centroids(
    vectors: Sequence[SparseVector],
    num_clusters: int,
    num_buckets: int,
    max_iterations: int = 10,
) -> np.ndarray:
    """Run spherical k-means and return up to ``num_clusters`` unit-length centroids.

    The result has ``num_buckets`` rows and one column per centroid. Initial assignments are
    round-robin, which avoids seeding a cluster from a single outlier.
    """
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(max_iterations):
        sums = np.zeros((num_clusters, num_buckets), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[cluster, buckets] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.ascontiguousarray(sums[norms > 0].T / norms[norms > 0])
        new_assignments = np.array(
            [vector.cosines(centroids).argmax() for vector in vectors]
        )
        if np.array_equal(new_assignments, assignments):
            break
        assignments = new_assignments
    return centroids
