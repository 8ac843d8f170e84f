"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for cosine similarity (Andoni et al., 2015)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from firmatlas.llm.arrays import mix

# Shorter vectors are zero-padded to this width, since a Hadamard rotation in very few dimensions is barely random.
_MIN_WIDTH = 64
_BUCKETS_PER_ENTRY = 4
_TRIAL_PAIRS = 300
_TRIAL_TABLES = 8
_SIGNATURE_BITS = 128
_SIGNATURE_SEED = 1 << 16


def padded_width(dimensions: int) -> int:
    return max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unnormalised Walsh-Hadamard transform in place along the first axis, using butterfly operations."""
    stride = 1
    while stride < len(values):
        pairs = values.reshape(len(values) // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2


def max_signature_distance(cosine: float, miss_prob: float) -> int:
    """Return the signature Hamming distance that a pair at ``cosine`` exceeds with probability <= ``miss_prob``."""
    p_flip = math.acos(cosine) / math.pi
    for bits in range(_SIGNATURE_BITS, 0, -1):
        miss_prob -= (
            math.comb(_SIGNATURE_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (_SIGNATURE_BITS - bits)
        )
        if miss_prob < 0:
            return bits
    return 0


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets; a vector probes the ``probes`` most likely per table.

    Each hash function rotates a vector and returns the nearest signed axis. A table concatenates
    enough hashes to fill ``bits``; the last one may use fewer axes.
    """

    width: int
    bits: int
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(
        cls, width: int, num_vectors: int, cosine: float, recall: float, probes: int = 4
    ) -> CrossPolytopeLSH:
        """Choose enough buckets to make false collisions rare, and enough tables for ``recall`` at exactly ``cosine``.

        Per-table recall is estimated on synthetic pairs; the random rotations make it independent of the data.
        """
        bits = max(
            math.ceil(math.log2(_BUCKETS_PER_ENTRY * probes * max(num_vectors, 1))), 8
        )
        trial_lsh = cls(width, bits, _TRIAL_TABLES, probes)
        bases = np.linalg.qr(
            np.random.default_rng(0).normal(size=(_TRIAL_PAIRS, width, 2))
        )[0]
        pair_vectors = bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]
        left_keys, right_keys = (
            trial_lsh.buckets(vectors).reshape(-1, probes) for vectors in pair_vectors
        )
        collisions = (left_keys[:, :, None] == right_keys[:, None, :]).any(axis=(1, 2))
        collision_prob = (collisions.sum() + 1) / (len(collisions) + 2)
        return replace(
            trial_lsh,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def waves(self, max_tables: int) -> list[CrossPolytopeLSH]:
        """Split the tables into independent groups of at most ``max_tables`` with disjoint bucket keys."""
        starts = range(0, self.tables, max_tables)
        return [
            replace(
                self,
                tables=min(max_tables, self.tables - start),
                seed=self.seed + start,
            )
            for start in starts
        ]

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of 128 rotated coordinates per vector, as two longs. Identical across ``waves``."""
        rotated = replace(self, tables=2, seed=_SIGNATURE_SEED)._rotated(vectors, 0)
        return np.packbits(rotated[:, :, :64] > 0).view(np.int64).reshape(-1, 2)

    def _rotated(self, vectors: np.ndarray, number: int) -> np.ndarray:
        """Apply three rounds of random sign flips and Hadamard transforms. Returns shape (vectors, tables, width)."""
        signs = np.random.default_rng([self.seed, number]).choice(
            np.float32([-1, 1]), (3, self.width, self.tables, 1)
        )
        rotated = np.zeros((self.width, self.tables, len(vectors)), np.float32)
        rotated[: vectors.shape[1]] = vectors.T[:, None, :]
        for round_signs in signs:
            rotated *= round_signs
            hadamard_transform(rotated)
        return np.ascontiguousarray(rotated.T)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``tables * probes`` distinct bucket keys for each row of ``vectors``."""
        shape = (len(vectors), self.tables, -1)
        table_ids = np.arange(self.seed, self.seed + self.tables, dtype=np.uint64)
        keys = mix(table_ids + np.uint64(vectors.shape[1] << 32))[None, :, None]
        scores = np.zeros((1, 1, 1), np.float32)
        bits_per_hash = self.width.bit_length()
        for hash_index, bits_used in enumerate(range(0, self.bits, bits_per_hash)):
            rotated = self._rotated(vectors, hash_index)[
                :, :, : 1 << min(bits_per_hash, self.bits - bits_used) - 1
            ]
            # Candidate vertices are the positive and negative axes; the nearest have the largest projections.
            projections = np.concatenate([rotated, -rotated], axis=2)
            vertex_scores = []
            vertices = np.empty(
                (*rotated.shape[:2], min(self.probes, projections.shape[2])), np.int64
            )
            for rank in range(vertices.shape[2]):
                vertices[:, :, rank] = best = projections.argmax(axis=2)
                vertex_scores.append(
                    np.take_along_axis(projections, best[:, :, None], 2)
                )
                np.put_along_axis(projections, best[:, :, None], -np.inf, 2)
            scores = (
                scores[..., None] + np.concatenate(vertex_scores, axis=2)[:, :, None, :]
            ).reshape(shape)
            keys = mix(
                keys[..., None] + vertices.view(np.uint64)[:, :, None, :]
            ).reshape(shape)
            top_probes = np.argsort(-scores, axis=2, kind="stable")[:, :, : self.probes]
            scores = np.take_along_axis(scores, top_probes, 2)
            keys = np.take_along_axis(keys, top_probes, 2)
        return keys.reshape(len(vectors), -1).view(np.int64)
