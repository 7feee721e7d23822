"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015)."""

from __future__ import annotations

import numpy as np

_SIGN_FLIPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    length, result = len(columns), columns.copy()
    for level in range(length.bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).transpose(1, 0, 2)
        upper[:], lower[:] = upper + lower, upper - lower
    return result * length**-0.5


class CrossPolytopeLsh:
    """LSH tables with 2**bits buckets each. Bucket ids are unique across tables.

    Each hash rotates a unit vector with rounds of random sign flips and Hadamard transforms, then returns the
    nearest signed axis. A bucket id concatenates these hashes; the last one uses only as many axes as the
    remaining bits allow.
    """

    def __init__(self, dimensions: int, n_tables: int, bits: int, seed: int):
        bits_per_hash = max(4, (dimensions - 1).bit_length()) + 1
        self.dimensions = dimensions
        self.n_buckets = 1 << bits
        self.axes = [
            1 << min(bits_per_hash, bits - used_bits) - 1
            for used_bits in range(0, bits, bits_per_hash)
        ]
        shape = (n_tables, len(self.axes), _SIGN_FLIPS, 1 << bits_per_hash - 1, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top-scoring buckets, shaped (vectors, tables, n_probes). Each vector hashes to its first probe."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[-2], len(vectors)), np.float32)
        unit_vectors[: self.dimensions] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return np.stack(
            [
                self._probe_table(unit_vectors, table, n_probes)
                for table in range(len(self.signs))
            ],
            axis=1,
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        """Find the top-scoring buckets in one table by beam search.

        A bucket's alignment score is the sum over its hashes, so the best buckets extend the best prefixes.
        """
        n = unit_vectors.shape[1]
        buckets = np.full((n, 1), table)
        scores = np.zeros((n, 1), np.float32)
        for sign_flips, n_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            vertex_scores = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
            candidate_scores = (scores[:, :, None] + vertex_scores[:, None]).reshape(
                n, -1
            )
            top_indices = (
                candidate_scores.argmax(axis=1)[:, None]
                if n_probes == 1
                else np.argsort(-candidate_scores, kind="stable")[:, :n_probes]
            )
            prefix_index, vertex = np.divmod(top_indices, 2 * n_axes)
            buckets = np.take_along_axis(buckets, prefix_index, 1) * 2 * n_axes + vertex
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
        return buckets
