"""Multi-index hashing of binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred, projected onto their principal axes and rotated towards the hypercube vertices,
so that bits are balanced and few vectors lie near a boundary. Rotations from different random
initialisations are concatenated into one long code. Each substring is the key of one hash table
(Norouzi et al., 2012), and two vectors are a candidate pair if they share a key.
"""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_MAX_TABLES = 128

# Key bits added on top of log2(row count) to keep random collisions rare.
_EXTRA_KEY_BITS = 4


@dataclass(frozen=True)
class HammingIndex:
    mean: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each hash table."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        powers = 1 << np.arange(self.key_bits)
        return bits.reshape(len(unit_vectors), self.tables, self.key_bits) @ powers


def fit_index(
    sample: np.ndarray, rows: int, threshold: float, recall: float
) -> HammingIndex:
    """Fit an index sized for `rows` vectors from an L2-normalised `sample` of them.

    Each sampled vector is paired with a synthetic neighbour at cosine similarity `threshold`, and
    tables are added until these pairs reach the target `recall`. More similar pairs have higher
    recall. If the target is unreachable, keys are shortened, falling back to a single bucket
    (exhaustive search).
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    centred = sample - mean
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    probes = np.resize(sample, (4096, sample.shape[1]))
    pairs = np.stack((probes, _synthesise_neighbours(probes, threshold, rng))) - mean
    projection = np.zeros((len(mean), 0))
    bit_mismatches = np.zeros((len(probes), 0), bool)

    for key_bits in range(min(math.ceil(math.log2(rows)) + _EXTRA_KEY_BITS, 62), 0, -1):
        matched = np.zeros(len(probes), bool)
        # Using as many tables as there are possible keys would be no cheaper than brute force.
        for num_tables in range(1, min(_MAX_TABLES + 1, 2**key_bits)):
            total_bits = num_tables * key_bits
            while projection.shape[1] < total_bits:
                rotated_axes = principal_axes @ fit_itq_rotation(
                    centred @ principal_axes, rng
                )
                projection = np.hstack((projection, rotated_axes))
                bit_mismatches = np.hstack(
                    (bit_mismatches, np.not_equal(*(pairs @ rotated_axes > 0)))
                )
            matched |= ~bit_mismatches[:, total_bits - key_bits : total_bits].any(
                axis=1
            )
            if matched.mean() >= recall:
                return HammingIndex(
                    mean, projection[:, :total_bits], num_tables, key_bits
                )
    return HammingIndex(mean, projection[:, :0], tables=1, key_bits=0)


def fit_itq_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = 20
) -> np.ndarray:
    """Fit an ITQ rotation by alternating binary quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.copysign(1.0, points @ rotation) + rotation
        )
        rotation = u @ vt
    return rotation


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, rescaling first to avoid overflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _synthesise_neighbours(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour of each vector at the given cosine similarity.

    Each vector is rotated towards another, so that perturbations follow the data distribution.
    """
    targets = rng.permutation(unit_vectors) + 1e-6 * rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise_rows(
        targets - unit_vectors * np.sum(targets * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
