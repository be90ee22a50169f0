"""Iterative quantisation (ITQ) binary codes, and multi-index hash tables for Hamming search.

See Gong and Lazebnik, "Iterative quantization", CVPR 2011, and Norouzi et al., "Fast search in
Hamming space with multi-index hashing", CVPR 2012.
"""

import math
from dataclasses import dataclass

import numpy as np

from colsight.llm.characters import mix_bits
from colsight.llm.vectors import (
    compute_principal_axes,
    generate_random_rotation,
    normalize_rows,
)

CODE_BITS = 256
CODE_WORDS = CODE_BITS // 64
MAX_TABLES = 64
_BITS_PER_ROTATION = 64
_ITERATIONS = 30
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors with one sign bit per hyperplane through the data's `mean`."""

    mean: np.ndarray
    normals: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantizer":
        """Learn rotations of the principal components that minimise quantisation error.

        A rotation yields one bit per component, so longer codes concatenate rotations learned
        from several random initialisations.
        """
        mean = sample.mean(axis=0)
        axes = compute_principal_axes(sample - mean, _BITS_PER_ROTATION)
        components = (sample - mean) @ axes
        num_axes = axes.shape[1]
        initial_rotations = [
            generate_random_rotation(rng, num_axes)
            for _ in range(math.ceil(CODE_BITS / num_axes))
        ]
        normals = np.hstack(
            [
                axes @ learn_rotation(components, rotation)
                for rotation in initial_rotations
            ]
        )
        return cls(mean, normals[:, :CODE_BITS])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of `CODE_WORDS` unsigned 64-bit words."""
        return _pack_bits((unit_vectors - self.mean) @ self.normals > 0)


def learn_rotation(components: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    for _ in range(_ITERATIONS):
        signs = np.where(components @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(components.T @ signs)
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingTables:
    """One hash table per code substring. Candidates share a substring and lie within `radius`."""

    masks: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls,
        diff_samples: list[np.ndarray],
        max_bits: int,
        target_recall: float,
        rng: np.random.Generator,
    ) -> "HammingTables":
        """Select the fewest tables that reach `target_recall` on every sample in `diff_samples`.

        Each sample holds the XORed codes of one kind of pair. Substrings have `max_bits` bits, or
        fewer if `MAX_TABLES` tables of that length cannot reach the target.
        """
        distances = [np.bitwise_count(diffs).sum(axis=1) for diffs in diff_samples]
        radius = max(int(dists.max() + dists.std()) for dists in distances)
        for length in range(max_bits, 0, -1):
            masks = _build_substring_masks(length, rng)
            min_recall = np.min(
                [
                    _cumulative_collisions(diffs, masks).mean(axis=1)
                    for diffs in diff_samples
                ],
                axis=0,
            )
            sufficient_idx = np.flatnonzero(min_recall >= target_recall)
            if len(sufficient_idx):
                return cls(masks[: sufficient_idx[0] + 1], radius)
        return cls(np.zeros((1, CODE_WORDS), np.uint64), radius)

    def retrieves(self, code_diffs: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that would become candidates, given their XORed codes."""
        within_radius = np.bitwise_count(code_diffs).sum(axis=1) <= self.radius
        return within_radius & _cumulative_collisions(code_diffs, self.masks)[-1]

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket key of each code in each table."""
        keys = np.arange(len(self.masks), dtype=np.uint64)
        for word in range(CODE_WORDS):
            keys = mix_bits(keys) + (codes[:, word, None] & self.masks[:, word])
        return mix_bits(keys).view(np.int64)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table_idx: int
    ) -> np.ndarray:
        """Return a mask of a bucket's pairs within the radius that collide in no earlier table."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(CODE_WORDS):
            distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
        is_candidate = distances <= self.radius
        for left_buckets, right_buckets in zip(
            self.buckets(left).T[:table_idx], self.buckets(right).T
        ):
            is_candidate &= left_buckets[:, None] != right_buckets
        return is_candidate


def simulate_code_differences(
    quantizer: Quantizer, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the XORed codes of sampled vectors and copies perturbed to similarity `cosine`.

    The first result uses random directions, and the second uses differences of sampled vectors.
    Codes depend only on the principal axes, so the second can flip many more bits for
    high-dimensional vectors.
    """
    originals, starts, ends = sample[rng.integers(len(sample), size=(3, _TRIAL_PAIRS))]
    codes = quantizer.encode(originals)
    diff_samples = []
    for directions in (rng.normal(size=originals.shape), ends - starts):
        orthogonal = normalize_rows(
            directions - (directions * originals).sum(axis=1, keepdims=True) * originals
        )
        perturbed = normalize_rows(
            cosine * originals + math.sqrt(1 - cosine**2) * orthogonal
        )
        diff_samples.append(codes ^ quantizer.encode(perturbed))
    return diff_samples


def _cumulative_collisions(code_diffs: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return, for each table, a mask of the pairs that collide in it or in an earlier table."""
    return np.logical_or.accumulate(
        [~(code_diffs & mask).any(axis=1) for mask in masks]
    )


def _build_substring_masks(length: int, rng: np.random.Generator) -> np.ndarray:
    """Build masks for disjoint substrings, reshuffling the bit order whenever the bits run out."""
    bit_order, substrings = np.arange(CODE_BITS), []
    while len(substrings) < MAX_TABLES:
        substrings.extend(bit_order[: CODE_BITS // length * length].reshape(-1, length))
        bit_order = rng.permutation(CODE_BITS)
    return _pack_bits(
        np.array(
            [np.isin(np.arange(CODE_BITS), bits) for bits in substrings[:MAX_TABLES]]
        )
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
