"""Binary quantisation of randomly rotated vectors (based on Gao and Long, "RaBitQ").

A unit vector is randomly rotated and encoded as its sign bits. Dividing the code by a stored
correction factor (the cosine between code and vector) gives an unbiased estimate of the vector.
Each vector is encoded under two independent rotations, so the dot product of one vector's first
estimate and another's second is an unbiased estimate of their cosine similarity. Its variance can
be derived from the correction factors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cablake.llm.arrays import Ragged

CODE_COLUMNS = "code binary, first_factor float, second_factor float"
MIN_BITS = 192


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, rescaling first to avoid overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    """A binary quantiser with two (dimensions, bits) rotation matrices with orthonormal rows."""

    rotations: np.ndarray

    @classmethod
    def at_random(cls, dimensions: int, rng: np.random.Generator) -> "Quantiser":
        num_bits = max(MIN_BITS, -(-dimensions // 64) * 64)
        bases, _ = np.linalg.qr(rng.standard_normal((2, num_bits, dimensions)))
        return cls(bases.transpose(0, 2, 1).astype(np.float32))

    @property
    def bits(self) -> int:
        return self.rotations.shape[2]

    def encode(self, unit_vectors: np.ndarray) -> dict:
        """Quantise unit vectors into the columns defined by `CODE_COLUMNS`."""
        rotated = unit_vectors @ self.rotations
        packed = np.packbits(np.hstack(rotated) > 0, axis=1)
        first_factor, second_factor = (
            np.abs(rotated).sum(axis=2) / math.sqrt(self.bits)
        ).astype(np.float32)
        codes = Ragged.of_lengths(
            packed.ravel(), np.full(len(unit_vectors), packed.shape[1])
        )
        return {
            "code": codes.to_binary(),
            "first_factor": first_factor,
            "second_factor": second_factor,
        }

    def estimate(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Estimate pairwise cosine similarities between two tables of encoded vectors."""
        return (
            self._decode(left, 0, "first_factor")
            @ self._decode(right, 1, "second_factor").T
        )

    def deviation(self, left: pa.Table, right: pa.Table, cosine: float) -> np.ndarray:
        """Return the standard deviation of `estimate`, assuming a true similarity of ``cosine``."""
        left_sq_error = left["first_factor"].to_numpy()[:, None] ** -2 - 1
        right_sq_error = right["second_factor"].to_numpy() ** -2 - 1
        # The two errors interact only within the subspace that the input vectors can span.
        cross_weight = (self.rotations.shape[1] - 2 + cosine**2) / (self.bits - 1)
        scaled_variance = (left_sq_error + right_sq_error) * (
            1 - cosine**2
        ) + cross_weight * left_sq_error * right_sq_error
        return np.sqrt(np.abs(scaled_variance) / (self.bits - 1))

    def may_reach(
        self, left: pa.Table, right: pa.Table, threshold: float, z_score: float
    ):
        """Flag pairs whose upper confidence bound on similarity is at least ``threshold``."""
        return (
            self.estimate(left, right)
            + z_score * self.deviation(left, right, threshold)
            >= threshold
        )

    def _decode(
        self, table: pa.Table, rotation_index: int, factor_col: str
    ) -> np.ndarray:
        packed = Ragged.of_bytes(table["code"]).values.reshape(
            len(table), 2, self.bits // 8
        )
        signs = np.unpackbits(packed[:, rotation_index], axis=1) * np.float32(2) - 1
        scales = table[factor_col].to_numpy()[:, None] * math.sqrt(self.bits)
        return signs @ self.rotations[rotation_index].T / scales
