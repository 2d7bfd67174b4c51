"""Hyperplane LSH and cosine distance kernels for blocks of vectors.

``planes`` is an array of shape (tables, planes per table, dimension).
"""

import numpy as np
import pyarrow as pa

from tallyplane.kernels.batches import from_packed, to_matrix, to_packed_binary

# Smaller distances are rounding error between vectors with the same direction, and are reported as 0.
ZERO_DISTANCE = 1e-12
# Round scores to nine decimals before ranking so that summation order cannot affect the rank.
RANK_SCALE = 1e9
_QUANTIZATION_SCALE = 2**15 - 1


def rank_key(scores: np.ndarray) -> np.ndarray:
    """Convert scores to integer-valued sort keys, so that tied scores compare equal."""
    return np.rint(scores * RANK_SCALE)


class Block:
    """A batch of vectors with precomputed norms."""

    def __init__(self, matrix: np.ndarray):
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(matrix, -exponents)
        norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        # Divide zero vectors by 1, which gives them cosine 0 (distance 1) to every vector.
        self._divisors = np.where(norms > 0, norms, 1)

    def __len__(self) -> int:
        return len(self.vectors)

    def units(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.vectors[rows] / self._divisors[rows, None]

    def directions(self) -> np.ndarray:
        """Quantize unit vectors to integers, just coarsely enough that scaled copies are equal."""
        return np.rint(np.ldexp(self.units(), 44)).astype(np.int64)

    def distances(
        self, rows: np.ndarray, other: "Block", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine distance of each row pair.

        Unlike a matrix product, the result does not depend on the batch layout.
        """
        dots = np.einsum("ij,ij->i", self.vectors[rows], other.vectors[other_rows])
        distances = 1.0 - dots / (self._divisors[rows] * other._divisors[other_rows])
        return np.where(distances < ZERO_DISTANCE, 0.0, distances).astype(np.float64)

    def buckets(self, planes: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each hash table.

        A key encodes the signs of the dot products as balanced ternary digits. With one plane per
        table, the key is the sign itself.
        """
        num_tables, planes_per_table, dimension = planes.shape
        normals = planes.reshape(-1, dimension)
        dots = self.vectors @ normals.T
        # Near zero, the sign can depend on how the matrix product was blocked. Recompute those few
        # entries from left to right, so that equal vectors get the same hash in every batch.
        rows, cols = np.nonzero(np.abs(dots) < 1e-12 * np.abs(normals).sum(axis=1))
        recomputed_dots = np.zeros(len(rows))
        for axis in range(dimension):
            recomputed_dots += self.vectors[rows, axis] * normals[cols, axis]
        dots[rows, cols] = recomputed_dots
        signs = (
            np.sign(dots)
            .astype(np.int64)
            .reshape(len(self), num_tables, planes_per_table)
        )
        return signs @ 3 ** np.arange(planes_per_table)


def signature_totals(batch: pa.RecordBatch, planes: np.ndarray) -> np.ndarray:
    """Return the sum of unit vectors, followed by their count, for each combination of bucket keys.

    The result has one axis per hash table, indexed from that table's lowest key.
    """
    block = Block(to_matrix(batch["vector"]))
    num_keys = 3 ** planes.shape[1]
    totals = np.zeros((*[num_keys] * len(planes), planes.shape[2] + 1))
    indices = tuple((block.buckets(planes) + num_keys // 2).T)
    np.add.at(totals, indices, np.column_stack([block.units(), np.ones(len(block))]))
    return totals


def to_codes(vectors: pa.Array) -> pa.Array:
    """Normalize packed vectors and quantize them to int16, a quarter of the original size."""
    return to_packed_binary(
        np.rint(Block(from_packed(vectors)).units() * _QUANTIZATION_SCALE).astype(
            np.int16
        )
    )


def from_codes(codes: pa.Array) -> np.ndarray:
    return from_packed(codes, np.int16).astype(np.float64)


def max_quantization_error(dimension: int) -> float:
    """Return an upper bound on the cosine distance error introduced by quantization.

    Rounding changes each entry of a unit vector by at most half a step, which bounds the angular
    error of both vectors. The error in the cosine cannot exceed the error in the angle.
    """
    return 2 * float(np.arcsin(np.sqrt(dimension) / 2 / _QUANTIZATION_SCALE))


def unpack_signs(signatures: pa.Array) -> np.ndarray:
    """Unpack bit signatures into vectors of 1 and -1."""
    return (
        np.unpackbits(from_packed(signatures, np.uint8), axis=1).astype(np.float32) * 2
        - 1
    )
