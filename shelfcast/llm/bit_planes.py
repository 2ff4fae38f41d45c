"""Exact sums and cross-products of integer vectors, computed with popcounts over bit planes.

Each block of rows is shifted so that every dimension has a minimum of 0, which reduces the bits needed per value. Bit p
of dimension i is then packed across rows into 64-bit words, forming a bit plane. The sum over rows of x[i] * x[j] is
the sum over p and q of 2 ** (p + q) * popcount(plane(i, p) & plane(j, q)). No floating-point arithmetic is used.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_ROWS = 4096
"""Rows per block. Blocks are shifted independently, so an outlier only adds bit planes to its own block."""

_WORD_BITS = 64


@dataclass(frozen=True)
class Moments:
    """Cross-products of vectors with a constant 1 prepended, stored as a symmetric `matrix` of Python integers.

    The first row therefore contains the vector count and the per-dimension sums.
    """

    matrix: np.ndarray

    @classmethod
    def zero(cls, dimensions: int = 0) -> "Moments":
        return cls(np.zeros((dimensions + 1, dimensions + 1), object))

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        """Compute the moments of a 64-bit integer matrix with one vector per row."""
        blocks = (
            vectors[start : start + BLOCK_ROWS]
            for start in range(0, len(vectors), BLOCK_ROWS)
        )
        return sum(map(_compute_block_moments, blocks), cls.zero())

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of vectors, treating shorter vectors as zero-padded."""
        smaller, larger = sorted((self.matrix, other.matrix), key=len)
        merged = larger.copy()
        merged[: len(smaller), : len(smaller)] += smaller
        return Moments(merged)

    @property
    def count(self) -> int:
        return self.matrix[0, 0]

    @property
    def sums(self) -> np.ndarray:
        return self.matrix[0, 1:]

    def scatter(self) -> np.ndarray:
        """Return the covariance times the squared count. Centering in integers avoids catastrophic cancellation."""
        return self.count * self.matrix[1:, 1:] - np.outer(self.sums, self.sums)


def pack_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack unsigned `values[row, dimension]` into bit planes laid out as `words[dimension, bit, row // 64]`."""
    columns = np.pad(values.T, ((0, 0), (0, -len(values) % _WORD_BITS)))
    bit_positions = range(max(int(values.max()).bit_length(), 1))
    planes = [
        np.packbits((columns >> bit & 1).astype(np.uint8), axis=1)
        for bit in bit_positions
    ]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def compute_cross_products(planes: np.ndarray) -> np.ndarray:
    """Compute the dot product over rows for every pair of dimensions, as Python integers."""
    num_dims, num_bits, num_words = planes.shape
    fits_64_bits = 2 * num_bits + (num_words * _WORD_BITS).bit_length() < _WORD_BITS
    weights = np.array(
        [1 << bit for bit in range(num_bits)], np.int64 if fits_64_bits else object
    )
    products = np.zeros((num_dims, num_dims), object)
    for dim, dim_planes in enumerate(planes):
        popcounts = np.bitwise_count(dim_planes[:, None, None] & planes[dim:]).sum(
            axis=-1, dtype=np.int64
        )
        products[dim, dim:] = products[dim:, dim] = weights @ (popcounts @ weights)
    return products


def _compute_block_moments(block: np.ndarray) -> Moments:
    minima = block.min(axis=0)
    shifted = np.insert((block - minima).view(np.uint64), 0, 1, axis=1)
    products = compute_cross_products(pack_bit_planes(shifted))
    shift = np.insert(minima, 0, 0).astype(object)
    cross_terms = np.outer(products[0], shift)
    return Moments(
        products + cross_terms + cross_terms.T + len(block) * np.outer(shift, shift)
    )
