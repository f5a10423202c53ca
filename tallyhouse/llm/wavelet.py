"""Wavelet matrix: an ID sequence stored as bit planes, supporting access, rank and select.

See "The wavelet matrix" (Information Systems 47, 2015). Plane 0 holds the most significant bit of
each ID. Each later plane holds the next bit, after a stable sort of the IDs by the previous bit.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_BLOCK_BITS = 512
_WORDS_PER_BLOCK = _BLOCK_BITS // 64


class BitPlane:
    """Bit vector with a rank directory over 512-bit blocks. Queries are vectorized."""

    def __init__(self, packed: bytes):
        self.packed = packed

    def get(self, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.packed, np.uint8)[positions // 8] >> positions % 8 & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        widths = np.clip(bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64)
        prefixes = self._blocks[block_idx] << (64 - widths).astype(np.uint64)
        return self._ones_before[block_idx] + np.bitwise_count(prefixes).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        ones = self._ones_before
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        word_idx, ranks = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block_idx]
        )
        word_bytes = np.take_along_axis(words, word_idx[:, None], axis=1).view(np.uint8)
        bit_offsets, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks
        )
        return _BLOCK_BITS * block_idx + 64 * word_idx + bit_offsets

    def bits(self, length: int) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)

    @cached_property
    def _blocks(self) -> np.ndarray:
        block_bytes = _BLOCK_BITS // 8
        padding = bytes(block_bytes - len(self.packed) % block_bytes)
        return np.frombuffer(self.packed + padding, "<u8").reshape(-1, _WORDS_PER_BLOCK)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones


class WaveletMatrix:
    """A sequence of ``length`` IDs, stored as one bit per ID in each plane."""

    def __init__(self, planes: Sequence[bytes], length: int):
        self.planes = [BitPlane(packed) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray, bit_width: int) -> "WaveletMatrix":
        """Build a matrix from IDs, which must be less than ``2 ** bit_width``."""
        ids = ids.astype(np.min_scalar_type(2**bit_width - 1))
        planes = []
        for shift in reversed(range(bit_width)):
            bits = ids & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    def access(self, positions: Sequence[int]) -> np.ndarray:
        """Return the IDs at the given positions."""
        positions = np.asarray(positions, np.int64)
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            ids = 2 * ids + bits
            positions = self._descend(level, positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        lower, upper = self._bottom_range(
            token, start, self.length if end is None else end
        )
        return int(upper - lower)

    def select(self, token: int, ranks: Sequence[int]) -> np.ndarray:
        """Return the position of the k-th occurrence of ``token`` for each k in ``ranks``.

        Ranks are zero-based and must be less than the token's count.
        """
        positions = self._bottom_range(token, 0, self.length)[0] + np.asarray(
            ranks, np.int64
        )
        for shift, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Return all IDs in their original order by inverting the sorts, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = plane.bits(self.length)
            zero_idx = np.flatnonzero(~bits)
            one_idx = np.flatnonzero(bits)
            sorted_ids, ids = ids, np.empty_like(ids)
            ids[zero_idx] = sorted_ids[: len(zero_idx)]
            ids[one_idx] = sorted_ids[len(zero_idx) :] | (1 << shift)
        return ids

    @cached_property
    def _zeros(self) -> list[int]:
        return [
            self.length - int(plane.rank(np.array([self.length]))[0])
            for plane in self.planes
        ]

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = self.planes[level].rank(positions)
        return np.where(bits, self._zeros[level] + ones, positions - ones)

    def _bottom_range(self, token: int, start: int, end: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, end)`` to their contiguous bottom-level range."""
        bit_width = len(self.planes)
        bounds = np.array(
            [start, end if 0 <= token < 2**bit_width else start], np.int64
        )
        for level in range(bit_width):
            bounds = self._descend(level, bounds, token >> (bit_width - 1 - level) & 1)
        return bounds


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the column containing its rank and the rank within it."""
    precedes_rank = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return precedes_rank.sum(axis=1), ranks - (counts * precedes_rank).sum(
        axis=1, dtype=np.int64
    )
