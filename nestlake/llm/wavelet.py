"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing the token ids of one shard.

Plane 0 stores the most significant bit of every id. Each later plane stores the next bit, after stably partitioning the
ids by the previous bit, zeros first. Rank queries map a position down the planes, and select queries map it back up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# The rank index stores one count per block of this many bits, adding 12.5% to a plane in memory and nothing on disk.
BLOCK_BITS = 512

_WORD_BITS = 64
_WORD_STARTS = np.arange(0, BLOCK_BITS, _WORD_BITS)
_LOOKUP_BATCH_SIZE = 1 << 16


def plane_bytes(n_bits: int) -> int:
    """Return the byte size of a plane of ``n_bits``, padded to whole blocks with room for one position past the end."""
    return (n_bits // BLOCK_BITS + 1) * BLOCK_BITS // 8


class BitPlane:
    """A bit vector, packed least significant bit first, with vectorized rank and select."""

    def __init__(self, packed: np.ndarray) -> None:
        self.packed = packed
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_STARTS))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(popcounts) - popcounts

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offsets = np.divmod(positions, BLOCK_BITS)
        masked_words = self._blocks[block] & _low_bit_masks(
            np.clip(offsets[:, None] - _WORD_STARTS, 0, _WORD_BITS)
        )
        return self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block]
        is_skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_index = is_skipped.sum(axis=1)
        remaining = remaining - (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        bit_offset = np.zeros(len(words), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _low_bit_masks(bit_offset + step)) <= remaining
            )
        return block * BLOCK_BITS + word_index * _WORD_BITS + bit_offset


class WaveletMatrix:
    """A sequence of ``size`` ids, stored in ``packed`` with one row per bit plane."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed = packed
        self.size = size
        self.width = len(packed)
        self._planes = [BitPlane(row) for row in packed]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from unsigned ids."""
        width = max(int(ids.max(initial=0)).bit_length(), 1)
        packed = np.zeros((width, plane_bytes(len(ids))), np.uint8)
        for level in range(width):
            is_set = (ids & (1 << width - 1 - level)).astype(bool)
            packed[level, : (len(ids) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return cls(packed, len(ids))

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by reversing the partitioning from the last plane to the first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << self.width) - 1))
        for shift, row in enumerate(self.packed[::-1]):
            is_set = np.unpackbits(row, count=self.size, bitorder="little").view(bool)
            zero_positions = np.flatnonzero(~is_set)
            restored_ids = np.empty_like(ids)
            restored_ids[zero_positions] = ids[: len(zero_positions)]
            restored_ids[np.flatnonzero(is_set)] = ids[len(zero_positions) :] | (
                1 << shift
            )
            ids = restored_ids
        return ids

    def access(self, positions: Sequence[int]) -> np.ndarray:
        """Return the id at each position."""
        positions = np.asarray(positions, np.int64)
        ids = np.zeros_like(positions)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids = ids << 1 | bits
            positions = self._below(plane, bits, positions)
        return ids

    def count(
        self, tokens: Sequence[int], start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each of the ``tokens`` in the position range ``[start, stop)``."""
        run_starts, run_stops = self._run(
            np.asarray(tokens, np.int64), start, self.size if stop is None else stop
        )
        return run_stops - run_starts

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        (run_start,), (run_stop,) = self._run(np.array([token]), 0, self.size)
        positions = np.arange(run_start, run_stop)
        for start in range(0, len(positions), _LOOKUP_BATCH_SIZE):
            batch = positions[start : start + _LOOKUP_BATCH_SIZE]
            for shift, plane in enumerate(reversed(self._planes)):
                bit = token >> shift & 1
                batch[:] = plane.select(bit, batch - bit * self._zeros(plane))
        return positions

    def _run(
        self, tokens: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each token's run in the ordering after the last plane, where equal ids are adjacent."""
        run_starts = np.full(len(tokens), start)
        run_stops = np.where(tokens >> self.width == 0, stop, start)
        for level, plane in enumerate(self._planes):
            bits = tokens >> (self.width - 1 - level) & 1
            run_starts = self._below(plane, bits, run_starts)
            run_stops = self._below(plane, bits, run_stops)
        return run_starts, run_stops

    def _below(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _zeros(self, plane: BitPlane) -> int:
        return self.size - int(plane.rank(np.array([self.size]))[0])


def _low_bit_masks(counts: np.ndarray) -> np.ndarray:
    """Return masks with the lowest ``counts`` bits (0 to 64) set. NumPy defines a full-width shift as 0."""
    return ~(~np.uint64(0) << counts.astype(np.uint64))
