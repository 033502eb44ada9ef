"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized rank and select queries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lakeferry.llm.arrays import sizes_to_offsets


class WaveletMatrix:
    """A sequence of symbols below ``2 ** bits``, stored in about ``2 * bits`` bits per symbol.

    Each level stores one bit of every symbol and stably partitions the symbols by that bit, zeros
    first, for the next level. Occurrences of a symbol end up contiguous, so a position can be
    mapped into that range with one popcount per level.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels: list[tuple[int, _RankBitVector]] = []
        for shift in reversed(range(bits)):
            is_set = (symbols & 1 << shift) != 0
            self._levels.append((shift, _RankBitVector(is_set)))
            if shift:
                symbols = np.concatenate(
                    [symbols.compress(~is_set), symbols.compress(is_set)]
                )

    def rank(self, symbols: Sequence[int], positions: np.ndarray) -> np.ndarray:
        """Count all occurrences of ``symbols``, which must be distinct, before each position."""
        counts = np.zeros(len(positions), np.int64)
        for symbol in symbols:
            offsets = np.append(0, positions)
            for shift, level in self._levels:
                ones = level.ones_before(offsets)
                offsets = level.zeros + ones if symbol >> shift & 1 else offsets - ones
            counts += offsets[1:] - offsets[0]
        return counts

    def select(
        self,
        symbols: Sequence[int],
        ranks: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return the position of each zero-based rank among all occurrences of ``symbols``.

        Uses binary search from ``low`` to ``high``, and returns ``high`` if there is no such
        occurrence before it.
        """
        while (is_active := low < high).any():
            mid = (low + high) // 2
            exceeds_rank = self.rank(symbols, mid + is_active) > ranks
            low = np.where(exceeds_rank, low, mid + is_active)
            high = np.where(exceeds_rank, mid, high)
        return low


class _RankBitVector:
    """A bit vector packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )
