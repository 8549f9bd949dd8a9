"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each integer is split into chunks of bits. Level 0 holds every value's least significant chunk, level 1 the next chunk
of the values that have one, and so on. A bitmap holds each entry's continuation bit. An entry's rank, the number of set
bits before it, is its index in the next level. A rank directory gives constant-time rank queries and random access.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BLOCK_BITS = 512
_WORDS_PER_BLOCK = _BLOCK_BITS // 64
_BITS_PER_FLAG = 1 + 64 / _BLOCK_BITS


class Level(NamedTuple):
    """``count`` chunks of ``width`` bits, packed into 64-bit words.

    ``marks`` is the continuation bitmap, and ``ranks`` holds the rank at the start of each bitmap block.
    """

    width: int
    count: int
    chunks: np.ndarray
    marks: np.ndarray
    ranks: np.ndarray

    def all_chunks(self) -> np.ndarray:
        lanes = self.chunks[:, None] >> _lane_shifts(self.width)
        return lanes.astype(np.uint32).ravel()[: self.count] & np.uint32(
            (1 << self.width) - 1
        )

    def chunk(self, indices: np.ndarray) -> np.ndarray:
        word, lane = np.divmod(indices, 64 // self.width)
        lanes = self.chunks[word] >> _lane_shifts(self.width)[lane]
        return lanes.astype(np.uint32) & np.uint32((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.marks[indices // 64] >> (indices % 64).astype(np.uint64)
        ) & np.uint64(1) > 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        bits_before = (bit_offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK)).clip(
            0, 64
        )
        masks = np.array([(1 << bits) - 1 for bits in range(65)], np.uint64)[
            bits_before
        ]
        popcounts = np.bitwise_count(
            self.marks.reshape(-1, _WORDS_PER_BLOCK)[block] & masks
        )
        return self.ranks[block] + popcounts.sum(axis=1, dtype=np.int64)


class AddressableCodes(NamedTuple):
    """An encoded sequence of unsigned 32-bit integers. The last level has no continuation bits."""

    levels: list[Level]

    @classmethod
    def encode(cls, values: np.ndarray) -> "AddressableCodes":
        values, levels = values.astype(np.uint32), []
        for width in _optimal_chunk_widths(values):
            chunks = _pack(values & np.uint32((1 << width) - 1), width)
            has_next = values > (1 << width) - 1
            padded = (
                np.pad(has_next, (0, -len(values) % _BLOCK_BITS))
                if has_next.any()
                else has_next[:0]
            )
            bitmap = np.packbits(padded, bitorder="little").view("<u8")
            block_counts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _WORDS_PER_BLOCK)
                .sum(axis=1, dtype=np.int64)
            )
            levels.append(
                Level(
                    width,
                    len(values),
                    chunks,
                    bitmap,
                    np.cumsum(block_counts) - block_counts,
                )
            )
            values = values.compress(has_next) >> np.uint32(width)
        return cls(levels)

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> "AddressableCodes":
        levels = [
            Level(*header.tolist(), chunks.view("<u8"), bitmap.view("<u8"), ranks)
            for header, chunks, bitmap, ranks in zip(
                arrays[0::4], arrays[1::4], arrays[2::4], arrays[3::4]
            )
        ]
        return cls(levels)

    def to_arrays(self) -> list:
        return [
            array
            for level in self.levels
            for array in (level[:2], level.chunks, level.marks, level.ranks)
        ]

    def decode(self) -> np.ndarray:
        """Decode all values in their original order."""
        values = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            high_bits, values = values, level.all_chunks()
            has_next = np.unpackbits(
                level.marks.view(np.uint8), count=level.count, bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_next)] |= high_bits << np.uint32(level.width)
        return values

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``, reading only their chunks, continuation bits and ranks."""
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunk(indices) << np.uint32(shift)
            if len(level.marks):
                has_next = level.continues(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return values


def _lane_shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=np.uint64) * np.uint64(width)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    shifts = _lane_shifts(width)
    return np.pad(chunks, (0, -len(chunks) % len(shifts))).reshape(-1, len(shifts)) @ (
        np.uint64(1) << shifts
    )


def _optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimise the encoded size, by dynamic programming over each level's start bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, tuple[int, ...]]] = {max_bits: (0.0, ())}
    for start in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << start) if start else len(values)
        candidates = []
        for end, (suffix_bits, suffix_widths) in best.items():
            bits_per_value = 64 / (64 // (end - start)) + (
                _BITS_PER_FLAG if suffix_widths else 0
            )
            candidates.append(
                (count * bits_per_value + suffix_bits, (end - start, *suffix_widths))
            )
        best[start] = min(candidates)
    return best[0][1]
