"""A minimal perfect hash over 128-bit keys, built and probed with numpy.

Each level is a bit array. Keys that have a position of a level to themselves take it, the
others go to the next level; the number of set bits before a key's position is its index.
About three bits a key are needed, and the keys themselves are not kept: a key outside the
set gets some index or none, so callers compare what they stored there.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bits of a level for each key that reaches it.
ROOM = 2


def _place(high, low, level: int, bits: int):
    """Position of keys in a level: works for uint64 arrays and for plain integers alike."""
    mixed = ((high ^ (low >> 7)) * (MULTIPLIER + 2 * level) & MASK) ^ low
    return ((mixed * (MULTIPLIER ^ (level << 8)) & MASK) >> 24) % bits


class PerfectHash:
    """``levels`` holds, for each level, its set bits as uint8 and the count before each."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.starts, before = levels, [], 0
        for bits in levels:
            counts = np.cumsum(bits, dtype=np.int64)
            self.starts.append(before + counts - bits)
            before += int(counts[-1]) if len(counts) else 0

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """``high`` and ``low`` are the uint64 halves of distinct keys."""
        levels = []
        while len(high):
            bits = ROOM * len(high) + 1
            at = _place(high, low, len(levels), bits).astype(np.int64)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(alone.astype(np.uint8))
            left = ~alone[at]
            high, low = high[left], low[left]
        return cls(levels)

    @classmethod
    def unpack(cls, packed: list[bytes], sizes: list[int]) -> "PerfectHash":
        return cls([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(packed, sizes)])

    def pack(self) -> tuple[list[bytes], list[int]]:
        return [np.packbits(x).tobytes() for x in self.levels], [len(x) for x in self.levels]

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The index of each key, or -1 for keys that are surely not in the set."""
        found = np.full(len(high), -1, np.int64)
        open_keys = np.arange(len(high))
        for level, (bits, starts) in enumerate(zip(self.levels, self.starts)):
            if not len(open_keys):
                break
            at = _place(high[open_keys], low[open_keys], level, len(bits)).astype(np.int64)
            hit = bits[at] == 1
            found[open_keys[hit]] = starts[at[hit]]
            open_keys = open_keys[~hit]
        return found

    def find_one(self, high: int, low: int) -> int:
        for level, bits in enumerate(self.levels):
            at = _place(high, low, level, len(bits))
            if bits[at]:
                return int(self.starts[level][at])
        return -1
