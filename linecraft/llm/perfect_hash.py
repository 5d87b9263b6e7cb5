"""Minimal perfect hashing of distinct 64-bit keys: every key gets its own place from 0 to their number.

A table of bits is filled in levels. A key whose bit no other key of its level takes is placed there; the
others go on to the next level. The place of a key is the number of bits that are set before its own.
It takes about four bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linecraft.llm.textblocks import mix

#: Bits of a level for each key that is still without a place.
ROOM = 2
_STEP = 0x9E3779B97F4A7C15


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _STEP & 0xFFFFFFFFFFFFFFFF)
    return (mix(keys.view(np.uint64) ^ seed) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``words`` holds the bits of all levels, whose sizes in bits are ``sizes``."""

    words: np.ndarray
    sizes: list[int]

    def __post_init__(self) -> None:
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The function of distinct int64 keys."""
        levels, sizes, left = [], [], keys
        while len(left):
            size = -(-len(left) * ROOM // 64) * 64
            slots = _slots(left, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[slots]]
        return cls(np.concatenate(levels or [np.zeros(0, np.uint64)]), sizes)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place. A key that the function was not made of gets any place, or -1."""
        places = np.full(len(keys), -1, dtype=np.int64)
        live, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = _slots(keys[live], level, size) + first
            word, bit = self.words[slots >> 6], (slots & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places[live[found]] = (self.before[slots >> 6] + lower)[found]
            live, first = live[~found], first + size
            if not len(live):
                break
        return places
