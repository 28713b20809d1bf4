"""A minimal perfect hash of 64-bit keys: numbers them from 0 without gaps, in about half a byte each.

Keys are dealt to slices that separate tasks can build.  Within a slice every
key sets a bit at a hashed place of the first level; keys that meet there try
the next level with another hash, until each has a place of its own.  A key's
number is the count of bits set before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from supplywise.llm.common import mix64

_STEP = 0x9E3779B97F4A7C15
# Places per key and level; more of them need more memory and fewer levels.
ROOM = 2


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64) -> np.ndarray:
    return mix64(keys + np.uint64((level + 1) * _STEP % 2**64)) % sizes


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(slices)).astype(np.int64)


def build_slice(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, bits and the keys in the order of their numbers, of distinct unsigned ``keys``."""
    sizes, bits, ordered = [], [], []
    while len(keys):
        size = max(1, int(len(keys) * ROOM))
        places = _places(keys, len(sizes), np.uint64(size)).astype(np.int64)
        alone = np.bincount(places, minlength=size) == 1
        settled = alone[places]
        ordered.append(keys[settled][np.argsort(places[settled])])
        sizes.append(size)
        bits.append(alone)
        keys = keys[~settled]
    return sizes, np.concatenate(bits), np.concatenate(ordered)


class PerfectHash(NamedTuple):
    """The joined slices, in order, with all keys, so that foreign ones are told apart."""

    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    keys: np.ndarray

    @classmethod
    def join(cls, parts: list[tuple[list[int], np.ndarray, np.ndarray]]) -> PerfectHash:
        levels = max(len(p[0]) for p in parts)
        sizes = np.array([p[0] + [0] * (levels - len(p[0])) for p in parts], dtype=np.uint64)
        starts = np.concatenate([[0], np.cumsum(sizes.ravel())[:-1]]).astype(np.uint64).reshape(sizes.shape)
        bits = np.concatenate([p[1] for p in parts])
        words = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        return cls(starts, sizes, words, ranks, np.concatenate([p[2] for p in parts]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for a key that the hash wasn't built for."""
        found = np.full(len(keys), -1, dtype=np.int64)
        rest, home = np.arange(len(keys)), slice_of(keys, len(self.sizes))
        for level in range(self.sizes.shape[1]):
            rest = rest[self.sizes[home[rest], level] > 0]
            at = self.starts[home[rest], level] + _places(keys[rest], level, self.sizes[home[rest], level])
            word, bit = self.words[at >> np.uint64(6)], at & np.uint64(63)
            hit = (word >> bit) & np.uint64(1) > 0
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            number = self.ranks[at >> np.uint64(6)] + below
            found[rest[hit]] = number[hit]
            rest = rest[~hit]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
