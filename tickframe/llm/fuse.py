"""Static binary-fuse filters: which 64-bit keys may belong to a fixed set.

About nine bits for each key, no false negatives and one false positive in 256.
A key has three slots in neighbouring segments; the XOR of their bytes is the
key's check byte. To fill the slots, keys that have a slot to themselves are
taken away round by round, and get their byte in the opposite order.
"""

from __future__ import annotations

import math

import numpy as np

HEADER = 3


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of the keys."""
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slots_of(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments) >> np.uint64(32)).astype(np.int64)
    low = np.int64(segment - 1)
    second = (first + segment) ^ ((h >> np.uint64(18)).astype(np.int64) & low)
    third = (first + 2 * segment) ^ (h.astype(np.int64) & low)
    return np.stack([first, second, third])


def build(keys: np.ndarray) -> bytes:
    """Filter of distinct uint64 keys."""
    n = len(keys)
    if not n:
        return b""
    segment = 1 << max(2, int(math.log(n + 1) / math.log(3.33) + 2.25))
    size = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n + 1))) + 8
    segments = max(1, -(-size // segment) - 2) + (n < 100)
    for seed in range(1, 1000):
        h = mixed(keys, seed)
        slots = slots_of(h, segment, segments)
        length = (segments + 2) * segment
        numbers = np.arange(n, dtype=np.float64)
        count = np.bincount(slots.ravel(), minlength=length)
        total = np.bincount(slots.ravel(), np.tile(numbers, 3), length)
        rounds, left = [], n
        while len(alone := np.flatnonzero(count == 1)):
            taken, at = np.unique(total[alone].astype(np.int64), return_index=True)
            rounds.append((taken, alone[at]))
            gone = slots[:, taken].ravel()
            count -= np.bincount(gone, minlength=length)
            total -= np.bincount(gone, np.tile(taken.astype(np.float64), 3), length)
            left -= len(taken)
        if not left:
            table = np.zeros(length, np.uint8)
            for taken, own in reversed(rounds):
                a, b, c = slots[:, taken]
                table[own] = h[taken].astype(np.uint8) ^ table[a] ^ table[b] ^ table[c]
            return np.array([seed, segment, segments], np.int64).tobytes() + table.tobytes()
    raise ValueError("keys of a filter must be distinct")


def may_contain(content: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the set, and for one in 256 of others."""
    if not content:
        return np.zeros(len(keys), bool)
    seed, segment, segments = np.frombuffer(content[:8 * HEADER], np.int64).tolist()
    table = np.frombuffer(content, np.uint8, offset=8 * HEADER)
    h = mixed(keys, seed)
    a, b, c = slots_of(h, segment, segments)
    return (table[a] ^ table[b] ^ table[c]) == h.astype(np.uint8)
