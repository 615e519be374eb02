"""Minimal perfect hash for a fixed set of byte strings."""

from __future__ import annotations

from collections.abc import Sequence

import xxhash

KEYS_PER_BUCKET = 3
MIXER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


class PerfectHash:
    """Gives each of n distinct keys its own slot out of n (hash, displace and compare).

    Keys are grouped into small buckets by their hash. Large buckets come first,
    and each gets the smallest displacement that moves all of its keys to free
    slots; a bucket with one key stores the slot itself. A lookup costs one
    hash and one comparison.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.size = len(keys)
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(max(1, self.size // KEYS_PER_BUCKET))]
        for index, key in enumerate(keys):
            hashed = xxhash.xxh64_intdigest(key)
            buckets[hashed % len(buckets)].append((hashed, index))
        self._moves = [0] * len(buckets)
        self._indexes = [-1] * self.size
        self._keys: list[bytes | None] = [None] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = None
        for number in order:
            bucket = buckets[number]
            if len(bucket) > 1:
                move = 0
                while True:
                    slots = [self._slot(hashed, move) for hashed, _ in bucket]
                    if len(set(slots)) == len(slots) and all(self._indexes[slot] < 0 for slot in slots):
                        break
                    move += 1
            elif bucket:
                free = free or [slot for slot in range(self.size) if self._indexes[slot] < 0]
                slots = [free.pop()]
                move = -slots[0] - 1
            else:
                break
            self._moves[number] = move
            for slot, (_, index) in zip(slots, bucket):
                self._indexes[slot], self._keys[slot] = index, keys[index]

    def _slot(self, hashed: int, move: int) -> int:
        return (((hashed ^ move) * MIXER & MASK) >> 20) % self.size

    def find(self, key: bytes) -> int:
        """Position of ``key`` among the keys given, or -1."""
        if not self.size:
            return -1
        hashed = xxhash.xxh64_intdigest(key)
        move = self._moves[hashed % len(self._moves)]
        slot = -move - 1 if move < 0 else self._slot(hashed, move)
        return self._indexes[slot] if self._keys[slot] == key else -1
