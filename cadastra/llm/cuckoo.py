"""Cuckoo filter over 64-bit keys: a small set that also forgets."""

from __future__ import annotations

import numpy as np

from cadastra.llm.text_bytes import mix

SLOTS = 4
#: Moves tried for keys that find both their buckets full.
MOVES = 200


class CuckooFilter:
    """Holds a 16-bit print of each key in one of two buckets of four.

    ``has`` may answer yes for a key that was never added (about once in 8,000
    times), never no for one that was.  Keys are added once each and removed
    only if they were added.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` keys and some to spare."""
        buckets = 1 << max(4, int(keys / SLOTS / 0.8)).bit_length()
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def loaded(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dumped(self) -> bytes:
        return self.table.tobytes()

    def _prints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(keys.view(np.uint64))
        prints = np.maximum(spread & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return (spread >> np.uint64(32)).astype(np.int64) & (len(self.table) - 1), prints

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)).astype(np.int64) & (len(self.table) - 1))

    def has(self, keys: np.ndarray) -> np.ndarray:
        bucket, prints = self._prints(keys)
        one, two = self.table[bucket], self.table[self._other(bucket, prints)]
        return ((one == prints[:, None]) | (two == prints[:, None])).any(1)

    def _placed(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Put one print into each bucket that has room; tells which found a place."""
        chosen, first = np.unique(bucket, return_index=True)
        free = self.table[chosen] == 0
        room = free.any(1)
        self.table[chosen[room], free[room].argmax(1)] = prints[first[room]]
        placed = np.zeros(len(bucket), bool)
        placed[first[room]] = True
        return placed

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False means that the filter is full and must be rebuilt."""
        bucket, prints = self._prints(keys)
        for move in range(MOVES):
            for _ in range(SLOTS):
                left = ~self._placed(bucket, prints)
                bucket, prints = bucket[left], prints[left]
                if not len(bucket):
                    return True
                bucket = self._other(bucket, prints)
            # Swap one print out of each full bucket and carry it to its other one.
            chosen, first = np.unique(bucket, return_index=True)
            slot = (chosen + move) % SLOTS
            out = self.table[chosen, slot]
            swap = out != 0
            self.table[chosen[swap], slot[swap]] = prints[first[swap]]
            prints[first[swap]] = out[swap]
            bucket[first[swap]] = self._other(chosen[swap], out[swap])
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added before."""
        bucket, prints = self._prints(keys)
        for turn in range(2 * SLOTS + 2):
            chosen, first = np.unique(bucket, return_index=True)
            same = self.table[chosen] == prints[first][:, None]
            found = same.any(1)
            self.table[chosen[found], same[found].argmax(1)] = 0
            left = np.ones(len(bucket), bool)
            left[first[found]] = False
            bucket, prints = bucket[left], prints[left]
            if not len(bucket):
                return
            bucket = self._other(bucket, prints)
