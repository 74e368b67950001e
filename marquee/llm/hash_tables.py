"""Counts by 64-bit key as sorted arrays in a shared folder, memory-mapped for reading.

A key's first bits name a bucket of about four keys and the next 32 bits stand
for it there, so a key takes five bytes and an unknown one is mistaken for a
stored one about once in a billion times.  Counts take a byte each; the few
larger ones are listed on their own.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.shared_arrays import map_array, save_array

_LARGE = 255


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's bucket, and what stands for it there."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64), ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def save_table(folder: str, name: str, keys: np.ndarray, *counts: np.ndarray) -> None:
    """Write the counts of distinct keys, which must be sorted."""
    bits = max(1, len(keys).bit_length() - 2)
    buckets, rest = _split(keys, bits)
    starts = np.searchsorted(buckets, np.arange((1 << bits) + 1)).astype(np.uint32)
    every = np.stack(counts, 1).astype(np.int64).ravel()
    large = np.flatnonzero(every >= _LARGE)
    parts = [np.array([len(keys), bits, len(large)], np.int64), large, every[large], starts, rest,
             np.minimum(every, _LARGE).astype(np.uint8)]
    save_array(folder, name, np.concatenate([p.view(np.uint8) for p in parts]))


class HashTable:
    """A stored table; one that was never written is empty."""

    def __init__(self, folder: str, name: str, columns: int):
        self.columns, self.size = columns, 0
        try:
            data = map_array(folder, name, np.uint8)
        except FileNotFoundError:
            return
        self.size, self.bits, large = (int(n) for n in data[:24].view(np.int64))
        ends = np.cumsum([24, 8 * large, 8 * large, 4 * ((1 << self.bits) + 1), 4 * self.size, columns * self.size])
        places, values, starts, rest, self.small = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        self.places, self.values = places.view(np.int64), values.view(np.int64)
        self.starts, self.rest = starts.view(np.uint32), rest.view(np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A row of counts for each key; zeros for unknown ones."""
        found = np.zeros((len(keys), self.columns), np.int64)
        if not self.size:
            return found
        bucket, wanted = _split(keys, self.bits)
        low, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        open_ = np.flatnonzero(low < end)
        while len(open_):  # buckets are short, so their entries are tried one after another
            open_ = open_[self.rest[low[open_]] < wanted[open_]]
            low[open_] += 1
            open_ = open_[low[open_] < end[open_]]
        hit = np.flatnonzero(low < end)
        hit = hit[self.rest[low[hit]] == wanted[hit]]
        at = low[hit, None] * self.columns + np.arange(self.columns)
        counts = self.small[at].astype(np.int64)
        large = counts == _LARGE
        if large.any():
            counts[large] = self.values[np.searchsorted(self.places, at[large])]
        found[hit] = counts
        return found
