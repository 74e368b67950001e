"""Vectorised word hashing over Arrow text columns.

Every word of a whole batch of texts is hashed with a few numpy passes over
the column's raw UTF-8 bytes: a running sum of byte codes times powers of an
odd multiplier gives any span's hash from its two ends.  Hashes are 64 bits
and stable between processes and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words separated by white space (space, tab to carriage return).
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: A random code per byte, and the same with A-Z like a-z.
_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, 1 << 16), base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.cumprod(have)
    return have[:count]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array and the offset of each text (nulls are empty texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def cut_texts(texts: pa.Array, max_bytes: int = 512 << 10) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``max_bytes`` of text each, or one longer text.

    Working range by range bounds the memory that per-byte arrays take,
    whatever the batch size.
    """
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, end
        at = end


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = 512 << 10) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches by ``cut_texts`` and yield the pieces with their texts' bytes and offsets."""
    for batch in batches:
        for at, end in cut_texts(batch.column(column), max_bytes):
            piece = batch.slice(at, end - at)
            yield piece, *text_bytes(piece.column(column))


def span_sums(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODES if fold_case else _EXACT_CODES)[data] * powers(pow(_STEP, -1, 1 << 64), len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``, equal for equal bytes."""
    return mix((sums[ends] - sums[starts]) * powers(_STEP, len(sums))[starts] + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (with a closing entry).

    Words are maximal runs of ``word_bytes`` and never cross texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z and a-z alike, and the index of each text's first word."""
    starts, ends, firsts = find_words(data, offsets, word_bytes)
    return span_hashes(span_sums(data), starts, ends), firsts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive entries; runs crossing texts are the caller's to drop."""
    count = max(len(words) - width + 1, 0)
    total = np.full(count, width, np.uint64)
    for k, factor in enumerate(powers(0xD6E8FEB86659FD93, width)):
        total += words[k:k + count] * factor
    return mix(total)


def shingle_sets(words: np.ndarray, firsts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text.

    A text of fewer than ``width`` words, but not none, has its whole word
    sequence as its only shingle; a text without words has none.
    """
    windows = window_hashes(words, width)
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= width:
            found = np.sort(windows[first:last - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield window_hashes(words[first:last], int(last - first)) if last > first else words[:0]
