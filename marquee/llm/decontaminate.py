"""Benchmark decontamination by multi-pattern search over words (Wu-Manber).

Every run of ``width`` words of a benchmark item is a pattern; an item of
fewer words is one pattern as a whole.  Documents are searched as sequences of
word hashes.  A table says for the pair of words under the cursor how far the
next possible end of a pattern is, so most positions are never looked at.
Where the shift is zero, the pair and the window's first word select the few
patterns that may end there, and comparing them word by word decides.

The benchmark is a stated query set: it is read in blocks of bounded size, each
block is broadcast, and the documents pass one search per block without any
shuffle.  Documents of any length are searched whole.

Words are runs of digits, letters and characters beyond ASCII, A-Z and a-z
alike.  Null or empty texts have no words and match nothing; an item without
words is never found.  Items without an id are searched for but not listed.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import ALPHANUMERIC, powers, text_bytes, text_slices, word_hashes

#: Words of a benchmark passage that count as a leak when they follow each other in a document.
WIDTH = 10
#: Bytes of benchmark text searched for at once.
BLOCK_BYTES = 16 << 20
#: Words of text that one cursor walks through; all cursors of a batch move together.
STRIDE = 96

_PAIR = powers(0xD6E8FEB86659FD93, 4)[1:]


class Patterns:
    """All patterns of one length, with their shift table and suffix buckets."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.length, self.words = length, words
        self.block = min(2, length)
        self.reach = length - self.block + 1
        bits = int(max(len(starts), 1) * self.reach * 16).bit_length()
        self.down = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, self.reach, np.uint8 if self.reach < 256 else np.int64)
        for back in range(self.reach - 1, -1, -1):  # the smallest shift is written last
            self.shift[self._slot(words, starts + length - 1 - back)] = back
        keys = self._key(words, starts + length - 1)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.items = keys[order], starts[order], items[order]

    def _slot(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        pair = words[last] * _PAIR[0]
        if self.block == 2:
            pair = pair + words[last - 1] * _PAIR[1]
        return pair >> self.down

    def _key(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        return words[last] * _PAIR[0] + words[last - self.block + 1] * _PAIR[1] + words[last - self.length + 1] * _PAIR[2]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences in ``words``, with the item of each."""
        at = np.arange(self.length - 1, len(words), STRIDE)
        stop = np.minimum(at + STRIDE, len(words))
        ends = []
        while len(at):
            shift = self.shift[self._slot(words, at)]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        keys = self._key(words, ends)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        counts = high - low
        chosen = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        starts = np.repeat(ends, counts) - self.length + 1
        same = np.ones(len(starts), bool)
        for k in range(self.length):
            same &= words[starts + k] == self.words[self.starts[chosen] + k]
        return starts[same], self.items[chosen[same]]


def _patterns(texts: list, width: int) -> list[Patterns]:
    words, firsts = word_hashes(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    sizes = np.diff(firsts)
    found = []
    for length in np.unique(np.minimum(sizes[sizes > 0], width)):
        items = np.flatnonzero(sizes >= width if length == width else sizes == length)
        counts = sizes[items] - length + 1
        starts = np.repeat(firsts[items] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found.append(Patterns(words, starts, np.repeat(items, counts), int(length)))
    return found


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Merge overlapping or touching runs, given by ascending start."""
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return [{"start": int(a), "end": int(b)}
            for a, b in zip(starts[new], reach[np.append(new[1:], len(starts)) - 1], strict=True)]


def _searcher(block, text_col: str, columns: list[str]):
    """A function adding one block's hits to the columns of earlier blocks."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, patterns = block.value
        for piece, data, offsets in text_slices(batches, text_col):
            words, firsts = word_hashes(data, offsets, ALPHANUMERIC)
            spans, items = piece.column("hit_spans").to_pylist(), piece.column("hit_items").to_pylist()
            hits = [(*p.search(words), p.length) for p in patterns]
            starts = np.concatenate([h[0] for h in hits]) if hits else np.zeros(0, np.int64)
            if len(starts):
                ends = np.concatenate([h[0] + h[2] for h in hits])
                which = np.concatenate([h[1] for h in hits])
                order = np.argsort(starts, kind="stable")
                starts, ends, which = starts[order], ends[order], which[order]
                row = np.searchsorted(firsts, starts, "right") - 1
                inside = ends <= firsts[row + 1]
                starts, ends, which, row = starts[inside], ends[inside], which[inside], row[inside]
                rows, begin = np.unique(row, return_index=True)
                for r, a, b in zip(rows, begin, np.append(begin[1:], len(row)), strict=True):
                    spans[r] = spans[r] + _spans(starts[a:b] - firsts[r], ends[a:b] - firsts[r])
                    items[r] = sorted({*items[r], *(names[i] for i in np.unique(which[a:b]))} - {None})
            out = {c: piece.column(c) for c in columns}
            out["n_words"] = pa.array(np.diff(firsts).astype(np.int64))
            out["hit_spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            out["hit_items"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return search


def _blocks(benchmark: DataFrame, item_col: str, item_text_col: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    names, texts, size = [], [], 0
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    for row in rows.where("text is not null").toLocalIterator():
        names.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= block_bytes:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def find_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", width: int = WIDTH, keep: list[str] | None = None,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` and the spans and items found in them.

    ``hit_spans`` holds runs of word positions ``[start, end)`` covered by
    benchmark passages, ``hit_items`` the ids of their items as sorted text,
    ``n_hit`` the number of covered words.  ``keep`` names the columns of
    ``docs`` to return (all by default); columns of the same names as the
    added ones are replaced.
    """
    added = ["n_words", "hit_spans", "hit_items", "n_hit"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    found = docs.select(*dict.fromkeys([*keep, text_col])).withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
        "hit_items": F.expr("cast(array() as array<string>)")})
    blocks = list(_blocks_on(docs.sparkSession, benchmark, item_col, item_text_col, width, block_bytes))
    for n, block in enumerate(blocks, 1):
        columns = keep if n == len(blocks) else [c for c in found.columns if c not in added]
        schema = found.select(*columns, "n_words", "hit_spans", "hit_items").schema
        found = found.mapInArrow(_searcher(block, text_col, columns), schema)
    covered = F.expr("""aggregate(array_sort(hit_spans), struct(0L as total, 0L as reach),
        (a, s) -> struct(a.total + greatest(0L, s.end - greatest(s.start, a.reach)) as total,
                         greatest(a.reach, s.end) as reach), a -> a.total)""")
    return found.withColumn("n_hit", covered)


def _blocks_on(spark: SparkSession, benchmark: DataFrame, item_col: str, item_text_col: str, width: int,
               block_bytes: int) -> Iterator:
    for names, texts in _blocks(benchmark, item_col, item_text_col, block_bytes):
        yield spark.sparkContext.broadcast((names, _patterns(texts, width)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents without a benchmark passage, with their own columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]  # texts are sent to the search once, not in the row too
    marked = docs.select(F.struct(*others or [F.lit(0)]).alias("_row"), F.col(f"`{text_col}`").alias("_text"))
    found = find_benchmark_hits(marked, benchmark, text_col="_text", **options).where("n_hit = 0")
    return found.select(*[(F.col("_text") if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and in how many items'."""
    found = find_benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hit_items")
