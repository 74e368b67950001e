"""Removing passages that an earlier document has already, byte by byte.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts
in a document with a smaller id; the first copy stays.

*Anchors.*  Every window of that length is filed under the smallest hash among
its 16-byte grams.  Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so a text falls into runs of about twenty windows.  Only
anchors that occur in several documents matter; a bit filter of bounded size
tells a second scan which runs to send on.  A full filter lets more runs pass
and loses none.

*Longest previous factors.*  Runs with the same anchor meet in one bucket, and
their suffixes are put in order.  Of all suffixes of earlier documents, the
nearest one before a suffix and the nearest one after it share the longest
prefix with it: its longest previous factor.  Factors are followed up to
``LENGTH`` bytes; a window whose factor gets there is a later copy.

Very frequent anchors would make a bucket grow with the corpus.  Their windows
are grouped by hash instead.

Whole copies of a text are set aside first.  Ids are whole numbers; rows with a
null id are returned as they are.  Rows that share an id do not remove anything
from each other, and each is cut by what its own text repeats.  Null texts are
empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.lookup import broadcast_if_small, settle
from marquee.llm.words import span_hashes, span_sums, text_slices
from marquee.session import ensure_checkpoint_dir

LENGTH = 50
_GRAM = 16
#: Bytes of text taken apart at once; each needs about 100 bytes of memory meanwhile, which a worker then keeps.
_SLICE = 1 << 18
#: Bits of the filter of shared anchors: 16 MB, and up to 64 MB where that leaves fewer than eight for each anchor.
FILTER_BITS, MOST_FILTER_BITS = 1 << 27, 1 << 29
#: Bytes of text for each bucket of runs; the runs of a bucket take about four times as much, and sorting them
#: up to 100 bytes of memory for each of theirs.
BUCKET_TEXT = 1 << 19
#: Runs that an anchor must have before its windows are grouped by hash; fewer take a few megabytes of one bucket.
#: The bound rises where more than ``MOST_HOT`` anchors could reach it, as every task gets their list.
HOT_LEAST, MOST_HOT = 50_000, 1_000_000


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: the anchor (48 bits), and the first and last window's start."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - _GRAM + 1)
    low = span_hashes(span_sums(data, fold_case=False), at, at + _GRAM)
    width, grams = 1, LENGTH - _GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    valid = np.ones(count, bool)
    for end in offsets[1:-1]:
        valid[max(end - LENGTH + 1, 0):end] = False
    first, last = valid.copy(), valid.copy()
    change = low[1:] != low[:-1]
    first[1:] &= change | ~valid[:-1]
    last[:-1] &= change | ~valid[1:]
    first = np.flatnonzero(first)
    return (low[first] >> np.uint64(16)).astype(np.int64), first, np.flatnonzero(last)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, data, offsets in text_slices(batches, "_text", _SLICE):
        anchors, first, _ = anchor_runs(data, offsets)
        rows = np.searchsorted(offsets, first, "right") - 1
        yield pa.RecordBatch.from_arrays([pa.array(anchors), piece.column("_id").take(pa.array(rows))], ["anchor", "_id"])


def _run_sender(shared):
    """Texts of the runs whose anchor is in the filter; windows' hashes for hot anchors."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hot = shared.value
        names = ["_id", "_key", "anchor", "start", "run", "window"]
        for piece, data, offsets in text_slices(batches, "_text", _SLICE):
            anchors, first, last = anchor_runs(data, offsets)
            place = anchors % (8 * len(bits))
            wanted = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            split = np.isin(anchors, hot)
            anchors_, first_, sizes = (v[wanted & ~split] for v in (anchors, first, last - first + LENGTH))
            ends = np.cumsum(sizes)
            runs = data[np.repeat(first_ - ends + sizes, sizes) + np.arange(sizes.sum())]
            rows = np.searchsorted(offsets, first_, "right") - 1
            runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(runs)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*(piece.column(c).take(pa.array(rows)) for c in names[:2]), pa.array(anchors_),
                                              pa.array(first_ - offsets[rows]), runs, pa.nulls(len(rows), pa.int64())], names)
            if split.any():
                counts = (last - first + 1)[split]
                starts = np.repeat(first[split] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                hashes = span_hashes(span_sums(data, fold_case=False), starts, starts + LENGTH)
                rows = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    *(piece.column(c).take(pa.array(rows)) for c in names[:2]), pa.nulls(len(rows), pa.int64()),
                    pa.array(starts - offsets[rows]), pa.nulls(len(rows), pa.binary()), pa.array(hashes.view(np.int64))], names)
    return send


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix by its first ``LENGTH`` bytes; equal strings have equal ranks."""
    count = len(text)
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    keys = np.zeros(count, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + count]
    ranks = np.unique(keys, return_inverse=True)[1].astype(np.int64)
    for step in (8, 16, LENGTH - 32):  # strings of 8, 16 and 32 bytes grow to 16, 32 and LENGTH
        later = np.concatenate([ranks[step:], np.zeros(min(step, count), np.int64)])[:count]
        ranks = np.unique(ranks * (count + 1) + later, return_inverse=True)[1].astype(np.int64)
    return ranks


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each entry, the place of the nearest smaller one before it, or -1.

    Works on all entries at once over a pyramid of pairwise minima: up until a
    part on the left holds a smaller value, then down to its last such entry.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        low = levels[-1]
        pairs = low[:len(low) // 2 * 2].reshape(-1, 2).min(axis=1)
        levels.append(np.append(pairs, low[-1]) if len(low) % 2 else pairs)
    open_, node, turned = np.arange(len(values)), np.arange(len(values)), []
    for low in levels:
        turns = (node & 1 == 1) & (low[node - 1] < values[open_])
        turned.append((open_[turns], node[turns] - 1))
        open_, node = open_[~turns], node[~turns] >> 1
    found = np.full(len(values), -1)
    entries = places = np.zeros(0, np.int64)
    for low, (more, parts) in zip(levels[::-1], turned[::-1], strict=True):
        places = 2 * places + 1  # the later half, unless it has no smaller value
        places -= (places >= len(low)) | (low[np.minimum(places, len(low) - 1)] >= values[entries])
        entries, places = np.concatenate([entries, more]), np.concatenate([places, parts])
    found[entries] = places
    return found


def earlier_windows(text: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of consecutive runs also start in a run with a smaller id, and each run's first window."""
    counts = sizes - LENGTH + 1
    closing = np.cumsum(counts)
    first = closing - counts
    windows = np.repeat(np.cumsum(sizes) - sizes - first, counts) + np.arange(counts.sum())
    ranks = suffix_ranks(text)[windows]
    order = np.argsort(ranks)
    ranks, owners = ranks[order], np.repeat(ids, counts)[order]
    before, after = previous_smaller(owners), len(order) - 1 - previous_smaller(owners[::-1])[::-1]
    # Suffixes of equal rank share LENGTH bytes, so equality tells whether the longest previous factor gets there.
    full = (before >= 0) & (ranks[before] == ranks)
    full |= (after < len(order)) & (ranks[np.minimum(after, len(order) - 1)] == ranks)
    found = np.zeros(len(order), bool)
    found[order] = full
    return found, first


def _with_common_windows(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs with a window that may occur a second time, by the windows' hashes; no others need sorting."""
    counts = sizes - LENGTH + 1
    first = np.cumsum(counts) - counts
    starts = np.repeat(np.cumsum(sizes) - sizes - first, counts) + np.arange(counts.sum())
    hashes = span_hashes(span_sums(text, fold_case=False), starts, starts + LENGTH)
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(sizes), bool)
    at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    return np.logical_or.reduceat(twice[at] == hashes, first)


def _bytes_of(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = runs.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(runs) + 1]
    return np.frombuffer(data, np.uint8)[:offsets[-1]], np.diff(offsets)


def _bucket(table: pa.Table) -> pa.Table:
    """Spans of one bucket's runs that an earlier document has."""
    table = table.sort_by([("anchor", "ascending"), ("_id", "ascending")])
    ids, keys, anchors, starts = (table[c].to_numpy() for c in ("_id", "_key", "anchor", "start"))
    runs = pa.concat_arrays(table["run"].chunks).dictionary_encode()
    codes, runs = runs.indices.to_numpy(), runs.dictionary  # numbered by first appearance, so by the smallest id
    first = np.unique(codes, return_index=True)[1]
    holder = first[codes]
    whole = np.flatnonzero(ids[holder] < ids)  # a run that an earlier document has as a whole needs no sorting
    sizes = pc.binary_length(runs).to_numpy().astype(np.int64)
    spans = [(whole, np.zeros(len(whole), np.int64), sizes[codes[whole]])]

    same = anchors[first][1:] == anchors[first][:-1]
    fresh = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
    if len(fresh):
        fresh = fresh[_with_common_windows(*_bytes_of(runs.take(pa.array(fresh))))]
    if len(fresh):
        text, lengths = _bytes_of(runs.take(pa.array(fresh)))
        found, begin = earlier_windows(text, lengths, ids[first[fresh]])
        opens, closes = found.copy(), found.copy()
        opens[1:] &= ~found[:-1]
        closes[:-1] &= ~found[1:]
        opens[begin] = found[begin]
        closes[begin[1:] - 1] = found[begin[1:] - 1]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        owner = np.searchsorted(begin, opens, "right") - 1
        low = np.searchsorted(fresh[owner], codes)  # the spans hold for every copy of the run in its first document
        counts = np.where(ids[holder] == ids, np.searchsorted(fresh[owner], codes, "right") - low, 0)
        rows = np.repeat(np.arange(len(codes)), counts)
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(rows))
        spans.append((rows, (opens - begin[owner])[at], (closes - begin[owner] + LENGTH)[at]))
    rows, begin, end = (np.concatenate(part) for part in zip(*spans, strict=True))
    return pa.table([pa.array(c) for c in (ids[rows], keys[rows], starts[rows] + begin, starts[rows] + end)],
                    names=["_id", "_key", "start", "end"])


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal runs of bytes covered by spans (rows of start and end)."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], 1)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [merged_spans(np.stack([np.array(a), np.array(b)], 1)).ravel().tolist()
                 for a, b in zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_key"), pa.array(lists, pa.list_(pa.int64()))],
                                         ["_id", "_key", "spans"])


def _text_key(text_col: str) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_id, _key, spans)`` for documents with repeated passages: byte positions ``start, end, start, end ...``.

    ``_key`` is 0, or tells the texts apart where several have the same id.  A
    document that is a whole copy of an earlier one has the span ``0, -1``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("_id"), _text_key(text_col).alias("_key"),
                     F.coalesce(text_col, F.lit("")).alias("_text")))
    keys = texts.select("_id", "_key", F.octet_length("_text").alias("size"),
                        F.sha2(F.encode("_text", "UTF-8"), 256).alias("key")).checkpoint()
    buckets = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // BUCKET_TEXT
    firsts = keys.groupBy("key").agg(F.min("_id").alias("first"))
    copies = keys.join(firsts, "key").where("_id > first").select("_id", "_key").distinct().checkpoint()
    shared_ids = (keys.groupBy("_id").agg(F.min("_key").alias("low"), F.max("_key").alias("high")).where("low < high")
                  .select("_id", F.lit(True).alias("_shared")).checkpoint())
    texts = (texts.join(broadcast_if_small(copies), ["_id", "_key"], "left_anti")
             .join(broadcast_if_small(shared_ids), "_id", "left")
             .withColumn("_key", F.when(F.col("_shared"), F.col("_key")).otherwise(0)).drop("_shared"))

    anchors = (texts.mapInArrow(_anchors, "anchor long, _id long").groupBy("anchor")
               .agg(F.min("_id").alias("low"), F.max("_id").alias("high"), F.count("*").alias("runs")).where("low < high"))
    anchors = settle(anchors.select("anchor", "runs"), "repeated-passages-anchors")
    size = min(MOST_FILTER_BITS, max(FILTER_BITS, 1 << (8 * anchors.count()).bit_length()))
    place = F.pmod("anchor", F.lit(size)) + 1
    blocks = (anchors.groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    bits = np.zeros((size // 32768, 4096), np.uint8)
    for block, part in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
        bits[block - 1] = np.frombuffer(part, np.uint8)
    least = max(HOT_LEAST, (anchors.agg(F.sum("runs")).first()[0] or 0) // MOST_HOT)
    hot = anchors.where(F.col("runs") >= least).select("anchor").toArrow()["anchor"].to_numpy()
    shared = spark.sparkContext.broadcast((bits.ravel(), hot))

    sent = texts.mapInArrow(_run_sender(shared), "_id long, _key long, anchor long, start long, run binary, window long")
    spans = (sent.where("run is not null").groupBy(F.pmod("anchor", F.lit(buckets)))
             .applyInArrow(_bucket, "_id long, _key long, start long, end long"))
    if len(hot):
        windows = sent.where("window is not null").select("_id", "_key", "start", "window")
        smallest = windows.groupBy("window").agg(F.min("_id").alias("first"))
        spans = spans.unionByName(windows.join(smallest, "window").where("_id > first")
                                  .select("_id", "_key", "start", (F.col("start") + LENGTH).alias("end")))
    merged = (spans.groupBy("_id", "_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
              .mapInArrow(_merge, "_id long, _key long, spans array<long>"))
    return merged.unionByName(copies.select("_id", "_key", F.array(F.lit(0), F.lit(-1)).cast("array<long>").alias("spans"))).checkpoint()


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, _, _ in text_slices(batches, "_text", _SLICE):
        rows = []
        for text, spans in zip(piece.column("_text").to_pylist(), piece.column("spans").to_pylist(), strict=True):
            data = (text or "").encode()
            if spans == [0, -1]:
                spans = [0, len(data)] if len(data) >= LENGTH else []
            edges = [0, *(spans or []), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(data), len(data) - len(kept), len(edges) // 2 - 1, kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [piece.column("_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)),
             pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows])],
            ["_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, byte counts, number of removed runs, and the bytes ``kept`` with their SHA-256.

    A cut may fall inside a character; decode ``kept`` with replacement.
    """
    spans = repeated_spans(docs, id_col, text_col).withColumnsRenamed({"_id": "_span_id", "_key": "_span_key"})
    kind = docs.schema[id_col].dataType.simpleString()
    same = (F.col("_id").cast("long") == F.col("_span_id")) & F.col("_span_key").isin(F.lit(0), _text_key("_text"))
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(broadcast_if_small(spans), same, "left").drop("_span_id", "_span_key")
            .mapInArrow(_cut, f"_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumnRenamed("_id", id_col))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier document has already."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
