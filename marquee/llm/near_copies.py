"""Near-duplicate texts: a Jaccard join of word-shingle sets over parity sketches.

A text's set holds its distinct runs of five words, A-Z and a-z alike.  Two
texts are linked when their sets' Jaccard similarity is at least 0.8.  Sets
this similar differ in at most ``D = (a + b) / 9`` shingles for sizes a and b.

*Sketches.*  A set is dealt into blocks by its shingles' hashes, and every
block is the XOR of its hashes.  A shingle that only one of two sets has
changes one block, so linked sets differ in at most D blocks, which is at most
a quarter of either size.  A set with more filled blocks than that agrees with
every linked set on one of them, and joining on (size band, block, value)
finds them all.  A second sketch of single bits bounds the difference from
below by its Hamming distance and rejects most other pairs.

*Frequent shingles* (in over a thousandth of the texts) would fill blocks with
the same values in unrelated texts.  Sketches leave them out.  Sets that fill
too few blocks that way are also sketched with all their shingles, and if even
these fall into too few blocks, with every shingle as its own block.  A linked
pair is found on the first level where either set has enough.

*Groups.*  Equal sets are merged first.  All sets with a common block value are
compared with the smallest id among them, not with each other.  Only where a
value still joins sets of different groups afterwards are these compared pair
by pair.  Surviving pairs are verified on their whole sets.

A text of fewer than five words has its word sequence as its only shingle.
Null texts and texts without words have an empty set and no links.  Rows that
share an id count as linked; a null id has no links and no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marquee.llm.lookup import broadcast_if_small, settle
from marquee.llm.words import NOT_SPACE, mix, shingle_sets, text_slices, word_hashes
from marquee.operators.linkage import link_components
from marquee.session import ensure_checkpoint_dir

WIDTH = 5
#: Texts that must share a shingle before it counts as frequent, as a share of all and at least.
FREQUENT_SHARE, FREQUENT_LEAST = 0.001, 50
#: Shingles whose repetitions are counted together within a task.
_COUNTED_AT_ONCE = 4_000_000

#: Bits of the short sketch that is compared while pairs are joined.
SHORT_BITS = 512

# Size bands: each starts at 3/2 of the one before, so a set's partners lie in its own and one neighbouring band.
_BANDS = [1]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(max(_BANDS[-1] + 1, _BANDS[-1] * 3 // 2))
_BANDS = np.array(_BANDS)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, set sizes and all sets in a row (each sorted) of pieces of ``(_id, _text)`` batches."""
    for piece, data, offsets in text_slices(batches, "_text"):
        sets = list(shingle_sets(*word_hashes(data, offsets, NOT_SPACE), WIDTH))
        yield piece.column("_id"), np.array([len(s) for s in sets], np.int64), np.concatenate(sets)


def parity_bits(shingles: np.ndarray, length: int = 0) -> bytes:
    """One bit per hash value modulo the sketch's length, flipped by every shingle.

    The length defaults to a power of two of at least two bits per shingle, so
    unrelated sets of any size differ clearly.
    """
    length = length or max(64, 1 << max(2 * len(shingles) - 1, 0).bit_length())
    flips = np.bincount((shingles & np.uint64(length - 1)).astype(np.int64), minlength=length)
    return np.packbits((flips & 1).astype(bool), bitorder="little").tobytes()


def parity_distance(left: bytes, right: bytes) -> int:
    """Hamming distance, after folding the longer sketch to the shorter one's length."""
    short, long = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, fingerprint and parity bits; and rows of often repeated shingles."""
    names = ["_id", "size", "print", "parity", "bits", "shingle", "texts"]
    waiting, held = [], 0

    def repeated() -> pa.RecordBatch:
        every = np.concatenate(waiting)
        waiting.clear()
        every.sort()
        # In sorted order a value equals the one two places before it once for each time beyond its second.
        values, counts = np.unique(every[2:][every[2:] == every[:-2]], return_counts=True)
        counts += 2
        empty = pa.nulls(len(values))
        return pa.RecordBatch.from_arrays([empty.cast(ids.type), empty.cast(pa.int64()), empty.cast(pa.binary()),
                                           empty.cast(pa.binary()), empty.cast(pa.list_(pa.int64())),
                                           pa.array(values.view(np.int64)), pa.array(counts)], names)

    for ids, sizes, shingles in _sets(batches):
        ends = np.cumsum(sizes)
        parity = [parity_bits(shingles[end - size:end]) for size, end in zip(sizes, ends, strict=True)]
        bits = np.frombuffer(b"".join(parity_bits(shingles[end - size:end], SHORT_BITS)
                                      for size, end in zip(sizes, ends, strict=True)), np.int64)
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * (SHORT_BITS // 64), pa.int32()), pa.array(bits))
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(v)]) for v in (shingles, mix(shingles))]
        prints = np.stack([s[ends] - s[ends - sizes] for s in sums], 1)
        empty = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array([p.tobytes() for p in prints], pa.binary()),
                                          pa.array(parity, pa.binary()), bits, empty, empty], names)
        waiting.append(shingles)
        held += len(shingles)
        if held > _COUNTED_AT_ONCE:
            yield repeated()
            held = 0
    if waiting:
        yield repeated()


def block_keys(sizes: np.ndarray, shingles: np.ndarray, band: np.ndarray,
               level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all filled blocks with each key's row, and the number of filled blocks per row.

    ``sizes`` counts the (sorted) shingles of each row.  On the last level every
    shingle is a block of its own.
    """
    largest = _BANDS[band + 1] - 1
    blocks = np.minimum(13 * largest // 50 + np.sqrt(largest).astype(np.int64) // 2 + 2, np.int64(1) << 31)
    row = np.repeat(np.arange(len(sizes)), sizes)
    block = ((shingles >> np.uint64(32)) * blocks.astype(np.uint64)[row]) >> np.uint64(32)
    first = np.ones(len(shingles), bool)
    if level < 2:
        first[1:] = (block[1:] != block[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(first)
    values = np.bitwise_xor.reduceat(shingles, first) if len(first) else shingles
    rows, block = row[first], block[first]
    place = mix(block + (band[rows].astype(np.uint64) << np.uint64(34)) + (np.uint64(level) << np.uint64(32)))
    # 48 bits keep the keys small; the few that meet by chance are rejected later.
    return mix(values + place) >> np.uint64(16), rows, np.bincount(rows, minlength=len(sizes))


def _sketcher(frequent) -> Callable:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for ids, full, shingles in _sets(batches):
            rare = np.ones(len(shingles), bool)
            if len(common):
                rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
            of = np.repeat(np.arange(len(full)), full)
            own = np.searchsorted(_BANDS, full, "right") - 1
            above = np.searchsorted(_BANDS, full * 5 // 4, "right") - 1
            for band, chosen in ((own, full > 0), (above, above > own)):
                for level in range(3):
                    if not chosen.any():
                        break
                    taken = chosen[of] & (rare if level == 0 else True)
                    at = np.flatnonzero(chosen)
                    keys, rows, filled = block_keys(np.bincount(of[taken], minlength=len(full))[at], shingles[taken],
                                                    band[at], level)
                    yield _key_rows(ids, at[rows], keys)
                    # A linked set differs in a quarter of this one's size at most, so more filled blocks than
                    # that leave one that agrees; other sets are sketched on the next level as well.
                    chosen = np.zeros(len(full), bool)
                    chosen[at[filled <= full[at] // 4]] = True
    return sketch


def _key_rows(ids: pa.Array, rows: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(keys.view(np.int64))], ["_id", "key"])


def _whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sizes, shingles in _sets(batches):
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))],
                                         ["_id", "members"])


@F.arrow_udf(IntegerType())
def _parity_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([parity_distance(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.int32())


def _possible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` whose sizes and parity bits allow a link."""
    a, b = (sketches.select(F.col("_id").alias(s), F.col("size").alias(f"{s}_size"), F.col("parity").alias(f"{s}_parity"))
            for s in "ab")
    return (pairs.join(a, "a").join(b, "b").where("5 * least(a_size, b_size) >= 4 * greatest(a_size, b_size)")
            .where(_parity_distance("a_parity", "b_parity") * 9 <= F.col("a_size") + F.col("b_size")).select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame, id_type: str) -> DataFrame:
    """Of settled pairs ``(a, b)`` those whose whole sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct().checkpoint()
    sets = (texts.join(broadcast_if_small(needed), "_id", "left_semi")
            .mapInArrow(_whole_sets, f"_id {id_type}, members array<bigint>"))
    both = (pairs.join(sets.select(F.col("_id").alias("a"), F.col("members").alias("a_set")), "a")
            .join(sets.select(F.col("_id").alias("b"), F.col("members").alias("b_set")), "b"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (both.where(100 * shared >= 80 * (F.size("a_set") + F.size("b_set") - shared))
            .select("a", "b").distinct().checkpoint())


def _frequent_shingles(described: DataFrame, texts: int) -> np.ndarray:
    """Shingles in more than ``FREQUENT_SHARE`` of the texts, sorted.

    There are at most 1 / FREQUENT_SHARE times the mean set size of them,
    however many texts there are.
    """
    counts = described.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    found = counts.where(F.col("texts") >= max(FREQUENT_LEAST, int(texts * FREQUENT_SHARE))).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per row: set size and the smallest id reachable over links."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = texts.schema["_id"].dataType.simpleString()
    described = settle(texts.mapInArrow(_describe, f"_id {id_type}, size bigint, print binary, parity binary, "
                                                   "bits array<bigint>, shingle bigint, texts bigint"), "near-copies-sketches")
    rows = described.where("size is not null")
    frequent = spark.sparkContext.broadcast(_frequent_shingles(described, rows.count()))

    filled = rows.where("size > 0 and _id is not null")
    classes = filled.groupBy("size", "print").agg(F.min("_id").alias("_first"))
    merged = (filled.select("_id", "size", "print").join(classes, ["size", "print"]).where(F.col("_id") != F.col("_first"))
              .select("_id", "_first").distinct().checkpoint())
    single = texts.where("_id is not null").join(broadcast_if_small(merged.select("_id")), "_id", "left_anti")

    key = Window.partitionBy("key")
    shared = (single.mapInArrow(_sketcher(frequent), f"_id {id_type}, key bigint")
              .select("key", "_id", F.min("_id").over(key).alias("first"), F.max("_id").over(key).alias("last"))
              .where("first < last").drop("last"))
    shared = settle(shared, "near-copies-keys")

    # Every set is first compared with the smallest id that it may be linked to.
    stars = shared.where("first < _id").select(F.col("first").alias("a"), F.col("_id").alias("b")).distinct()
    stars = _possible(stars, filled).groupBy("b").agg(F.min("a").alias("a")).select("a", "b").checkpoint()
    links = _verified(stars, texts, id_type)
    # Keys that still hold different groups have all pairs across these compared.
    groups = link_components(links, "a", "b").withColumnRenamed("node", "_id")
    placed = (shared.select("key", "_id").join(broadcast_if_small(groups), "_id", "left")
              .withColumn("component", F.coalesce("component", "_id")))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(broadcast_if_small(split.where("low < high").select("key").checkpoint()), "key").checkpoint()
    placed = placed.join(filled.select("_id", "size", "bits"), "_id")
    distance = " + ".join(f"bit_count(a.bits[{n}] ^ b.bits[{n}])" for n in range(SHORT_BITS // 64))
    others = placed.alias("a").join(placed.alias("b"), F.expr(f"""a.key = b.key and a._id < b._id
        and a.component != b.component and 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        and 9 * ({distance}) <= a.size + b.size""")).select(F.col("a._id").alias("a"), F.col("b._id").alias("b")).distinct()
    others = _possible(others, filled).join(stars, ["a", "b"], "left_anti").checkpoint()
    links = links.unionByName(_verified(others, texts, id_type))

    groups = link_components(links, "a", "b").select(F.col("node").alias("_first"), "component")
    return (rows.select("_id", "size").join(merged, "_id", "left").withColumn("_first", F.coalesce("_first", "_id"))
            .join(groups, "_first", "left")
            .select(F.col("_id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "_first").alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without the rows whose group has a smaller id."""
    groups = near_copy_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct().checkpoint()
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest document id of its near-duplicate group."""
    return near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
