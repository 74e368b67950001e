"""Scoring texts with an interpolated modified Kneser-Ney n-gram model.

The model is counted over every training text.  Tasks combine the runs of
``order`` words of a few million tokens at a time and deal them out by the word
before the last.  All contexts of a word end with that word, so each part counts
its runs of every length by itself and stores them as sorted hash arrays in the
shared folder.  Scoring tasks memory-map these arrays, so neither the driver nor
any task ever holds the model.

The longest runs count as often as they occur, shorter ones by the number of
different words before them.  Three discounts per length are taken from the
counts of counts; what they set aside goes to the next shorter length, and at
last in even shares to every known word and one for all unknown ones.

Words are runs without white space, A-Z and a-z alike; every text ends with an
end token, which is counted and scored.  Null and empty texts consist of the
end token alone.  Without training texts every token gets the same chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hash_tables import HashTable, save_table
from marquee.llm.words import NOT_SPACE, mix, text_slices, word_hashes
from marquee.session import fresh_folder

#: Words of the longest runs that are counted: each word is judged by two words before it.
ORDER = 3

_START, _END = np.uint64(1), np.uint64(2)
#: Words are told apart by 48 bits of their hashes: among 100 million words, some 20 pairs count as one word.
_DROPPED_BITS = np.uint64(16)
#: Tokens whose runs are combined before they leave a task.
_COMBINED_AT_ONCE = 4_000_000
_RUNS = "part int, words binary, runs binary, counts binary"


class Model(NamedTuple):
    """Where the arrays are, and the corpus-wide totals."""

    folder: str
    order: int
    parts: int
    tokens: int
    words: int
    pairs: int
    #: For runs of one word, two words and so on.
    discounts: list[tuple[float, float, float]]
    #: How many words follow one, two, or more different words.
    word_classes: tuple[int, int, int]


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts with their end tokens, and the texts' first tokens' indices."""
    words, firsts = word_hashes(data, offsets, NOT_SPACE)
    return np.insert(words >> _DROPPED_BITS, firsts[1:], _END), firsts + np.arange(len(firsts))


def words_before(tokens: np.ndarray, firsts: np.ndarray, order: int) -> list[np.ndarray]:
    """For each token the word before it, the one before that and so on; start tokens precede each text."""
    place = np.arange(len(tokens)) - np.repeat(firsts[:-1], np.diff(firsts))
    return [np.where(place >= back, np.roll(tokens, back), _START) for back in range(1, order)]


def _chain(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(keys * np.uint64(0xD6E8FEB86659FD93) + words)


def _contexts(before: list[np.ndarray]) -> list[np.ndarray]:
    """Keys of the contexts of one word, two words and so on."""
    keys = [mix(before[0])]
    for words in before[1:]:
        keys.append(_chain(keys[-1], words))
    return keys


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """An index of each distinct key, in the keys' order, and the sums of the values of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    return (words % np.uint64(parts)).astype(np.int64)


def _groups(sorted_values: np.ndarray) -> Iterator[tuple]:
    first = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))
    return zip(sorted_values[first], first, np.append(first[1:], len(sorted_values)), strict=True)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers, their first bytes together, then all second ones and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_words(words: np.ndarray) -> bytes:
    """Ascending words by their steps, which are smaller."""
    return _pack(np.diff(words, prepend=np.uint64(0)))


def _unpack_words(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _run_counter(order: int, parts: int):
    def combined(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        # The word before the last comes first: it decides the part.
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        words = np.unique(np.concatenate([columns[-1], [_START]]))
        part = _part(words, parts).astype(np.min_scalar_type(parts))
        columns = [np.searchsorted(words, c).astype(np.uint32) for c in columns]
        ranked = np.lexsort([*columns[::-1], part[columns[0]]])
        columns = [c[ranked] for c in columns]
        new = np.zeros(len(ranked), bool)
        new[0] = True
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(new))).astype(np.uint32)
        columns = [c[first] for c in columns]
        for p, begin, end in _groups(part[columns[0]]):
            used = np.zeros(len(words), bool)
            for c in columns:
                used[c[begin:end]] = True
            local = np.cumsum(used, dtype=np.uint32) - np.uint32(1)
            runs = np.concatenate([local[c[begin:end]] for c in columns])
            yield _row(_RUNS, int(p), _pack_words(words[used]), _pack(runs), _pack(counts[begin:end]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, data, offsets in text_slices(batches, "text"):
            tokens, firsts = text_tokens(data, offsets)
            held.append([*words_before(tokens, firsts, order), tokens])
            size += len(tokens)
            if size > _COMBINED_AT_ONCE:
                yield from combined(held)
                held, size = [], 0
        if size:
            yield from combined(held)

    return count


def _row(names: str, *values) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[kind]) for v, (_, kind) in zip(values, fields, strict=True)],
                                      [name for name, _ in fields])


def _classes(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _class_names(lengths: Iterable[int]) -> list[str]:
    return [f"runs{k}_{n}" for k in lengths for n in (1, 2, 3, 4)]


def _word_rows(order: int) -> str:
    names = ", ".join(f"{n} long" for n in _class_names(range(2, order + 1)))
    return f"part int, word binary, counts binary, before binary, {names}"


def _run_writer(folder: str, order: int, parts: int):
    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        columns, counts = [[] for _ in range(order)], []
        for row in table.to_batches(max_chunksize=1):
            words = _unpack_words(row.column("words")[0].as_py())
            for c, numbers in zip(columns, np.split(_unpack(row.column("runs")[0].as_py(), np.uint32), order), strict=True):
                c.append(words[numbers])
            counts.append(_unpack(row.column("counts")[0].as_py(), np.uint32).astype(np.int64))
        *before, last = [np.concatenate(c) for c in columns]
        counts = np.concatenate(counts)
        _, totals = _sum_by(last, counts)
        contexts, classes = _contexts(before), []
        for length in range(order, 1, -1):
            context = contexts[length - 2]
            keys = _chain(context, last)
            kept, counts = _sum_by(keys, counts)
            save_table(folder, f"runs{length}-{part}", keys[kept], counts)
            contexts, last = [c[kept] for c in contexts[:length - 1]], last[kept]
            at, *sums = _sum_by(contexts[-1], counts, (counts == 1).astype(np.int64), (counts == 2).astype(np.int64),
                                np.ones_like(counts))
            # A context seen once needs no entry: that it was seen at all shows in the runs one word shorter.
            often = sums[0] > 1
            save_table(folder, f"contexts{length}-{part}", contexts[-1][at[often]], *(s[often] for s in sums))
            classes.append(_classes(counts))
            counts = np.ones_like(counts)
        named, befores = _sum_by(last, counts)
        # Both sums are in the order of the same words.
        words, classes = last[named], np.concatenate(classes[::-1]).tolist()
        ranked = np.argsort(_part(words, parts), kind="stable")
        words, totals, befores = words[ranked], totals[ranked], befores[ranked]
        return pa.Table.from_batches([
            _row(_word_rows(order), int(p), _pack_words(words[a:b]), _pack(totals[a:b]), _pack(befores[a:b]),
                 *(classes if a == 0 else [0] * len(classes))) for p, a, b in _groups(_part(words, parts))])

    return write


def _word_writer(folder: str, order: int):
    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        words = np.concatenate([_unpack_words(x) for x in table["word"].to_pylist()])
        totals, before = (np.concatenate([_unpack(x, np.int64) for x in table[c].to_pylist()]) for c in ("counts", "before"))
        kept, totals, before = _sum_by(mix(words), totals, before)
        save_table(folder, f"words-{part}", mix(words[kept]), totals, before)
        found = {"tokens": totals.sum(), "words": len(kept), "pairs": before.sum()}
        found |= dict(zip(_class_names([1]), _classes(before), strict=True))
        found |= {n: sum(table[n].to_pylist()) for n in _class_names(range(2, order + 1))}
        return pa.Table.from_pylist([{k: int(v) for k, v in found.items()}])

    return write


def _discounts(classes: list[int]) -> tuple[float, float, float]:
    one, two, three, four = classes
    if not one or not two:
        return 0.5, 0.5, 0.5
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three if three else 1.5]
    return tuple(min(max(d, 0.01), k - 0.01) for k, d in enumerate(found, 1))


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER, parts: int | None = None) -> Model:
    """Count all texts and store the model; ``parts`` defaults to the session's shuffle partitions.

    ``order`` is the length of the longest runs of words, at least two.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_folder(spark, "language-model")
    folder = folder if "://" in folder or folder.startswith(("file:", "/")) else f"file://{folder}"
    runs = docs.select(F.col(text_col).alias("text")).mapInArrow(_run_counter(order, parts), _RUNS)
    words = runs.groupBy("part").applyInArrow(_run_writer(folder, order, parts), _word_rows(order))
    names = ["tokens", "words", "pairs", *_class_names(range(1, order + 1))]
    found = words.groupBy("part").applyInArrow(_word_writer(folder, order), ", ".join(f"{n} long" for n in names)).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()
    classes = [[found[n] for n in _class_names([k])] for k in range(1, order + 1)]
    once, twice = classes[0][:2]
    return Model(folder, order, parts, found["tokens"], found["words"], found["pairs"], [_discounts(c) for c in classes],
                 (once, twice, found["words"] - once - twice))


@lru_cache(maxsize=4096)
def _table(folder: str, name: str, columns: int) -> HashTable:
    return HashTable(folder, name, columns)


def _look_up(model: Model, name: str, columns: int, part: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Stored counts for each key, given in the order of their parts; zeros for unknown ones."""
    found = np.zeros((len(keys), columns), np.int64)
    if model.tokens and len(keys):
        for p, begin, end in _groups(part):
            found[begin:end] = _table(model.folder, f"{name}-{p}", columns).find(keys[begin:end])
    return found


def _discount(counts: np.ndarray, discounts: tuple) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def score_tokens(model: Model, tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each token after those before it in its text, and each token's training count."""
    part = _part(tokens, model.parts)
    ranked = np.argsort(part, kind="stable")
    sums = np.empty((len(tokens), 2), np.int64)
    sums[ranked] = _look_up(model, "words", 2, part[ranked], mix(tokens[ranked]))
    spare = sum(d * n for d, n in zip(model.discounts[0], model.word_classes, strict=True))
    even = 1 / (model.words + 1)
    chance = ((np.maximum(sums[:, 1] - _discount(sums[:, 1], model.discounts[0]), 0) + spare * even) / model.pairs
              if model.pairs else np.full(len(tokens), even))

    before = words_before(tokens, firsts, model.order)
    part = _part(before[0], model.parts)
    ranked = np.argsort(part, kind="stable")
    part, known = part[ranked], sums[:, 0] > 0
    for length, context in enumerate(_contexts(before), 2):
        runs, stats = np.empty(len(tokens), np.int64), np.empty((len(tokens), 4), np.int64)
        runs[ranked] = _look_up(model, f"runs{length}", 1, part, _chain(context, tokens)[ranked])[:, 0]
        stats[ranked] = _look_up(model, f"contexts{length}", 4, part, context[ranked])
        # The context is the run that ended with the token before; texts start in a context that all texts share.
        seen = np.roll(known, 1)
        seen[firsts[:-1]] = model.tokens > 0
        stats[seen & (stats[:, 0] == 0)] = (1, 1, 0, 1)
        total, once, twice, kinds = stats.T
        one, two, more = discounts = model.discounts[length - 1]
        left = one * once + two * twice + more * (kinds - once - twice)
        longer = (np.maximum(runs - _discount(runs, discounts), 0) + left * chance) / np.maximum(total, 1)
        chance, known = np.where(total > 0, longer, chance), runs > 0
    return np.log10(chance), sums[:, 0]


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)``: log10 probabilities of whole texts.

    ``base_score`` is that of a unigram model with 0.1 added to every count;
    ``10 ** (-score / n_tokens)`` is a text's perplexity.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, offsets in text_slices(batches, "_text", 1 << 20):
            tokens, firsts = text_tokens(data, offsets)
            logs, counts = score_tokens(model, tokens, firsts)
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            per_text = [np.add.reduceat(v, firsts[:-1]) for v in ((counts > 0).astype(np.int64), base, logs)]
            yield pa.RecordBatch.from_arrays([piece.column("_id"), pa.array(np.diff(firsts)), *map(pa.array, per_text)],
                                             [id_col, "n_tokens", "n_known", "base_score", "score"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A tenth of the texts, left out of the counts to measure the model with."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0


def likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a model of nine tenths of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
