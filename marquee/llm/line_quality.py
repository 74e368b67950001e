"""Document quality from line labels: a linear-chain conditional random field.

Every line of a text is described by its own make-up and that of the lines
before and after it, and the field labels the lines good or bad.  A document's
score is the mean of its lines' probabilities of being good, weighted by the
lines' lengths, and calibrated on the training documents so that 0.5 is the
even chance.

Only documents carry labels.  Training therefore starts by giving every line
its document's label, and then lets lines of bad documents that look like good
ones change sides before it fits the final weights.

Training takes a bounded sample of labelled documents (``max_training_docs``,
chosen by a hash of the id); scoring reads every document whole, one text
column in and one number out, without a shuffle.  Null and empty texts have no
lines and get the score the calibration gives to a document without any good
line.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import NOT_SPACE, byte_set, cut_texts, find_words, text_bytes

#: Labelled documents used for training at most.
MAX_TRAINING_DOCS = 3_000
#: Documents scoring less are rejected.
THRESHOLD = 0.7

_CLASSES = (
    byte_set((0x41, 0x5A)),                                  # capitals
    byte_set((0x30, 0x39)),                                  # digits
    byte_set((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B)),      # commas, stops, colons
    byte_set((0x21, 0x21), (0x3F, 0x3F)),                    # exclamation and question marks
    byte_set((0x23, 0x2B), (0x2F, 0x2F), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),  # symbols
    byte_set((0x80, 0xFF)),                                  # beyond ASCII
)
_BINS = 12


class Lines(NamedTuple):
    """Lines of some texts: features, lengths in bytes, and the index of each text's first line."""

    features: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray


def describe_lines(texts: pa.Array) -> Lines:
    """Split texts into lines that hold a word, and describe each by shares and sizes."""
    data, offsets = text_bytes(texts)
    breaks = np.ones(256, bool)
    breaks[0x0A] = False
    starts, ends, _ = find_words(data, offsets, breaks)
    words, word_ends, _ = find_words(data, offsets, NOT_SPACE)
    low, high = np.searchsorted(words, starts), np.searchsorted(words, ends)
    filled = high > low
    starts, ends, low, high = starts[filled], ends[filled], low[filled], high[filled]
    sizes = (ends - starts).astype(float)
    columns = []
    for members in _CLASSES:
        counts = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        columns.append((counts[ends] - counts[starts]) / sizes)
    lengths = word_ends - words
    for chosen in (lengths <= 1, lengths <= 3, lengths >= 12):
        counts = np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])
        columns.append((counts[high] - counts[low]) / (high - low))
    columns += [np.log1p(sizes), np.log(sizes / (high - low))]
    features = np.stack(columns, 1).astype(np.float32) if len(sizes) else np.zeros((0, len(_CLASSES) + 5), np.float32)
    return Lines(features, sizes, np.searchsorted(starts, offsets))


def describe_all(texts: pa.Array) -> Lines:
    """``describe_lines`` piece by piece, which needs little memory besides the result."""
    parts, at = [], 0
    for begin, end in cut_texts(texts):
        part = describe_lines(texts.slice(begin, end - begin))
        parts.append(part._replace(firsts=part.firsts[:-1] + at))
        at += len(part.sizes)
    if not parts:
        return describe_lines(texts)
    features, sizes, firsts = (np.concatenate(columns) for columns in zip(*parts, strict=True))
    return Lines(features, sizes, np.append(firsts, at))


class Model(NamedTuple):
    """Bin edges per feature, weights per neighbour, feature and bin, transitions and calibration."""

    edges: np.ndarray
    weights: np.ndarray
    stay: np.ndarray
    scale: float
    shift: float


def _bins(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, f, "right") for e, f in zip(edges, features.T, strict=True)], 1)


def _neighbours(firsts: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the line itself, the one before and the one after: line indices and their neighbours'."""
    every = np.arange(count)
    opening, closing = np.zeros(count, bool), np.zeros(count, bool)
    filled = firsts[1:] > firsts[:-1]
    opening[firsts[:-1][filled]] = True
    closing[firsts[1:][filled] - 1] = True
    return [(every, every), (every[~opening], every[~opening] - 1), (every[~closing], every[~closing] + 1)]


def _evidence(weights: np.ndarray, bins: np.ndarray, near: list) -> np.ndarray:
    """Log odds of good for each line from its own and its neighbours' features."""
    total = np.zeros(len(bins))
    columns = np.arange(bins.shape[1])
    for table, (here, there) in zip(weights, near, strict=True):
        total[here] += table[columns, bins[there]].sum(1)
    return total


def marginals(odds: np.ndarray, stay: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    Returns each line's probability of being good and, for each line but a
    text's first, the probability of each (previous, own) pair of labels.
    ``stay`` holds the log weights of the four pairs.
    """
    count, sizes = len(odds), np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = firsts[:-1][order], sizes[order]
    local = np.exp(np.stack([-odds / 2, odds / 2], 1) - np.abs(odds)[:, None] / 2)
    move = np.exp(stay - stay.max())
    ahead, back = np.ones((count, 2)), np.ones((count, 2))
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with more lines than t
    for t in range(longest):
        at = begin[:live[t]] + t
        value = local[at] * (ahead[at - 1] @ move if t else 1.0)
        ahead[at] = value / value.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begin[:live[t + 1]] + t
        value = (local[at + 1] * back[at + 1]) @ move.T
        back[at] = value / value.sum(1, keepdims=True)
    both = ahead * back
    pairs = np.zeros((count, 2, 2))
    if count:
        pairs[1:] = ahead[:-1, :, None] * move * (local * back)[1:, None, :]
        pairs[firsts[:-1][np.diff(firsts) > 0]] = 0
    total = pairs.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs / np.where(total > 0, total, 1)


def _fit_field(bins: np.ndarray, lines: Lines, targets: np.ndarray, importance: np.ndarray, weights: np.ndarray,
               stay: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the given line labels with Adam."""
    near = _neighbours(lines.firsts, len(targets))
    columns = np.arange(bins.shape[1])
    inner = np.ones(len(targets), bool)
    inner[lines.firsts[:-1][np.diff(lines.firsts) > 0]] = False
    given = np.zeros((len(targets), 2, 2))
    given[1:][np.arange(len(targets) - 1), targets[:-1], targets[1:]] = 1
    given[~inner] = 0
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(stay), np.zeros_like(stay)]
    total = importance.sum()
    for step in range(1, steps + 1):
        good, pairs = marginals(_evidence(weights, bins, near), stay, lines.firsts)
        error = (targets - good) * importance
        slope = np.zeros_like(weights)
        for table, (here, there) in zip(slope, near, strict=True):
            for c in columns:
                table[c] = np.bincount(bins[there, c], error[here], table.shape[1])
        slopes = (slope / total - 1e-4 * weights, ((given - pairs) * importance[:, None, None]).sum(0) / total - 1e-3 * stay)
        for values, slope, first, second in ((weights, slopes[0], *moments[:2]), (stay, slopes[1], *moments[2:])):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            values += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights, stay


def _document_means(good: np.ndarray, lines: Lines) -> np.ndarray:
    """Mean probability of good per text, weighted by line length; 0 for texts without lines."""
    row = np.repeat(np.arange(len(lines.firsts) - 1), np.diff(lines.firsts))
    count = len(lines.firsts) - 1
    return np.bincount(row, good * lines.sizes, count) / np.maximum(np.bincount(row, lines.sizes, count), 1)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 120) -> Model:
    """Learn from whole texts and their labels (1 good, 0 bad)."""
    lines = describe_all(texts)
    labels = np.asarray(labels, np.int64)
    shares = np.linspace(0, 1, _BINS + 1)[1:-1]
    edges = (np.quantile(lines.features, shares, axis=0).T if len(lines.features)
             else np.zeros((lines.features.shape[1], len(shares))))
    bins = _bins(edges, lines.features)
    per_text = np.diff(lines.firsts)
    of_text = np.repeat(labels, per_text)
    # Both labels weigh the same, and so do long and short documents.
    balance = np.array([1 / max((labels == k).sum(), 1) for k in (0, 1)])
    importance = np.repeat(balance[labels] / np.maximum(per_text, 1), per_text)
    weights, stay = np.zeros((3, bins.shape[1], _BINS)), np.zeros((2, 2))
    targets = of_text.copy()
    for _ in range(2):
        if len(targets):
            weights, stay = _fit_field(bins, lines, targets, importance, weights, stay, steps)
        good, _ = marginals(_evidence(weights, bins, _neighbours(lines.firsts, len(bins))), stay, lines.firsts)
        targets = np.where((of_text == 0) & (good > 0.5), 1, of_text)
    means = _document_means(good, lines)
    scale, shift = _calibrate(means, labels)
    return Model(edges, weights, stay, scale, shift)


def _calibrate(means: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve from a document's mean to its chance of being good."""
    design = np.stack([means, np.ones_like(means)], 1)
    solution = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ solution))
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + np.diag([1e-2, 1e-2])
        solution = solution + np.linalg.solve(bend, design.T @ (labels - chance) - 1e-2 * solution)
    return float(solution[0]), float(solution[1])


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of whole texts."""
    lines = describe_lines(texts)
    near = _neighbours(lines.firsts, len(lines.sizes))
    good, _ = marginals(_evidence(model.weights, _bins(model.edges, lines.features), near), model.stay, lines.firsts)
    return 1 / (1 + np.exp(-(model.scale * _document_means(good, lines) + model.shift)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_training_docs: int = MAX_TRAINING_DOCS) -> Model:
    """Fit a model on at most ``max_training_docs`` labelled documents."""
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_training_docs))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_id", "_text", "_label").toArrow().sort_by("_id"))
    return fit(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def quality_score(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """Column with the score of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = Model(*shared.value)
        parts = [score_texts(known, texts.slice(at, end - at)) for at, end in cut_texts(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, never trained on, to measure the classifier with."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **options) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    model = train(docs, labels.where(~held_out()), **options)
    return docs.where(quality_score(docs, model, options.get("text_col", "text")) >= threshold)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and decision; a quarter of the labels is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, train(docs, labels)).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
