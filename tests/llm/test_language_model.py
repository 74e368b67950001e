"""The n-gram model compared with a plain one that counts in dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import hash_tables, language_model


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


class PlainModel:
    """Interpolated modified Kneser-Ney, straight from its definition."""

    def __init__(self, texts, order):
        self.order, self.counts = order, {order: Counter()}
        for text in texts:
            words = ["<s>"] * (order - 1) + tokens_of(text)
            self.counts[order].update(tuple(words[k:k + order]) for k in range(len(words) - order + 1))
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(run[1:] for run in self.counts[length + 1])
        self.followers = {n: defaultdict(list) for n in self.counts}
        for length, counts in self.counts.items():
            for run, count in counts.items():
                self.followers[length][run[:-1]].append(count)
        self.discounts = {n: language_model._discounts([list(c.values()).count(k) for k in (1, 2, 3, 4)])
                          for n, c in self.counts.items()}

    def chance(self, run):
        if not run:
            return 1 / (len(self.counts[1]) + 1)
        counts, lower = self.followers[len(run)].get(run[:-1]), self.chance(run[1:])
        if not counts:
            return lower
        cut = lambda count: self.discounts[len(run)][min(count, 3) - 1] if count else 0  # a count's discount
        return (self.counts[len(run)][run] - cut(self.counts[len(run)][run]) + sum(map(cut, counts)) * lower) / sum(counts)

    def score(self, text):
        words = ["<s>"] * (self.order - 1) + tokens_of(text)
        return sum(math.log10(self.chance(tuple(words[k:k + self.order]))) for k in range(len(words) - self.order + 1))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores(spark, order):
    rng = random.Random(order)
    words = ["The", "the", "é", *"abcdefghij"]
    texts = [None, "", " \n", "a", "a"] + [" ".join(rng.choices(words, range(1, 14), k=rng.randint(1, 40))) for _ in range(60)]
    texts.append(" ".join(rng.choices(words, k=3000)) + " a b" * 400)
    new = ["unseen", "a unseen b", "a b c d e f g", "j i h g unseen a b"]
    docs = spark.createDataFrame(list(enumerate(texts + new)), "doc_id int, text string").repartition(5)
    model = language_model.train(docs.where(f"doc_id < {len(texts)}"), order=order)
    plain = PlainModel(texts, order)
    assert model.tokens == sum(len(tokens_of(t)) for t in texts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    for n, text in enumerate(texts + new):
        assert got[n].n_tokens == len(tokens_of(text))
        assert got[n].n_known == sum((t,) in plain.counts[1] for t in tokens_of(text))
        assert got[n].score == pytest.approx(plain.score(text), rel=1e-9)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    model = language_model.train(docs.limit(0))
    assert [(r.n_known, r.score) for r in language_model.score_texts(docs, model).collect()] == [(0, 0.0), (0, 0.0)]
    assert language_model.score_texts(docs.limit(0), model).count() == 0


def test_tables(tmp_path):
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 5, 3000):
        keys = np.unique(rng.integers(0, 2 ** 64, size, np.uint64))
        counts = rng.choice([0, 1, 254, 255, 256, 10 ** 12], (len(keys), 2))
        hash_tables.save_table(f"file://{tmp_path}", f"t{size}", keys, *counts.T)
        table = hash_tables.HashTable(f"file://{tmp_path}", f"t{size}", 2)
        assert (table.find(keys) == counts).all()
        assert not table.find(keys + np.uint64(2 ** 40)).any()
    assert not hash_tables.HashTable(f"file://{tmp_path}", "none", 1).find(keys).any()
