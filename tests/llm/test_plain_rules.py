"""Benchmark passages compared with a plain search, and operators on empty tables."""

import random
import re

import pytest

from marquee.llm import decontaminate, exact_copies, mixing, near_copies, repeated_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages(spark):
    """Made-up texts of few different words, so that passages overlap, repeat and nearly match."""
    rng = random.Random(8)
    draw = lambda n: [rng.choice(["a", "B", "é", "d1"]) for _ in range(n)]  # a run of words
    items = {1: draw(12), 2: draw(10), 3: draw(25), 4: ["B", "b", "b", "a", "é", "a"], 5: [], 6: ["only"]}
    texts = [None, "", "?!", "only", "Only, only"] + [" ".join(draw(rng.randint(1, 300))) for _ in range(40)]
    for n in (1, 2, 3):
        texts.append("-".join(draw(7) + items[n] + items[n][3:] + draw(90)))
    benchmark = spark.createDataFrame([*((n, " ".join(w)) for n, w in items.items()), (7, None)], "item_id int, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in decontaminate.find_benchmark_hits(docs, benchmark).collect()}
    for n, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item, passage in items.items():
            passage = [w.lower() for w in passage]
            size = min(10, len(passage))
            windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        assert got[n] == (len(words), len(hit), sorted(found))


@pytest.mark.parametrize("operator", [
    exact_copies.drop_copies, near_copies.drop_near_copies, near_copies.near_copy_groups,
    repeated_passages.remove_repeated_passages, mixing.mix_documents])
def test_empty_tables(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert operator(docs).count() == 0
