"""Small made-up tables with odd rows, compared with plain versions of the rules."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import decontaminate, exact_copies, line_quality, mixing
from marquee.llm import near_copies, repeated_passages, url_filter, warc


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, empty, null and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def draw(n):
        return [rng.choice(words) for _ in range(n)]

    passage, base = draw(60), draw(120)
    found = [None, "", " \n", "one", "One", "a b c d", " ".join(base), "  ".join(base), " ".join(base[:-2] + draw(2)),
             " ".join(draw(40) + passage + draw(30)), " ".join(draw(10) + passage), " ".join(draw(5000)), "x" * 130, "x" * 60]
    return found + [" ".join(draw(rng.randint(1, 90))) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "kept", -1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, epoch string, _id int").repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_copies(docs, texts):
    got = {r.doc_id: r for r in exact_copies.mark_copies(docs).collect()}
    keys = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for n, key in enumerate(keys):
        assert (got[n].keep_id, got[n].group_size) == (keys.index(key), keys.count(key))
        assert got[n].text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == exact_copies.drop_copies(docs.union(docs), filter_words=1).count() == len(set(keys))


def test_the_filter_grows_with_the_rows():
    least, most = exact_copies.LEAST_WORDS, exact_copies.MOST_WORDS
    assert [exact_copies.filter_size(n) for n in (0, 1, 8 * least, 8 * least + 1, 16 * least, 10**12)] == [
        least, least, least, 2 * least, 2 * least, most]


def test_near_copies(docs, texts):
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {n: (len(s), label[n]) for n, s in enumerate(sets)}


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for n, t in enumerate(texts):
        data = (t or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        covered = {k + i for k, w in enumerate(windows) if w in seen for i in range(50)}
        seen |= set(windows)
        expected[n] = bytes(b for k, b in enumerate(data) if k not in covered)
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == expected


def test_repeated_passages_of_rows_that_share_an_id(spark):
    """A row is cut by what its own text repeats, whatever else stands under its id."""
    passage, own, other = ("".join(chr(97 + (n * k + n // 26) % 26) for n in range(120)) for k in (3, 7, 11))
    rows = [(1, passage), (2, passage), (2, own), (2, own), (2, other + passage), (2, own + other), (None, passage), (3, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted(
        [(1, passage), (2, ""), (2, own), (2, own), (2, other), (2, own + other), (0, passage), (3, "")])


def test_runs_without_a_common_window_are_not_sorted(monkeypatch):
    """Made-up runs under one anchor: only those that share a string of full length are put in suffix order."""
    rng = random.Random(9)
    runs = [bytes(rng.choices(b"abcdefgh", k=70)) for _ in range(40)]
    runs[7] = runs[3][5:65] + b"xyz"
    runs += [runs[7], runs[3]]
    ids = [*range(40), 7, 39]
    sorted_runs, order = [], repeated_passages.earlier_windows
    monkeypatch.setattr(repeated_passages, "earlier_windows", lambda text, sizes, ids: sorted_runs.append(len(sizes)) or order(text, sizes, ids))
    table = pa.table({"_id": ids, "_key": [0] * 42, "anchor": [5] * 42, "start": [100 * n for n in range(42)], "run": pa.array(runs, pa.binary())})
    found = repeated_passages._bucket(table).to_pylist()
    assert sorted((r["_id"], r["start"], r["end"]) for r in found) == [(7, 700, 760), (7, 4000, 4060), (39, 4100, 4170)]
    assert sorted_runs == [2]


@pytest.mark.parametrize("step, most_mb", [("_anchors", 40), ("_cut", 4)])
def test_a_large_batch_of_texts_takes_little_memory(step, most_mb):
    """Made-up texts, 8 MB in one batch, are worked through in small pieces."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(2000)]
    batch = pa.RecordBatch.from_pydict({"_id": range(2000), "_text": texts, "spans": [[0, 60]] * 2000})
    tracemalloc.start()
    try:
        rows = sum(len(found) for found in getattr(repeated_passages, step)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows >= 2000
    assert peak < most_mb << 20


def test_previous_smaller():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 7, 8, 9, 100, 257]:
        for most in (1, 3, 1000):
            values = [rng.randint(0, most) for _ in range(size)]
            want = [max((k for k in range(n) if values[k] < values[n]), default=-1) for n in range(size)]
            assert repeated_passages.previous_smaller(np.array(values, np.int64)).tolist() == want


def test_decontamination(spark, docs, texts):
    words = words_of(texts[11])
    items = [(1, " ".join(words[100:115])), (2, "one"), (3, None), (4, " "), (None, " ".join(words[200:212]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_bytes in (1, 1 << 20):
        got = {r.doc_id: r for r in decontaminate.find_benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()}
        assert (got[11].n_hit, got[11].hit_items) == (27, ["1"])
        assert got[3].hit_items == got[4].hit_items == ["2"]
        assert got[0].n_words == 0 and got[0].hit_items == []


def test_line_quality(spark):
    rows = [(n, "a quiet line of words.\nand one more." if n % 2 else "BUY $$$ 99 ###\n%%% NOW", n % 2) for n in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, 1), (81, "", 0)], "doc_id long, text string, quality int")
    kept = {r.doc_id for r in line_quality.drop_low_quality(docs.drop("quality"), docs.drop("text")).collect()}
    assert {n for n in kept if n < 80} == set(range(1, 80, 2))


def test_mixing(spark):
    rows = [(n, "w " * 10, "a" if n < 300 else "b" if n < 390 else None) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, ["source"], {"source": {"a": 1.0, "b": 2.0}}, total_tokens=2000, max_epochs=3)
    tokens = {r["source"]: 10 * r["count"] for r in mixed.groupBy("source").count().collect()}
    # The null source can give 300 of its 500 tokens; the others share the rest one to two.
    assert abs(tokens["a"] - 1700 / 3) <= 10 and abs(tokens["b"] - 3400 / 3) <= 10 and tokens[None] == 300
    assert mixing.mix_sources(docs.limit(0), ["source"], {}).count() == 0


def test_url_filter(spark):
    pages = spark.createDataFrame([(1, "http://x.Bad.com/p"), (2, "http://alias.com/"), (3, "http://ok.com/"), (4, None),
                                   (5, "http://far.com/?q"), (2, "http://alias.com/")], "page_id int, url string")
    links = spark.createDataFrame([("http://alias.com/", "http://x.Bad.com/p"), ("http://ok.com/", "http://far.com/?q")],
                                  "url string, target string")
    rules = spark.createDataFrame([("bad.com", "/", "block")], "host string, path string, action string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, rules, links).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_web_archive_round_trip():
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>a &amp; b</p><script>x</script>"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x>", "WARC-Target-URI": "http://a.b/"}
    metadata, text = warc.derive(warc.build_record(source, page))
    fields, block = warc.split_record(text["record"])
    assert block == b"T\na & b" and fields["WARC-Refers-To"] == "<urn:x>"
    assert fields["WARC-Concurrent-To"] == metadata["record_id"] and fields["WARC-Block-Digest"] == warc.digest(block)
    assert [r["warc_type"] for r in warc.derive(None)] == ["metadata"]
    assert warc.derive(warc.build_record({"WARC-Type": "request"}, b"")) == []
