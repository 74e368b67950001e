"""Merkle tree, shards and conversation repair, compared with plain versions on made-up rows."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import conversations, merkle, sharding
from marquee.session import fresh_folder

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, size long, pos int, shard string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def made_up_docs(n):
    """Sources of very different sizes, nulls in every column, repeated rows, empty and long texts."""
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", None, "é", "a"]) if i != 7 else "one", rng.choice(["en", None]), rng.choice([i, None]),
             rng.choice([None, "", "x\ny\n", "é" * rng.randint(1, 50), "long\n" * 3000]), "t", 1, 2, "s") for i in range(n)]
    return rows + rows[:3] + [(None, None, None, None, None, None, None, None, None)]


def plain_tree(levels_from, fan_out=3):
    """Levels of a tree, leaves first."""
    levels = [levels_from]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i:i + fan_out]) for i in range(0, len(below), fan_out)])
    return levels


def plain_path(levels, n, fan_out=3):
    """``(left, right)`` siblings of a leaf, level by level."""
    for level in levels[:-1]:
        start = n - n % fan_out
        yield level[start:n], level[n + 1:start + fan_out]
        n //= fan_out


@pytest.mark.parametrize("depth", [2, 7])
def test_merkle_tree(spark, depth):
    rows = made_up_docs(120)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    result = merkle.prove_documents(docs, received, depth).drop("verified").collect()

    def leaf(row, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])
    by_source = {}
    for row in rows:
        text = row[4].replace("\n", "") if row[4] and row[0] is not None and row[0] % 2 == 0 else row[4]
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, text), row[0]))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(by_source[s])]) for s in order}
    top = plain_tree([trees[s][-1][0] for s in order])
    want = []
    for n, source in enumerate(order):
        for at, (_, _, own, changed, doc_id) in enumerate(sorted(by_source[source])):
            siblings, folded = [], changed
            for left, right in itertools.chain(plain_path(trees[source], at), plain_path(top, n)):
                siblings += left + right
                folded = sha(*left, folded, *right)
            want.append((doc_id, own, trees[source][-1][0], top[-1][0], sha(*siblings), folded))
    assert sorted(map(repr, map(tuple, result))) == sorted(map(repr, want))


def test_merkle_tree_of_nothing_and_of_one(spark):
    docs = spark.createDataFrame(made_up_docs(9), DOCS)
    assert merkle.prove_documents(docs.where("false"), F.col("text")).count() == 0
    row = merkle.prove_documents(docs.where("source = 'one'"), F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha()


def test_shards(spark):
    rows = made_up_docs(400)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)

    def deal(shards, **options):
        return sharding.shuffle_into_shards(docs, fresh_folder(spark, "test-shards"), shards, bucket_bytes=50_000, **options)
    dealt = deal(4)
    assert dealt.columns == [c for c in docs.columns if c != "shard"] + ["slot", "shard"]
    kept = [c for c in docs.columns if c != "shard"]
    assert sorted(map(repr, dealt.select(kept).collect())) == sorted(map(repr, docs.select(kept).collect()))
    slots, places = {}, {}
    for r in dealt.collect():
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id or -1))
        places[r.doc_id] = r.shard
    assert all(sorted(s for s, _ in found) == list(range(len(found))) for found in slots.values())
    assert min(map(len, slots.values())) > 60
    for found in slots.values():  # shuffled: ids do not rise with the slots
        ids = [doc_id for _, doc_id in sorted(found)]
        rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
        assert 0.3 < rising < 0.7
    grown = {r.doc_id: r.shard for r in deal(5).collect()}
    assert {s for i, s in grown.items() if s != places[i]} == {4}
    again = deal(4).select("shard", "slot", "doc_id").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, dealt.select("shard", "slot", "doc_id").collect()))
    assert deal(4, seed=9).select("shard", "slot", "doc_id").exceptAll(dealt.select("shard", "slot", "doc_id")).count() > 100
    assert sharding.shuffle_into_shards(docs.where("false"), fresh_folder(spark, "test-shards")).count() == 0


def plain_repair(turns):
    """Cheapest edits by trying all of them, shortest path over whole conversations."""
    agenda = [(0, "", 0, "", ())]
    done = set()
    while agenda:
        cost, audit, at, roles, lines = heapq.heappop(agenda)
        state = (at, roles[-1:])
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", at, r, f"{r}:") for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((3, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                steps.append((cut, "K", at + 1, role, f"{role}:{text}"))
                steps += [(2 + cut, "R", at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for more, edit, after, role, line in steps:
            now = roles if edit == "D" else roles + (role or " ")[0]
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(agenda, (cost + more, audit + edit, after, now, lines if line is None else (*lines, line)))


def made_up_turns():
    """Invented chats: wrong speakers, blanks, repeats, cut sentences, missing numbers and a long conversation."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Sure. ", "x" * 5000]
    rows = [(n, rng.choice([t, t + 1, None]) if rng.random() < 0.3 else t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts) if rng.random() < 0.4 else f"{n} {t}.") for n in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, t, rng.choice(["user", "assistant"]), rng.choice([f"{t}.", f"{t}", "Yes."])) for t in range(400)]
    return rows + [(101, t, "user", f"{t}.") for t in range(200)]


def fault_of(role, text, earlier):
    body = (text or "").strip(" \t\n\x0b\x0c\r")
    found = ("blank" if not body else "duplicate" if (role, text) in earlier else "truncated" if body[-1] not in ".!?" else None)
    earlier.add((role, text))
    return found


def test_conversation_repair(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, fault string").repartition(3)
    ids = spark.createDataFrame([(n,) for n in (*range(60), 100, 101, 500)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(turns, ids).collect()}
    assert len(got) == 63 and tuple(got[500])[1:] == (0, 0, 0, 0, 0, 0, "", sha())
    null_first = lambda v: (v is not None, v or 0 if not isinstance(v, str) else v)
    for conv_id in (*range(60), 100, 101):
        mine = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (null_first(r[1]), r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        earlier: set = set()
        judged = [(role, text, fault_of(role, text, earlier)) for _, _, role, text in mine]
        numbers = {t for _, t, _, _ in mine if t is not None}
        initials = [(role or "")[:1] for role, _, _ in judged]
        cost, audit, lines = plain_repair(judged)
        rows_of = [{"role": r, "text": t, "fault": f} for r, t, f in judged]
        assert all("".join(e for e, _, _ in conversations.repair(iter(rows_of), size)) == audit for size in (1, 3, 1000))
        assert tuple(got[conv_id])[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, sha(lines)), conv_id
    repaired = {}
    for r in sorted(conversations.repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(sha("\n".join(repaired.get(c, []))) == got[c].repaired_sha256 for c in got)
    assert conversations.repair_report(turns.where("false")).count() == 0
