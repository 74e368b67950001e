"""Repairing the structure of chat conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept, given to another speaker or
deleted, and empty turns inserted; the cheapest way is found by weighted
deduction.  An item says that the first turns have been dealt with and who spoke
last.  Each edit is a deduction from one item to another; it raises the weight
(cost, audit), where the audit spells the edits so far by their initials.
Since no deduction lowers a weight and all keep their order, Knuth's agenda
applies: the lightest item popped is final, and the search ends with the goal.

Turns are sorted by conversation and streamed through a task.  Long conversations
are searched piece by piece, carrying one item for each last speaker; edits that
all of them agree on are settled and let go.  So memory holds a piece and the
turns still undecided, not a conversation.

Turns count in the order of ``turn``, nulls first, equal numbers by role and text.
A turn is ``blank`` (no text but white space, or null), ``duplicate`` (the same
role and text came earlier in the conversation) or ``truncated`` (it does not end
in ``.``, ``!`` or ``?``); its first fault counts.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Who spoke last, by initial; "" before the first turn.  The speakers who may follow:
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last speakers with which a conversation may end.
ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 1
#: Turns searched at a time.
PIECE = 64
_BATCH = 1024

#: Weights by last speaker.
Items = dict[str, tuple[int, str]]


def deductions(last: str, turn: dict | None) -> Iterator[tuple[str, str, int]]:
    """``(edit, last speaker after it, cost)`` for every edit after an item; ``turn`` is the next one, if any."""
    options = [(INSERT, speaker, None) for speaker in FOLLOWERS[last] if speaker in SPEAKERS]
    if turn is not None:
        options.append((DELETE, last, turn))
        if turn["fault"] not in ("blank", "duplicate"):
            initial = (turn["role"] or "")[:1]
            options += [(KEEP if speaker == initial else REROLE, speaker, turn) for speaker in FOLLOWERS[last]
                        if speaker == initial or speaker in SPEAKERS]
    for edit, speaker, used in options:
        yield edit, speaker, edit_cost(edit, used)


def lightest(start: Items, turns: list[dict], final: bool) -> Items:
    """The lightest items after ``turns``, from those before them; with ``final`` only the goal."""
    agenda = [(weight, 0, last) for last, weight in start.items()]
    heapq.heapify(agenda)
    done, found = set(), {}
    while agenda:
        (cost, audit), at, last = heapq.heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns):
            found[last] = (cost, audit)
            if final and last in ENDS:
                return {last: (cost, audit)}
        for edit, speaker, more in deductions(last, turns[at] if at < len(turns) else None):
            heapq.heappush(agenda, ((cost + more, audit + edit), at + (edit != INSERT), speaker))
    return found


def repair(turns: Iterator[dict], size: int = PIECE) -> Iterator[tuple[str, str, dict | None]]:
    """The cheapest repair of one conversation: ``(edit, role after it, turn)`` in order, no turn for an insertion.

    ``size`` is the number of turns searched at a time.
    """
    items: Items = {"": (0, "")}
    undecided: list[dict] = []
    speaker = ""
    piece = list(itertools.islice(turns, size))
    while True:
        following = list(itertools.islice(turns, size)) if len(piece) == size else []
        undecided += piece
        items = lightest(items, piece, final=not following)
        agreed = os.path.commonprefix([audit for _, audit in items.values()])
        used = 0
        for edit in agreed:
            turn = None if edit == INSERT else undecided[used]
            used += edit != INSERT
            role = turn["role"] if edit in (KEEP, DELETE) else SPEAKERS["a" if speaker == "u" else "u"]
            speaker = speaker if edit == DELETE else role[:1]
            yield edit, role, turn
        if not following:
            return
        del undecided[:used]
        items = {last: (cost, audit[len(agreed):]) for last, (cost, audit) in items.items()}
        piece = following


def edit_cost(edit: str, turn: dict | None) -> int:
    """What an edit adds to the cost of a repair."""
    return COSTS[edit] + (TRUNCATED_COST if turn and edit != DELETE and turn["fault"] == "truncated" else 0)


def _prepared(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns with their faults, dealt out by conversation and in order, each conversation led by rows without a turn."""
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("given"))
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()
    rows = rows.unionByName(ids.withColumn("given", F.lit(False)), allowMissingColumns=True).repartition("conv_id")
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit("\t\n\x0b\x0c\r "))
    # The rows are already dealt out by conversation, so this window only sorts them.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "given", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(body == "", "blank").when(earlier, "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("fault", F.when(F.col("given"), fault))
            .sortWithinPartitions("conv_id", "given", F.col("turn").asc_nulls_first(), "role", "text"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, group in itertools.groupby(rows, key=lambda row: row["conv_id"]):
        yield conv_id, (row for row in group if row["given"])


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, _BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, position, role, text, edit, turn)``.

    ``edit`` is K, R or I; an inserted turn has an empty text and no ``turn``.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def rows(batches):
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                            ("edit", pa.string()), ("turn", pa.int64())])

        def found():
            for conv_id, group in _conversations(itertools.chain([first], batches)):
                kept = (step for step in repair(group) if step[0] != DELETE)
                for position, (edit, role, turn) in enumerate(kept):
                    yield {"conv_id": conv_id, "position": position, "role": role, "text": turn["text"] if turn else "",
                           "edit": edit, "turn": turn["turn"] if turn else None}
        yield from _in_batches(found(), schema)

    return _prepared(turns, None).mapInArrow(rows, f"conv_id {id_type}, position long, role string, text string, edit string, turn long")


class _Tally:
    """What a conversation's turns look like before the repair, counted as they pass."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.numbers = 0
        self.low = self.high = self.speaker = None

    def watch(self, turns: Iterator[dict]) -> Iterator[dict]:
        for turn in turns:
            if turn["fault"]:
                self.faults[turn["fault"]] += 1
            number, speaker = turn["turn"], (turn["role"] or "")[:1]
            if number is not None and number != self.high:
                self.numbers += 1
                self.low, self.high = number if self.low is None else self.low, number
            if self.speaker is not None:
                self.illegal += self.speaker + speaker not in ("su", "ua", "au")
            self.speaker = speaker
            yield turn

    def counts(self) -> dict[str, int]:
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal}


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers between the lowest and the highest and
    ``illegal`` neighbouring turns whose speakers may not follow each other.
    ``repaired_sha256`` covers the repaired turns as ``role:text`` lines.
    ``conversations`` may name more ids; those without turns need no repair.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def reports(batches):
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *[(c, pa.int64()) for c in counts],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def found():
            for conv_id, group in _conversations(itertools.chain([first], batches)):
                tally, digest, audit, cost, between = _Tally(), hashlib.sha256(), [], 0, ""
                for edit, role, turn in repair(tally.watch(group)):
                    audit.append(edit)
                    cost += edit_cost(edit, turn)
                    if edit != DELETE:
                        digest.update(f"{between}{role}:{turn['text'] if turn else ''}".encode())
                        between = "\n"
                yield {"conv_id": conv_id, **tally.counts(), "cost": cost, "audit": "".join(audit),
                       "repaired_sha256": digest.hexdigest()}
        yield from _in_batches(found(), schema)

    return _prepared(turns, conversations).mapInArrow(
        reports, f"conv_id {id_type}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
