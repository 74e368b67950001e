"""Operators over schemaless record sets ``(rec_pos, rec map<string, variant>)``.

Key presence is tested with ``map_contains_key``, so a key holding JSON null
counts as present, and names compare exactly.  Rules are built as SQL
expression text (one JVM call per rule, whatever the number of keys).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import variant as V
from marquee.sources.records import settle


def _keys_array(keys: Sequence[str]) -> str:
    return "array(" + ", ".join(V.sql_literal(k) for k in keys) + ")"


def has_key_sql(key: str, rec: str = "rec") -> str:
    return f"map_contains_key(`{rec}`, {V.sql_literal(key)})"


def has_key(key: str, rec: str = "rec") -> Column:
    """True when the record has ``key``, whatever its value."""
    return F.expr(has_key_sql(key, rec))


def key_filter(any_of: Sequence[str] = (), all_of: Sequence[str] = (),
               none_of: Sequence[str] = (), rec: str = "rec") -> Column:
    """Predicate: at least one of ``any_of``, all of ``all_of``, none of ``none_of``."""
    parts = []
    if any_of:
        parts.append("(" + " OR ".join(has_key_sql(k, rec) for k in any_of) + ")")
    parts += [has_key_sql(k, rec) for k in all_of]
    parts += [f"NOT {has_key_sql(k, rec)}" for k in none_of]
    return F.expr(f"coalesce({' AND '.join(parts) or 'true'}, false)")


def filter_by_keys(records: DataFrame, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                   none_of: Sequence[str] = ()) -> DataFrame:
    """Keep records passing ``key_filter``."""
    return records.where(key_filter(any_of, all_of, none_of))


def fold_keys(records: DataFrame, keys: Sequence[str], into: str) -> DataFrame:
    """Move ``keys`` out of each record into one ``map<string, array<string>>``.

    The map is null, not empty, when a record has none of the keys.  String
    values become one-element lists and JSON null stays a null entry.
    """
    arr = _keys_array(keys)
    folded = f"map_filter(rec, (k, v) -> array_contains({arr}, k))"
    as_lists = f"transform_values({folded}, (k, v) -> {V.as_text_list_sql('v')})"
    return records.withColumns({
        into: F.expr(f"CASE WHEN size({folded}) > 0 THEN {as_lists} END"),
        "rec": F.expr(f"map_filter(rec, (k, v) -> NOT array_contains({arr}, k))"),
    })


def pick_first_present_sql(priority: Sequence[str], rec: str = "rec") -> str:
    whens = " ".join(f"WHEN {has_key_sql(k, rec)} THEN {V.key_sql(rec, k)}" for k in priority)
    return f"CASE {whens} END"


def pick_first_present(priority: Sequence[str], rec: str = "rec") -> Column:
    """Value of the first key of ``priority`` present in the record.

    Presence wins even with a JSON null value; none present gives null.
    """
    return F.expr(pick_first_present_sql(priority, rec))


def merge_synonyms(records: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Resolve synonymous keys onto canonical keys, inside the record map.

    ``rules`` maps each canonical key to its sources, highest priority first
    (the canonical key itself last).  Afterwards the record holds only the
    canonical key for each rule, with the winning value, and none of the
    merged source keys.  The merged map passes a generator barrier, so later
    filters on it do not re-run the merge.
    """
    merged_keys = sorted({k for srcs in rules.values() for k in srcs} | set(rules))
    kept = f"map_filter(rec, (k, v) -> NOT array_contains({_keys_array(merged_keys)}, k))"
    entries = []
    for canonical, priority in rules.items():
        present = " OR ".join(has_key_sql(k) for k in priority)
        entries.append(f"CASE WHEN {present} THEN named_struct('key', {V.sql_literal(canonical)}, "
                       f"'value', {pick_first_present_sql(priority)}) END")
    found = f"filter(array({', '.join(entries)}), e -> e IS NOT NULL)"
    merged = F.expr(f"map_concat({kept}, map_from_entries({found}))")
    return records.select(*[c for c in records.columns if c != "rec"], settle(merged).alias("rec"))


def widen(records: DataFrame, columns: Mapping[str, str], how: str = "text",
          keep: Sequence[str] = ("rec_pos",)) -> DataFrame:
    """One column per chosen key: ``columns`` maps output name to exact key.

    ``how`` is 'text' (lists joined by spaces, numbers as JSON text), 'list'
    (``array<string>``) or 'string' (JSON strings only).  An absent key or
    JSON null gives null.
    """
    conv = {"text": V.key_text, "list": V.key_text_list, "string": V.key_string}[how]
    return records.select(*keep, *[conv("rec", k).alias(name) for name, k in columns.items()])


def explode_keys(records: DataFrame) -> DataFrame:
    """One row per record key: ``(rec_pos, key_index, key, value)``."""
    return records.select("rec_pos", F.posexplode("rec").alias("key_index", "key", "value"))
