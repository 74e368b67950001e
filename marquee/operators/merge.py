"""Joining and reconciling competing sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_sources(left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str],
                 null_keys_match: bool = True) -> DataFrame:
    """Inner equi-join where only clashing column names take suffixes.

    With ``null_keys_match`` a null key matches a null key, as in pandas-style
    merges; every matching pair gives a row.  Spark picks broadcast or
    sort-merge at run time (AQE) from the actual sizes.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lsuf, rsuf = suffixes
    l = left.select(*[F.col(c).alias(c + lsuf if c in clash else c) for c in left.columns])
    r = right.select(*[F.col(c).alias(c + rsuf if c in clash else ("_rkey" if c == on else c))
                       for c in right.columns])
    cond = l[on].eqNullSafe(r["_rkey"]) if null_keys_match else (l[on] == r["_rkey"])
    return l.join(r, cond, "inner").drop("_rkey")


def fill_from_fallback(primary: Column, fallback: Column, sentinel=0) -> Column:
    """The primary value unless it equals ``sentinel``; then the fallback.

    Not a coalesce: a null primary stays null, and a sentinel with a null
    fallback gives null.
    """
    return F.when(primary == F.lit(sentinel), fallback).otherwise(primary)


def outside_domain(col: Column, allowed: Sequence[str]) -> Column:
    """True when the value is not one of ``allowed``; null counts as outside."""
    return ~F.coalesce(col.isin(list(allowed)), F.lit(False))


def differs(a: Column, b: Column) -> Column:
    """True when two values are not equal; a null on either side counts as different."""
    return ~F.coalesce(a == b, F.lit(False))


def conflict_rule(recent: Column, old: Column, recent_after: str, old_before: str) -> Column:
    """Both dates known, the first strictly after ``recent_after`` and the
    second strictly before ``old_before``; null when a date is missing."""
    return (recent > F.lit(recent_after).cast("date")) & (old < F.lit(old_before).cast("date"))


def drop_conflicts(df: DataFrame, rule: Column) -> DataFrame:
    """Remove rows where ``rule`` is true, keeping rows where it is unknown."""
    return df.where(~F.coalesce(rule, F.lit(False)))
