"""Approximate and top-k aggregates that stay mergeable across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, cols: Sequence[str], levels: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """``(column_name, p, value)`` from Greenwald-Khanna sketches, in one aggregate.

    Spark's ``approx_percentile`` keeps a mergeable sketch per partition; the
    rank error is at most ``1 / accuracy`` of the row count.
    """
    lv = [float(p) for p in levels]
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), lv, accuracy).alias(c) for c in cols])
    levels_col = F.array(*[F.lit(p) for p in lv])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.arrays_zip(levels_col.alias("p"), F.col(c).alias("value")).alias("qs"))
                      for c in cols])
    return (wide.select(F.explode(pairs).alias("c"))
            .select("c.column_name", F.explode("c.qs").alias("q"))
            .select("column_name", "q.p", "q.value"))


def approx_distinct_per_key(df: DataFrame, key: str, counted: str, name: str,
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``counted`` per ``key`` (HyperLogLog++).

    Sketches merge map-side, so a hot key ships one sketch per map task.  At
    ``rsd=0.01`` a 5% error is about six standard errors, but each sketch is
    a dense ~13 KB buffer per key and map task; see ``distinct_per_key`` for
    many small keys.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(counted, rsd).cast("double").alias(name))


def distinct_per_key(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """Exact distinct non-null ``counted`` per ``key``, in two skew-free steps.

    First the distinct (key, value) pairs, shuffled on both columns so a hot
    key spreads over all tasks; then a count per key, combined map-side.  The
    shuffles are bounded by the input, whereas a sketch accurate enough for a
    5% bound on every key costs a dense buffer per key and map task, which
    for many small keys outgrows the rows themselves.  Keys whose values are
    all null give 0.
    """
    pairs = df.where(F.col(key).isNotNull()).select(key, counted).distinct()
    return pairs.groupBy(key).agg(F.count(counted).cast("double").alias(name))


def top_k_counts(df: DataFrame, key: str, k: int, name: str) -> DataFrame:
    """The ``k`` keys with the most rows, ties broken by key.

    Counts are exact: partial aggregation makes them as cheap as a sketch,
    and ``orderBy().limit()`` plans as a per-task top-k, not a full sort.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.orderBy(F.col("_n").desc(), F.col(key)).limit(k)
            .select(key, F.col("_n").cast("double").alias(name)))
