"""Comparing two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(df: DataFrame, column: str):
    """128 bits for a value; null has its own, and lists count as whole ordered values."""
    value = F.col(f"`{column}`")
    if df.schema[column].dataType.typeName() in ("array", "map", "struct"):
        value = F.to_json(value)
    return F.when(value.isNotNull(), F.struct(F.xxhash64(value), F.xxhash64(F.lit(1), value)))


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)`` for every key that differs between two versions of a table.

    ``change`` is 'added', 'removed' or 'changed'.  A key may have several rows,
    in any order: a column has changed when the set of its different values
    (null counting as one) is not the same on both sides.  Null keys form one
    group.  Rows are reduced to fingerprints of their values, which are combined
    before they are shuffled, so neither long texts nor a hot key travel.
    """
    columns = [c for c in new.columns if c != key]

    def values(df: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(n).alias("column"), _fingerprint(df, c).alias("value"))
                          for n, c in enumerate(columns)])
        return df.select(F.col(key), F.explode(cells).alias("_cell"), F.lit(side == "old").alias("_old"),
                         F.lit(side == "new").alias("_new"))

    seen = (values(old, "old").unionByName(values(new, "new")).groupBy(key, "_cell")
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")))
    per_key = seen.groupBy(key).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"),
        F.sort_array(F.collect_set(F.when(F.col("_old") != F.col("_new"), F.col("_cell.column")))).alias("_columns"))
    names = F.transform("_columns", lambda n: F.get(F.lit(columns), n))
    both = F.col("_old") & F.col("_new")
    return per_key.where(~both | (F.size("_columns") > 0)).select(
        key, F.when(both, "changed").when(F.col("_new"), "added").otherwise("removed").alias("change"),
        F.when(both, names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
