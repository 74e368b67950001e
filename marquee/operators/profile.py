"""Profiling: summaries, histograms, frequency tables and source comparisons.

Each profile is one or two aggregates whose result is small (one row per
column, bin or distinct value), so nothing large reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max.

    ``percentile`` keeps a value-to-count map per partition, so for a column
    with few distinct values (such as star ratings) it is as cheap as a sum.
    """
    x = F.col(col).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return (df.where(F.col(col).isNotNull())
            .agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                 F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
            .select(F.col("count").cast("bigint"), "mean",
                    F.when(F.col("count") > 1, F.col("std")).alias("std"), "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                    "max"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts between the column's minimum and maximum.

    Bin k (1..bins) covers [lo + (k-1)w, lo + kw); the last also holds the
    maximum.  When all values are equal the range is widened by 0.5 on each
    side.  Empty bins appear with 0.  The bounds come from one aggregate
    row; the bin table has ``bins`` rows, so joining it is tiny.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, rows bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edges = [lo + width * k for k in range(bins)] + [hi]

    def edge(i: Column) -> Column:
        return F.element_at(F.array(*[F.lit(e) for e in edges]), i + 1)

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(0)),
                    F.lit(bins - 1))
    binned = vals.select("x", guess.alias("g"))
    fixed = (F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1)
             .when((F.col("x") >= edge(F.col("g") + 1)) & (F.col("g") < bins - 1), F.col("g") + 1)
             .otherwise(F.col("g")))
    counts = binned.select((fixed + 1).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    table = spark.createDataFrame([(k + 1, edges[k], edges[k + 1]) for k in range(bins)],
                                  "bin int, bin_low double, bin_high double")
    return (table.join(F.broadcast(counts), "bin", "left")
            .select("bin", "bin_low", "bin_high", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def repeated_rows(df: DataFrame, cols: Sequence[str], name: str = "copies") -> DataFrame:
    """Distinct rows (nulls equal) occurring more than once, with their count."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1))


def constant_columns(df: DataFrame) -> DataFrame:
    """Per column, the number of distinct values (null counts as one) and
    whether it is exactly one.

    One aggregate over all columns: ``count(distinct)`` ignores nulls, so
    one is added when the column has any null.  List columns compare as
    their JSON text, i.e. as whole ordered values.
    """
    aggs, names = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        key = F.to_json(c) if f.dataType.typeName() in ("array", "map", "struct") else c
        nulls = F.max(c.isNull().cast("int"))
        aggs.append((F.count_distinct(key) + F.coalesce(nulls, F.lit(0))).alias(f"d_{i}"))
        names.append(f.name)
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', d_{i}" for i, n in enumerate(names))
    return wide.select(F.expr(f"stack({len(names)}, {stack}) as (column_name, distinct_values)")).select(
        "column_name", F.col("distinct_values").cast("bigint"),
        (F.col("distinct_values") == 1).alias("is_constant"))


def value_counts(df: DataFrame, cols: Sequence[str | Column], name: str = "rows") -> DataFrame:
    """Frequency of each combination of ``cols`` (null as a value of its own).

    Lists compare as whole ordered values.  Counting is combined map-side,
    so a hot value costs one partial row per task.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def compare_bins(df: DataFrame, x: Column, y: Column, width: float, fill_null: bool = True) -> DataFrame:
    """2-D bin counts ``(x_bin, y_bin, rows)`` of two competing numeric columns.

    Nulls are read as 0 when ``fill_null``; bins are ``floor(value / width)``.
    """
    if fill_null:
        x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    return (df.select(F.floor(x / F.lit(width)).cast("bigint").alias("x_bin"),
                      F.floor(y / F.lit(width)).cast("bigint").alias("y_bin"))
            .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows")))


def null_profile(df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Per column, non-null and null counts, from one aggregate row."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', nn_{i}" for i, c in enumerate(cols))
    return wide.select("__rows", F.expr(f"stack({len(cols)}, {stack}) as ({name_col}, non_null)")).select(
        name_col, F.col("non_null").cast("bigint"),
        (F.col("__rows") - F.col("non_null")).cast("bigint").alias("nulls"))


def summarise_fields(df: DataFrame, summaries: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """One row per field, holding that field's aggregates, from one pass over the table.

    ``summaries`` maps each field to its named aggregates (the same names for
    all).  Every field gives a row, also when it has no values at all.
    """
    wide = df.agg(*[F.struct(F.lit(field).alias("field"), *[a.alias(name) for name, a in aggs.items()]).alias(f"_{n}")
                    for n, (field, aggs) in enumerate(summaries.items())])
    return wide.select(F.explode(F.array(*[F.col(f"_{n}") for n in range(len(summaries))])).alias("_f")).select("_f.*")


def pattern_coverage(df: DataFrame, fields: Sequence[str], patterns: Mapping[str, str], flags: str = "(?iUd)") -> DataFrame:
    """Per text column in ``fields``: how many values match each named pattern anywhere, and how
    many match none (``neither``); ``total`` is the number of non-null values."""
    names = [*patterns, "neither"]

    def counts(field: str) -> dict[str, Column]:
        hits = {name: F.col(field).rlike(flags + p) for name, p in patterns.items()}
        neither = F.lit(True)
        for hit in hits.values():
            neither = neither & ~hit
        return {**{name: F.count_if(hit) for name, hit in hits.items()}, "neither": F.count_if(neither),
                "total": F.count(field)}

    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return summarise_fields(df, {field: counts(field) for field in fields}).select(
        "field", F.expr(f"stack({len(names)}, {stack}) as (pattern, matches)"), "total")
