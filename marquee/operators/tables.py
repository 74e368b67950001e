"""Table-level building blocks: deduplication, counting, pivots, slicing.

Each operator is a plain function usable with ``DataFrame.transform``.  They
collect nothing but schema-sized results (one aggregate row).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.session import ensure_checkpoint_dir


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` (which must be unique).

    Null keys form one group, as in an equality-with-nulls grouping.  A
    first-row-per-key window is planned with ``WindowGroupLimit``: each map
    task keeps only its best row per key before the shuffle, so a hot key
    (even one holding a third of all rows) ships one row per task, and the
    input is scanned once.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order)))
    return df.withColumn("_first", rank).where(F.col("_first") == 1).drop("_first")


def group_count(df: DataFrame, keys: Sequence[str], counted: str, name: str = "count") -> DataFrame:
    """Per non-null key combination, the number of non-null ``counted`` values.

    Rows with a null key are dropped first; a key whose rows all lack
    ``counted`` still appears with 0.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(counted).alias(name))


def value_column_name(prefix: str, value: float) -> str:
    """Column name for a pivot value: '2.5' becomes ``<prefix>2_5``."""
    return prefix + str(float(value)).replace(".", "_").replace("-", "m")


def pivot_counts(df: DataFrame, index: str, on: str, counted: str, values: Sequence[float],
                 prefix: str, null_when_absent: bool = True) -> DataFrame:
    """One row per ``index`` with one count column per known value of ``on``.

    A cell counts rows with that value and a non-null ``counted``.  With
    ``null_when_absent`` a cell is null when the index has no row with that
    value at all (and 0 when it has such rows, all lacking ``counted``);
    otherwise it is 0.  Rows whose ``on`` is not one of ``values`` are
    ignored, and only indexes with at least one such row appear.

    Conditional aggregates over the fixed value list cost one shuffle with
    map-side partial aggregation, instead of ``pivot``'s value-discovery job.
    """
    vals = [float(v) for v in values]
    rows = df.where(F.col(index).isNotNull() & F.col(on).isin(vals))
    aggs = []
    for v in vals:
        hit = F.col(on) == F.lit(v)
        counted_hit = F.count(F.when(hit & F.col(counted).isNotNull(), F.lit(1)))
        if null_when_absent:
            cell = F.when(F.count_if(hit) > 0, counted_hit)
        else:
            cell = counted_hit
        aggs.append(cell.cast("bigint").alias(value_column_name(prefix, v)))
    return rows.groupBy(index).agg(*aggs)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns only."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in cols})


def slice_rows(df: DataFrame, order: str, start: int, n: int, descending: bool = False) -> DataFrame:
    """Rows at 0-based ranks ``start`` .. ``start + n - 1`` by ``order``.

    Spark plans ``orderBy().offset().limit()`` as a top-k (TakeOrderedAndProject),
    keeping only ``start + n`` rows per task.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    return df.orderBy(o).offset(start).limit(n)


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, repeatable for a seed.

    Each row gets a pseudo-random rank from a hash of its unique key and the
    seed; the ``n`` smallest ranks win.  That is a top-k, so only ``n`` rows
    per task travel to the final merge.
    """
    rank = F.xxhash64(F.col(key), F.lit(seed))
    return df.withColumn("_rank", rank).orderBy("_rank", key).limit(n).drop("_rank")


def require_no_bad_values(report: DataFrame, message: str, bad_cols: Sequence[str]) -> None:
    """Fail when any of ``bad_cols`` in the (small) report is above zero."""
    totals = report.agg(*[F.sum(c).alias(c) for c in bad_cols]).first()
    failing = {c: totals[c] for c in bad_cols if totals[c]}
    if failing:
        raise ValueError(f"{message}: {failing}")


def row_counts(named: Mapping[str, DataFrame], name_col: str = "stage",
               count_col: str = "row_count") -> DataFrame:
    """One row per named DataFrame with its row count, as one union."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def number_keys(keys: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whole numbers from 0 without gaps, one for each row, in no special order.

    Rows are numbered where they lie; only the row counts of the partitions
    are brought together.  A checkpoint keeps the numbers the same when a part is computed again.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    rows = keys.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = counts.select("_part", (before - F.shiftleft("_part", 33)).alias("_shift"))
    return (rows.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn(name, (F.col("_at") + F.col("_shift")).cast("int")).drop("_at", "_part", "_shift"))


def filter_flag(df: DataFrame, col: str, keep: str) -> DataFrame:
    """Rows whose ``col`` is exactly ``keep`` (case and spaces matter), without ``col``.

    Null and any other text, such as the fragment of a corrupt row, are dropped.
    """
    return df.where(F.col(f"`{col}`") == F.lit(keep)).drop(col)


def sparse_columns(df: DataFrame, max_null_fraction: float = 0.9) -> list[str]:
    """Columns with ``nulls >= max_null_fraction * rows``, from one aggregate row.

    An empty table counts every column as sparse.
    """
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    total = row["__rows"]
    return [c for i, c in enumerate(cols) if not (total - row[f"c{i}"] < max_null_fraction * total)]


def drop_sparse_columns(df: DataFrame, max_null_fraction: float = 0.9,
                        protect: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are at least ``max_null_fraction`` null, except ``protect``."""
    drop = [c for c in sparse_columns(df, max_null_fraction) if c not in set(protect)]
    return df.drop(*drop)
