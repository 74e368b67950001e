"""Mixing sources to target weights down a tree of domains, languages and sources.

A token budget enters at the root and is split at every node by its children's
weights.  A child can take at most what its whole subtree holds times
``max_epochs``; what it cannot take goes to its siblings first, and only what a
whole family cannot take returns to the level above.  Splitting from the root
down with subtree capacities gives just that.

A source's budget is filled with whole epochs of its documents and a prefix of
one more epoch, in an order shuffled by a seed.  The prefix ends at one
position in that order, found from token sums of fixed ranges of the order, so
no source is ever sorted as a whole, however large its share of all rows.
Documents are then chosen row by row without a shuffle of their texts.

Everything is a DataFrame expression.  Null levels form their own node.  Null
and empty texts have no tokens and come along when the prefix reaches them.
Repeated rows share their place in the order and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

#: Ranges of the shuffled order whose token sums are kept per source.
ORDER_RANGES = 4096
#: Times a document is used at most.
MAX_EPOCHS = 4

#: The default mix: children not named weigh 1.
TARGET_WEIGHTS = {
    "domain": {"web": 2.0, "books": 3.0, "reference": 1.0},
    "lang": {"en": 4.0, "de": 1.5, "fr": 1.5},
    "source": {},
}


def token_count(text: str) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, named: dict[str, float]) -> Column:
    column = F.lit(1.0)
    for value, weight in named.items():
        column = F.when(F.col(level) == value, float(weight)).otherwise(column)
    return column


def _levels(names: list[str]) -> list[Column]:
    """The levels as text; null becomes a value of its own that joins like any other."""
    return [F.coalesce(F.col(c).cast("string"), F.lit("\x00")).alias(f"_{c}") for c in names]


def split_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``budget`` to leaves, given by the columns ``levels`` and their ``tokens``.

    ``total`` is the number of tokens wanted.  When it exceeds what all leaves
    can give, every leaf gets its capacity.
    """
    leaves = leaves.select(*levels, (F.col("tokens") * max_epochs).cast("double").alias("_room"))
    budgets = None
    for depth, level in enumerate(levels, 1):
        above, path = levels[:depth - 1], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("_room").alias("_room")).withColumn("_weight", _weight(level, weights.get(level, {})))
        if above:
            nodes = nodes.join(budgets, above)
        else:
            nodes = nodes.withColumn("budget", F.lit(float(total)))
        # Children fill up in the order of room per weight; each sees what the fuller ones left.
        family = Window.partitionBy(*[F.col(c) for c in above] or [F.lit(0)])
        onwards = family.orderBy(F.desc(F.col("_room") / F.col("_weight")), F.desc(level))
        left = F.col("budget") - F.sum("_room").over(family) + F.sum("_room").over(onwards)
        nodes = nodes.withColumn("_level", left / F.sum("_weight").over(onwards))
        unfilled = F.when(F.col("_level") * F.col("_weight") < F.col("_room"), F.col("_level"))
        share = F.max(unfilled).over(family) * F.col("_weight")
        budgets = nodes.withColumn("budget", F.least("_room", F.coalesce(share, "_room"))).select(*path, "budget")
    return budgets


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], id_col: str = "doc_id",
                text_col: str = "text", total_tokens: float | None = None, max_epochs: int = MAX_EPOCHS,
                seed: int = 0, order_ranges: int = ORDER_RANGES) -> DataFrame:
    """The documents of the mix with all their columns, once per ``epoch`` they are used in.

    ``total_tokens`` defaults to the tokens that the documents hold.  A leaf
    never gets more tokens than its budget; it misses it by less than the
    document that would have followed.  An empty table gives an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = [f"_{c}" for c in levels]
    weights = {f"_{c}": named for c, named in weights.items()}
    rows = docs.select(F.col(id_col).alias("_id"), *_levels(levels), token_count(text_col).alias("_tokens")).checkpoint()
    leaves = rows.groupBy(*path).agg(F.sum("_tokens").alias("tokens"))
    if total_tokens is None:
        total_tokens = float(leaves.agg(F.sum("tokens")).first()[0] or 0)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = (leaves.join(split_budget(leaves, path, weights, total_tokens, max_epochs), path)
            .withColumn("_whole", epochs.cast("int"))
            .select(*path, "_whole", (F.col("budget") - F.col("_whole") * F.col("tokens")).alias("_rest")).checkpoint())

    place = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_id"))
    stretch = F.floor((place / F.lit(2.0 ** 64) + 0.5) * order_ranges)
    placed = rows.join(plan, path).withColumns({"_place": place, "_stretch": stretch})
    so_far = F.sum("_sum").over(Window.partitionBy(*path).orderBy("_stretch"))
    sums = (placed.groupBy(*path, "_stretch", "_rest").agg(F.sum("_tokens").alias("_sum"))
            .withColumn("_before", so_far - F.col("_sum")))
    # The prefix ends in the last range that starts within the budget; only that range is looked at row by row.
    ends = (sums.where("_before <= _rest").groupBy(*path)
            .agg(F.max_by("_before", "_stretch").alias("_before"), F.max("_stretch").alias("_stretch")))
    running = F.sum("_tokens").over(Window.partitionBy(*path).orderBy("_place", "_id"))
    inside = placed.join(ends, [*path, "_stretch"]).withColumn("_fits", F.col("_before") + running <= F.col("_rest"))
    cuts = inside.groupBy(*path).agg(F.max("_stretch").alias("_end"),
                                     F.max(F.when(F.col("_fits"), F.struct("_place", "_id"))).alias("_cut"))
    plan = plan.join(cuts, path, "left").drop("_rest").checkpoint()

    extra = (F.col("_stretch") < F.col("_end")) | (
        (F.col("_stretch") == F.col("_end")) & (F.struct("_place", "_id") <= F.col("_cut")))
    copies = F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "epoch"]
    return (docs.select(F.struct(*kept).alias("_row"), F.col(id_col).alias("_id"), *_levels(levels)).join(plan, path)
            .withColumns({"_place": place, "_stretch": stretch}).withColumn("_copies", copies).where("_copies > 0")
            .select("_row.*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("epoch")))


def source_domain(source: str = "source") -> Column:
    """Domain of a numbered source: the first half is web crawl, then books, then reference works."""
    number = F.regexp_extract(F.coalesce(F.col(source), F.lit("")), r"(\d+)$", 1).try_cast("int")
    return (F.when(number < 10, "web").when(number < 15, "books").when(number.isNotNull(), "reference")
            .otherwise("other"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The default mix of a documents table."""
    return mix_sources(docs.withColumn("domain", source_domain()), ["domain", "lang", "source"], TARGET_WEIGHTS)


def mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the default mix uses, and in which epochs."""
    mixed = mix_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", token_count("text").alias("n_tokens"))
