"""Exact deduplication in two passes with a Bloom filter of repeated texts.

The first pass hashes every text and records which bits of a fixed-size filter
are hit by more than one row.  A row of the second pass can only have a copy
when all its bits were hit twice, so only such rows are shuffled and grouped;
all others go straight to the output.  The filter never misses a copy.  It
grows with the number of rows up to a size that can still be broadcast; when a
corpus outgrows that, more rows are grouped than need be and the result stays
the same.

Texts are equal when they are identical after every run of white space is
replaced by one space.  A null text counts as empty.  Of equal texts the row
with the smallest id stays; a null id is larger than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

#: 64-bit words in the filter, at least and at most.  As a broadcast table a word takes about 32 bytes.
LEAST_WORDS, MOST_WORDS = 1 << 20, 1 << 23


def normalised_text(text: str | Column) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_key(text: str | Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(F.encode(normalised_text(text), "UTF-8"), 256)


def filter_size(rows: int) -> int:
    """Words for a filter over so many rows: a power of two with eight bits or more for each, within the bounds.

    At eight bits, fewer than one in a thousand rows without a copy is grouped.
    """
    return min(MOST_WORDS, max(LEAST_WORDS, 1 << max(0, -(-rows // 8) - 1).bit_length()))


def _filter_word(key: str, filter_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(filter_words))


def _filter_bits(key: str) -> list[Column]:
    """The two bits, 0 to 63, that a key sets in its word."""
    spread = F.xxhash64(F.lit(1), key)
    return [F.shiftrightunsigned(spread, 58).cast("int"), F.shiftrightunsigned(spread, 40).bitwiseAND(63).cast("int")]


def repeated_bits(keys: DataFrame, key: str, filter_words: int) -> DataFrame:
    """First pass: ``(word, bits)`` with the filter bits that more than one row sets."""
    hits = (keys.select(_filter_word(key, filter_words).alias("word"),
                        F.explode(F.array_distinct(F.array(*_filter_bits(key)))).alias("bit"))
            .groupBy("word", "bit").agg(F.count("*").alias("hits")))
    return (hits.where("hits > 1").groupBy("word")
            .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def flag_possible_copies(rows: DataFrame, key: str, bits: DataFrame, flag: str, filter_words: int) -> DataFrame:
    """Second pass: add ``flag``, false for rows that certainly have no copy."""
    mask = F.lit(0).cast("long")
    for bit in _filter_bits(key):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bits = bits.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    return (rows.withColumn("_mask", mask)
            .join(F.broadcast(bits), _filter_word(key, filter_words) == F.col("_word"), "left")
            .withColumn(flag, F.coalesce(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False)))
            .drop("_word", "_bits", "_mask"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_words: int | None = None) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the row that stays for this text.  Rows repeated
    with the same id and text are all marked as kept; ``drop_copies`` leaves
    one of them.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = docs.select(F.col(id_col).alias("_id"), text_key(text_col).alias("text_sha256")).checkpoint()
    filter_words = filter_words or filter_size(keys.count())
    flagged = flag_possible_copies(keys, "text_sha256", repeated_bits(keys, "text_sha256", filter_words),
                                   "_maybe", filter_words)
    alone = flagged.where(~F.col("_maybe")).withColumns({"keep_id": F.col("_id"), "group_size": F.lit(1).cast("long")})
    maybe = flagged.where("_maybe")
    groups = maybe.groupBy("text_sha256").agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (alone.unionByName(maybe.join(groups, "text_sha256"))
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_words: int | None = None) -> DataFrame:
    """The input without its copies: all columns, one row for each different text."""
    ensure_checkpoint_dir(docs.sparkSession)
    filter_words = filter_words or filter_size(docs.count())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    rows = rows.withColumn("_key", text_key(F.col("_row")[text_col]))
    bits = repeated_bits(rows.select("_key"), "_key", filter_words).checkpoint()
    flagged = flag_possible_copies(rows, "_key", bits, "_maybe", filter_words)
    first = F.struct(F.col("_row")[id_col].isNull(), F.col("_row")[id_col])
    firsts = flagged.where("_maybe").groupBy("_key").agg(F.min_by("_row", first).alias("_row"))
    return flagged.where(~F.col("_maybe")).select("_row").unionByName(firsts.select("_row")).select("_row.*")


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text and the number of equal texts."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
