"""Schemaless JSON records.

A record set is a DataFrame ``(rec_pos bigint, rec map<string, variant>)``:
``rec_pos`` is the record's position in its source (keep-first rules need
source order, which Spark does not otherwise keep) and ``rec`` holds every key
exactly as written, in object order, with JSON null kept as a variant null.
No schema is inferred, so records with hundreds of differing keys, keys that
differ only by case, and keys with dots or trailing spaces all survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RECORD_MAP = "map<string,variant>"


def settle(value: Column) -> Column:
    """``value`` emitted through a generator, as a barrier for filters.

    Catalyst pushes a filter below a projection by copying each referenced
    column's expression into the filter, once per reference.  Filters on a
    parsed record would then parse the record again for every key they
    test.  A filter on a generator's output is never pushed below the
    generator, so the expensive value is computed exactly once per row.
    Use as ``select(..., F.explode(F.array(value)))``-style column.
    """
    return F.explode(F.array(value))


def _or_fail(parsed: Column, file: Column) -> Column:
    """``parsed``, failing the job where it is null: the text is not the JSON it should be."""
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit("damaged JSON in "), file)))


def parse_records(df: DataFrame, pos_col: str = "rec_pos", text_col: str = "record") -> DataFrame:
    """Parse a table of JSON object texts into ``(rec_pos, rec)``; each text is parsed once."""
    return df.select(F.col(pos_col).cast("bigint").alias("rec_pos"),
                     settle(F.from_json(F.col(text_col), RECORD_MAP)).alias("rec"))


def read_record_table(spark: SparkSession, path: str, pos_col: str = "rec_pos",
                      text_col: str = "record") -> DataFrame:
    """Read a Parquet table holding one JSON object text per row."""
    return parse_records(spark.read.parquet(path).select(pos_col, text_col), pos_col, text_col)


def _with_global_positions(rows: DataFrame, unit: list[str]) -> DataFrame:
    """Number rows 0..n-1 in source order without a global sort.

    ``unit`` names the columns of one ordered input unit (a file, or a split
    of a file); ``_pos`` is the row's position inside its unit.  Per-unit row
    counts form a table with one row per unit, whose running sum gives each
    unit's offset.  That table grows with the number of files and splits, not
    with rows, so it is broadcast.
    """
    per_unit = rows.groupBy(*unit).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_unit.select(
        *unit,
        F.coalesce(F.sum("_n").over(Window.orderBy(*unit)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (rows.join(F.broadcast(offsets), unit)
            .select((F.col("_offset") + F.col("_pos")).alias("rec_pos"), "rec"))


def read_json_array_files(spark: SparkSession, path: str, skip_damaged: bool = False) -> DataFrame:
    """Read files that each hold one JSON array of objects, as the record set.

    Each file is read whole by one task, so at scale the input should be many
    moderately sized files (or JSON Lines, see ``read_json_lines``).  A file
    that is not an array of objects fails the job; with ``skip_damaged`` it
    gives no records (``damaged_json`` counts such files).
    """
    file, records = F.col("_metadata.file_path"), F.from_json("value", f"array<{RECORD_MAP}>")
    raw = spark.read.text(path, wholetext=True).select(
        file.alias("_file"),
        F.posexplode(records if skip_damaged else _or_fail(records, file)).alias("_pos", "rec"))
    return _with_global_positions(raw, ["_file"])


def read_json_lines(spark: SparkSession, path: str, skip_damaged: bool = False) -> DataFrame:
    """Read JSON Lines files (one object per line) as the record set.

    The files stay splittable.  Inside one split, ``monotonically_increasing_id``
    rises with line order, so (file, split start, id) orders every line as
    written.  One aggregate gives each split its first id and line count;
    running sums of the counts give each split's offset.  The per-split table
    grows with the number of splits, not lines, so it is broadcast.  A line
    that is not an object fails the job; with ``skip_damaged`` it is left out
    and its position stays unused (``damaged_json`` counts such lines).
    """
    record = F.from_json("value", RECORD_MAP)
    records = numbered_lines(spark.read.text(path).where(F.trim("value") != "")).select(
        "rec_pos", settle(record if skip_damaged else _or_fail(record, F.col("_file"))).alias("rec"))
    return records.where(F.col("rec").isNotNull()) if skip_damaged else records


def numbered_lines(texts: DataFrame) -> DataFrame:
    """``(rec_pos, _file, value)``: the lines of text files numbered from 0 in source order."""
    lines = texts.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_mid"), "value")
    unit = ["_file", "_block"]
    splits = lines.groupBy(*unit).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = splits.select(
        *unit, "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return lines.join(F.broadcast(offsets), unit).select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("rec_pos"), "_file", "value")


def is_record(text: Column) -> Column:
    """True when ``text`` is one whole JSON object, with nothing after it."""
    # An object appended to a one-element list is only read as the second one when the text before it is whole.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{RECORD_MAP}>")
    return F.coalesce((F.size(listed) == 2) & F.get(listed, F.lit(0)).isNotNull(), F.lit(False))


def damaged_json(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """``(file, damaged)``: how many lines of each file (with ``arrays``: whole files) are damaged JSON."""
    texts = spark.read.text(path, wholetext=arrays).select(F.col("_metadata.file_path").alias("file"), "value")
    parsed = F.from_json("value", f"array<{RECORD_MAP}>" if arrays else RECORD_MAP)
    counted = F.lit(True) if arrays else F.trim("value") != ""
    return texts.where(counted & parsed.isNull()).groupBy("file").agg(F.count(F.lit(1)).alias("damaged"))


def record_texts(records: DataFrame) -> DataFrame:
    """The inverse of ``parse_records``: ``(rec_pos, record)`` with JSON text."""
    return records.select("rec_pos", F.to_json("rec").alias("record"))
