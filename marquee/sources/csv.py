"""CSV sources.

``read_csv_text`` is for dirty exports: every column is read as text (no
inference pass) and quoted fields may hold commas, doubled quotes and line
breaks.  ``multiLine`` makes each file one task, so large exports should be
split into many files.  ``read_csv_typed`` is for large regular files: a
fixed schema, no inference pass, and files stay splittable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts that stand for a missing value in exports made with pandas' defaults.
MISSING_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null")


def read_csv_text(spark: SparkSession, path: str, na_tokens: Sequence[str] = ()) -> DataFrame:
    """Headed CSV with every column as text; an empty field reads as null.

    With ``na_tokens`` (such as ``MISSING_TOKENS``) fields that are exactly one
    of them, and quoted empty fields, are null too.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "PERMISSIVE").csv(path))
    if na_tokens:
        tokens = ["", *na_tokens]
        df = df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])
    return df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   damaged_as_null: bool = False, damaged_line: str | None = None) -> DataFrame:
    """Headed CSV read with a fixed schema; an empty field reads as null.

    A value that does not fit its column's type fails the job, unless
    ``damaged_as_null`` asks for a null in its place.  With ``damaged_line`` a
    column of that name holds the unchanged text of such lines, and null else.

    Header names are checked against the schema (a file with reordered or
    renamed columns fails instead of loading values into the wrong columns);
    no pass over the data infers anything.
    """
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if damaged_line:
        schema = T.StructType([*schema.fields, T.StructField(damaged_line, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", damaged_line)
    return reader.schema(schema).option("mode", "PERMISSIVE" if damaged_as_null or damaged_line else "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, file_rows: int = 0) -> None:
    """Write headed CSV, quoting fields with commas, quotes or line breaks and
    doubling inner quotes; null is written as an empty field and white space
    around values is kept.  With ``file_rows`` no file holds more rows, so that
    files read as a whole (see ``read_csv_text``) stay small."""
    out = df.coalesce(1) if single_file else df
    (out.write.option("maxRecordsPerFile", file_rows).option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(path))
