"""Loading the catalogue into a table store.

``load_catalog`` is the end-to-end batch job: it builds the reconciled
movies table from the three raw inputs, replaces table ``movies`` with it,
empties table ``ratings`` (keeping its definition) and reloads every raw
rating row in bounded batches, and returns one audit row per load.  A failed
load is recorded in the store's ``load_audit`` table before the run fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import films as FM
from marquee.plans import infobox as IB
from marquee.plans import metadata as MD
from marquee.plans import movies as MV
from marquee.sources import csv as CSV
from marquee.sources import records as REC
from marquee.sources import tables as TS

BATCH_ROWS = 1_000_000


def build_movies(records: DataFrame, metadata: DataFrame, on_invalid: str = "null") -> DataFrame:
    """The reconciled movies table from raw records and raw (text) metadata.

    ``on_invalid="raise"`` fails on malformed amounts and impossible dates in the records.
    """
    return MV.reconcile(MV.join_films(IB.clean_films(records, on_invalid=on_invalid), MD.clean(metadata)))


def reload_ratings(ratings: DataFrame, store: TS.TableStore, name: str = "ratings",
                   batch_rows: int = BATCH_ROWS) -> None:
    """Empty ``name`` keeping its definition (create it when absent), then append
    every row in batches of at most ``batch_rows``."""
    TS.truncate(ratings.sparkSession, store, name, ratings.schema)
    TS.append(ratings, store, name, batch_rows)


def load_catalog(records: DataFrame, metadata: DataFrame, ratings: DataFrame,
                 store: TS.TableStore, batch_rows: int = BATCH_ROWS, on_invalid: str = "null") -> DataFrame:
    """Replace ``movies``, reload ``ratings``; return the audit (one row per load).

    The ratings are loaded, and both loads recorded, even when ``movies``
    fails; the run fails afterwards.
    """
    spark = ratings.sparkSession
    TS.prepare(spark, store)
    audit = [TS.audited("movies", build_movies(records, metadata, on_invalid),
                        lambda df: TS.replace(df, store, "movies"))]
    audit.append(TS.audited("ratings", ratings, lambda df: reload_ratings(df, store, "ratings", batch_rows)))
    report = TS.audit_frame(spark, audit)
    TS.append(report, store, "load_audit")
    if any(r["status"] == "failed" for r in audit):
        failed = next(r for r in audit if r["status"] == "failed")
        raise TS.LoadFailed(audit) from failed["_error"]
    return report


def load_catalog_files(spark: SparkSession, infobox_path: str, metadata_path: str, ratings_path: str,
                       store: TS.TableStore, batch_rows: int = BATCH_ROWS,
                       infobox_json_lines: bool = True, na_tokens: Sequence[str] = (),
                       on_invalid: str = "null") -> DataFrame:
    """``load_catalog`` from the raw files: infobox JSON (Lines, or arrays),
    metadata CSV read as text (``na_tokens`` as null), ratings CSV read with a fixed schema."""
    records = (REC.read_json_lines(spark, infobox_path) if infobox_json_lines
               else REC.read_json_array_files(spark, infobox_path))
    metadata = CSV.read_csv_text(spark, metadata_path, na_tokens)
    ratings = CSV.read_csv_typed(spark, ratings_path, FM.RATINGS_SCHEMA)
    return load_catalog(records, metadata, ratings, store, batch_rows, on_invalid)


# ---------------------------------------------------------------------------
# Jobs over a tables folder; each run loads into a new database under the
# session's shared folder and returns the table read back.


def replace_movies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reconciled movies to table ``movies``, dropping any old one."""
    store = TS.run_store(spark, "movies")
    TS.replace(MV.reconcile_movies(spark, tables_dir), store, "movies")
    return TS.read(spark, store, "movies")


def create_movies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create table ``movies``; fails without writing when it already exists."""
    store = TS.run_store(spark, "movies")
    TS.create(MV.reconcile_movies(spark, tables_dir), store, "movies")
    return TS.read(spark, store, "movies")


def movies_table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held by the loaded ``movies`` table (the post-load check)."""
    store = TS.run_store(spark, "movies")
    TS.replace(MV.reconcile_movies(spark, tables_dir), store, "movies")
    return TS.read(spark, store, "movies").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def reload_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty table ``ratings`` keeping its definition, reload every raw rating row."""
    store = TS.run_store(spark, "ratings")
    reload_ratings(FM.read_ratings(spark, tables_dir), store)
    return TS.read(spark, store, "ratings")


def export_movies_with_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the films-with-rating-counts table to ``movies_with_ratings``."""
    store = TS.run_store(spark, "movies_with_ratings")
    TS.replace(MV.movies_with_rating_counts(spark, tables_dir), store, "movies_with_ratings")
    return TS.read(spark, store, "movies_with_ratings")
