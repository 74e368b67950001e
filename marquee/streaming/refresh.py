"""Incremental refresh of the movies table as new source batches arrive.

The store holds four tables that are only ever appended to:

* ``film_candidates`` -- every cleaned film row seen; the current film for an
  id is the candidate with the lowest source position.
* ``metadata_rows`` -- every cleaned metadata row.
* ``movie_rows`` -- the reconciled rows of the films each refresh touched; the
  newest version of a film id is the current one.
* ``refresh_log`` -- one row per finished refresh, written last.

Rows carry the attempt that wrote them, and only attempts named in the log
count.  A refresh that stops at any point therefore changes nothing, and can
simply be run again with the same batch name; so can one that had finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import tables as TB
from marquee.plans import infobox as IB
from marquee.plans import metadata as MD
from marquee.plans import movies as MV
from marquee.sources import tables as TS

REFRESH_LOG = "batch string, attempt string, version int"


def _rows_of(spark: SparkSession, store: TS.TableStore, name: str, attempts: DataFrame) -> DataFrame:
    return TS.read(spark, store, name).join(attempts.select("attempt"), "attempt", "left_semi")


def _only_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose film id is among ``ids``; a null id matches a null id."""
    return df.join(ids, F.col("imdb_id").eqNullSafe(F.col("_id")), "left_semi")


def current_movies(spark: SparkSession, store: TS.TableStore) -> DataFrame:
    """The movies table as of the last finished refresh: the newest version of every film id."""
    rows = _rows_of(spark, store, "movie_rows", TS.read(spark, store, "refresh_log"))
    newest = rows.groupBy(F.col("imdb_id").alias("_id")).agg(F.max("version").alias("_newest"))
    current = F.col("imdb_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_newest"))
    return rows.join(newest, current, "left_semi").drop("attempt", "version")


def refresh_movies(records: DataFrame, metadata_text: DataFrame, store: TS.TableStore, batch: str) -> DataFrame:
    """Fold one batch of raw infobox records and raw metadata rows into the movies table.

    ``batch`` names the batch; one that was folded in before is not folded in
    again.  Only films the batch touches are reconciled and written.  After
    any sequence of batches the returned table equals the reconciled movies
    over all rows seen, as long as batches only add rows.
    """
    spark = records.sparkSession
    TS.prepare(spark, store)
    if not TS.exists(spark, store, "refresh_log"):
        TS.create(spark.createDataFrame([], REFRESH_LOG), store, "refresh_log")
    log = TS.read(spark, store, "refresh_log")
    if not log.where(F.col("batch") == batch).isEmpty():
        return current_movies(spark, store)
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    attempt = uuid.uuid4().hex
    this_refresh = spark.createDataFrame([(batch, attempt, version)], REFRESH_LOG)

    TS.append(IB.clean_films(records).withColumn("attempt", F.lit(attempt)), store, "film_candidates")
    TS.append(MD.clean(metadata_text).withColumn("attempt", F.lit(attempt)), store, "metadata_rows")

    touched = (_rows_of(spark, store, "film_candidates", this_refresh).select("imdb_id")
               .unionByName(_rows_of(spark, store, "metadata_rows", this_refresh).select("imdb_id"))
               .distinct().select(F.col("imdb_id").alias("_id")))
    counted = log.unionByName(this_refresh)
    candidates = _only_ids(_rows_of(spark, store, "film_candidates", counted), touched)
    metadata = _only_ids(_rows_of(spark, store, "metadata_rows", counted), touched)
    films = TB.keep_first(candidates, ["imdb_id"], "rec_pos")
    movies = MV.reconcile(MV.join_films(films.drop("attempt"), metadata.drop("attempt")))
    TS.append(movies.withColumn("attempt", F.lit(attempt)).withColumn("version", F.lit(version)), store, "movie_rows")
    TS.append(this_refresh, store, "refresh_log")
    return current_movies(spark, store)
