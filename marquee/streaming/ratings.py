"""Streaming jobs over the ratings log.

* ``append_exactly_once``: a file stream into a Parquet table whose sink
  log (``_spark_metadata``) lists committed files; replayed batches are
  skipped, so restarts never double rows.  Written files hold at most
  ``batch_rows`` rows.
* ``value_counts_stream`` / ``daily_counts_stream``: stateful aggregates kept
  in the state store; each batch appends the rows it changed to a table.
* ``windowed_counts_stream``: event-time windows with a watermark; rows later
  than the watermark allows are dropped, and open windows count as they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import casts as C
from marquee.plans import films as FM
from marquee.plans import movies as MV
from marquee.plans import ratings as RT
from marquee.sources import tables as TS
from marquee.streaming.common import newest_rows, parquet_stream, publish_changes, run_until_caught_up

BATCH_ROWS = 1_000_000


def append_exactly_once(stream: DataFrame, table: str, checkpoint: str,
                        batch_rows: int = BATCH_ROWS, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once across restarts."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", batch_rows))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 second")
    return writer.toTable(table)


def value_counts_stream(ratings: DataFrame) -> DataFrame:
    """Running counts per (movieId, rating) of rows naming a user."""
    return RT.counts_by_value(ratings)


def daily_counts_stream(ratings: DataFrame) -> DataFrame:
    """Running counts per UTC day and rating; late rows still count in their day."""
    return (ratings.where(F.col("timestamp").isNotNull() & F.col("rating").isNotNull())
            .groupBy(C.epoch_seconds_to_utc_date(F.col("timestamp")).alias("day"), "rating")
            .agg(F.count(F.lit(1)).alias("ratings")))


def windowed_counts_stream(ratings: DataFrame, window: str = "1 day", delay: str = "1 day") -> DataFrame:
    """Counts per event-time window, film and rating, dropping rows later than ``delay``."""
    timed = ratings.where(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.col("timestamp")))
    return (timed.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", window).alias("w"), "movieId", "rating")
            .agg(F.count(F.lit(1)).alias("ratings"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "movieId", "rating", "ratings"))


def _ratings(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, FM.table_path(tables_dir, FM.RATINGS_TABLE), FM.RATINGS_SCHEMA,
                          max_files_per_trigger)


# ---------------------------------------------------------------------------
# Jobs: each run gets its own checkpoint and store under the shared folder.


def stream_ratings_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ratings log into table ``ratings_log`` exactly once."""
    store = TS.run_store(spark, "ratings_log")
    table = store.qualified("ratings_log")
    run_until_caught_up(append_exactly_once(_ratings(spark, tables_dir), table, f"{store.location}/_checkpoint"))
    return spark.table(table)


def _publish(spark: SparkSession, agg: DataFrame, purpose: str, keys: list[str]) -> DataFrame:
    store = TS.run_store(spark, purpose)
    table = store.qualified(purpose)
    run_until_caught_up(publish_changes(agg, table, f"{store.location}/_checkpoint"))
    return newest_rows(spark.table(table), keys)


def stream_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film, per-value rating counts maintained over the streamed log."""
    return _publish(spark, value_counts_stream(_ratings(spark, tables_dir)), "rating_counts",
                    ["movieId", "rating"])


def daily_rating_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per UTC day and rating value over the streamed log, late rows included."""
    return _publish(spark, daily_counts_stream(_ratings(spark, tables_dir)), "daily_rating_counts",
                    ["day", "rating"])


def watermarked_rating_counts(spark: SparkSession, tables_dir: str, window: str = "1 day",
                              delay: str = "1 day") -> DataFrame:
    """Windowed per-film, per-value counts; rows later than the watermark are dropped."""
    agg = windowed_counts_stream(_ratings(spark, tables_dir), window, delay)
    return _publish(spark, agg, "windowed_counts", ["window_start", "window_end", "movieId", "rating"])


def stream_movies_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The films-with-rating-counts table kept current as ratings stream in.

    The movies side is built once and stored; each batch appends the counts
    of the films it names, and the newest counts meet the movies when read.
    """
    store = TS.run_store(spark, "movies_rating_counts")
    TS.replace(MV.reconcile_movies(spark, tables_dir), store, "movies")
    counts = RT.count_pivot(_ratings(spark, tables_dir), null_when_absent=False)
    return MV.attach_counts(TS.read(spark, store, "movies"), _publish(spark, counts, "film_counts", ["movieId"]))
