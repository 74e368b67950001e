"""Jobs over the ratings log.

The log is the large table (tens of millions of rows per unit of scale, one
film holding about a tenth of them).  Every job here aggregates with
map-side partial aggregation before any shuffle, so the hot film costs one
partial row per map task, and filters on ``movieId``/``rating`` reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import casts as C
from marquee.operators import profile as PR
from marquee.operators import sketches as SK
from marquee.operators import tables as TB
from marquee.plans import films as FM
from marquee.plans import metadata as MD

# Approximate quantile levels reported for the rating log.
QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)


def counts_by_value(ratings: DataFrame) -> DataFrame:
    """Per (movieId, rating), the rows naming a user."""
    return TB.group_count(ratings, ["movieId", "rating"], "userId")


def count_pivot(ratings: DataFrame, null_when_absent: bool = True) -> DataFrame:
    """One row per film with one count column per half-star value."""
    return TB.pivot_counts(ratings, "movieId", "rating", "userId", FM.RATING_VALUES,
                           FM.RATING_PREFIX, null_when_absent=null_when_absent)


def rating_count_columns() -> list[str]:
    return [TB.value_column_name(FM.RATING_PREFIX, v) for v in FM.RATING_VALUES]


def rating_counts_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per film and rating value, counting rows that name a user."""
    return counts_by_value(FM.read_ratings(spark, tables_dir))


def rating_count_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film count columns for the ten half-star values (null when a value never occurs)."""
    return count_pivot(FM.read_ratings(spark, tables_dir))


def ratings_with_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with epoch seconds as UTC wall-clock timestamps."""
    r = FM.read_ratings(spark, tables_dir)
    return r.select("userId", "movieId", "rating",
                    C.epoch_seconds_to_timestamp(F.col("timestamp")).alias("timestamp"))


def rating_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of ratings."""
    return PR.describe_numeric(FM.read_ratings(spark, tables_dir), "rating")


def rating_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of ratings between their minimum and maximum."""
    return PR.histogram(FM.read_ratings(spark, tables_dir), "rating", bins)


def ratings_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows occurring more than once, with their number of copies."""
    return PR.repeated_rows(FM.read_ratings(spark, tables_dir), ["userId", "movieId", "rating", "timestamp"],
                            "copies")


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated film numbers with no cleaned metadata row, and their rating rows.

    The log is first reduced to one row per film (partial aggregation), so
    the anti-join runs on film-sized inputs.
    """
    per_film = (FM.read_ratings(spark, tables_dir).where(F.col("movieId").isNotNull())
                .groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings")))
    ids = MD.clean_metadata(spark, tables_dir).select(F.col("id").alias("movieId")).where(F.col("movieId").isNotNull())
    return per_film.join(ids, "movieId", "left_anti")


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of rating values and rating times.

    The rank error is at most ``1 / accuracy`` of the row count (0.1% by
    default, ten times inside a 1% bound); a smaller sketch merges faster.
    """
    return SK.approx_quantiles(FM.read_ratings(spark, tables_dir), ["rating", "timestamp"], QUANTILE_LEVELS,
                               accuracy)


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per film, within 5% (computed exactly; see ``sketches.distinct_per_key``)."""
    r = FM.read_ratings(spark, tables_dir).where(F.col("movieId").isNotNull())
    return SK.distinct_per_key(r, "movieId", "userId", "raters")


def approx_most_rated_movies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-rated films and their rating counts."""
    r = FM.read_ratings(spark, tables_dir).where(F.col("movieId").isNotNull())
    return SK.top_k_counts(r, "movieId", k, "ratings")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the user's latest rating of the film.

    Users sometimes rate a film again later with another value, and the log
    repeats some rows.  The latest row wins (by timestamp, then by the higher
    rating on a tie, so the result is deterministic); rows without a user, a
    film or a rating are dropped.  A grouped ``max_by`` is combined map-side,
    and (user, film) pairs are spread evenly, so no hot key forms.
    """
    rated = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                          & F.col("rating").isNotNull())
    order = F.struct(F.coalesce(F.col("timestamp"), F.lit(-(2 ** 62))).alias("t"), F.col("rating").alias("r"))
    best = F.max_by(F.struct("rating", "timestamp"), order).alias("_best")
    return (rated.groupBy("userId", "movieId").agg(best, F.count(F.lit(1)).alias("versions"))
            .select("userId", "movieId", "_best.rating", "_best.timestamp", "versions"))


def latest_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings log reduced to each user's latest rating of each film."""
    return latest_ratings(FM.read_ratings(spark, tables_dir))
