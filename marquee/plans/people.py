"""Track records of the people credited on films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import films as FM
from marquee.plans import movies as MV
from marquee.plans import ratings as RT

#: Columns of the movies table that list people by name.
ROLES = ("director", "writers", "producers", "composers", "editors", "cinematography", "starring")


def track_records(rated: DataFrame) -> DataFrame:
    """One row per person and role: films, active years, revenue, ratings and their mean.

    ``rated`` is the movies table with rating counts.  Rows of one film are
    joined first (largest revenue and counts, all credits), so a film counts
    once per person and role however often it or the name is listed; the films
    are read once for all roles.  White space around names is ignored.
    """
    counts = RT.rating_count_columns()
    total = sum((F.col(c) for c in counts), F.lit(0))
    stars = sum((F.col(c) * F.lit(v) for c, v in zip(counts, FM.RATING_VALUES)), F.lit(0.0))
    year = F.year("release_date")
    films = rated.where("kaggle_id is not null").groupBy("kaggle_id").agg(
        F.max("revenue").alias("revenue"), F.min(year).alias("first"), F.max(year).alias("last"),
        F.max(F.struct(total.alias("ratings"), stars.alias("stars"))).alias("rated"),
        *[F.flatten(F.collect_set(role)).alias(role) for role in ROLES])

    def names(role: str):
        trimmed = F.transform(role, lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
        return F.transform(F.array_distinct(trimmed), lambda name: F.struct(name.alias("person"), F.lit(role).alias("role")))

    credits = films.select("revenue", "first", "last", "rated", F.explode(F.concat(*[names(r) for r in ROLES])).alias("c"))
    ratings = F.sum("rated.ratings").cast("bigint")
    return credits.where("c.person != ''").groupBy("c.person", "c.role").agg(
        F.count(F.lit(1)).alias("films"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.sum("revenue").alias("revenue"), ratings.alias("ratings"),
        F.when(ratings > 0, F.sum("rated.stars") / ratings).alias("mean_rating"))


def people_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone credited on the reconciled films, per role: films, active years, revenue and mean rating."""
    return track_records(MV.movies_with_rating_counts(spark, tables_dir))
