"""Films by genre, collection, company, country and language.

The catalogue keeps these as text in Python's notation, so a film cannot be
looked up by them.  ``movie_attributes`` reads the texts into one narrow table;
the genre report aggregates films by genre and release year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import dictionary_entries
from marquee.plans import movies as MV
from marquee.sources import tables as TS

#: Columns of the movies table that hold lists as text, and the key of an entry's code in each.
ATTRIBUTE_CODES = {"genres": "id", "belongs_to_collection": "id", "production_companies": "id",
                   "production_countries": "iso_3166_1", "spoken_languages": "iso_639_1"}


def movie_attributes(movies: DataFrame) -> DataFrame:
    """``(kaggle_id, attribute, code, name)``: one row per film and different entry.

    Null and blank texts and empty lists give no row.  A text that cannot be
    read gives one row with null code and name, so it can be found and mended.
    """
    unread = F.array(F.struct(F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("name")))

    def entries(column: str, code: str):
        read = F.transform(dictionary_entries(F.col(column), [code, "name"]),
                           lambda e: F.struct(e[code].alias("code"), e["name"].alias("name")))
        given = F.col(column).rlike(r"(?U)\S")
        return F.struct(F.lit(column).alias("attribute"), F.when(given, F.coalesce(read, unread)).alias("entries"))

    texts = movies.where("kaggle_id is not null").select("kaggle_id", *ATTRIBUTE_CODES).distinct()
    lists = texts.select("kaggle_id", F.explode(F.array(*[entries(c, code) for c, code in ATTRIBUTE_CODES.items()]))
                         .alias("a")).select("kaggle_id", "a.attribute", F.explode("a.entries").alias("e"))
    return lists.select("kaggle_id", "attribute", "e.code", "e.name").distinct()


def genre_years(movies: DataFrame) -> DataFrame:
    """Films, summed budget and revenue and profitable films by genre and release year.

    Films are first reduced to one row per genre and year, taking the largest
    budget and revenue of repeated rows, so that each counts once.
    """
    genres = F.array_distinct(F.filter(F.transform(dictionary_entries(F.col("genres"), ["name"]), lambda e: e["name"]),
                                       lambda name: name.isNotNull()))
    films = (movies.where("kaggle_id is not null")
             .select("kaggle_id", F.year("release_date").alias("release_year"), "budget", "revenue",
                     F.explode_outer(genres).alias("genre"))
             .groupBy("genre", "release_year", "kaggle_id")
             .agg(F.max("budget").alias("budget"), F.max("revenue").alias("revenue")))
    return films.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("films"), F.sum("budget").alias("budget"), F.sum("revenue").alias("revenue"),
        F.count_if(F.col("revenue") > F.col("budget")).alias("profitable"))


def genre_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, budgets, revenue and profitable films by genre and release year."""
    return genre_years(MV.reconcile_movies(spark, tables_dir))


def load_movie_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace table ``movie_attributes`` with the films' genres, collections, companies, countries and languages."""
    store = TS.run_store(spark, "movie_attributes")
    TS.replace(movie_attributes(MV.reconcile_movies(spark, tables_dir)), store, "movie_attributes")
    return TS.read(spark, store, "movie_attributes")
