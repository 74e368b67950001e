"""Reconciling the two film sources and attaching rating counts.

The join key is the seven-digit film id; a null id matches a null id, and a
repeated metadata id repeats the film.  Metadata wins for title, release
date, language and production companies; runtime, budget and revenue take
the metadata value unless it is 0 ("unknown"), then the infobox value.

Rating counts are aggregated before the join (one row per film, map-side
combined), so the large log never meets the movie table row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import casts as C
from marquee.operators import merge as MG
from marquee.operators import profile as PR
from marquee.operators import records as R
from marquee.operators import tables as TB
from marquee.plans import films as FM
from marquee.plans import infobox as IB
from marquee.plans import metadata as MD
from marquee.plans import ratings as RT

_INFOBOX_SIDE = ["rec_pos", "imdb_id", "url", "title", "imdb_link", "box_office", "budget",
                 "release_date", "running_time", "country", "distributor", "producers", "director",
                 "starring", "cinematography", "editors", "writers", "composers", "based_on"]


def join_films(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join of cleaned films and cleaned metadata on ``imdb_id``.

    Only ``title``, ``budget`` and ``release_date`` clash; they take the
    suffixes ``_wiki`` (infobox) and ``_kaggle`` (metadata).
    """
    side = films.select(*_INFOBOX_SIDE, *[c for c in films.columns if c.startswith("language")])
    return MG.join_sources(side, metadata, "imdb_id", ("_wiki", "_kaggle"), null_keys_match=True)


def reconcile(joined: DataFrame) -> DataFrame:
    """Resolve competing fields of joined rows into the 31-column movies table."""
    fill = MG.fill_from_fallback
    return joined.select(
        "imdb_id",
        F.col("id").alias("kaggle_id"),
        F.col("title_kaggle").alias("title"),
        "original_title", "tagline", "belongs_to_collection",
        F.col("url").alias("wikipedia_url"),
        "imdb_link",
        fill(F.col("runtime"), F.col("running_time")).alias("runtime"),
        fill(F.col("budget_kaggle").cast("double"), F.col("budget_wiki")).alias("budget"),
        fill(F.col("revenue"), F.col("box_office")).alias("revenue"),
        F.col("release_date_kaggle").alias("release_date"),
        "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
        "spoken_languages", "country", "production_companies", "production_countries",
        "distributor", "producers", "director", "starring", "cinematography", "editors",
        "writers", "composers", "based_on",
    )


def conflict(joined: DataFrame):
    return MG.conflict_rule(F.col("release_date_wiki"), F.col("release_date_kaggle"),
                            FM.CONFLICT_RECENT_AFTER, FM.CONFLICT_OLD_BEFORE)


def with_rating_counts(movies: DataFrame, ratings: DataFrame, movie_key: str = "kaggle_id",
                       rating_key: str = "movieId") -> DataFrame:
    """Every movie with one bigint count column per half-star value; unrated films get 0.

    ``rating_key`` of the ratings names the film by its ``movie_key``.
    """
    keyed = ratings.select("userId", F.col(rating_key).alias("movieId"), "rating")
    return attach_counts(movies, RT.count_pivot(keyed, null_when_absent=False), movie_key)


def with_linked_rating_counts(movies: DataFrame, ratings: DataFrame, links: DataFrame, movie_key: str = "imdb_id",
                              rating_key: str = "movieId") -> DataFrame:
    """``with_rating_counts`` for a log that numbers films in its own way.

    ``links`` ties the log's ``rating_key`` to the movies' ``movie_key``.  The
    log is reduced to one row per number before it meets the links; several
    numbers of one film add up, and a number linked to several films counts
    for each.  Null keys link to nothing.
    """
    keyed = ratings.select("userId", F.col(rating_key).alias("movieId"), "rating")
    pairs = (links.select(F.col(rating_key).alias("movieId"), F.col(movie_key).alias("_film"))
             .where("movieId is not null and _film is not null").distinct())
    counts = (RT.count_pivot(keyed, null_when_absent=False).join(pairs, "movieId").groupBy("_film")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in RT.rating_count_columns()]))
    return attach_counts(movies, counts.withColumnRenamed("_film", "movieId"), movie_key)


def attach_counts(movies: DataFrame, counts: DataFrame, movie_key: str = "kaggle_id") -> DataFrame:
    """Join the count columns of ``rating_count_columns``, one row per ``movieId``, to the movies."""
    cols = RT.rating_count_columns()
    joined = movies.join(counts, movies[movie_key] == counts["movieId"], "left").drop(counts["movieId"])
    return TB.fill_zero(joined, cols).select(*movies.columns, *cols)


# ---------------------------------------------------------------------------
# Building blocks read from a tables folder


def _joined_sources(spark: SparkSession, tables_dir: str, with_language: bool = False) -> DataFrame:
    films = IB.clean_films(FM.read_infobox(spark, tables_dir), with_language_values=with_language)
    return join_films(films, MD.clean_metadata(spark, tables_dir))


# ---------------------------------------------------------------------------
# Jobs


def reconcile_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column movies table from both sources."""
    return reconcile(_joined_sources(spark, tables_dir))


def reconcile_movies_without_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled movies minus bad cross-source matches (recent infobox date, very old metadata date)."""
    joined = _joined_sources(spark, tables_dir)
    return reconcile(MG.drop_conflicts(joined, conflict(joined)))


def movies_with_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reconciled film with its per-value rating counts (the flagship table)."""
    return with_rating_counts(reconcile_movies(spark, tables_dir), FM.read_ratings(spark, tables_dir))


def unmatched_infobox_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned infobox films with no metadata row of the same id."""
    films = IB.clean_infobox_records(spark, tables_dir)
    ids = MD.clean_metadata(spark, tables_dir).select(F.col("imdb_id").alias("_id"))
    return (films.join(ids, films["imdb_id"].eqNullSafe(ids["_id"]), "left_anti")
            .select("rec_pos", "imdb_id", "title"))


def _rated_ids(ratings: DataFrame) -> DataFrame:
    """``_rated``: the ids of films with a counted rating."""
    return (ratings.where(F.col("movieId").isNotNull() & F.col("userId").isNotNull()
                          & F.col("rating").isin([float(v) for v in FM.RATING_VALUES]))
            .select(F.col("movieId").alias("_rated")).distinct())


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled films without a single counted rating.

    A film is rated when some rating row names it, a user and one of the
    half-star values (exactly the rows the count columns count).  The rated
    film ids are a distinct aggregate combined map-side; the movies then
    anti-join them, so no count columns are built.
    """
    rated = _rated_ids(FM.read_ratings(spark, tables_dir))
    movies = reconcile_movies(spark, tables_dir)
    return (movies.join(rated, movies["kaggle_id"] == rated["_rated"], "left_anti")
            .select("imdb_id", "kaggle_id", "title"))


def title_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined films whose two titles differ, flagging blank metadata titles."""
    j = _joined_sources(spark, tables_dir)
    return (j.where(MG.differs(F.col("title_wiki"), F.col("title_kaggle")))
            .select("imdb_id", "title_wiki", "title_kaggle",
                    (F.col("title_kaggle").isNull() | (F.col("title_kaggle") == "")).alias("kaggle_blank")))


def release_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows whose infobox date is recent while the metadata date is very old."""
    j = _joined_sources(spark, tables_dir)
    return (j.where(F.coalesce(conflict(j), F.lit(False)))
            .select("imdb_id", "title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle"))


def compare_runtime_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D counts of infobox vs metadata running times in 10-minute bins."""
    j = _joined_sources(spark, tables_dir)
    return PR.compare_bins(j, F.col("running_time"), F.col("runtime"), 10.0)


def compare_budget_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D counts of infobox vs metadata budgets in 10-million-dollar bins."""
    j = _joined_sources(spark, tables_dir)
    return PR.compare_bins(j, F.col("budget_wiki"), F.col("budget_kaggle").cast("double"), 1e7)


def compare_revenue_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D counts of box office vs revenue, overall and below one billion dollars."""
    j = _joined_sources(spark, tables_dir)
    flags = F.explode(F.array(F.lit(False), F.when(F.col("box_office") < F.lit(1e9), F.lit(True))))
    tagged = j.select("box_office", "revenue", flags.alias("below_billion")).where(F.col("below_billion").isNotNull())
    x = F.coalesce(F.col("box_office"), F.lit(0.0))
    y = F.coalesce(F.col("revenue"), F.lit(0.0))
    return (tagged.select("below_billion", F.floor(x / F.lit(1e7)).cast("bigint").alias("x_bin"),
                          F.floor(y / F.lit(1e7)).cast("bigint").alias("y_bin"))
            .groupBy("below_billion", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows")))


def compare_release_date_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-by-year counts of infobox vs metadata release dates where both are known."""
    j = _joined_sources(spark, tables_dir)
    return (j.where(F.col("release_date_wiki").isNotNull() & F.col("release_date_kaggle").isNotNull())
            .select(F.year("release_date_wiki").alias("year_wiki"), F.year("release_date_kaggle").alias("year_kaggle"))
            .groupBy("year_wiki", "year_kaggle").agg(F.count(F.lit(1)).alias("rows")))


def infobox_language_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of the infobox language value among joined films; lists count as whole values."""
    j = _joined_sources(spark, tables_dir, with_language=True)
    return PR.value_counts(j, [F.col("language_text").alias("language"), "language_list"])


def constant_movie_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which reconciled movie columns hold a single value (null counting as one)."""
    return PR.constant_columns(reconcile_movies(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count at each stage of the catalogue job.

    Records and metadata rows are counted side by side per film id in one
    aggregate.  A film id with film records gives one movie per clean
    metadata row, so the counts of the join follow without joining.
    """
    records = IB.with_imdb_id(FM.read_infobox(spark, tables_dir)).select(
        "imdb_id", F.lit(1).alias("infobox_raw"),
        R.key_filter(FM.FILM_ANY_KEYS, FM.FILM_ALL_KEYS, FM.FILM_NONE_KEYS).cast("int").alias("film_records"))
    clean = F.when(F.col("adult") == MD.ADULT_KEEP, MD.bad_row_check().isNull()).otherwise(False)
    listed = FM.read_metadata(spark, tables_dir).select(
        "imdb_id", C.whole_number_to_bigint(F.col("id")).alias("_id"), F.lit(1).alias("metadata_raw"),
        clean.cast("int").alias("metadata_clean"))
    listed = listed.join(_rated_ids(FM.read_ratings(spark, tables_dir)), F.col("_id") == F.col("_rated"), "left")
    listed = listed.select("imdb_id", "metadata_raw", "metadata_clean",
                           F.when(F.col("_rated").isNull(), F.col("metadata_clean")).alias("_unrated"))
    per_film = (records.unionByName(listed, allowMissingColumns=True).groupBy("imdb_id")
                .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
                    "infobox_raw", "film_records", "metadata_raw", "metadata_clean", "_unrated")]))
    film = (F.col("film_records") > 0).cast("int")
    stages = {"infobox_raw": F.col("infobox_raw"), "film_records": F.col("film_records"), "infobox_deduped": film,
              "metadata_raw": F.col("metadata_raw"), "metadata_clean": F.col("metadata_clean"),
              "movies": film * F.col("metadata_clean"), "movies_unrated": film * F.col("_unrated")}
    totals = per_film.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(stage) for stage, n in stages.items()])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("row_count")) for stage in stages])).alias("s"))
    return rows.select("s.*").unionByName(TB.row_counts({"ratings_raw": FM.read_ratings(spark, tables_dir)}))


def rating_summary(rated: DataFrame) -> DataFrame:
    """Per film row: number of counted ratings and their mean, from the count columns.

    The mean is the count-weighted average of the half-star values; films
    without ratings get 0 ratings and a null mean.
    """
    cols = RT.rating_count_columns()
    total = sum((F.col(c) for c in cols), F.lit(0))
    weighted = sum((F.col(c) * F.lit(v) for c, v in zip(cols, FM.RATING_VALUES)), F.lit(0.0))
    return rated.select("imdb_id", "kaggle_id", "title", total.cast("bigint").alias("ratings"),
                        F.when(total > 0, weighted / total).alias("mean_rating"))


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reconciled film with its counted ratings and mean rating."""
    return rating_summary(movies_with_rating_counts(spark, tables_dir))


# Competing numeric fields: (output name, metadata column, infobox column).
FILLED_FIELDS = (("runtime", "runtime", "running_time"),
                 ("budget", "budget_kaggle", "budget_wiki"),
                 ("revenue", "revenue", "box_office"))


def fill_sources(joined: DataFrame) -> DataFrame:
    """Per competing field, how many joined rows took each source.

    ``source`` is 'metadata' (a non-zero metadata value), 'infobox' (metadata
    0 and an infobox value), or 'none' (metadata null, or 0 with no infobox
    value), following the reconciliation rule.
    """
    def source(primary: str, fallback: str):
        p, f = F.col(primary).cast("double"), F.col(fallback)
        return (F.when(p.isNull(), F.lit("none"))
                .when(p == 0, F.when(f.isNull(), F.lit("none")).otherwise(F.lit("infobox")))
                .otherwise(F.lit("metadata")))
    tagged = joined.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), source(primary, fallback).alias("source"))
        for name, primary, fallback in FILLED_FIELDS])).alias("e"))
    return PR.value_counts(tagged, ["e.field", "e.source"])


def reconcile_fill_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often runtime, budget and revenue come from each source in the movies table."""
    return fill_sources(_joined_sources(spark, tables_dir))
