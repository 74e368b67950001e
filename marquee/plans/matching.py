"""Matching infobox films to catalogue films by title and year, where no shared id links them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions import casts as C
from marquee.functions import variant as V
from marquee.operators import records as R
from marquee.plans import films as FM
from marquee.plans import infobox as IB
from marquee.plans import metadata as MD


def title_key(title: Column) -> Column:
    """A title in lower case with single spaces and none at its ends; null when nothing is left."""
    spaced = F.regexp_replace(F.regexp_replace(F.lower(title), r"(?U)\s+", " "), "^ | $", "")
    return F.when(spaced != "", spaced)


def match_by_title(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """``(rec_pos, kaggle_id, title, candidates)`` for film records that the film id does not link.

    A record's title must equal a film's title or original title and its year
    the film's release year.  ``candidates`` counts the films a record matches;
    above 1 the match is ambiguous.  Records without a title or year, and films
    without a title, release date or whole-number id, match nothing.
    """
    listed = MD.non_adult(metadata)
    unlinked = (IB.with_imdb_id(R.filter_by_keys(records, FM.FILM_ANY_KEYS, (), FM.FILM_NONE_KEYS))
                .join(listed.select("imdb_id").distinct(), "imdb_id", "left_anti"))
    wanted = unlinked.select("rec_pos", V.key_string("rec", "title").alias("title"),
                             C.whole_number_to_bigint(V.key_text("rec", "year")).alias("_year"))
    wanted = wanted.withColumn("_title", title_key(F.col("title")))
    films = (listed.select(C.whole_number_to_bigint(F.col("id")).alias("kaggle_id"),
                           F.year(C.iso_date(F.col("release_date"))).cast("bigint").alias("_year"),
                           F.explode(F.array(title_key(F.col("title")), title_key(F.col("original_title")))).alias("_title"))
             .where("kaggle_id is not null and _year is not null and _title is not null").distinct())
    matches = wanted.join(films, ["_title", "_year"]).select("rec_pos", "kaggle_id", "title")
    return matches.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("rec_pos")))


def match_unlinked_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infobox films that the id join loses, matched to the metadata by title and year."""
    return match_by_title(FM.read_infobox(spark, tables_dir), FM.read_metadata(spark, tables_dir))
