"""Film-catalogue vocabulary: table names, record keys and output columns.

Everything specific to the film catalogue lives here; the operators it feeds
know nothing about films.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.records import parse_records

INFOBOX_TABLE = "film_infobox"
METADATA_TABLE = "film_metadata"
RATINGS_TABLE = "film_ratings"

# A record describes a film when it has one of the director keys, has the
# link key, and has no episode-count key.
FILM_ANY_KEYS = ("Director", "Directed by")
FILM_ALL_KEYS = ("imdb_link",)
FILM_NONE_KEYS = ("No. of episodes",)

# Alternate-title keys that are folded into one map, in the order given.
ALT_TITLE_KEYS = ("Also known as", "Arabic", "Cantonese", "Chinese", "French",
                  "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
                  "Mandarin", "McCune-Reischauer", "Original title", "Polish",
                  "Revised Romanization", "Romanized", "Russian",
                  "Simplified", "Traditional", "Yiddish")

# Synonymous keys: canonical key -> source keys, highest priority first, the
# canonical key itself last.  The first present key wins, even holding null.
SYNONYMS = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by",
                  "Adaptation by", "Writer(s)"),
    "Release date": ("Released", "Release Date", "Original release", "Release date"),
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Producer(s)": ("Producer", "Produced by", "Producer(s)"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies ",
                              "Production company(s)"),
    "Country": ("Country of origin", "Country"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Running time": ("Length", "Running time"),
}

# Output name of each canonical key in the merged-key table.
SYNONYM_COLUMNS = {
    "writers": "Writer(s)", "release_date": "Release date", "composers": "Composer(s)",
    "producers": "Producer(s)", "production_companies": "Production company(s)",
    "country": "Country", "director": "Director", "distributor": "Distributor",
    "editors": "Editor(s)", "running_time": "Running time",
}

# List-valued columns of a cleaned film record and the key each comes from.
CREDIT_COLUMNS = {
    "director": "Director", "writers": "Writer(s)", "producers": "Producer(s)",
    "composers": "Composer(s)", "editors": "Editor(s)", "distributor": "Distributor",
    "country": "Country", "language": "Language", "starring": "Starring",
    "cinematography": "Cinematography", "based_on": "Based on",
    "production_companies": "Production company(s)",
}

# Free-text fields and their raw column names.
RAW_TEXT_COLUMNS = {
    "url": "url", "title": "title", "imdb_link": "imdb_link",
    "box_office_raw": "Box office", "budget_raw": "Budget",
    "release_date_raw": "Release date", "running_time_raw": "Running time",
}

# The half-star rating values, ascending.
RATING_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
RATING_PREFIX = "rating_"

# Metadata columns in file order.
METADATA_COLUMNS = ("adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
                    "imdb_id", "original_language", "original_title", "overview",
                    "popularity", "poster_path", "production_companies",
                    "production_countries", "release_date", "revenue", "runtime",
                    "spoken_languages", "status", "tagline", "title", "video",
                    "vote_average", "vote_count")

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# The reconciled movies table, in order.
MOVIE_COLUMNS = ("imdb_id", "kaggle_id", "title", "original_title", "tagline",
                 "belongs_to_collection", "wikipedia_url", "imdb_link", "runtime", "budget",
                 "revenue", "release_date", "popularity", "vote_average", "vote_count",
                 "genres", "original_language", "overview", "spoken_languages", "country",
                 "production_companies", "production_countries", "distributor", "producers",
                 "director", "starring", "cinematography", "editors", "writers", "composers",
                 "based_on")

# A joined row is a bad cross-source match when the infobox date is after the
# first date and the metadata date before the second (both strict).
CONFLICT_RECENT_AFTER = "1996-01-01"
CONFLICT_OLD_BEFORE = "1965-01-01"


INFOBOX_SCHEMA = T.StructType([T.StructField("rec_pos", T.LongType()),
                               T.StructField("record", T.StringType())])
METADATA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in METADATA_COLUMNS])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_infobox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The infobox records as ``(rec_pos, rec map<string, variant>)``."""
    return parse_records(read_infobox_text(spark, tables_dir))


def read_infobox_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The infobox table as stored: ``(rec_pos, record)`` JSON texts."""
    return spark.read.schema(INFOBOX_SCHEMA).parquet(table_path(tables_dir, INFOBOX_TABLE))


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue metadata, every column as text."""
    return spark.read.schema(METADATA_SCHEMA).parquet(table_path(tables_dir, METADATA_TABLE))


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings log."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(tables_dir, RATINGS_TABLE))
