"""Streaming film-record filter: one current row per film id.

Records arrive in any order; the state store keeps, per film id (null ids
as one group), the record with the lowest source position seen so far, so
the published table always holds the earliest record per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import variant as V
from marquee.plans import films as FM
from marquee.plans import infobox as IB
from marquee.sources import tables as TS
from marquee.sources.records import parse_records
from marquee.streaming.common import newest_rows, parquet_stream, publish_changes, run_until_caught_up

RECORD_TEXT_SCHEMA = T.StructType([T.StructField("rec_pos", T.LongType()),
                                   T.StructField("record", T.StringType())])


def earliest_film_per_id(records: DataFrame) -> DataFrame:
    """Per film id, the lowest-position film record's ``(rec_pos, url, title)``."""
    films = IB.with_imdb_id(IB.film_records(records))
    slim = films.select("imdb_id", F.struct("rec_pos", V.key_string("rec", "url").alias("url"),
                                            V.key_string("rec", "title").alias("title")).alias("r"))
    return (slim.groupBy("imdb_id").agg(F.min("r").alias("r"))
            .select("imdb_id", "r.rec_pos", "r.url", "r.title"))


def stream_film_record_filter(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Film records streamed from the infobox table, one current row per film id."""
    raw = parquet_stream(spark, FM.table_path(tables_dir, FM.INFOBOX_TABLE), RECORD_TEXT_SCHEMA,
                         max_files_per_trigger)
    agg = earliest_film_per_id(parse_records(raw))
    store = TS.run_store(spark, "film_records")
    table = store.qualified("films")
    run_until_caught_up(publish_changes(agg, table, f"{store.location}/_checkpoint"))
    return newest_rows(spark.table(table), ["imdb_id"])
