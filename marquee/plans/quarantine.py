"""Loading files that hold damaged lines.

Each source is parsed once into a staging table in which damaged lines keep
their text.  Only then is it decided what happens: by default one damaged line
fails the load before any table is touched; on request sound rows go to the
source's table and damaged lines to table ``quarantined_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.plans import films as FM
from marquee.session import fresh_folder
from marquee.sources import csv as CSV
from marquee.sources import records as REC
from marquee.sources import tables as TS

QUARANTINE = "quarantined_lines"
_RAW = "_damaged_line"


class DamagedLines(ValueError):
    """Input files hold damaged lines; ``counts`` gives their number by source."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"damaged lines: {counts}; nothing was loaded")
        self.counts = counts


def sift_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines as ``(rec_pos, record)`` texts; a line that is no JSON object is kept in ``_damaged_line``."""
    lines = REC.numbered_lines(spark.read.option("lineSep", "\n").text(path))
    sound = lines.withColumn("_sound", REC.is_record(F.col("value")))
    return sound.select("rec_pos", F.when(F.col("_sound"), F.col("value")).alias("record"),
                        F.when(~F.col("_sound"), F.col("value")).alias(_RAW))


def sift_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV with its types; a line with a field that is no such number is kept in ``_damaged_line``."""
    return CSV.read_csv_typed(spark, path, FM.RATINGS_SCHEMA, damaged_line=_RAW)


def load_sifted(sources: dict[str, tuple[str, DataFrame]], store: TS.TableStore, set_aside: bool = False,
                batch_rows: int = 1_000_000) -> DataFrame:
    """Append each source's sound rows to its table and its damaged lines to ``quarantined_lines``.

    ``sources`` maps a source's name to its table and its sifted rows.  Returns
    this run's damaged lines as ``(source, raw)``.  Unless they may be set aside, any of
    them raises ``DamagedLines`` before a table is written.
    """
    staged, counts = {}, {}
    for source, (_, rows) in sources.items():
        spark, folder, seen = rows.sparkSession, fresh_folder(rows.sparkSession, "sifted"), Observation()
        rows.observe(seen, F.count(_RAW).alias("damaged")).write.parquet(folder)
        staged[source], counts[source] = spark.read.schema(rows.schema).parquet(folder), seen.get["damaged"]
    if any(counts.values()) and not set_aside:
        raise DamagedLines(counts)
    damaged = None
    for source, (table, _) in sources.items():
        TS.append(staged[source].where(F.col(_RAW).isNull()).drop(_RAW), store, table, batch_rows)
        lines = staged[source].where(F.col(_RAW).isNotNull()).select(F.lit(source).alias("source"), F.col(_RAW).alias("raw"))
        damaged = lines if damaged is None else damaged.unionByName(lines)
    TS.append(damaged, store, QUARANTINE, batch_rows)
    return damaged


def load_with_quarantine(spark: SparkSession, infobox_path: str, ratings_path: str, store: TS.TableStore,
                         set_aside: bool = False) -> DataFrame:
    """Load infobox JSON Lines into ``infobox_records`` and the ratings CSV into ``ratings`` (see ``load_sifted``)."""
    return load_sifted({"infobox": ("infobox_records", sift_records(spark, infobox_path)),
                        "ratings": ("ratings", sift_ratings(spark, ratings_path))}, store, set_aside)
