"""Jobs over the catalogue metadata export (every field read as text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.functions import casts as C
from marquee.operators import merge as MG
from marquee.operators import profile as PR
from marquee.operators import tables as TB
from marquee.plans import films as FM

ADULT_KEEP = "False"
FLAG_VALUES = ("True", "False")

# Columns that must convert cleanly in kept rows, with their conversions.
_REQUIRED = {
    "budget": C.integer_to_bigint,
    "id": C.whole_number_to_bigint,
    "popularity": C.lenient_double,
    "release_date": C.iso_date,
}


def non_adult(metadata: DataFrame) -> DataFrame:
    """Rows flagged exactly 'False' as adult, without the flag.

    Corrupt rows (whose fields are shifted) and unflagged rows go too.
    """
    return TB.filter_flag(metadata, "adult", ADULT_KEEP)


def bad_row_check() -> Column:
    """Null for a clean row; raises (lazily, at evaluation) for a bad one."""
    bad = F.lit(False)
    for c, convert in _REQUIRED.items():
        bad = bad | C.does_not_convert(F.col(c), convert)
    bad = bad | F.col("budget").isNull()
    msg = F.concat(F.lit("metadata row does not convert: id="), F.coalesce(F.col("id"), F.lit("null")),
                   F.lit(" budget="), F.coalesce(F.col("budget"), F.lit("null")),
                   F.lit(" popularity="), F.coalesce(F.col("popularity"), F.lit("null")),
                   F.lit(" release_date="), F.coalesce(F.col("release_date"), F.lit("null")))
    return F.when(bad, F.raise_error(msg))


def typed_metadata(kept: DataFrame, strict: bool = True) -> DataFrame:
    """Convert the kept metadata rows' text fields to numbers, dates and a boolean.

    With ``strict`` a kept row whose budget is null or not an integer, or
    whose id, popularity or release date is present but does not convert,
    fails the job.  The check is a filter evaluated with the scan (one
    pass), not a separate job; a filter is never pruned away by Catalyst.
    """
    if strict:
        kept = kept.where(bad_row_check().isNull())
    return kept.select(
        "belongs_to_collection",
        C.integer_to_bigint(F.col("budget")).alias("budget"),
        "genres", "homepage",
        C.whole_number_to_bigint(F.col("id")).alias("id"),
        "imdb_id", "original_language", "original_title", "overview",
        C.lenient_double(F.col("popularity")).alias("popularity"),
        "poster_path", "production_companies", "production_countries",
        C.iso_date(F.col("release_date")).alias("release_date"),
        C.lenient_double(F.col("revenue")).alias("revenue"),
        C.lenient_double(F.col("runtime")).alias("runtime"),
        "spoken_languages", "status", "tagline", "title",
        C.flag_to_boolean(F.col("video")).alias("video"),
        C.lenient_double(F.col("vote_average")).alias("vote_average"),
        C.number_to_bigint(F.col("vote_count")).alias("vote_count"),
    )


def clean(metadata: DataFrame, strict: bool = True) -> DataFrame:
    """Non-adult metadata rows with typed columns; no deduplication."""
    return typed_metadata(non_adult(metadata), strict)


def cast_report(kept: DataFrame) -> DataFrame:
    """Per checked column, values that do not convert and nulls, in one pass."""
    aggs = []
    for c, convert in _REQUIRED.items():
        aggs += [F.count_if(C.does_not_convert(F.col(c), convert)).alias(f"{c}__bad"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__null")]
    wide = kept.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__bad`, `{c}__null`" for c in _REQUIRED)
    return wide.select(F.expr(f"stack({len(_REQUIRED)}, {stack}) as (column_name, bad_values, null_values)")).select(
        "column_name", F.col("bad_values").cast("bigint"), F.col("null_values").cast("bigint"))


class CastsFailed(ValueError):
    """Required metadata values do not convert; ``report`` holds the rows of ``cast_report``."""

    def __init__(self, report: list[Row]):
        super().__init__("metadata casts failed: " + ", ".join(
            f"{r.column_name} {r.bad_values} bad, {r.null_values} null" for r in report))
        self.report = report


# ---------------------------------------------------------------------------
# Jobs


def clean_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-adult metadata rows converted to typed columns; fails on bad required values."""
    return clean(FM.read_metadata(spark, tables_dir))


def filter_adult_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged exactly as non-adult, without the flag."""
    return non_adult(FM.read_metadata(spark, tables_dir))


def video_flag_to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video flag as a boolean that is true only for the exact text 'True'."""
    md = FM.read_metadata(spark, tables_dir)
    return md.select("id", F.col("video").alias("video_raw"), C.flag_to_boolean(F.col("video")).alias("video"))


def validate_metadata_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report bad and null values of required columns; fail when any is bad.

    The report has four rows, computed once and checked; they are returned
    without scanning again, or carried by the ``CastsFailed`` error.
    """
    report = cast_report(non_adult(FM.read_metadata(spark, tables_dir)))
    collected = report.collect()
    if any(r.bad_values or (r.column_name == "budget" and r.null_values) for r in collected):
        raise CastsFailed(collected)
    return spark.createDataFrame(collected, report.schema)


def metadata_flag_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose adult or video flag is not exactly 'True' or 'False'."""
    md = FM.read_metadata(spark, tables_dir)
    bad_adult = MG.outside_domain(F.col("adult"), FLAG_VALUES)
    bad_video = MG.outside_domain(F.col("video"), FLAG_VALUES)
    which = (F.when(bad_adult & bad_video, F.lit("both"))
             .when(bad_adult, F.lit("adult")).otherwise(F.lit("video")))
    return md.where(bad_adult | bad_video).select("id", "adult", "video", which.alias("bad_column"))


def metadata_flag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each adult and video flag value, nulls kept."""
    md = FM.read_metadata(spark, tables_dir)
    pairs = md.select(F.explode(F.array(
        F.struct(F.lit("adult").alias("column_name"), F.col("adult").alias("value")),
        F.struct(F.lit("video").alias("column_name"), F.col("video").alias("value")))).alias("e"))
    return PR.value_counts(pairs, ["e.column_name", "e.value"])


def metadata_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-null counts for every metadata column, in one pass."""
    return PR.null_profile(FM.read_metadata(spark, tables_dir))


def metadata_repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed more than once among non-adult rows, with how many distinct full rows.

    Distinct full rows come from grouping on (id, whole row), where nulls
    compare equal: two aggregates with map-side combining, so a hot id never
    gathers its rows in one place.
    """
    kept = non_adult(FM.read_metadata(spark, tables_dir)).where(F.col("id").isNotNull())
    row_key = F.struct(*[F.col(f"`{c}`") for c in kept.columns])
    per_row = kept.groupBy("id", row_key.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("id").agg(F.sum("_n").cast("bigint").alias("rows"),
                                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("rows") > 1))
