"""Jobs over the scraped infobox records.

The cleaning chain is: keep film records, extract the film id, keep the first
record per id, fold alternate titles, merge synonymous keys, then widen to
typed columns with the free-text parsers.  Deduplication runs before the
per-record rewriting so that the map work touches only surviving records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions import text as TX
from marquee.functions import variant as V
from marquee.operators import profile as PR
from marquee.operators import records as R
from marquee.operators import tables as TB
from marquee.plans import films as FM
from marquee.sources import tables as TS
from marquee.sources.records import RECORD_MAP, settle

# ---------------------------------------------------------------------------
# DataFrame-level steps


def film_records(records: DataFrame) -> DataFrame:
    """Records that describe films (see ``films.FILM_*_KEYS``)."""
    return R.filter_by_keys(records, FM.FILM_ANY_KEYS, FM.FILM_ALL_KEYS, FM.FILM_NONE_KEYS)


def with_imdb_id(records: DataFrame) -> DataFrame:
    """Add ``imdb_link`` (the link when it is a string) and ``imdb_id``."""
    link = V.key_string("rec", "imdb_link")
    return records.withColumn("imdb_link", link).withColumn("imdb_id", TX.extract_imdb_id(F.col("imdb_link")))


def dedupe_films(records: DataFrame) -> DataFrame:
    """Film records with ``imdb_id``, one per id (null ids as one group), the
    first in source order."""
    return TB.keep_first(with_imdb_id(film_records(records)), ["imdb_id"], "rec_pos")


def fold_and_merge(records: DataFrame) -> DataFrame:
    """Fold alternate titles into ``alt_titles`` and merge synonymous keys."""
    return R.merge_synonyms(R.fold_keys(records, FM.ALT_TITLE_KEYS, "alt_titles"), FM.SYNONYMS)


def clean_films(records: DataFrame, with_language_values: bool = False, on_invalid: str = "null") -> DataFrame:
    """Raw records to one typed row per film id.

    A figure or date that is found but not valid ("$1.234.567", "February 31,
    1990") gives null, or fails the job with ``on_invalid="raise"``.

    Three projections: raw texts and lists, then the matched figures, then
    the typed values; each regex runs once per value.  With
    ``with_language_values`` two more columns keep the merged 'Language'
    value's form: ``language_text`` (a string) or ``language_list`` (a list).
    """
    merged = fold_and_merge(dedupe_films(records))
    texts = merged.select(
        "rec_pos", "imdb_id",
        V.key_string("rec", "url").alias("url"),
        V.key_string("rec", "title").alias("title"),
        "imdb_link",
        V.key_text("rec", "Box office").alias("_box"),
        V.key_text("rec", "Budget").alias("_budget"),
        V.key_text("rec", "Release date").alias("_released"),
        V.key_text("rec", "Running time").alias("_running"),
        *[V.key_text_list("rec", k).alias(name) for name, k in FM.CREDIT_COLUMNS.items()],
        *_language_forms(with_language_values),
    )
    matched = texts.select(
        "*",
        TX.box_office_match(F.col("_box")).alias("_box_m"),
        TX.budget_match(F.col("_budget")).alias("_budget_m"),
        TX.release_date_match(F.col("_released")).alias("_date_m"),
    )
    if on_invalid == "raise":
        matched = matched.where(_invalid_value_check().isNull())
    return matched.select(
        "rec_pos", "imdb_id", "url", "title", "imdb_link",
        TX.money_from_match(F.col("_box_m")).alias("box_office"),
        TX.money_from_match(F.col("_budget_m")).alias("budget"),
        TX.date_from_match(F.col("_date_m")).alias("release_date"),
        TX.duration_minutes(F.col("_running")).alias("running_time"),
        *FM.CREDIT_COLUMNS,
        *(["language_text", "language_list"] if with_language_values else []),
    )


def _invalid_value_check() -> Column:
    """Null for a row whose matched figures and date are valid; raises when one is not."""
    found = {"_box_m": TX.money_from_match, "_budget_m": TX.money_from_match, "_date_m": TX.date_from_match}
    bad = F.coalesce(*[F.when(F.col(c).isNotNull() & convert(F.col(c)).isNull(), F.col(c)) for c, convert in found.items()])
    return F.when(bad.isNotNull(), F.raise_error(F.concat(F.lit("invalid value in infobox record: "), bad)))


def value_report(records: DataFrame) -> DataFrame:
    """How the money and date texts of the film records convert: one row per field.

    ``texts`` counts the non-null texts; ``parsed`` those that give a value,
    ``unrecognised`` those in which no known format is found and ``invalid``
    those with a match that is no valid number or date.
    """
    merged = fold_and_merge(dedupe_films(records))
    fields = {"box_office": ("Box office", TX.box_office_match, TX.money_from_match),
              "budget": ("Budget", TX.budget_match, TX.money_from_match),
              "release_date": ("Release date", TX.release_date_match, TX.date_from_match)}
    texts = merged.select(*[V.key_text("rec", key).alias(name) for name, (key, _, _) in fields.items()])
    found = texts.select("*", *[match(F.col(name)).alias(f"{name}_m") for name, (_, match, _) in fields.items()])
    values = found.select("*", *[convert(F.col(f"{name}_m")).alias(f"{name}_v") for name, (_, _, convert) in fields.items()])

    def counts(name: str) -> dict[str, Column]:
        text, match, value = F.col(name), F.col(f"{name}_m"), F.col(f"{name}_v")
        return {"texts": F.count(text), "parsed": F.count(value),
                "unrecognised": F.count_if(text.isNotNull() & match.isNull()),
                "invalid": F.count_if(match.isNotNull() & value.isNull())}

    return PR.summarise_fields(values, {name: counts(name) for name in fields})


class InvalidValues(ValueError):
    """Money or date texts hold invalid values; ``report`` has the rows of ``value_report``."""

    def __init__(self, report: list[Row]):
        super().__init__("invalid infobox values: " + ", ".join(f"{r.field} {r.invalid} of {r.texts}" for r in report))
        self.report = report


def check_values(records: DataFrame, store: TS.TableStore, accept_invalid: bool = False) -> DataFrame:
    """Write ``value_report`` to table ``infobox_value_report``, then fail when a value is invalid.

    With ``accept_invalid`` invalid values are reported only.  Unrecognised
    texts never fail the job.  Returns the written report.
    """
    TS.replace(value_report(records), store, "infobox_value_report")
    report = TS.read(records.sparkSession, store, "infobox_value_report")
    rows = report.collect()
    if not accept_invalid and any(r.invalid for r in rows):
        raise InvalidValues(rows)
    return report


def _language_forms(wanted: bool) -> list:
    if not wanted:
        return []
    v = V.key_sql("rec", "Language")
    return [V.key_string("rec", "Language").alias("language_text"),
            F.expr(f"CASE WHEN startswith(schema_of_variant({v}), 'ARRAY') "
                   f"THEN try_variant_get({v}, '$', 'array<string>') END").alias("language_list")]


def merged_text(records: DataFrame, key: str) -> DataFrame:
    """Deduplicated film records with a non-null merged ``key``, as ``(rec_pos, value)``."""
    merged = fold_and_merge(dedupe_films(records))
    return (merged.select("rec_pos", V.key_text("rec", key).alias("value"))
            .where(F.col("value").isNotNull()))


# ---------------------------------------------------------------------------
# Jobs


def clean_infobox_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per distinct film id, with parsed money, dates, durations and credits."""
    return clean_films(FM.read_infobox(spark, tables_dir))


def filter_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that describe films, returned as stored."""
    raw = FM.read_infobox_text(spark, tables_dir)
    parsed = raw.select("rec_pos", "record", settle(F.from_json("record", RECORD_MAP)).alias("rec"))
    return film_records(parsed).select("rec_pos", "record")


def fold_alt_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's alternate titles as one map, plus the count of its other keys."""
    folded = R.fold_keys(FM.read_infobox(spark, tables_dir), FM.ALT_TITLE_KEYS, "alt_titles")
    return folded.select("rec_pos", "alt_titles",
                         F.when(F.col("rec").isNull(), F.lit(0)).otherwise(F.size("rec")).cast("int")
                         .alias("other_keys"))


def merge_synonym_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synonymous keys resolved onto ten canonical list-valued fields."""
    records = FM.read_infobox(spark, tables_dir)
    return records.select("rec_pos", *[
        F.expr(V.as_text_list_sql(R.pick_first_present_sql(FM.SYNONYMS[key]))).alias(name)
        for name, key in FM.SYNONYM_COLUMNS.items()])


def extract_imdb_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-digit film id from each record's link."""
    return with_imdb_id(FM.read_infobox(spark, tables_dir)).select("rec_pos", "imdb_link", "imdb_id")


def dedupe_infobox_by_imdb_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One film record per film id, the first in source order."""
    return dedupe_films(FM.read_infobox(spark, tables_dir)).select("imdb_id", "rec_pos")


# One entry per key of a record: its exact name and whether it holds a value.
_KEY_ENTRIES = ("transform(map_entries(rec), e -> named_struct('field', e.key, 'nn', "
                "CAST(NOT is_variant_null(e.value) AS INT)))")


def _field_counts(rows: DataFrame, entries: str) -> DataFrame:
    """``(field, non_null, total)`` over the fields in the array ``entries`` of each row.

    Each row adds a marker without a name, which counts the rows in the same
    pass.  The aggregate has one row per distinct field, so the final window
    over it is tiny whatever the row count.
    """
    marked = F.expr(f"concat(array(named_struct('field', CAST(NULL AS STRING), 'nn', 0)), "
                    f"coalesce({entries}, array()))")
    counts = (rows.select(F.explode(marked).alias("e")).select("e.field", "e.nn").groupBy("field")
              .agg(F.sum("nn").cast("bigint").alias("non_null"), F.count(F.lit(1)).alias("_rows")))
    total = F.max(F.when(F.col("field").isNull(), F.col("_rows"))).over(Window.partitionBy())
    return (counts.select("field", "non_null", F.coalesce(total, F.lit(0)).cast("bigint").alias("total"))
            .where(F.col("field").isNotNull()))


def sparse_field_report(rows: DataFrame, max_null_fraction: float = 0.9) -> DataFrame:
    """Per field, non-null count, total rows and whether the field is kept.

    ``rows`` holds ``(rec, alt_titles, imdb_id)``.  A field is kept when
    ``total - non_null < max_null_fraction * total``.  The derived fields
    take the place of a record key of the same name: ``imdb_id`` always,
    ``alt_titles`` in rows that have alternate titles.
    """
    entries = (f"concat(filter({_KEY_ENTRIES}, e -> e.field != 'imdb_id' "
               "AND (e.field != 'alt_titles' OR alt_titles IS NULL)), "
               "array(named_struct('field', 'imdb_id', 'nn', CAST(imdb_id IS NOT NULL AS INT))), "
               "CASE WHEN alt_titles IS NOT NULL THEN array(named_struct('field', 'alt_titles', 'nn', 1)) "
               "ELSE array() END)")
    return _field_counts(rows, entries).withColumn(
        "kept", (F.col("total") - F.col("non_null")) < F.lit(max_null_fraction) * F.col("total"))


def drop_sparse_infobox_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of the cleaned film records are kept by the 90%-null rule."""
    rows = fold_and_merge(dedupe_films(FM.read_infobox(spark, tables_dir)))
    return sparse_field_report(rows.select("rec", "alt_titles", "imdb_id"))


def _raw_field(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    records = FM.read_infobox(spark, tables_dir)
    return (records.select("rec_pos", V.key_text("rec", key).alias("raw"))
            .where(F.col("raw").isNotNull()))


def parse_box_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-office text of every record normalised to dollars."""
    raw = _raw_field(spark, tables_dir, "Box office").withColumn("_m", TX.box_office_match(F.col("raw")))
    return raw.select("rec_pos", F.col("raw").alias("box_office_raw"),
                      TX.money_from_match(F.col("_m")).alias("box_office"))


def parse_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget text of every record normalised to dollars."""
    raw = _raw_field(spark, tables_dir, "Budget").withColumn("_m", TX.budget_match(F.col("raw")))
    return raw.select("rec_pos", F.col("raw").alias("budget_raw"),
                      TX.money_from_match(F.col("_m")).alias("budget"))


def parse_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-date text of every record normalised to a calendar date."""
    raw = _raw_field(spark, tables_dir, "Release date").withColumn("_m", TX.release_date_match(F.col("raw")))
    return raw.select("rec_pos", F.col("raw").alias("release_date_raw"),
                      TX.date_from_match(F.col("_m")).alias("release_date"))


def parse_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time text of every record normalised to minutes."""
    raw = _raw_field(spark, tables_dir, "Running time")
    return raw.select("rec_pos", F.col("raw").alias("running_time_raw"),
                      TX.duration_minutes(F.col("raw")).alias("running_time"))


def scan_infobox_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record key, in object order, with the kind and text of its value."""
    keys = R.explode_keys(FM.read_infobox(spark, tables_dir))
    return keys.select("rec_pos", F.col("key_index").cast("int"), "key",
                       V.column_kind("value").alias("value_kind"),
                       V.column_scalar_text("value").alias("text_value"),
                       V.column_element_texts("value").alias("list_value"))


def widen_infobox_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per chosen key, lists flattened to text."""
    return R.widen(FM.read_infobox(spark, tables_dir), FM.RAW_TEXT_COLUMNS, how="text")


def infobox_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key with the kinds of value it holds and in how many records."""
    keys = R.explode_keys(FM.read_infobox(spark, tables_dir))
    return (keys.select("key", V.column_kind("value").alias("value_kind"))
            .groupBy("key", "value_kind").agg(F.count(F.lit(1)).alias("records")))


def infobox_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, records holding a non-null value and records missing it."""
    counts = _field_counts(FM.read_infobox(spark, tables_dir), _KEY_ENTRIES)
    return counts.select(F.col("field").alias("key"), "non_null",
                         (F.col("total") - F.col("non_null")).alias("nulls"))


def non_string_infobox_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that are neither strings nor JSON null: lists, numbers, objects."""
    keys = R.explode_keys(FM.read_infobox(spark, tables_dir))
    kinds = keys.select("rec_pos", "key", V.column_kind("value").alias("value_kind"),
                        V.json_text(F.col("value")).alias("value_json"))
    return kinds.where(~F.col("value_kind").isin("string", "null"))


def money_format_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many box-office and budget texts match each known money format."""
    records = FM.read_infobox(spark, tables_dir)
    merged = fold_and_merge(dedupe_films(records))
    values = merged.select(V.key_text("rec", "Box office").alias("box_office"), V.key_text("rec", "Budget").alias("budget"))
    return PR.pattern_coverage(values, ["box_office", "budget"],
                               {"form_one": TX.MONEY_COVERAGE_ONE, "form_two": TX.MONEY_COVERAGE_TWO})


def running_time_format_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many running-time texts are plain minutes, minutes-like, or neither."""
    values = merged_text(FM.read_infobox(spark, tables_dir), "Running time")
    only = F.col("value").rlike(r"(?iUd)^\d*\s*minutes$")
    prefix = F.col("value").rlike(r"(?iUd)^\d*\s*m")
    counts = values.agg(F.count_if(only).alias("minutes_only"), F.count_if(prefix).alias("minutes_prefix"),
                        F.count_if(~prefix).alias("neither"), F.count(F.lit(1)).alias("total"))
    return counts.select(F.expr(
        "stack(3, 'minutes_only', minutes_only, 'minutes_prefix', minutes_prefix, 'neither', neither) "
        "as (pattern, matches)"), "total").select(
        "pattern", F.col("matches").cast("bigint"), F.col("total").cast("bigint"))


def unparsed_money_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-office and budget texts that match neither money format, for review."""
    merged = fold_and_merge(dedupe_films(FM.read_infobox(spark, tables_dir)))
    values = merged.select("rec_pos", F.explode(F.array(
        F.struct(F.lit("box_office").alias("field"), V.key_text("rec", "Box office").alias("value")),
        F.struct(F.lit("budget").alias("field"),
                 TX.strip_citations(V.key_text("rec", "Budget")).alias("value")),
    )).alias("e")).select("rec_pos", "e.*").where(F.col("value").isNotNull())
    return values.where(~TX.matches_any(F.col("value"), [TX.MONEY_COVERAGE_ONE, TX.MONEY_COVERAGE_TWO]))


def unparsed_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time texts that do not start with a minutes figure."""
    values = merged_text(FM.read_infobox(spark, tables_dir), "Running time")
    return values.where(~F.col("value").rlike(r"(?iUd)^\d*\s*m"))


def validate_infobox_values(spark: SparkSession, tables_dir: str, accept_invalid: bool = False) -> DataFrame:
    """Report how money and date texts convert; fail on malformed amounts and impossible dates."""
    return check_values(FM.read_infobox(spark, tables_dir), TS.run_store(spark, "value_report"), accept_invalid)


def infobox_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How money and date texts convert, in a run that accepts invalid values."""
    return validate_infobox_values(spark, tables_dir, accept_invalid=True)


def infobox_record_slice(spark: SparkSession, tables_dir: str, start: int = 3600, n: int = 5,
                         descending: bool = False) -> DataFrame:
    """Raw records at source ranks ``start`` .. ``start + n - 1``."""
    return TB.slice_rows(FM.read_infobox_text(spark, tables_dir), "rec_pos", start, n, descending)


def sample_infobox_records(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct raw records, repeatable for a seed."""
    return TB.sample_rows(FM.read_infobox_text(spark, tables_dir), n, "rec_pos", seed)


def link_records(records: DataFrame) -> DataFrame:
    """``(rec_pos, group_id)``: records linked transitively by a shared film id or page address."""
    from marquee.operators.linkage import connected_components

    keyed = with_imdb_id(records).select(
        "rec_pos", "imdb_id", V.key_string("rec", "url").alias("url"))
    edges = keyed.select(F.col("rec_pos").alias("node"), F.explode(F.array(
        F.when(F.col("imdb_id").isNotNull(), F.concat(F.lit("id:"), F.col("imdb_id"))),
        F.when(F.col("url").isNotNull(), F.concat(F.lit("url:"), F.col("url"))))).alias("key"))
    comps = connected_components(keyed.select(F.col("rec_pos").alias("node")), edges)
    return comps.select(F.col("node").alias("rec_pos"), F.col("component").alias("group_id"))


def link_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group records describing the same film: shared film id or page address, transitively."""
    return link_records(FM.read_infobox(spark, tables_dir))
