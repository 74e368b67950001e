"""Table targets and the end-to-end load, as round trips through a catalog store."""

import tempfile
import uuid

import pytest

from marquee.plans import films as FM
from marquee.plans import loads as LD
from marquee.plans import movies as MV
from marquee.sources import csv as CSV
from marquee.sources import records as REC
from marquee.sources import tables as TS
from tests import plain


def store(spark):
    s = TS.catalog_store("t_" + uuid.uuid4().hex[:10], tempfile.mkdtemp(prefix="marquee-store-"))
    TS.prepare(spark, s)
    return s


def multiset(df):
    return plain.canon(df.collect(), df.columns)


def test_replace_twice_gives_same_table(spark, sf001):
    s = store(spark)
    movies = MV.reconcile_movies(spark, sf001)
    TS.replace(movies, s, "movies")
    TS.replace(movies, s, "movies")
    back = TS.read(spark, s, "movies")
    assert back.dtypes == movies.dtypes
    assert multiset(back) == multiset(movies)


def test_create_fails_without_writing_when_table_exists(spark, sf001):
    s = store(spark)
    small = spark.createDataFrame([(1,)], "a int")
    TS.create(small, s, "movies")
    with pytest.raises(Exception):
        TS.create(MV.reconcile_movies(spark, sf001), s, "movies")
    assert [r[0] for r in TS.read(spark, s, "movies").collect()] == [1]


def test_truncate_keeps_definition_and_reload_is_idempotent(spark, sf001):
    s = store(spark)
    ratings = FM.read_ratings(spark, sf001)
    LD.reload_ratings(ratings, s, batch_rows=50_000)
    LD.reload_ratings(ratings, s, batch_rows=50_000)
    back = TS.read(spark, s, "ratings")
    assert back.dtypes == ratings.dtypes
    assert back.count() == ratings.count()
    assert multiset(back.groupBy(*back.columns).count()) == multiset(ratings.groupBy(*ratings.columns).count())


def test_append_keeps_existing_rows(spark, sf001):
    s = store(spark)
    ratings = FM.read_ratings(spark, sf001)
    TS.create(ratings, s, "ratings")
    TS.append(ratings, s, "ratings", batch_rows=50_000)
    assert TS.read(spark, s, "ratings").count() == 2 * ratings.count()


def test_batches_are_bounded_in_written_files(spark, sf001):
    from pyspark.sql import functions as F
    s = store(spark)
    ratings = FM.read_ratings(spark, sf001).coalesce(1)
    TS.append(ratings, s, "ratings", batch_rows=20_000)      # creates the table
    TS.append(ratings, s, "ratings", batch_rows=20_000)      # appends to it
    per_file = TS.read(spark, s, "ratings").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 20_000
    assert sum(r["count"] for r in per_file) == 2 * ratings.count()


def test_csv_round_trip_keeps_quotes_commas_and_line_breaks(spark, sf001):
    folder = tempfile.mkdtemp(prefix="marquee-csv-") + "/metadata"
    md = FM.read_metadata(spark, sf001).select(*FM.METADATA_COLUMNS)
    CSV.write_csv(md, folder, single_file=True)
    back = CSV.read_csv_text(spark, folder)
    assert back.columns == list(FM.METADATA_COLUMNS)
    assert multiset(back) == multiset(md.replace("", None))


def test_csv_files_hold_a_bounded_number_of_rows(spark, sf001):
    from pyspark.sql import functions as F
    folder = tempfile.mkdtemp(prefix="marquee-csv-") + "/metadata"
    md = FM.read_metadata(spark, sf001).select(*FM.METADATA_COLUMNS).coalesce(1)
    CSV.write_csv(md, folder, file_rows=100)
    back = CSV.read_csv_text(spark, folder)
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) <= 100
    assert multiset(back) == multiset(md.replace("", None))


def test_json_lines_keep_source_order(spark, sf001):
    folder = tempfile.mkdtemp(prefix="marquee-json-") + "/records"
    raw = FM.read_infobox_text(spark, sf001)
    raw.repartitionByRange(3, "rec_pos").sortWithinPartitions("rec_pos").select("record").write.text(folder)
    back = REC.read_json_lines(spark, folder).orderBy("rec_pos").collect()
    want = [p for p, _ in plain.records(sf001)]
    assert [r["rec_pos"] for r in back] == list(range(len(want)))
    texts = [r["record"] for r in REC.record_texts(spark.createDataFrame(back)).orderBy("rec_pos").collect()]
    originals = [r["record"] for r in raw.orderBy("rec_pos").collect()]
    import json
    assert [json.loads(t) for t in texts] == [json.loads(t) for t in originals]


def test_load_catalog_twice_reports_same_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="marquee-load-")
    raw = FM.read_infobox_text(spark, sf001)
    raw.repartitionByRange(2, "rec_pos").sortWithinPartitions("rec_pos").select("record").write.text(f"{folder}/i")
    CSV.write_csv(FM.read_metadata(spark, sf001).select(*FM.METADATA_COLUMNS), f"{folder}/m", single_file=True)
    CSV.write_csv(FM.read_ratings(spark, sf001), f"{folder}/r")
    s = store(spark)
    first = {r["table_name"]: r for r in LD.load_catalog_files(spark, f"{folder}/i", f"{folder}/m", f"{folder}/r", s).collect()}
    second = {r["table_name"]: r for r in LD.load_catalog_files(spark, f"{folder}/i", f"{folder}/m", f"{folder}/r", s).collect()}
    n_movies = len(plain.reconcile(sf001))
    n_ratings = len(plain.table(sf001, "film_ratings"))
    for audit in (first, second):
        assert audit["movies"]["rows_loaded"] == n_movies and audit["movies"]["status"] == "ok"
        assert audit["ratings"]["rows_loaded"] == n_ratings and audit["ratings"]["status"] == "ok"
    assert TS.read(spark, s, "movies").count() == n_movies
    assert TS.read(spark, s, "ratings").count() == n_ratings
    assert TS.read(spark, s, "load_audit").count() == 4


def test_failed_load_is_recorded_then_raised(spark, odd):
    s = store(spark)
    with pytest.raises(TS.LoadFailed) as info:
        LD.load_catalog(REC.read_record_table(spark, f"{odd}/film_infobox.parquet"),
                        FM.read_metadata(spark, odd), FM.read_ratings(spark, odd), s)
    assert info.value.audit[0]["status"] == "failed"
    audit = TS.read(spark, s, "load_audit").collect()
    assert audit[0]["table_name"] == "movies" and audit[0]["status"] == "failed" and audit[0]["error_class"]


def test_json_array_files_keep_order_across_files(spark):
    folder = tempfile.mkdtemp(prefix="marquee-arrays-")
    # Made-up records split over two array files; the second file name sorts later.
    first = [{"title": "a", "Director": None}, {"title": "b", "x": [1, "y"]}]
    second = [{"title": "c"}, {}, {"title": "e", "Release date": "May 1990"}]
    import json as _json
    import os
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        _json.dump(first, fh)
    with open(os.path.join(folder, "part-1.json"), "w") as fh:
        _json.dump(second, fh)
    back = REC.read_json_array_files(spark, folder).orderBy("rec_pos").collect()
    assert [r.rec_pos for r in back] == [0, 1, 2, 3, 4]
    texts = REC.record_texts(spark.createDataFrame(back)).orderBy("rec_pos").collect()
    assert [_json.loads(r.record) for r in texts] == first + second


def test_csv_na_tokens_read_as_null(spark):
    folder = tempfile.mkdtemp(prefix="marquee-na-") + "/csv"
    df = spark.createDataFrame([("1", "NA"), ("2", "null"), ("3", "x")], "a string, b string")
    CSV.write_csv(df, folder, single_file=True)
    back = CSV.read_csv_text(spark, folder, na_tokens=("NA", "null")).orderBy("a").collect()
    assert [r.b for r in back] == [None, None, "x"]


def test_jdbc_rows_carry_lists_as_json_text(spark):
    df = spark.createDataFrame([("tt1", ["a", "b"], 1.5), ("tt2", None, None)],
                               "imdb_id string, director array<string>, budget double")
    out = TS.jdbc_ready(df)
    assert out.dtypes == [("imdb_id", "string"), ("director", "string"), ("budget", "double")]
    assert [r.director for r in out.orderBy("imdb_id").collect()] == ['["a","b"]', None]


def test_unparseable_record_has_no_keys(spark):
    from marquee.plans import infobox as IB
    from marquee.sources.records import parse_records
    # Made-up raw texts: one broken JSON object, one empty object.
    raw = spark.createDataFrame([(0, "{not json"), (1, "{}")], "rec_pos bigint, record string")
    recs = parse_records(raw)
    assert IB.film_records(recs).count() == 0
    folded = __import__("marquee.operators.records", fromlist=["x"]).fold_keys(recs, ["French"], "alt")
    assert [r.alt for r in folded.collect()] == [None, None]


def test_typed_csv_checks_header_names(spark):
    folder = tempfile.mkdtemp(prefix="marquee-hdr-")
    good, swapped = f"{folder}/good", f"{folder}/swapped"
    rows = spark.createDataFrame([(1, 2, 3.5, 10), (None, 2, None, 11)], FM.RATINGS_SCHEMA)
    CSV.write_csv(rows, good, single_file=True)
    CSV.write_csv(rows.select("movieId", "userId", "rating", "timestamp"), swapped, single_file=True)
    back = CSV.read_csv_typed(spark, good, FM.RATINGS_SCHEMA).orderBy("timestamp").collect()
    assert [tuple(r) for r in back] == [(1, 2, 3.5, 10), (None, 2, None, 11)]
    with pytest.raises(Exception):
        CSV.read_csv_typed(spark, swapped, FM.RATINGS_SCHEMA).collect()


@pytest.mark.parametrize("read,arrays,good,damaged", [
    (REC.read_json_lines, False, '{"title": "a"}\n{"title": "b"}', '{"title": "c"}\n{"title": '),
    (REC.read_json_array_files, True, '[{"title": "a"}, {"title": "b"}]', '[{"title": "c"}, {"title": '),
])
def test_damaged_json_fails_unless_skipped(spark, read, arrays, good, damaged):
    folder = tempfile.mkdtemp(prefix="marquee-damaged-")
    # Made-up records; the second file breaks off.
    for name, text in (("a.json", good), ("b.json", damaged)):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    with pytest.raises(Exception, match="damaged JSON"):
        read(spark, folder).collect()
    assert read(spark, folder, skip_damaged=True).count() == (2 if arrays else 3)
    assert [r.damaged for r in REC.damaged_json(spark, folder, arrays).collect()] == [1]


def test_damaged_rating_fails_unless_read_as_null(spark):
    folder = tempfile.mkdtemp(prefix="marquee-damaged-")
    with open(f"{folder}/r.csv", "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,2,3.5,4\n1,2,good,4\n")
    with pytest.raises(Exception):
        CSV.read_csv_typed(spark, folder, FM.RATINGS_SCHEMA).collect()
    back = CSV.read_csv_typed(spark, folder, FM.RATINGS_SCHEMA, damaged_as_null=True).collect()
    assert [r.rating for r in back] == [3.5, None]
