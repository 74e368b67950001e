"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor double rows."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from marquee.plans import films as FM
from marquee.plans import movies as MV
from marquee.plans import ratings as RT
from marquee.plans import resumable
from marquee.sources import tables as TS
from marquee.streaming import ratings as SR
from marquee.streaming import records as SRec
from marquee.streaming import refresh as RF
from marquee.streaming.common import newest_rows, parquet_stream, publish_changes, run_until_caught_up
from tests import plain


def split_source(spark, df, parts):
    folder = tempfile.mkdtemp(prefix="marquee-src-") + "/files"
    df.repartition(parts).write.parquet(folder)
    return folder


def stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline:
        p = query.lastProgress
        if p and p.get("numInputRows", 0) > 0:
            break
        time.sleep(0.2)
    query.stop()


def multiset(df):
    return plain.canon(df.collect(), df.columns)


def test_resumable_load_survives_a_stop_within_a_file(spark, sf001, monkeypatch):
    ratings, store = FM.read_ratings(spark, sf001), TS.run_store(spark, "resumed")
    source = FM.table_path(sf001, FM.RATINGS_TABLE)
    batch_rows = ratings.count() // 3

    def load():
        return resumable.load_resumable(spark, source, FM.RATINGS_SCHEMA, store, "ratings", batch_rows, batches_at_once=2)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(TS, "append", stop)  # after the rows are written, before they are recorded
        load()
    assert 0 < TS.read(spark, store, "ratings").count() < ratings.count()
    for _ in range(2):
        assert multiset(load().groupBy(*ratings.columns).count()) == multiset(ratings.groupBy(*ratings.columns).count())


def test_streamed_table_survives_a_stop(spark, sf001):
    ratings, store = FM.read_ratings(spark, sf001), TS.run_store(spark, "streamed")
    source, table = split_source(spark, ratings, 3), store.qualified("ratings_log")

    def start(**options):
        stream = parquet_stream(spark, source, FM.RATINGS_SCHEMA, max_files_per_trigger=1)
        return SR.append_exactly_once(stream, table, f"{store.location}/_checkpoint", **options)

    stop_after_first_batch(start(available_now=False, processing_time="2 seconds"))
    run_until_caught_up(start())
    back = spark.table(table)
    assert multiset(back.groupBy(*back.columns).count()) == multiset(ratings.groupBy(*ratings.columns).count())


def test_stream_counts_equal_batch_counts_after_restart(spark, sf001):
    ratings = FM.read_ratings(spark, sf001)
    src = split_source(spark, ratings, 3)
    root = tempfile.mkdtemp(prefix="marquee-counts-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stream_t LOCATION '{root}/db'")
    for _ in range(2):
        agg = SR.value_counts_stream(parquet_stream(spark, src, FM.RATINGS_SCHEMA, max_files_per_trigger=1))
        run_until_caught_up(publish_changes(agg, "stream_t.counts", f"{root}/ck"))
    assert multiset(newest_rows(spark.table("stream_t.counts"), ["movieId", "rating"])) == multiset(RT.counts_by_value(ratings))


def test_daily_counts_include_late_rows(spark, sf001):
    got = SR.daily_rating_counts_stream(spark, sf001)
    r = FM.read_ratings(spark, sf001).where("timestamp is not null and rating is not null")
    want = r.groupBy(F.to_date(F.timestamp_seconds("timestamp")).alias("day"), "rating").count()
    assert multiset(got) == multiset(want.withColumnRenamed("count", "ratings"))


def test_film_record_filter_keeps_earliest_whatever_arrival(spark, sf001):
    raw = FM.read_infobox_text(spark, sf001)
    src = split_source(spark, raw.orderBy(F.desc("rec_pos")), 3)
    root = tempfile.mkdtemp(prefix="marquee-films-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stream_f LOCATION '{root}/db'")
    agg = SRec.earliest_film_per_id(__import__("marquee.sources.records", fromlist=["x"]).parse_records(
        parquet_stream(spark, src, SRec.RECORD_TEXT_SCHEMA, max_files_per_trigger=1)))
    run_until_caught_up(publish_changes(agg, "stream_f.films", f"{root}/ck"))
    got = {r["imdb_id"]: r["rec_pos"] for r in newest_rows(spark.table("stream_f.films"), ["imdb_id"]).collect()}
    assert got == {k: p for p, _, k in plain.deduped_films(sf001)}


def test_watermark_drops_rows_later_than_allowed(spark):
    day = 86400
    # Made-up ratings: the last file carries a row far older than the watermark allows.  Spark
    # drops late rows against the watermark of the previous batch, hence two files before it.
    batches = [[(1, 10, 4.0, 10 * day)], [(2, 10, 4.0, 20 * day)], [(5, 10, 4.0, 21 * day)],
               [(3, 10, 4.0, 12 * day), (4, 10, 4.0, 22 * day)]]
    folder = tempfile.mkdtemp(prefix="marquee-late-") + "/files"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FM.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
        time.sleep(1.1)
    root = tempfile.mkdtemp(prefix="marquee-wm-")
    stream = spark.readStream.schema(FM.RATINGS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    agg = SR.windowed_counts_stream(stream, "1 day", "1 day")
    q = (agg.writeStream.format("parquet").outputMode("append").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    run_until_caught_up(q)
    days = sorted(r["window_start"].timestamp() // day for r in spark.read.parquet(f"{root}/out").collect())
    assert 12 not in days
    assert 10 in days


def test_stream_movies_rating_counts_equals_batch(spark, sf001):
    got = SR.stream_movies_rating_counts(spark, sf001)
    want = MV.movies_with_rating_counts(spark, sf001)
    assert got.columns == want.columns
    assert multiset(got) == multiset(want)


def test_stream_jobs_on_the_tables(spark, sf001):
    ratings = FM.read_ratings(spark, sf001)
    assert multiset(SR.stream_rating_counts(spark, sf001)) == multiset(RT.counts_by_value(ratings))
    logged = SR.stream_ratings_to_table(spark, sf001)
    assert logged.count() == ratings.count() and logged.exceptAll(ratings).count() == 0
    films = {r["imdb_id"]: r["rec_pos"] for r in SRec.stream_film_record_filter(spark, sf001).collect()}
    assert films == {k: p for p, _, k in plain.deduped_films(sf001)}


def test_windowed_counts_include_open_windows(spark, sf001):
    got = SR.watermarked_rating_counts(spark, sf001).agg(F.sum("ratings")).first()[0]
    assert got == FM.read_ratings(spark, sf001).where("timestamp is not null").count()


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_refresh_stopped_anywhere_can_be_run_again(spark, sf001, monkeypatch, stop_after):
    store = TS.catalog_store(f"refresh_{stop_after}", tempfile.mkdtemp(prefix="marquee-refresh-"))
    records, metadata = FM.read_infobox(spark, sf001), FM.read_metadata(spark, sf001)
    RF.refresh_movies(records.where("rec_pos % 4 > 0"), metadata, store, "first")
    before = TS.read(spark, store, "movie_rows").count()
    late = records.where("rec_pos % 4 = 0")
    written = []

    def stopping(df, *args):
        if len(written) == stop_after:
            raise RuntimeError("stopped")
        written.append(append(df, *args))

    append = TS.append
    monkeypatch.setattr(TS, "append", stopping)
    with pytest.raises(RuntimeError):
        RF.refresh_movies(late, metadata.limit(0), store, "second")
    monkeypatch.undo()
    stopped = TS.read(spark, store, "movie_rows").count()
    for _ in range(2):
        movies = RF.refresh_movies(late, metadata.limit(0), store, "second")
    assert multiset(movies) == multiset(MV.reconcile_movies(spark, sf001))
    assert 0 < TS.read(spark, store, "movie_rows").count() - stopped < before


def test_running_counts_keep_their_state_on_disk(spark, sf001):
    from marquee.session import fresh_folder
    from marquee.sources import tables as TS
    from marquee.streaming.common import publish_changes
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    store = TS.run_store(spark, "state_test")
    query = publish_changes(SR.value_counts_stream(SR._ratings(spark, sf001)), store.qualified("counts"), fresh_folder(spark, "state_test"))
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for state in query.lastProgress["stateOperators"] for name in state["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
