"""Reconciliation and rating counts against the plain version."""

import datetime as dt

import pytest

from marquee.plans import films as FM
from marquee.plans import metadata as MD
from marquee.plans import movies as MV
from tests import plain

RATING_COLS = ["rating_0_5", "rating_1_0", "rating_1_5", "rating_2_0", "rating_2_5", "rating_3_0",
               "rating_3_5", "rating_4_0", "rating_4_5", "rating_5_0"]


def test_reconcile_movies_match_plain(spark, sf001):
    df = MV.reconcile_movies(spark, sf001)
    assert tuple(df.columns) == FM.MOVIE_COLUMNS
    assert plain.canon(df.collect(), list(FM.MOVIE_COLUMNS)) == plain.canon(plain.reconcile(sf001),
                                                                             list(FM.MOVIE_COLUMNS))


def test_movies_with_rating_counts(spark, sf001):
    df = MV.movies_with_rating_counts(spark, sf001)
    assert df.columns == list(FM.MOVIE_COLUMNS) + RATING_COLS
    assert all(t == "bigint" for c, t in df.dtypes if c in RATING_COLS)
    counts = plain.rating_counts(sf001)
    want = []
    for m in plain.reconcile(sf001):
        per = counts.get(m["kaggle_id"], {})
        row = {c: m[c] for c in FM.MOVIE_COLUMNS}
        row.update({c: per.get(v, 0) for c, v in zip(RATING_COLS, FM.RATING_VALUES)})
        want.append(row)
    assert plain.canon(df.collect(), df.columns) == plain.canon(want, df.columns)


def test_conflicts_and_their_removal_partition_the_movies(spark, sf001):
    all_rows = plain.reconcile(sf001)
    bad = [m for m in all_rows if m["_release_date_wiki"] is not None and m["release_date"] is not None
           and m["_release_date_wiki"] > dt.date(1996, 1, 1) and m["release_date"] < dt.date(1965, 1, 1)]
    kept = MV.reconcile_movies_without_conflicts(spark, sf001).collect()
    conflicts = MV.release_date_conflicts(spark, sf001).collect()
    assert len(conflicts) == len(bad)
    assert len(kept) + len(conflicts) == len(all_rows)


def test_unrated_and_unmatched(spark, sf001):
    counts = plain.rating_counts(sf001)
    movies = plain.reconcile(sf001)
    want = sorted(m["imdb_id"] for m in movies if not counts.get(m["kaggle_id"]))
    got = sorted(r["imdb_id"] for r in MV.unrated_movies(spark, sf001).collect())
    assert got == want
    meta_ids = {m["imdb_id"] for m in plain.clean_metadata(sf001)}
    want_unmatched = sorted(f["rec_pos"] for f in plain.clean_films(sf001) if f["imdb_id"] not in meta_ids)
    assert sorted(r["rec_pos"] for r in MV.unmatched_infobox_films(spark, sf001).collect()) == want_unmatched


def test_stage_row_counts(spark, sf001):
    got = {r["stage"]: r["row_count"] for r in MV.stage_row_counts(spark, sf001).collect()}
    assert got["infobox_raw"] == len(plain.records(sf001))
    assert got["infobox_deduped"] == len(plain.deduped_films(sf001))
    assert got["metadata_clean"] == len(plain.clean_metadata(sf001))
    assert got["movies"] == len(plain.reconcile(sf001))
    assert got["ratings_raw"] == len(plain.table(sf001, "film_ratings"))


def test_compare_bins_sum_to_joined_rows(spark, sf001):
    n = len(plain.reconcile(sf001))
    for job in (MV.compare_runtime_sources, MV.compare_budget_sources):
        assert sum(r["rows"] for r in job(spark, sf001).collect()) == n
    rev = MV.compare_revenue_sources(spark, sf001).collect()
    assert sum(r["rows"] for r in rev if not r["below_billion"]) == n


def test_constant_columns(spark):
    df = spark.createDataFrame([(None, 1, [1, 2]), (None, 1, [2, 1]), (None, None, [1, 2])],
                               "a string, b int, c array<int>")
    from marquee.operators.profile import constant_columns
    got = {r["column_name"]: (r["distinct_values"], r["is_constant"]) for r in constant_columns(df).collect()}
    assert got == {"a": (1, True), "b": (2, False), "c": (2, False)}


def test_strict_metadata_fails_on_bad_kept_rows(spark, odd):
    with pytest.raises(Exception, match="does not convert"):
        MD.clean_metadata(spark, odd).collect()
    with pytest.raises(ValueError):
        MD.validate_metadata_casts(spark, odd)


def test_null_ids_match_each_other_in_the_join(spark):
    from marquee.operators.merge import join_sources
    left = spark.createDataFrame([(None, "a")], "k string, x string")
    right = spark.createDataFrame([(None, "b"), (None, "c"), ("z", "d")], "k string, y string")
    assert join_sources(left, right, "k", ("_l", "_r")).count() == 2
