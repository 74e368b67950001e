"""Jobs beyond the catalogue load: latest ratings and per-film rating summaries."""

from marquee.plans import films as FM
from marquee.plans import movies as MV
from marquee.plans import ratings as RT
from tests import plain


def test_latest_ratings_on_made_up_rows(spark):
    # Made-up rating rows: a re-rating, an exact repeat, a same-second tie and rows with nulls.
    rows = [(1, 10, 3.0, 100), (1, 10, 4.5, 200), (1, 10, 4.5, 200), (2, 10, 2.0, 50), (2, 10, 3.5, 50),
            (3, 11, 1.0, None), (3, 11, 2.0, 10), (None, 10, 5.0, 300), (4, None, 5.0, 1), (5, 12, None, 1)]
    df = spark.createDataFrame(rows, FM.RATINGS_SCHEMA)
    got = {(r.userId, r.movieId): (r.rating, r.timestamp, r.versions) for r in RT.latest_ratings(df).collect()}
    assert got == {(1, 10): (4.5, 200, 3), (2, 10): (3.5, 50, 2), (3, 11): (2.0, 10, 2)}


def test_latest_ratings_match_plain(spark, odd):
    want = {}
    for r in plain.table(odd, "film_ratings"):
        if r["userId"] is None or r["movieId"] is None or r["rating"] is None:
            continue
        key = (r["userId"], r["movieId"])
        rank = (r["timestamp"] if r["timestamp"] is not None else -(2 ** 62), r["rating"])
        best, n = want.get(key, (None, 0))
        if best is None or rank > best[0]:
            best = (rank, r["rating"], r["timestamp"])
        want[key] = (best, n + 1)
    got = {(r.userId, r.movieId): (r.rating, r.timestamp, r.versions)
           for r in RT.latest_user_ratings(spark, odd).collect()}
    assert got == {k: (b[1], b[2], n) for k, (b, n) in want.items()}


def test_movie_rating_summary(spark, sf001):
    counts = plain.rating_counts(sf001)
    want = []
    for m in plain.reconcile(sf001):
        per = counts.get(m["kaggle_id"], {})
        n = sum(v for k, v in per.items() if k in FM.RATING_VALUES)
        mean = sum(k * v for k, v in per.items() if k in FM.RATING_VALUES) / n if n else None
        want.append({"imdb_id": m["imdb_id"], "ratings": n, "mean_rating": mean})
    got = MV.movie_rating_summary(spark, sf001).collect()
    cols = ["imdb_id", "ratings", "mean_rating"]
    assert plain.canon(got, cols) == plain.canon(want, cols)


def test_distinct_raters_within_five_percent(spark, odd):
    exact = {}
    for r in plain.table(odd, "film_ratings"):
        if r["movieId"] is None:
            continue
        exact.setdefault(r["movieId"], set())
        if r["userId"] is not None:
            exact[r["movieId"]].add(r["userId"])
    got = {r.movieId: r.raters for r in RT.approx_distinct_raters_per_movie(spark, odd).collect()}
    assert set(got) == set(exact)
    for m, users in exact.items():
        assert abs(got[m] - len(users)) <= 0.05 * len(users)


def test_quantiles_within_rank_error(spark, odd):
    values = {c: sorted(r[c] for r in plain.table(odd, "film_ratings") if r[c] is not None)
              for c in ("rating", "timestamp")}
    for r in RT.approx_rating_quantiles(spark, odd).collect():
        vals = values[r.column_name]
        n = len(vals)
        lo = sum(1 for v in vals if v < r.value)
        hi = sum(1 for v in vals if v <= r.value)
        assert lo <= (r.p + 0.01) * n and hi >= (r.p - 0.01) * n


def test_reconcile_fill_sources(spark, sf001):
    films, meta = plain.clean_films(sf001), plain.clean_metadata(sf001)
    want = {}
    for f in films:
        for m in meta:
            if f["imdb_id"] != m["imdb_id"]:
                continue
            for field, p, w in (("runtime", m["runtime"], f["running_time"]),
                                ("budget", m["budget"], f["budget"]),
                                ("revenue", m["revenue"], f["box_office"])):
                src = "none" if p is None else ("metadata" if p != 0 else ("none" if w is None else "infobox"))
                want[(field, src)] = want.get((field, src), 0) + 1
    got = {(r.field, r.source): r.rows for r in MV.reconcile_fill_sources(spark, sf001).collect()}
    assert got == want
