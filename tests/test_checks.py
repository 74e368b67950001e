"""Profiling and cross-source checks against the plain version."""

import json
import math
import re

import numpy as np
import pytest

from marquee.plans import films as FM
from marquee.plans import infobox as IB
from marquee.plans import movies as MV
from marquee.plans import ratings as RT
from tests import plain

ONE = r"\$\d+\.?\d*\s*[mb]illion"
TWO = r"\$\d{1,3}(?:,\d{3})+"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def merged_values(tables, key, strip=False):
    out = []
    for pos, m, _ in plain.deduped_films(tables):
        v = plain.text(m.get(key))
        if v is None:
            continue
        if strip:
            v = re.sub(r"\[\d+\]\s*", "", v)
        out.append((pos, v))
    return out


def test_money_format_coverage(spark, tables):
    got = {(r.field, r.pattern): (r.matches, r.total) for r in IB.money_format_coverage(spark, tables).collect()}
    for field, key in (("box_office", "Box office"), ("budget", "Budget")):
        vals = [v for _, v in merged_values(tables, key)]
        one = [bool(re.search(ONE, v, re.I)) for v in vals]
        two = [bool(re.search(TWO, v, re.I)) for v in vals]
        n = len(vals)
        assert got[(field, "form_one")] == (sum(one), n)
        assert got[(field, "form_two")] == (sum(two), n)
        assert got[(field, "neither")] == (sum(1 for a, b in zip(one, two) if not a and not b), n)


def test_unparsed_money_values(spark, tables):
    want = []
    for field, key, strip in (("box_office", "Box office", False), ("budget", "Budget", True)):
        for pos, v in merged_values(tables, key, strip):
            if not re.search(ONE, v, re.I) and not re.search(TWO, v, re.I):
                want.append({"rec_pos": pos, "field": field, "value": v})
    got = IB.unparsed_money_values(spark, tables).collect()
    assert plain.canon(got, ["rec_pos", "field", "value"]) == plain.canon(want, ["rec_pos", "field", "value"])


def test_running_time_coverage_and_leftovers(spark, tables):
    vals = merged_values(tables, "Running time")
    only = sum(1 for _, v in vals if re.search(r"^\d*\s*minutes$", v, re.I))
    prefix = sum(1 for _, v in vals if re.search(r"^\d*\s*m", v, re.I))
    got = {r.pattern: (r.matches, r.total) for r in IB.running_time_format_coverage(spark, tables).collect()}
    n = len(vals)
    assert got == {"minutes_only": (only, n), "minutes_prefix": (prefix, n), "neither": (n - prefix, n)}
    left = sorted((r.rec_pos, r.value) for r in IB.unparsed_running_times(spark, tables).collect())
    assert left == sorted((p, v) for p, v in vals if not re.search(r"^\d*\s*m", v, re.I))


def test_widen_and_non_string_values(spark, tables):
    recs = plain.records(tables)
    got = {r.rec_pos: r for r in IB.widen_infobox_records(spark, tables).collect()}
    for pos, m in recs:
        for col, key in FM.RAW_TEXT_COLUMNS.items():
            assert getattr(got[pos], col) == plain.text(m.get(key)), (pos, key)
    rows = {(r.rec_pos, r.key): (r.value_kind, json.loads(r.value_json))
            for r in IB.non_string_infobox_values(spark, tables).collect()}
    want = {(p, k): v for p, m in recs for k, v in m.items() if v is not None and not isinstance(v, str)}
    assert set(rows) == set(want)
    assert all(rows[k][1] == v for k, v in want.items())


def test_slice_and_sample(spark, tables):
    recs = plain.records(tables)
    got = [r.rec_pos for r in IB.infobox_record_slice(spark, tables, start=5, n=5).collect()]
    assert got == [p for p, _ in recs][5:10]
    tail = [r.rec_pos for r in IB.infobox_record_slice(spark, tables, start=0, n=3, descending=True).collect()]
    assert tail == [p for p, _ in recs][::-1][:3]
    a = IB.sample_infobox_records(spark, tables, n=10, seed=7).collect()
    b = IB.sample_infobox_records(spark, tables, n=10, seed=7).collect()
    assert len(a) == min(10, len(recs)) == len({r.rec_pos for r in a})
    assert sorted(r.rec_pos for r in a) == sorted(r.rec_pos for r in b)
    texts = {p: m for p, m in recs}
    assert all(json.loads(r.record) == texts[r.rec_pos] for r in a)


def test_histogram_matches_numpy(spark, tables):
    vals = np.array([r["rating"] for r in plain.table(tables, "film_ratings") if r["rating"] is not None])
    counts, edges = np.histogram(vals, bins=10)
    got = sorted(RT.rating_histogram(spark, tables).collect(), key=lambda r: r.bin)
    assert [r.rows for r in got] == list(counts)
    assert [round(r.bin_low, 9) for r in got] == [round(e, 9) for e in edges[:-1]]


def test_summary_stats_match_numpy(spark, tables):
    vals = np.array([r["rating"] for r in plain.table(tables, "film_ratings") if r["rating"] is not None])
    r = RT.rating_summary_stats(spark, tables).first()
    assert r["count"] == len(vals)
    assert math.isclose(r["mean"], vals.mean()) and math.isclose(r["std"], vals.std(ddof=1))
    assert [r.q25, r.q50, r.q75] == list(np.percentile(vals, [25, 50, 75]))


def joined(tables):
    films, meta = plain.clean_films(tables), plain.clean_metadata(tables)
    return [(f, m) for f in films for m in meta if f["imdb_id"] == m["imdb_id"]]


def test_compare_sources(spark, sf001):
    pairs = joined(sf001)

    def bins(x, y, w):
        out = {}
        for a, b in ((x(f, m), y(f, m)) for f, m in pairs):
            k = (math.floor((a or 0.0) / w), math.floor((b or 0.0) / w))
            out[k] = out.get(k, 0) + 1
        return out

    def got(job):
        return {(r.x_bin, r.y_bin): r.rows for r in job(spark, sf001).collect()}

    assert got(MV.compare_runtime_sources) == bins(lambda f, m: f["running_time"], lambda f, m: m["runtime"], 10)
    assert got(MV.compare_budget_sources) == bins(lambda f, m: f["budget"], lambda f, m: m["budget"], 1e7)
    rev = MV.compare_revenue_sources(spark, sf001).collect()
    assert {(r.x_bin, r.y_bin): r.rows for r in rev if not r.below_billion} == bins(
        lambda f, m: f["box_office"], lambda f, m: m["revenue"], 1e7)
    below = [(f, m) for f, m in pairs if f["box_office"] is not None and f["box_office"] < 1e9]
    want_below = {}
    for f, m in below:
        k = (math.floor(f["box_office"] / 1e7), math.floor((m["revenue"] or 0.0) / 1e7))
        want_below[k] = want_below.get(k, 0) + 1
    assert {(r.x_bin, r.y_bin): r.rows for r in rev if r.below_billion} == want_below
    years = {}
    for f, m in pairs:
        if f["release_date"] and m["release_date"]:
            k = (f["release_date"].year, m["release_date"].year)
            years[k] = years.get(k, 0) + 1
    assert {(r.year_wiki, r.year_kaggle): r.rows for r in MV.compare_release_date_sources(spark, sf001).collect()} == years


def test_titles_and_languages(spark, sf001):
    pairs = joined(sf001)
    want = sorted((f["imdb_id"], f["title"], m["title"], m["title"] in (None, ""))
                  for f, m in pairs if f["title"] is None or m["title"] is None or f["title"] != m["title"])
    got = sorted((r.imdb_id, r.title_wiki, r.title_kaggle, r.kaggle_blank)
                 for r in MV.title_disagreements(spark, sf001).collect())
    assert got == want
    raw = {p: m for p, m, _ in plain.deduped_films(sf001)}
    counts = {}
    for f, _ in pairs:
        v = raw[f["rec_pos"]].get("Language")
        k = (v, None) if isinstance(v, str) else (None, tuple(v)) if isinstance(v, list) else (None, None)
        counts[k] = counts.get(k, 0) + 1
    got = {(r.language, tuple(r.language_list) if r.language_list is not None else None): r.rows
           for r in MV.infobox_language_value_counts(spark, sf001).collect()}
    assert got == counts


def test_constant_movie_columns(spark, sf001):
    movies = plain.reconcile(sf001)
    got = {r.column_name: (r.distinct_values, r.is_constant) for r in MV.constant_movie_columns(spark, sf001).collect()}
    for c in FM.MOVIE_COLUMNS:
        vals = {json.dumps(m[c], default=str) if isinstance(m[c], list) else m[c] for m in movies}
        assert got[c] == (len(vals), len(vals) == 1), c
