"""Infobox jobs against the plain record-by-record version, on whole tables."""

import json

import pytest

from marquee.plans import infobox as IB
from tests import plain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_filter_film_records(spark, tables):
    got = plain.canon(IB.filter_film_records(spark, tables).collect(), ["rec_pos"])
    want = plain.canon([{"rec_pos": p} for p, m in plain.records(tables) if plain.is_film(m)])
    assert got == want


def test_dedupe_keeps_first_per_id(spark, tables):
    got = plain.canon(IB.dedupe_infobox_by_imdb_id(spark, tables).collect(), ["imdb_id", "rec_pos"])
    want = plain.canon([{"imdb_id": k, "rec_pos": p} for p, _, k in plain.deduped_films(tables)],
                       ["imdb_id", "rec_pos"])
    assert got == want


def test_clean_infobox_records_match_plain(spark, tables):
    df = IB.clean_infobox_records(spark, tables)
    want = plain.clean_films(tables)
    cols = list(want[0].keys())
    assert df.columns[:len(cols)] == cols
    assert plain.canon(df.collect(), cols) == plain.canon(want, cols)


def test_merge_synonym_keys_match_renames(spark, tables):
    df = IB.merge_synonym_keys(spark, tables)
    names = {"writers": "Writer(s)", "release_date": "Release date", "composers": "Composer(s)",
             "producers": "Producer(s)", "production_companies": "Production company(s)",
             "country": "Country", "director": "Director", "distributor": "Distributor",
             "editors": "Editor(s)", "running_time": "Running time"}
    want = []
    for pos, m in plain.records(tables):
        c = plain.clean_movie(m)
        want.append({"rec_pos": pos, **{n: plain.as_list(c.get(k)) for n, k in names.items()}})
    cols = ["rec_pos", *names]
    assert plain.canon(df.collect(), cols) == plain.canon(want, cols)


def test_fold_alt_titles(spark, tables):
    got = {r["rec_pos"]: (r["alt_titles"], r["other_keys"]) for r in IB.fold_alt_titles(spark, tables).collect()}
    for pos, m in plain.records(tables):
        alt = {k: plain.as_list(m[k]) for k in plain.ALT_TITLE_KEYS if k in m}
        other = len([k for k in m if k not in plain.ALT_TITLE_KEYS])
        assert got[pos] == ((alt or None), other)


def test_scan_infobox_records_keeps_key_order_and_kinds(spark, tables):
    rows = IB.scan_infobox_records(spark, tables).collect()
    got = plain.canon(rows, ["rec_pos", "key_index", "key", "value_kind", "text_value", "list_value"])
    want = []
    for pos, m in plain.records(tables):
        for i, (k, v) in enumerate(m.items()):
            kind = ("null" if v is None else "string" if isinstance(v, str) else "list" if isinstance(v, list)
                    else "boolean" if isinstance(v, bool) else "object" if isinstance(v, dict) else "number")
            tv = v if isinstance(v, str) else (json.dumps(v) if kind in ("number", "boolean") else None)
            lv = [x if isinstance(x, str) else json.dumps(x) for x in v] if kind == "list" else None
            want.append({"rec_pos": pos, "key_index": i, "key": k, "value_kind": kind, "text_value": tv,
                         "list_value": lv})
    assert got == plain.canon(want, ["rec_pos", "key_index", "key", "value_kind", "text_value", "list_value"])


def test_null_profile_counts_json_null_as_missing(spark, tables):
    got = {r["key"]: (r["non_null"], r["nulls"]) for r in IB.infobox_null_profile(spark, tables).collect()}
    recs = plain.records(tables)
    keys = {k for _, m in recs for k in m}
    for k in keys:
        nn = sum(1 for _, m in recs if m.get(k) is not None)
        assert got[k] == (nn, len(recs) - nn)
    assert set(got) == keys


def test_drop_sparse_report(spark, tables):
    got = {r["field"]: (r["non_null"], r["total"], r["kept"])
           for r in IB.drop_sparse_infobox_columns(spark, tables).collect()}
    films = plain.deduped_films(tables)
    total = len(films)
    fields = {k for _, m, _ in films for k in m} | {"imdb_id"}
    for f in fields:
        if f == "imdb_id":
            nn = sum(1 for *_, k in films if k is not None)
        else:
            nn = sum(1 for _, m, _ in films if m.get(f) is not None)
        assert got[f] == (nn, total, total - nn < 0.9 * total), f
    assert set(got) == fields


def test_parsers_match_plain(spark, tables):
    recs = plain.records(tables)
    cases = [(IB.parse_box_office, "Box office", "box_office", plain.money),
             (IB.parse_budget, "Budget", "budget", plain.budget),
             (IB.parse_release_dates, "Release date", "release_date", plain.release_date),
             (IB.parse_running_times, "Running time", "running_time", plain.running_time)]
    for job, key, col, rule in cases:
        got = plain.canon(job(spark, tables).collect(), ["rec_pos", col + "_raw", col])
        want = [{"rec_pos": p, "raw": plain.text(m[key]), "v": rule(plain.text(m[key]))}
                for p, m in recs if m.get(key) is not None]
        assert got == plain.canon(want, ["rec_pos", "raw", "v"]), col


def test_link_duplicate_records_matches_union_find(spark, tables):
    recs = plain.records(tables)
    parent = {p: p for p, _ in recs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for p, m in recs:
        keys = [("id", plain.imdb_id(m)), ("url", m.get("url") if isinstance(m.get("url"), str) else None)]
        for k in keys:
            if k[1] is None:
                continue
            if k in owner:
                a, b = find(owner[k]), find(p)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = p
    groups = {}
    for p, _ in recs:
        groups.setdefault(find(p), []).append(p)
    want = {p: min(g) for g in groups.values() for p in g}
    got = {r["rec_pos"]: r["group_id"] for r in IB.link_duplicate_records(spark, tables).collect()}
    assert got == want


def test_key_census_counts_kinds(spark, tables):
    got = {(r["key"], r["value_kind"]): r["records"] for r in IB.infobox_key_census(spark, tables).collect()}
    want = {}
    for _, m in plain.records(tables):
        for k, v in m.items():
            kind = ("null" if v is None else "string" if isinstance(v, str) else "list" if isinstance(v, list)
                    else "boolean" if isinstance(v, bool) else "object" if isinstance(v, dict) else "number")
            want[(k, kind)] = want.get((k, kind), 0) + 1
    assert got == want


def test_record_keys_named_like_derived_fields(spark):
    from marquee.plans.infobox import sparse_field_report
    from marquee.sources.records import parse_records
    # Made-up records whose keys share the names of derived fields.
    raw = spark.createDataFrame([(0, '{"imdb_id": "x", "alt_titles": "y"}'), (1, "{}")], "rec_pos bigint, record string")
    rows = parse_records(raw).selectExpr("rec", "if(rec_pos = 0, map('French', array('z')), null) alt_titles",
                                         "cast(null as string) imdb_id")
    assert {r.field: (r.non_null, r.total) for r in sparse_field_report(rows).collect()} == {
        "imdb_id": (0, 2), "alt_titles": (1, 2)}
