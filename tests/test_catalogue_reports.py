"""Reports and loads around the movies table, against plain versions and made-up rows."""

import ast
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.functions.literals import dictionary_entries
from marquee.operators.changes import changed_keys
from marquee.plans import attributes, infobox, loads, matching, people, quarantine
from marquee.plans import films as FM
from marquee.plans import metadata as MD
from marquee.plans import movies as MV
from marquee.plans import ratings as RT
from marquee.sources import csv as CSV
from marquee.sources import records as REC
from marquee.sources import tables as TS
from tests import plain


def read_literal(text):
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError):
        return None
    value = [value] if isinstance(value, dict) else value
    return value if isinstance(value, list) and all(isinstance(e, dict) for e in value) else None


def test_literals_read_like_python(spark):
    # Made-up lists with quotes, escapes, odd white space and damage.
    values = [{"id": 1, "name": "A"}, [], [{"id": 2, "name": "L'été \"x\" \\ \n\t\xa0 \U0001F600\U000e0001\x07"}, {"name": None}],
              [{"name": "it's"}, {"name": '"q"', "id": 3.50, "more": [1, {"a": 2}]}], [{"name": "x" * 100_000}]]
    texts = [repr(v) for v in values] + [" [ {'id' : 1 , } , ] ", "[{'name': 'x'", "[{'name': 'x}]", "[3]", "", "nope",
                                         "[{'name': 'a'}] x", r"[{'name': 'a\'b \101 \x41 é'}]", "[{'name': 'a'}][]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", dictionary_entries(F.col("t"), ["id", "name"]).alias("e"))
    for row in rows.collect():
        want = read_literal(row.t)
        as_text = lambda v: None if v is None else str(v)
        assert (row.e and [tuple(e) for e in row.e]) == (want and [(as_text(e.get("id")), as_text(e.get("name"))) for e in want]), row.t


def names(text):
    return {e["name"] for e in (read_literal(text) if text else None) or [] if e.get("name") is not None}


def test_genre_years_match_plain(spark, sf001):
    groups = {}
    for m in plain.reconcile(sf001):
        if m["kaggle_id"] is not None:
            for genre in names(m["genres"]) or {None}:
                year = m["release_date"].year if m["release_date"] else None
                groups.setdefault((genre, year), {}).setdefault(m["kaggle_id"], []).append((m["budget"], m["revenue"]))
    most = lambda values: max((v for v in values if v is not None), default=None)
    want = []
    for (genre, year), films in groups.items():
        pairs = [(most(b for b, _ in rows), most(r for _, r in rows)) for rows in films.values()]
        sums = [sum(v) if v else None for v in ([p[i] for p in pairs if p[i] is not None] for i in (0, 1))]
        want.append({"genre": genre, "release_year": year, "films": len(films), "budget": sums[0], "revenue": sums[1],
                     "profitable": sum(1 for b, r in pairs if b is not None and r is not None and r > b)})
    got = attributes.genre_year_report(spark, sf001)
    assert plain.canon(got.collect(), got.columns) == plain.canon(want, got.columns)


def test_movie_attributes_match_plain(spark, sf001):
    want = set()
    for m in plain.reconcile(sf001):
        for column, code in attributes.ATTRIBUTE_CODES.items():
            if m["kaggle_id"] is None or not (m[column] or "").strip():
                continue
            entries = read_literal(m[column])
            for e in [{}] if entries is None else entries:
                want.add((m["kaggle_id"], column, None if e.get(code) is None else str(e[code]), e.get("name")))
    got = [tuple(r) for r in attributes.load_movie_attributes(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_unreadable_attributes_are_reported_and_repeats_joined(spark):
    # Made-up films: one listed twice with its entries in another order and quotes, one that cannot be read.
    rows = [(1, "[{'id': 1, 'name': 'A'}, {'id': 2, 'name': 'B'}]"), (1, "[{'name': \"B\", 'id': 2}, {'name': 'A', 'id': 1}]"),
            (2, "[{'id': 1"), (3, " "), (4, None), (None, "[{'id': 1, 'name': 'A'}]")]
    movies = spark.createDataFrame(rows, "kaggle_id long, genres string").withColumns(
        {c: F.lit("[]") for c in attributes.ATTRIBUTE_CODES if c != "genres"})
    got = {(r.kaggle_id, r.code, r.name) for r in attributes.movie_attributes(movies).collect()}
    assert got == {(1, "1", "A"), (1, "2", "B"), (2, None, None)}


def test_value_report_matches_plain(spark, sf001):
    found = {"box_office": ("Box office", plain.money), "budget": ("Budget", plain.budget), "release_date": ("Release date", plain.release_date)}
    report = {r.field: r for r in infobox.infobox_value_report(spark, sf001).collect()}
    for field, (key, parse) in found.items():
        texts = [t for _, m, _ in plain.deduped_films(sf001) if (t := plain.text(m.get(key))) is not None]
        row = report[field]
        assert (row.texts, row.parsed) == (len(texts), sum(parse(t) is not None for t in texts))
        assert row.texts == row.parsed + row.unrecognised + row.invalid


def film_texts(spark, *texts):
    """Made-up infobox records, one for each triple of box office, budget and release date."""
    import json
    rows = [(n, json.dumps({"Director": "D", "imdb_link": f"tt{n:07}", "Box office": a, "Budget": b, "Release date": c}))
            for n, (a, b, c) in enumerate(texts)]
    return REC.parse_records(spark.createDataFrame(rows, FM.INFOBOX_SCHEMA))


def test_invalid_values_fail_the_job_after_the_report(spark):
    records = film_texts(spark, ("$1.234.567", "£3 million", "February 31, 1990"), ("$5 million", None, "TBA"))
    store = TS.run_store(spark, "values")
    with pytest.raises(infobox.InvalidValues):
        infobox.check_values(records, store)
    written = {r.field: tuple(r)[1:] for r in TS.read(spark, store, "infobox_value_report").collect()}
    assert written == {"box_office": (2, 1, 0, 1), "budget": (1, 0, 1, 0), "release_date": (2, 0, 1, 1)}
    assert infobox.check_values(records, store, accept_invalid=True).count() == 3
    assert infobox.clean_films(records).count() == 2
    with pytest.raises(Exception, match="invalid value"):
        infobox.clean_films(records, on_invalid="raise").select("imdb_id").collect()
    sound = film_texts(spark, ("£3 million", None, "TBA"))
    infobox.check_values(sound, store)
    assert infobox.clean_films(sound, on_invalid="raise").count() == 1
    empty = {tuple(r)[1:] for r in infobox.value_report(sound.where("false")).collect()}
    assert empty == {(0, 0, 0, 0)}


def test_fields_without_texts_are_covered(spark):
    from marquee.operators import profile
    rows = spark.createDataFrame([(None, "$5 million")], "box_office string, budget string")
    got = {(r.field, r.pattern): (r.matches, r.total) for r in profile.pattern_coverage(rows, ["box_office", "budget"], {"m": "million"}).collect()}
    assert got == {("box_office", "m"): (0, 0), ("box_office", "neither"): (0, 0), ("budget", "m"): (1, 1), ("budget", "neither"): (0, 1)}


def test_damaged_lines_are_set_aside_or_fail_the_load(spark):
    # Made-up files: objects cut short, with text after them, not objects; ratings that are no numbers.
    folder = tempfile.mkdtemp(prefix="marquee-lines-")
    lines = ['{"a": 1}', '{"a": 1}', '{"a": {"b": 2}', '{"a": 1}}', '{"a": 1} {"b": 2}', "[1]", "3", "", " x\t", '{"b": "é\\n"}']
    ratings = ["userId,movieId,rating,timestamp", "1,2,4.5,7", "1,2,4.5,7", "1,,,", "1,2,bad,7", "1,2,4.5", "x,2,4.0,7"]
    for name, texts in (("records.json", lines), ("ratings.csv", ratings)):
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(texts) + "\n")
    paths = [os.path.join(folder, n) for n in ("records.json", "ratings.csv")]
    store = TS.run_store(spark, "lines")
    with pytest.raises(quarantine.DamagedLines) as failed:
        quarantine.load_with_quarantine(spark, *paths, store)
    assert failed.value.counts == {"infobox": 7, "ratings": 3}
    assert not TS.exists(spark, store, "ratings") and not TS.exists(spark, store, "infobox_records")
    got = quarantine.load_with_quarantine(spark, *paths, store, set_aside=True)
    want = [("infobox", t) for t in lines[2:9]] + [("ratings", t) for t in ratings[4:]]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert sorted(tuple(r) for r in TS.read(spark, store, quarantine.QUARANTINE).collect()) == sorted(want)
    assert sorted(tuple(r) for r in TS.read(spark, store, "infobox_records").collect()) == [(0, lines[0]), (1, lines[1]), (9, lines[9])]
    assert sorted(map(repr, (tuple(r) for r in TS.read(spark, store, "ratings").collect()))) == [
        "(1, 2, 4.5, 7)", "(1, 2, 4.5, 7)", "(1, None, None, None)"]


def test_missing_tokens_are_null_quoted_or_not(spark):
    # Made-up CSV: every token bare and in quotes, and texts that only contain or resemble one.
    folder = tempfile.mkdtemp(prefix="marquee-tokens-")
    kept = ["NA ", "Null", "NaN!", "none", "n/a?"]
    with open(os.path.join(folder, "a.csv"), "w") as out:
        out.write("a,b\n" + "".join(f'{t},"{t}"\n' for t in [*CSV.MISSING_TOKENS, *kept]) + ',""\n')
    rows = [tuple(r) for r in CSV.read_csv_text(spark, folder, CSV.MISSING_TOKENS).collect()]
    assert len(CSV.MISSING_TOKENS) == 17
    assert rows == [(None, None)] * 17 + [(t, t) for t in kept] + [(None, None)]


def test_load_changes(spark):
    # Made-up table versions: reordered and repeated rows, nulls, lists that differ in order, null keys.
    schema = "id long, a string, b array<string>"
    old = [(1, "x", ["p", "q"]), (1, "y", None), (2, "x", None), (3, "x", ["p", None]), (None, "n", None), (None, None, None), (5, "gone", [])]
    new = [(1, "y", None), (1, "x", ["p", "q"]), (1, "x", ["p", "q"]), (2, None, None), (3, "x", ["p"]), (None, "n", None), (4, "new", None)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = {r.id: (r.change, r.changed_columns) for r in changed_keys(old, new, "id").collect()}
    assert got == {2: ("changed", ["a"]), 3: ("changed", ["b"]), None: ("changed", ["a"]), 4: ("added", []), 5: ("removed", [])}
    assert changed_keys(old, old.union(old), "id").count() == 0


def test_titles_match_without_a_shared_id(spark):
    # Made-up records: no link, a number as year, no title, an id that the metadata knows, and two candidates.
    import json
    records = [{"Director": "D", "title": "The  Film ", "year": 1990}, {"Directed by": None, "title": "twin", "year": "1991", "imdb_link": "tt0000009"},
               {"Director": "D", "title": None, "year": 1990}, {"Director": "D", "title": "the film", "year": 1990, "imdb_link": "tt0000001"},
               {"Director": "D", "title": "the film", "No. of episodes": 3, "year": 1990}, {"Director": "D", "title": "the film"}]
    rows = spark.createDataFrame([(n, json.dumps(r)) for n, r in enumerate(records)], FM.INFOBOX_SCHEMA)
    films = [("1", "tt0000001", "THE FILM", "Le Film", "1990-05-01"), ("1", "tt0000001", "the film", "the film", "1990-07-01"),
             ("2", "tt0000002", "Twin", None, "1991-01-01"), ("3", None, "Zwilling", "TWIN", "1991-12-31"), ("x", None, "twin", None, "1991-01-01"),
             ("4", None, None, "", "1990-01-01"), ("5", None, "twin", None, "1991-02-31")]
    blank = dict.fromkeys(FM.METADATA_COLUMNS)
    listed = [tuple({**blank, "adult": "False", "id": i, "imdb_id": k, "title": t, "original_title": o, "release_date": d}.values()) for i, k, t, o, d in films]
    got = matching.match_by_title(REC.parse_records(rows), spark.createDataFrame(listed, FM.METADATA_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, "The  Film ", 1), (1, 2, "twin", 2), (1, 3, "twin", 2)]


def test_linked_counts_do_not_depend_on_the_numbering(spark, sf001):
    movies, ratings = MV.reconcile_movies(spark, sf001), FM.read_ratings(spark, sf001)
    links = MD.clean_metadata(spark, sf001).select(F.col("id").alias("movieId"), "imdb_id").distinct()
    direct = MV.with_linked_rating_counts(movies, ratings, links)
    again = MV.with_linked_rating_counts(movies, ratings.withColumn("movieId", -3 * F.col("movieId")),
                                         links.withColumn("movieId", -3 * F.col("movieId")))
    assert plain.canon(direct.collect(), direct.columns) == plain.canon(again.collect(), direct.columns)
    # Two made-up numbers for one film add up, and one number linked to two films counts for both.
    few = spark.createDataFrame([(1, 1, 4.0, 0), (1, 2, 4.0, 0), (2, 2, 4.0, 0), (None, 2, 4.0, 0)], FM.RATINGS_SCHEMA)
    pairs = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (2, "b"), (1, None)], "movieId long, imdb_id string")
    films = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "imdb_id string")
    got = {r.imdb_id: r.rating_4_0 for r in MV.with_linked_rating_counts(films, few, pairs).collect()}
    assert got == {"a": 3, "b": 2, "c": 0, None: 0}


def test_catalog_load_can_fail_on_invalid_values(spark, sf001):
    records = film_texts(spark, ("$1.234.567", None, None))
    metadata = FM.read_metadata(spark, sf001).limit(3)
    with pytest.raises(TS.LoadFailed):
        loads.load_catalog(records, metadata, FM.read_ratings(spark, sf001).limit(5), TS.run_store(spark, "strict"), on_invalid="raise")


def test_people_are_counted_once_per_film(spark):
    # Made-up film listed twice, its director named twice with a no-break space.
    counts = {c: 0 for c in RT.rating_count_columns()}
    base = {"kaggle_id": 1, "revenue": 5.0, "release_date": None, **counts, "rating_4_0": 2, "rating_5_0": 2,
            **{r: [] for r in people.ROLES}, "director": ["Ann", "Ann ", " ", None]}
    schema = ("kaggle_id long, revenue double, release_date date, " + ", ".join(f"{c} long" for c in counts)
              + ", " + ", ".join(f"{r} array<string>" for r in people.ROLES))
    columns = re.findall(r"(\w+) [\w<>]+", schema)
    rows = [tuple({**base, **change}[c] for c in columns) for change in ({}, {"revenue": 9.0}, {"kaggle_id": None})]
    got = [tuple(r) for r in people.track_records(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("Ann", "director", 1, None, None, 9.0, 4, 4.5)]
