"""Record operators on small hand-made records, including awkward ones."""

import json

from pyspark.sql import functions as F

from marquee.operators import records as R
from marquee.operators import tables as TB
from marquee.plans import films as FM
from marquee.plans import infobox as IB
from marquee.sources.records import parse_records

# Made-up infobox records for the tests.
RECORDS = [
    {"title": "A", "Director": None, "imdb_link": "x/tt0000001/"},                      # null director kept
    {"title": "B", "Directed by": "d", "imdb_link": "x", "No. of episodes": None},       # series dropped
    {"title": "C", "directed by": "d", "imdb_link": "x/tt0000003/"},                    # wrong case dropped
    {"title": "D", "Directed by": "d", "imdb_link": "x/tt12345678/",                    # eight digits
     "Story by": "s", "Screenplay by": "p", "Written by": None, "French": "f", "Hangul": ["h1", "h2"]},
    {"title": "E", "Directed by": "d", "imdb_link": "search?q=e",                       # no id
     "Released": "R", "Release Date": "RD", "Original release": "OR", "Release date": "rd"},
    {"title": "F", "Directed by": "d", "imdb_link": "search?q=f",                        # no id again
     "Productioncompany ": "pc", "Productioncompanies ": "pcs", "Box Office": "$1 million"},
    {},
]


def frame(spark):
    texts = [(i, json.dumps(r)) for i, r in enumerate(RECORDS)]
    return parse_records(spark.createDataFrame(texts, "rec_pos bigint, record string"))


def test_film_filter_uses_presence_and_exact_names(spark):
    got = sorted(r.rec_pos for r in IB.film_records(frame(spark)).collect())
    assert got == [0, 3, 4, 5]


def test_ids_and_keep_first_with_null_ids_as_one_group(spark):
    got = {r.rec_pos: r.imdb_id for r in IB.dedupe_films(frame(spark)).collect()}
    assert got == {0: "tt0000001", 3: "tt1234567", 4: None}


def test_synonym_precedence_and_null_winner(spark):
    merged = R.merge_synonyms(frame(spark), FM.SYNONYMS)
    got = {r.rec_pos: r for r in R.widen(merged, {"writers": "Writer(s)", "released": "Release date",
                                                   "companies": "Production company(s)"}, how="list").collect()}
    assert got[3].writers is None            # 'Written by' is present with null and wins
    assert got[4].released == ["R"]          # 'Released' beats 'Release Date', 'Original release'
    assert got[5].companies == ["pc"]        # 'Productioncompany ' beats 'Productioncompanies '
    keys = merged.where("rec_pos = 3").select(F.map_keys("rec")).first()[0]
    assert "Story by" not in keys and "Screenplay by" not in keys and "Writer(s)" in keys


def test_fold_keys_null_when_none_present(spark):
    folded = R.fold_keys(frame(spark), FM.ALT_TITLE_KEYS, "alt").collect()
    by_pos = {r.rec_pos: r for r in folded}
    assert by_pos[0].alt is None
    assert by_pos[3].alt == {"French": ["f"], "Hangul": ["h1", "h2"]}
    assert "French" not in by_pos[3].rec


def test_widen_ignores_keys_differing_in_case(spark):
    row = R.widen(frame(spark), {"box": "Box office"}).where("rec_pos = 5").first()
    assert row.box is None


def test_record_without_keys_gives_no_key_rows(spark):
    keys = R.explode_keys(frame(spark)).where("rec_pos = 6").count()
    assert keys == 0


def test_keep_first_ignores_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("pos"), (F.col("id") % 7).alias("k"))
    want = sorted(r.pos for r in TB.keep_first(df, ["k"], "pos").collect())
    for parts in (1, 3, 17):
        got = sorted(r.pos for r in TB.keep_first(df.repartition(parts), ["k"], "pos").collect())
        assert got == want == list(range(7))


def test_pivot_counts_sum_to_counted_rows(spark):
    # Made-up ratings with nulls and an out-of-range value.
    rows = [(1, 1, 0.5), (1, 1, 0.5), (None, 1, 5.0), (2, None, 1.0), (3, 2, 7.0), (4, 2, None), (5, 2, 2.5)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    out = {r.movieId: r for r in TB.pivot_counts(df, "movieId", "rating", "userId", FM.RATING_VALUES, "rating_").collect()}
    assert out[1].rating_0_5 == 2 and out[1].rating_5_0 == 0 and out[1].rating_1_0 is None
    assert out[2].rating_2_5 == 1 and set(out) == {1, 2}


def test_drop_sparse_columns_cut_at_ninety_percent(spark):
    rows = [(i, "x" if i == 0 else None, "y" if i < 2 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, nine_null string, eight_null string")
    assert TB.drop_sparse_columns(df).columns == ["id", "eight_null"]
    assert TB.drop_sparse_columns(df, protect=["nine_null"]).columns == ["id", "nine_null", "eight_null"]
    empty = spark.createDataFrame([], "a int")
    assert TB.drop_sparse_columns(empty).columns == []


def test_filter_flag_keeps_exact_text_only(spark):
    df = spark.createDataFrame([("False", 1), ("True", 2), ("false", 3), (" - junk", 4), (None, 5)], "adult string, n int")
    out = TB.filter_flag(df, "adult", "False")
    assert out.columns == ["n"] and [r.n for r in out.collect()] == [1]


def test_linkage_follows_long_chains(spark):
    from marquee.operators.linkage import connected_components
    n = 300
    # Made-up chain: record i shares key i with record i + 1; a separate pair and a loner.
    edges = [(i, f"k{i}") for i in range(n)] + [(i + 1, f"k{i}") for i in range(n - 1)]
    edges += [(1000, "x"), (1001, "x")]
    nodes = spark.createDataFrame([(i,) for i in list(range(n)) + [1000, 1001, 2000]], "node long")
    out = connected_components(nodes, spark.createDataFrame(edges, "node long, key string"))
    got = {r.node: r.component for r in out.collect()}
    assert all(got[i] == 0 for i in range(n))
    assert got[1000] == got[1001] == 1000 and got[2000] == 2000


def test_components_settle_whatever_the_order_of_ids(spark):
    import random

    from marquee.operators.linkage import link_components
    count = 300
    shuffled = random.Random(3).sample(range(count), count)
    for chain in (list(range(count)), [0, *range(count - 1, 0, -1)], shuffled):
        links = spark.createDataFrame(list(zip(chain, chain[1:])), "left int, right int")
        found = {r.node: r.component for r in link_components(links).collect()}
        assert found == dict.fromkeys(range(count), 0)
