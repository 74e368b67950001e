"""Free-text parsers on hand-made values, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import casts as C
from marquee.functions import text as TX

NBSP = " "

# Made-up money texts and the dollar value each should give.
MONEY = [
    ("$21.5 million", 21_500_000.0), ("$1.5 billion", 1_500_000_000.0), ("$2 Millon", 2_000_000.0),
    ("US$ 3 million", 3_000_000.0), (f"$3{NBSP}million", 3_000_000.0), ("$1,234,567", 1_234_567.0),
    ("$4 million (US)", 4_000_000.0), ("$10–12 million", 12_000_000.0), ("$10-$12 million", 12_000_000.0),
    ("$4 million (re-release)", 4_000_000.0), ("$5 million (1990–91)", None), ("$500", None),
    ("£3 million", None), ("$1,234 million", None), (None, None), ("$1,234,567 million", 1234.0),
    ("$1.234", 1.234), ("$1.234.567", None),
]


@pytest.mark.parametrize("raw,want", MONEY)
def test_box_office_value(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(TX.box_office_value(F.col("t"))).first()[0]
    assert got == pytest.approx(want) if want is not None else got is None


def test_budget_strips_citations_but_box_office_does_not(spark):
    row = spark.createDataFrame([("$6[1] million",)], "t string").select(
        TX.budget_value(F.col("t")), TX.box_office_value(F.col("t"))).first()
    assert row[0] == 6_000_000.0 and row[1] is None


# Made-up release-date texts and the date each should give.
DATES = [
    ("July 11, 1990", dt.date(1990, 7, 11)), ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)), ("July 11, 1990 ( 1990-07-11 )", dt.date(1990, 7, 11)),
    ("July 1990", dt.date(1990, 7, 1)), ("11 July 1990", dt.date(1990, 7, 1)),
    ("July 4, 1990", dt.date(1990, 1, 1)), ("1990-07-04", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)), ("1989 (festival) July 11, 1990", dt.date(1989, 1, 1)),
    ("TBA", None), (None, None), ("February 31, 1990", None), (f"July{NBSP}11,{NBSP}1990", dt.date(1990, 7, 11)),
]


@pytest.mark.parametrize("raw,want", DATES)
def test_release_date_value(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(TX.release_date_value(F.col("t"))).first()[0]
    assert got == want


# Made-up running-time texts and the minutes each should give.
DURATIONS = [("102 minutes", 102.0), ("1 hour 42 minutes", 102.0), ("1h 5m", 65.0), ("2 hours", 120.0),
             ("95–100 minutes", 100.0), ("1 hour, 30 minutes", 60.0), ("1.5 hours", 300.0),
             ("90 Minutes", 0.0), ("unknown", 0.0), (None, None)]


@pytest.mark.parametrize("raw,want", DURATIONS)
def test_duration_minutes(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(TX.duration_minutes(F.col("t"))).first()[0]
    assert got == want


def test_imdb_id_extraction(spark):
    rows = spark.createDataFrame([("x/tt12345678/",), ("search?q=film",), (None,)], "t string").select(
        TX.extract_imdb_id(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["tt1234567", None, None]


def test_epoch_to_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.createDataFrame([(1_000_000_000,)], "s bigint").select(
                C.epoch_seconds_to_timestamp(F.col("s"))).first()[0]
            assert got == dt.datetime(2001, 9, 9, 1, 46, 40)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_flags_and_strict_checks(spark):
    df = spark.createDataFrame([("True",), ("true",), ("yes",), (None,), ("False",)], "v string")
    assert [r[0] for r in df.select(C.flag_to_boolean(F.col("v"))).collect()] == [True, False, False, False, False]
    nums = spark.createDataFrame([("12.0",), ("1e3",), ("abc",), (None,), ("-4",)], "v string")
    assert [r[0] for r in nums.select(C.does_not_convert(F.col("v"), C.lenient_double)).collect()] == [False, False, True, False, False]
    assert [r[0] for r in nums.select(C.does_not_convert(F.col("v"), C.integer_to_bigint)).collect()] == [True, True, True, False, False]
    assert [r[0] for r in nums.select(C.number_to_bigint(F.col("v"))).collect()] == [12, 1000, None, None, -4]


def test_whole_numbers_are_never_cut_short(spark):
    texts = spark.createDataFrame([("12.0",), ("12.7",), ("1e40",), ("1.3e1",), (None,)], "v string")
    assert [r[0] for r in texts.select(C.whole_number_to_bigint(F.col("v"))).collect()] == [12, None, None, 13, None]
    big = spark.createDataFrame([("99999999999999999999",)], "v string")
    assert big.select(C.does_not_convert(F.col("v"), C.integer_to_bigint)).first()[0]
