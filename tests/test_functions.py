"""Column functions: folding, patterns, dates and exact percentages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.functions import (
    equals_ci,
    fold,
    fold_text,
    like_ci,
    locate_ci,
    parse_mdy,
    percent_of,
    scale_round,
)
from tablekit.plans import layoffs


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [("Élise", "elise"), ("ORVANTA", "orvanta"), (" Alder", " alder"), ("Bjørn", "bjorn"), ("Ñandú", "nandu"), (None, None)],
)
def test_fold(spark, text, expected):
    assert one(spark, fold("v"), text) == expected


def test_fold_text_matches_column_fold(spark):
    words = ["Zoë", "ÅSA", "çava", "Łódź", "plain"]
    got = [r.r for r in spark.createDataFrame([(w,) for w in words], "v string").select(fold("v").alias("r")).collect()]
    assert got == [fold_text(w) for w in words]


def test_fold_keeps_positions(spark):
    assert one(spark, locate_ci("e", F.col("v")), "Élise") == 1
    assert one(spark, locate_ci("e", F.col("v")), "Amara") == 0
    assert one(spark, locate_ci("e", F.col("v")), None) is None


def test_patterns(spark):
    assert one(spark, like_ci("v", "a%"), "Ámara") is True
    assert one(spark, like_ci("v", "%united%states%"), "united states.") is True
    assert one(spark, like_ci("v", "%united%states%"), "United Kingdom") is False
    assert one(spark, equals_ci("v", "orvanta"), " Orvanta") is False
    assert one(spark, equals_ci("v", "orvanta"), "ORVANTA") is True


@pytest.mark.parametrize(
    "text,expected",
    [
        ("3/6/2021", dt.date(2021, 3, 6)),
        ("03/06/2021", dt.date(2021, 3, 6)),
        ("2/30/2021", None),
        ("13/1/2022", None),
        ("2022-07-15", None),
        ("3/6/21", None),
        (None, None),
    ],
)
def test_parse_mdy(spark, text, expected):
    assert one(spark, parse_mdy("v"), text) == expected


@pytest.mark.parametrize(
    "part,whole,expected",
    [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 200000, 0.0), (1, 2000, 0.05), (-1, 3, -33.33), (5, 0, None), (None, 3, None)],
)
def test_percent_of_rounds_half_away_from_zero(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p int, w bigint")
    assert df.select(percent_of("p", "w").alias("r")).first().r == expected


@pytest.mark.parametrize("value,expected", [(10, 11), (30, 32), (25000, 26250), (-10, -11), (None, None)])
def test_scale_round(spark, value, expected):
    assert one(spark, scale_round("v", "1.05"), value, "v int") == expected


def test_stream_source_matches_only_the_table():
    from tablekit.sources.tables import stream_source

    assert stream_source("/data/x", "staff_pay") == "/data/x/[s]taff_pay.parquet"
    assert stream_source("/data/run[1]/", "staff_pay") == "/data/run\\[1\\]/[s]taff_pay.parquet"


def test_fold_does_not_expand_sharp_s(spark):
    # Documented limit: the fold is one character to one character, so 'ß' is not 'ss'.
    assert one(spark, fold("v"), "Straße") == "straße"
    assert fold_text("Straße") == "straße"


def test_accents_beyond_latin_1_and_combining_marks(spark):
    texts = [("Nguy\u1ec5n",), ("cafe\u0301 bar",), ("\u0130zmir",)]
    df = spark.createDataFrame(texts, "t string")
    assert [r[0] for r in df.select(fold("t")).collect()] == ["nguyen", "cafe bar", "izmir"]
    # Positions count the characters of the original text.
    assert [r[0] for r in df.select(locate_ci("bar", "t")).collect()] == [0, 7, 0]


def test_dates_need_the_exact_layout(spark):
    df = spark.createDataFrame([("003/6/2021",), ("3/6/+12021",), ("3/6/21",), ("3/6/2021 ",), ("3/6/2021",)], "t string")
    found = [r[0] for r in df.select(parse_mdy("t")).collect()]
    assert found == [None, None, None, None, dt.date(2021, 3, 6)]


def test_full_shutdown_is_exactly_one(spark):
    texts = ["1", "1.0", " 01.00 ", "0.99999999999", "1.00000000001", "10", "", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "percentage_laid_off string")
    assert [r[0] for r in layoffs.shutdown_rows(df).collect()] == texts[:3]
