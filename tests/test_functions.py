"""Column expressions on hand-written edge cases, with ANSI mode on and off."""

import datetime

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import (
    char_length,
    vote_share,
    lenient_int,
    rounded_mean,
    strict_date,
    strip_unicode_space,
    verified_flag,
    word_count,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(session):
    values = [" 4 ", "4.5", "-4.9", "4.", ".5", "+7", "\t7\n", "007", "-0", "2147483647",
              "\u00a08\u3000", "-2147483648", "2147483648", "1e2", "x", "", "99999999999", None,
              "n/a", "five", ".", "-", "4.5.1", "N/A", "\u00a0", "#5", "4 5"]
    expected = [4, 4, -4, 4, 0, 7, 7, 7, 0, 2147483647,
                8, -2147483648, None, None, None, None, None, None,
                None, None, None, None, None, None, None, None, None]
    assert _apply(session, values, lenient_int) == expected


def test_strict_date(session):
    values = ["2014-07-04", "2015-02-30", "2015-8-3", "2015-08-31 x", "", "2015-08-31 00:00:00",
              "2015/08/31", "unknown", "2014-05-32", None, "2012-02-29", " 2014-07-04",
              "2014-07-04\n"]
    got = _apply(session, values, strict_date)
    assert got == [datetime.date(2014, 7, 4), None, None, None, None, None, None, None, None,
                   None, datetime.date(2012, 2, 29), None, None]


def test_word_count(session):
    values = [None, "", " \t\n", "a  b\tc", "a<br />b", "a b", "a\u000bb", "one", " x y "]
    assert _apply(session, values, word_count) == [0, 0, 0, 3, 2, 1, 2, 1, 2]


def test_vote_share(session):
    rows = [(3, 4), (0, 0), (None, 4), (3, None), (5, 2), (1, -1), (-1, 2)]
    df = session.createDataFrame(rows, "h int, t int")
    got = [r[0] for r in df.select(vote_share("h", "t")).collect()]
    assert got == [0.75, 0.0, 0.0, 0.0, 2.5, 0.0, -0.5]


def test_lengths_and_flags(session):
    assert _apply(session, [None, " hi ", "\U0001f600", ""],
                  lambda c: char_length(c, missing_as_zero=True)) == [0, 4, 1, 0]
    assert _apply(session, ["Y", "y", " y ", "N", "yes", None, "", "\ty"],
                  verified_flag) == [1, 1, 1, 0, 0, 0, 0, 0]


def test_strip_unicode_space(session):
    values = ["\u00a0x\u3000", "\ufeffx ", " a\tb ", "  y\u0085", "\u2003z\u200a"]
    expected = ["x", "\ufeffx", "a\tb", "y", "z"]
    assert _apply(session, values, strip_unicode_space) == expected


def test_rounded_mean_halves_away_from_zero(session):
    up = session.createDataFrame([(2,)] + [(1,)] * 199, "x int")
    assert up.agg(rounded_mean("x", 2)).first()[0] == 1.01
    down = session.createDataFrame([(-2,)] + [(-1,)] * 199, "x int")
    assert down.agg(rounded_mean("x", 2)).first()[0] == -1.01
    empty = session.createDataFrame([(None,)], "x int")
    assert empty.agg(rounded_mean("x", 2)).first()[0] is None


def test_long_review_flag_is_strictly_above_the_mean(session):
    from reviewlake.operators.features import add_long_review_flag

    df = session.createDataFrame([(1,), (2,), (3,)], "review_word_count int")
    flags = [r.is_long_review for r in add_long_review_flag(df).orderBy("review_word_count").collect()]
    assert flags == [0, 0, 1]
    fixed = [r.is_long_review for r in add_long_review_flag(df, 0.5).orderBy("review_word_count").collect()]
    assert fixed == [1, 1, 1]
