"""Column functions: strict ISO-8601 play times, release dates, the fixed UTC-7 wall clock."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from playlog.functions import (first_element, parse_instant, parse_release_date, to_wall_clock, utc_date,
                               wall_clock_text, wall_clock_text_route, wall_clock_to_instant)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first().out


def test_play_time_spellings_of_one_moment_agree(spark):
    spellings = ["2024-07-01T03:00:00.000Z", "2024-07-01T03:00:00Z", "2024-07-01T03:00:00.000000Z",
                 "2024-07-01T03:00:00.000+00:00", "2024-07-01T05:00:00+02:00", "2024-06-30T20:00:00.0-07:00"]
    df = spark.createDataFrame([(s,) for s in spellings], "v string")
    assert df.select(parse_instant("v").alias("i")).distinct().count() == 1


def test_play_time_rejects_other_text(spark):
    bad = ["", "N/A", "yesterday", "2024-02-30T25:61:00.000Z", "2024-07-01 03:00:00Z", "2024-07-01T03:00:00",
           "2024-07-01T03:00:00.1234567Z", " 2024-07-01T03:00:00Z", "2024-07-01T03:00:00Z\n", "2024-7-01T03:00:00Z"]
    df = spark.createDataFrame([(s,) for s in bad], "v string")
    assert [r.i for r in df.select(parse_instant("v").alias("i")).collect()] == [None] * len(bad)


def test_release_dates(spark):
    cases = {"1997": date(1997, 1, 1), "2001-06": date(2001, 6, 1), "2019-05-17": date(2019, 5, 17),
             "0000": None, "0000-06": None, "2019-13-40": None, "2019-02-29": None, "2020-02-29": date(2020, 2, 29),
             " 1997": None, "1997 ": None, "97": None, "1997-6": None, "19970": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.d for r in df.select("v", parse_release_date("v").alias("d")).collect()}
    assert got == cases


def test_first_element_of_empty_or_null_array_is_null(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    assert [r.f for r in df.select(first_element("a").alias("f")).collect()] == [1, None, None]


instants = st.datetimes(min_value=datetime(1971, 1, 1), max_value=datetime(2037, 12, 31),
                        timezones=st.just(timezone.utc))


@settings(max_examples=25, deadline=None)
@given(st.lists(instants, min_size=1, max_size=20, unique=True),
       st.sampled_from(["UTC", "America/Denver", "Asia/Kolkata", "Europe/Berlin"]))
def test_wall_clock_is_exact_and_independent_of_the_session_zone(spark, values, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v.isoformat().replace("+00:00", "Z"),) for v in values], "v string")
        out = df.select(
            "v", to_wall_clock(parse_instant("v")).alias("w"),
            wall_clock_text_route(parse_instant("v")).alias("t"),
            (wall_clock_to_instant(to_wall_clock(parse_instant("v"))) == parse_instant("v")).alias("back"),
            wall_clock_text(to_wall_clock(parse_instant("v"))).alias("text"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in out:
        expected = datetime.fromisoformat(row.v.replace("Z", "+00:00")).replace(tzinfo=None) - timedelta(hours=7)
        assert row.w == expected
        assert row.t == expected
        assert row.back
        assert row.text == expected.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert len({r.w for r in out}) == len(values)


def test_utc_date_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        got = _one(spark, lambda c: utc_date(parse_instant(c)), "2024-07-01T03:00:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == date(2024, 7, 1)
