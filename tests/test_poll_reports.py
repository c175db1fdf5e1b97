"""Reports about polls and guests, on hand-worked pages made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pages import item, page, pages_df, ts
from playlog.operators import listening
from playlog.schemas import PLAYS, POLLS


def test_poll_frequency_counts_plays_across_days(spark):
    """Listener 1 plays every 40 minutes for three days, so 50 plays span 33 hours and 20 minutes; listener 2 has 51 close plays."""
    start = datetime(2024, 7, 1, 10)
    rows = [(1, start + timedelta(minutes=40 * i)) for i in range(108)] + [(2, start + timedelta(seconds=300 * i)) for i in range(50)]
    plays = spark.createDataFrame([(who, at, "Dawn", 1, "T", "A", "R", at, at.date()) for who, at in rows + rows[:3]], PLAYS)
    # The page repeats a stored play in another spelling and adds one; 10:00 at UTC-7 is 17:00 UTC.
    pages = pages_df(spark, [page(2, "2024-07-02T12:00:00Z", [item("2024-07-01T21:10:00.5Z"), item("2024-07-01T17:00:00.000+00:00"), item("never")]),
                             page(3, "2024-07-02T12:00:00Z", [item("2024-07-01T21:10:00Z")])])
    got = {r.listener_id: tuple(r)[1:] for r in listening.poll_frequency_plan(plays, pages).collect()}
    assert got == {1: (108, 120_000, 1), 2: (51, 15_000, 6), 3: (1, None, 1)}


def test_guests_count_once_a_track(spark):
    def credited(at, *ids):
        return item(at, artists=tuple((i, "name") for i in ids) if ids else None)

    pages = pages_df(spark, [
        page(1, "2024-07-02T00:00:00Z", [credited("2024-07-01T10:00:00Z", "A", "B", "B", "A"), credited("2024-07-01T09:00:00Z"),
                                         credited("2024-01-01T09:00:00Z", None, "C")]),
        # The first play again, with other artists, and the second play, whose artists were missing before.
        page(1, "2024-07-03T00:00:00Z", [credited("2024-07-01T10:00:00.0Z", "Z"), credited("2024-07-01T09:00:00Z", "B")]),
        page(2, "2024-07-03T00:00:00Z", [credited("2024-07-01T10:00:00Z", "B", "A")]),
    ])
    got = {r.artist_id: tuple(r)[1:] for r in listening.guest_artist_plays(pages).collect()}
    assert got == {"A": (1, 1, 2, 0.5), "B": (2, 1, 2, 1 / 3), "C": (0, 1, 1, 1.0)}


def test_popularity_is_compared_on_the_local_day(spark):
    """07:00 UTC is midnight at UTC-7: the first poll still shows the values of June 30."""
    def play(day, track, popularity, minute=0):
        return (1, datetime(2024, *day, 12, minute), "Dawn", popularity, track, "A", "R", datetime(2024, 7, 3), date(2024, *day))

    plays = spark.createDataFrame([play((6, 30), "T1", 50), play((7, 1), "T1", 50), play((7, 1), "T1", 60, 1), play((7, 1), "T2", 5, 2),
                                   play((7, 1), "T1", None, 3), play((7, 2), "T1", 9)], PLAYS)
    pages = pages_df(spark, [
        page(1, "2024-07-01T06:59:59Z", [item("x", "T1", popularity=40)]),
        page(2, "2024-07-01T07:00:00Z", [item("x", "T1", popularity=101), item("x", "T1", popularity=53), item("x", "T1", popularity=99)]),
        page(1, "2024-07-01T08:00:00Z", [item("x", "T1", popularity=1), item("x", "T2", popularity=5)]),
    ])
    got = {r.play_date: tuple(r)[1:] for r in listening.popularity_drift_on_load(plays, pages).collect()}
    assert got == {date(2024, 6, 30): (1, 1, 1, 10.0, 10.0, 10), date(2024, 7, 1): (4, 3, 2, 4 / 3, 10 / 3, 7),
                   date(2024, 7, 2): (1, 0, 0, None, None, None)}


def test_churn_needs_old_plays_and_successful_polls(spark):
    """Monday is July 1. Listener 1 stops playing, listener 2 never played, listener 3's page has no successful poll."""
    def poll(number, who, at, status="ok"):
        return (number, who, ts(at), ts(at), status, 200, 50)

    polls = spark.createDataFrame([poll(1, 1, "2024-07-02T00:00:00Z"), poll(2, 1, "2024-07-02T08:00:00Z"), poll(3, 1, "2024-07-08T00:00:00Z"),
                                   poll(4, 2, "2024-07-07T23:59:59Z"), poll(5, 3, "2024-07-02T00:00:00Z", "error")], POLLS)
    old = item("2024-07-01T20:00:00Z")
    pages = pages_df(spark, [
        page(1, "2024-07-02T00:00:00Z", [old]), page(1, "2024-07-02T08:00:00Z", [item("2024-07-01T20:00:00.000Z"), item("2024-06-01T00:00:00Z")]),
        page(1, "2024-07-08T00:00:00Z", [old]), page(1, "2024-07-08T00:00:00Z", [old], "2024-07-09T00:00:00Z"),
        page(2, "2024-07-07T23:59:59Z", []), page(3, "2024-07-05T00:00:00Z", [old]),
    ])
    got = {(r.listener_id, r.week.day): (r.ok_polls, r.pages, r.new_plays, r.last_played is not None, r.churned)
           for r in listening.listener_churn(polls, pages).collect()}
    assert got == {(1, 1): (2, 2, 1, True, False), (1, 8): (1, 1, 0, True, True), (2, 1): (1, 1, 0, False, False), (3, 1): (0, 1, 0, True, False)}
