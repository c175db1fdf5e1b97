"""Audits of landed pages on small made-up pages, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from playlog.jobs import audit as jobs, load
from playlog.operators.audit import duplicate_pages, late_landed_pages
from pages import item, page, pages_df
from test_plans import _plan


def test_late_pages_match_a_comparison_of_all_pairs(spark):
    random.seed(3)
    start, pages = datetime(2024, 3, 1, tzinfo=timezone.utc), {}
    for i in range(240):
        polled = start + timedelta(hours=random.randint(0, 900), seconds=i)
        # Made up: most pages land at once, some days late, some before their poll, and two with a wrong year.
        delay = random.choice([5, 5, 5, 0, 90_000, 400_000, -3, -7_000])
        pages[i % 3, polled] = polled + timedelta(seconds=delay)
    pages[1, start + timedelta(days=3650)] = start + timedelta(days=9)
    pages[2, start + timedelta(days=2)] = start + timedelta(days=3650)
    rows = [(listener, polled, None, landed) for (listener, polled), landed in pages.items()]
    frame = spark.createDataFrame(rows + rows[:9], "listener_id long, polled_at timestamp, items array<string>, landed_at timestamp")
    expected = {}
    for (listener, polled), landed in pages.items():
        n = sum(other == listener and p > polled and at < landed for (other, p), at in pages.items())
        if n:
            expected[listener, polled.timestamp()] = (n, int((landed - polled).total_seconds()))
    found = late_landed_pages(frame).selectExpr("listener_id", "unix_micros(polled_at) / 1e6 t", "overtaken_by", "delay_seconds").collect()
    assert {(r.listener_id, float(r.t)): (r.overtaken_by, r.delay_seconds) for r in found} == expected


@pytest.mark.parametrize("job, fields", [
    (load.count_removed, "played_at:string"), (load.check_freshness, "played_at:string"),
    (jobs.poll_coverage_gaps, "played_at:string"),
    (jobs.popularity_history, "track:struct<id:string,popularity:int>"),
    (jobs.album_title_drift, "track:struct<album:struct<id:string,name:string>>"),
])
def test_page_reports_read_only_the_fields_they_need(spark, sf0001, job, fields):
    plan = _plan(job(spark, sf0001))
    assert f"items:array<struct<{fields}>>" in plan
    assert "external_urls" not in plan.split("ReadSchema", 1)[1].split("\n")[0]


def test_copies_are_compared_without_shuffling_their_items(spark):
    poll, play = "2024-07-02T03:00:00Z", "2024-07-02T02:00:00Z"
    copies = {1: ([item(play)], [item(play)]), 2: ([item(play)], [item(play, name="")]), 3: (None, []), 4: (None, None),
              5: ([item(play, artists=None)], [item(play, artists=())]), 6: ([item(play, name=None)], [item(play, name="")]),
              7: ([item(play, album=None)], [item(play, album=(None,) * 4, album_artists=None)]), 8: ([], None, [])}
    found = duplicate_pages(pages_df(spark, [page(n, poll, items) for n, rows in copies.items() for items in rows]))
    assert {r.listener_id: (r.copies, r.landings, r.same_items) for r in found.collect()} == {
        n: (len(rows), 1, n in (1, 4)) for n, rows in copies.items()}
    plan = _plan(found)
    assert "Join" not in plan and "min(items" not in plan
