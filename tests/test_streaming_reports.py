"""Streaming reports over made-up Parquet landings: a restart neither loses nor repeats anything."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from playlog.streaming import loads

from pages import item, page, pages_df


def _land(spark, landing, name, rows):
    pages_df(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))


def _work():
    work = tempfile.mkdtemp(prefix="playlog-stream-report-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    return work, landing


FIRST = [page(1, "2024-07-02T03:00:00Z", [item("2024-07-02T02:10:00Z", "T1"), item("2024-07-02T01:05:00Z", "T2")],
              landed_at="2024-07-02T03:00:10Z")]
# A later poll repeats one play in another spelling; a late copy of the first page lands again.
SECOND = [page(1, "2024-07-03T03:00:00Z", [item("2024-07-03T02:00:00Z", "T3"), item("2024-07-02T02:10:00.000+00:00", "T9")],
               landed_at="2024-07-03T03:00:10Z"),
          page(1, "2024-07-02T03:00:00Z", [item("2024-07-02T02:10:00Z", "T1"), item("2024-07-02T01:05:00Z", "T2")],
               landed_at="2024-07-04T00:00:00Z")]


def test_hourly_counts_survive_a_restart(spark):
    work, landing = _work()
    start = lambda: loads.start_hourly_plays(spark, f"{landing}/*", f"{work}/out", f"{work}/ckpt").awaitTermination()
    _land(spark, landing, "a", FIRST)
    start()
    _land(spark, landing, "b", SECOND)
    start()
    got = sorted((r.window_start, r.plays) for r in loads.read_hourly_plays(spark, f"{work}/out").collect())
    assert got == [(datetime(2024, 7, 2, 1), 1), (datetime(2024, 7, 2, 2), 1), (datetime(2024, 7, 3, 2), 1)]


def test_each_play_is_emitted_once_from_its_first_landing(spark):
    work, landing = _work()
    start = lambda: loads.start_play_dedup(spark, f"{landing}/*", f"{work}/out", f"{work}/ckpt").awaitTermination()
    _land(spark, landing, "a", FIRST)
    start()
    _land(spark, landing, "b", SECOND)
    start()
    start()
    got = sorted((r.instant, r.track_id) for r in loads.read_plays_once(spark, f"{work}/out").collect())
    assert [t for _, t in got] == ["T2", "T1", "T3"]


def test_full_pages_alert_once(spark):
    work, landing = _work()
    full = [item(f"2024-07-02T02:{m:02d}:00Z", f"T{m}") for m in range(50)]
    rows = [page(5, "2024-07-02T03:00:00Z", full, landed_at="2024-07-02T03:00:01Z")]
    copy = [page(5, "2024-07-02T03:00:00Z", full, landed_at="2024-07-02T09:00:00Z")]
    start = lambda: loads.start_cap_alerts(spark, f"{landing}/*", f"{work}/out", f"{work}/ckpt").awaitTermination()
    _land(spark, landing, "a", rows + FIRST)
    start()
    _land(spark, landing, "b", copy)
    start()
    got = [(r.listener_id, r.kept_items, r.first_landed_at) for r in loads.read_cap_alerts(spark, f"{work}/out").collect()]
    assert got == [(5, 50, datetime(2024, 7, 2, 3, 0, 1))]
