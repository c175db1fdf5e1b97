"""The hand-worked page loads into the expected three tables and passes every check."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F
from playlog.operators.batch import PageBatch
from playlog.plans.batch import LoadOptions, run_batch
from playlog.session import new_work_dir
from playlog.sources.star import StarTables

from pages import golden_page


def test_golden_plays(spark):
    batch = PageBatch(golden_page(spark))
    rows = sorted(batch.plays.select("timestamp_id", "track_name", "popularity", "track_id", "album_id",
                                     "artist_id").collect(), reverse=True)
    assert [tuple(r) for r in rows] == [
        (datetime(2024, 7, 1, 19, 10, 0, 123000), "Dawn", 61, "T1", "A1", "R1"),
        (datetime(2024, 7, 1, 13, 0, 0), "Noon", 0, "T2", "A2", "R2"),
        (datetime(2024, 6, 30, 20, 0, 0), "Dawn", 60, "T1", "A1", "R1"),
    ]


def test_golden_dimensions(spark):
    batch = PageBatch(golden_page(spark))
    assert sorted(tuple(r) for r in batch.albums.collect()) == [
        ("A1", "First", date(2019, 5, 17), 12), ("A2", "Mix", date(1997, 1, 1), 40)]
    assert sorted(tuple(r) for r in batch.artists.collect()) == [
        ("R1", "Alder", "https://example.com/R1"), ("R2", "Birch", "https://example.com/R2")]
    album_named = PageBatch(golden_page(spark), artist_name_from="album")
    assert dict((r.artist_id, r.name) for r in album_named.artists.collect()) == {"R1": "Alder",
                                                                                  "R2": "Various Artists"}


def test_golden_load_and_reload(spark):
    star = StarTables(spark, f"{new_work_dir(spark, 'test-golden')}/star")
    options = LoadOptions(load_time="2024-07-02T04:00:00Z")
    first = {r.table_name: (r.status, r.appended) for r in run_batch(spark, golden_page(spark), star, options).collect()}
    assert first == {"plays": ("loaded", 3), "albums": ("loaded", 2), "artists": ("loaded", 2)}
    again = {r.table_name: (r.status, r.appended) for r in run_batch(spark, golden_page(spark), star, options).collect()}
    assert again == {"plays": ("loaded", 0), "albums": ("loaded", 0), "artists": ("loaded", 0)}
    stored = star.read("plays")
    assert stored.count() == 3
    assert stored.select(F.min("date_time_inserted")).first()[0] == datetime(2024, 7, 1, 21, 0)
    assert sorted(r.play_date for r in stored.select("play_date").distinct().collect()) == [
        date(2024, 6, 30), date(2024, 7, 1)]
