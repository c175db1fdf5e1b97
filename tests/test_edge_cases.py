"""Edge cases of the load, each a small change to the hand-worked page. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from playlog.operators.batch import PageBatch
from playlog.plans.batch import LoadOptions, backfill_star_tables, load_valid_pages, run_batch
from playlog.session import new_work_dir
from playlog.sources.star import StarTables

from pages import GOLDEN_POLL, golden_items, item, page, pages_df

LOAD = LoadOptions(load_time="2024-07-02T04:00:00Z")


def _star(spark, name):
    return StarTables(spark, f"{new_work_dir(spark, name)}/star")


def _load(spark, rows, star=None):
    star = star or _star(spark, "edge")
    out = {r.table_name: (r.status, r.appended) for r in run_batch(spark, pages_df(spark, rows), star, LOAD).collect()}
    return out, star


def test_removing_the_stale_play_keeps_both_dimensions(spark):
    out, _ = _load(spark, [page(1, GOLDEN_POLL, golden_items()[:3])])
    assert out == {"plays": ("loaded", 3), "albums": ("loaded", 2), "artists": ("loaded", 2)}


def test_stale_play_first_gives_the_same_tables(spark):
    items = golden_items()
    reordered = [items[3]] + items[:3]
    batch = PageBatch(pages_df(spark, [page(1, GOLDEN_POLL, reordered)]))
    assert batch.plays.count() == 3
    assert sorted(r.album_id for r in batch.albums.collect()) == ["A1", "A2"]
    assert {r.album_id: r.title for r in batch.albums.collect()}["A1"] == "First"


def test_two_listeners_share_a_play_time_and_both_load(spark):
    out, _ = _load(spark, [page(1, GOLDEN_POLL, golden_items()), page(2, GOLDEN_POLL, golden_items())])
    assert out["plays"] == ("loaded", 6)


def test_two_polls_returning_one_play_load_it_once_from_the_earlier_poll(spark):
    early = page(1, "2024-07-02T02:30:00Z", [item("2024-07-02T02:10:00.123Z", popularity=50)])
    late = page(1, GOLDEN_POLL, [item("2024-07-02T02:10:00.123+00:00", popularity=61)])
    batch = PageBatch(pages_df(spark, [late, early]))
    rows = batch.plays.collect()
    assert len(rows) == 1 and rows[0].popularity == 50


def test_a_play_after_the_poll_is_kept(spark):
    ahead = item("2024-07-02T03:02:00Z", "T8")
    batch = PageBatch(pages_df(spark, [page(1, GOLDEN_POLL, golden_items() + [ahead])]))
    assert batch.kept.count() == 4


def test_a_later_rename_does_not_change_the_stored_title(spark):
    star = _star(spark, "rename")
    _load(spark, [page(1, GOLDEN_POLL, golden_items())], star)
    renamed = item("2024-07-03T01:00:00Z", "T1", album=("A1", "FIRST", "2019-05-17", 12))
    out, _ = _load(spark, [page(1, "2024-07-03T03:00:00Z", [renamed])], star)
    assert out["albums"] == ("loaded", 0)
    assert {r.album_id: r.title for r in star.read("albums").collect()}["A1"] == "First"


def test_rerun_after_a_stop_between_writes_completes_without_duplicates(spark):
    star = _star(spark, "stop")
    star.create_if_absent()
    batch = PageBatch(pages_df(spark, [page(1, GOLDEN_POLL, golden_items())]))
    star.append("albums", batch.albums)
    star.append("artists", batch.artists)
    out, _ = _load(spark, [page(1, GOLDEN_POLL, golden_items())], star)
    assert out == {"plays": ("loaded", 3), "albums": ("loaded", 0), "artists": ("loaded", 0)}
    assert star.read("albums").count() == 2 and star.read("plays").count() == 3


def test_session_time_zone_does_not_change_the_tables(spark):
    rows = [page(1, GOLDEN_POLL, golden_items()), page(2, "2024-11-03T09:00:00Z", [
        item("2024-11-03T08:30:00Z", "T1"), item("2024-11-03T07:30:00Z", "T2")])]
    def collect():
        b = PageBatch(pages_df(spark, rows))
        return sorted(tuple(r) for r in b.plays.drop("polled_at").collect())
    utc = collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        denver = collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == denver
    assert len(utc) == 5


def test_per_page_load_rejects_only_the_faulty_page(spark):
    good = page(1, GOLDEN_POLL, golden_items())
    bad = page(2, GOLDEN_POLL, golden_items() + [item(None, "T5")])
    star = _star(spark, "per-page")
    quarantine = f"{new_work_dir(spark, 'quarantine')}/pages"
    report = {r.listener_id: r for r in load_valid_pages(spark, pages_df(spark, [good, bad]), star, LOAD,
                                                         quarantine).collect()}
    assert report[1].accepted and report[1].new_plays == 3 and report[1].reasons == []
    assert not report[2].accepted and report[2].reasons == ["bad_time"] and report[2].new_plays == 0
    assert spark.read.parquet(quarantine).count() == 1
    again = load_valid_pages(spark, pages_df(spark, [good, bad]), star, LOAD)
    assert again.agg(F.sum("new_plays")).first()[0] == 0


def test_backfill_equals_loading_polls_one_by_one(spark):
    polls = [
        page(1, "2024-07-01T03:00:00Z", [item("2024-07-01T01:00:00Z", "T1", popularity=10),
                                         item("2024-06-30T23:00:00Z", "T2", popularity=11)]),
        page(1, GOLDEN_POLL, [item("2024-07-02T01:00:00Z", "T3", popularity=12),
                              item("2024-07-01T04:00:00Z", "T4", popularity=13),
                              item("2024-07-01T01:00:00Z", "T1", popularity=99)]),
        page(2, "2024-07-01T12:00:00Z", [item("2024-07-01T11:00:00Z", "T1", popularity=15,
                                              album=("A1", "Renamed", "2019-05-17", 12))]),
    ]
    whole = backfill_star_tables(spark, pages_df(spark, polls), _star(spark, "backfill"), LOAD)
    one_by_one = _star(spark, "one-by-one")
    for p in sorted(polls, key=lambda r: r[1]):
        load_valid_pages(spark, pages_df(spark, [p]), one_by_one, LOAD)
    stepwise = one_by_one.read("plays").drop("date_time_inserted")
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in stepwise.collect())
