"""Physical plans: no Python evaluation, anti-joins stay anti-joins, key scans prune partitions."""

from __future__ import annotations

import io
from datetime import date
from contextlib import redirect_stdout

from playlog.jobs import audit, insights, listening, load
from playlog.session import new_work_dir
from playlog.operators.batch import PageBatch
from playlog.plans.batch import accepted_items, repair_missing_albums, repair_missing_artists
from playlog.sources.star import StarTables, scan_loaded_keys, stamp_inserted_at
from playlog.tables import read_table

from pages import golden_page


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_no_python_in_any_report_plan(spark, sf0001):
    jobs = [load.new_plays, load.validate_plays, load.quarantine_bad_items, load.dedup_albums,
            listening.listening_sessions, listening.latest_n_plays, listening.year_in_review,
            audit.late_landed_pages, audit.poll_coverage_gaps, insights.artist_overlap, insights.track_cooccurrence]
    for job in jobs:
        plan = _plan(job(spark, sf0001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def test_new_rows_are_a_left_anti_join(spark, sf0001):
    for job in (load.new_plays, load.new_albums, load.new_artists):
        assert "LeftAnti" in _plan(job(spark, sf0001))


def test_fact_key_scan_prunes_partitions(spark):
    star = StarTables(spark, f"{new_work_dir(spark, 'plan')}/star")
    star.create_if_absent()
    star.append("plays", stamp_inserted_at(PageBatch(golden_page(spark)).plays, "2024-07-02T04:00:00Z"))
    keys = scan_loaded_keys(star.read("plays"), date_range=(date(2024, 7, 1), date(2024, 7, 1)))
    plan = _plan(keys)
    assert "PartitionFilters: [isnotnull(play_date" in plan
    assert keys.count() == 2


def test_flagship_scan_reads_only_declared_columns(spark, sf0001):
    plan = _plan(load.new_plays(spark, sf0001))
    assert "ReadSchema: struct<listener_id:bigint,timestamp_id:timestamp_ntz>" in plan


def test_pages_are_shuffled_with_the_asked_fields_only(spark, sf0001):
    for job, first in ((load.project_albums, "album_id"), (load.filter_lookback, "played_at"), (load.project_plays, "played_at")):
        plan = _plan(job(spark, sf0001))
        assert f"struct({first}, " in plan and "artist_url, " not in plan, job.__name__


def test_kept_items_of_a_load_are_not_shuffled_again(spark, sf0001):
    batch = PageBatch(read_table(spark, sf0001, "play_pages")).persist()
    try:
        assert batch.kept.count() and accepted_items(batch).count()
        assert "Exchange" not in accepted_items(batch)._jdf.queryExecution().executedPlan().toString().partition("InMemoryTableScan")[0]
    finally:
        batch.unpersist()


def test_dimension_repairs_shuffle_only_the_fields_they_need(spark, sf0001):
    plays, albums, artists, pages = (read_table(spark, sf0001, t) for t in ("plays", "albums", "artists", "play_pages"))
    assert "track_name, " not in _plan(repair_missing_albums(plays, albums, pages))
    assert "track_name, " not in _plan(repair_missing_artists(plays, artists, pages))


def test_recommendations_are_scored_before_candidates_meet(spark):
    from playlog.operators.models import next_track_model
    plays = spark.sql("select id % 5 as listener_id, concat('t', id) as track_id, concat('a', id % 3) as artist_id from range(30)")
    near = spark.sql("select 0L as listener_id, 1L as neighbour_id")
    recommended = next_track_model(plays, iterations=1, rank=2, neighbours=near)
    assert recommended.count() == 50
    assert "Join" not in _plan(recommended).partition("Union")[0]
