"""How loads write: few files, nothing copied, and quarantines that a repeated load leaves as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlog.plans.batch import ingest_page_lines
from playlog.session import new_work_dir
from playlog.sources.star import StarTables
from test_page_lines import GOOD, TRUNCATED


def test_files_follow_dates_and_not_tasks(spark):
    star = StarTables(spark, f"{new_work_dir(spark, 'files')}/star")
    rows = spark.range(0, 4000, numPartitions=40).select(
        F.col("id").alias("listener_id"), F.lit("t").alias("track_id"), F.expr("date_add(date'2024-01-01', int(id % 5))").alias("play_date"))
    star.append("plays", rows)
    assert len(star.read("plays").inputFiles()) <= 8 and star.read("plays").count() == 4000


def test_tables_continue_a_base_that_stays_as_it_is(spark):
    old = spark.createDataFrame([("a", "A")], "album_id string, title string")
    star = StarTables(spark, f"{new_work_dir(spark, 'base')}/star", lambda table: old.selectExpr(
        "album_id", "title", "cast(null as date) release_date", "cast(null as smallint) track_count"))
    star.create_if_absent()
    star.append("albums", spark.createDataFrame([("b", "B")], old.schema))
    assert sorted(r.album_id for r in star.read("albums").collect()) == ["a", "b"]


def test_repeated_ingest_adds_nothing_to_the_quarantine(spark):
    # Made-up lines: a page whose track has no artist, a cut one, one without a listener, one with a repeated play time.
    unnamed = GOOD.replace('"listener_id": 7, ', "")
    item = GOOD[GOOD.index("[") + 1:GOOD.rindex("]")]
    doubled = GOOD.replace('"listener_id": 7', '"listener_id": 9').replace(item, f"{item}, {item}")
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate([GOOD, TRUNCATED, unnamed, doubled])],
                                  "file_name string, line_no int, value string")
    work = new_work_dir(spark, "repeat")
    for _ in range(2):
        report = ingest_page_lines(spark, lines, StarTables(spark, f"{work}/star"), f"{work}/quarantine").collect()
        assert sorted((r.line_no, r.status) for r in report)[1] == (1, "corrupt")
        assert sorted(r.line_no for r in spark.read.parquet(f"{work}/quarantine/corrupt_lines").collect()) == [1, 2]
        assert sorted(r.listener_id for r in spark.read.parquet(f"{work}/quarantine/rejected_pages").collect()) == [7, 9]
