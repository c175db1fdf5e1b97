"""Repairs of stored tables, recovery of lost plays and load reports, on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pages import item, page, pages_df
from playlog.operators.audit import artist_name_audit, stored_key_audit
from playlog.plans.batch import LoadOptions, explain_load, load_valid_pages
from playlog.schemas import STAR
from playlog.session import new_work_dir
from playlog.sources.star import StarTables

OPTIONS = LoadOptions(load_time="2024-07-05T00:00:00Z")


@pytest.fixture
def star(spark):
    tables = StarTables(spark, f"{new_work_dir(spark, 'test-repairs')}/star")
    tables.create_if_absent()
    return tables


def play(listener, minute, track="T1", popularity=5, loaded=1):
    at = datetime(2024, 7, 1, 10, minute)
    return (listener, at, "Dawn", popularity, track, "A1", "R1", datetime(2024, 7, loaded), date(2024, 7, 1))


def fill(star, table, rows):
    star.append(table, star.spark.createDataFrame(rows, STAR[table]))


def fill_with_broken_keys(star):
    fill(star, "plays", [play(1, 0), play(1, 0), play(1, 0, "T2", loaded=2), play(1, 1), play(2, 0, popularity=None),
                         play(2, 0, popularity=7), play(2, 0, popularity=3)])
    fill(star, "albums", [("A1", "B", None, 3), ("A1", "B", date(2020, 1, 1), 3), ("a1", "B", None, 3)])
    fill(star, "artists", [("R1", "Alder", "u")] * 4)


def check_repaired(star, conflicts):
    assert sorted(star.read("plays").collect()) == [play(1, 0), play(1, 1), play(2, 0, popularity=3)]
    assert sorted((r.album_id, r.release_date) for r in star.read("albums").collect()) == [("A1", date(2020, 1, 1)), ("a1", None)]
    assert star.read("artists").count() == 1
    aside = {t: star.spark.read.schema(STAR[t]).parquet(f"{conflicts}/{t}").count() for t in STAR}
    assert aside == {"plays": 3, "albums": 1, "artists": 0}
    audit = stored_key_audit(*(star.read(t) for t in ("plays", "albums", "artists"))).collect()
    assert all(row.repeated_keys == 0 for row in audit)


def lossy_pages(spark):
    """The first page is rejected for one item; the second still shows an old play and repeats one of its own."""
    faulty = item("2024-07-01T20:00:00Z", "T9", name=None, album=("A9", "Nine", "2020", 1))
    return pages_df(spark, [
        page(1, "2024-07-02T00:00:00Z", [item("2024-07-01T22:00:00Z", "T1", popularity=50), faulty]),
        page(1, "2024-07-04T00:00:00Z", [item("2024-07-03T22:00:00Z", "T3"), item("2024-07-01T22:00:00.000+00:00", "T1", popularity=60),
                                         item("2024-07-01T21:00:00Z", "T2", album=("A2", "Two", "2020", 1), artists=(("R2", "Birch"),))]),
    ])


def test_a_refused_load_names_the_check(spark, star):
    path = f"{new_work_dir(spark, 'test-reports')}/checks"
    bad = [item("2024-07-01T22:00:00Z", "T1"), item("2024-07-01T21:00:00Z", "T" * 23, name=None), item("2024-07-01T20:00:00Z", name=None)]
    pages = pages_df(spark, [page(1, "2024-07-02T00:00:00Z", bad), page(2, "2024-07-02T00:00:00Z", []),
                             page(3, "2024-07-02T00:00:00Z", [item("2024-07-01T22:00:00Z", album=("A3", None, "0000", 1))])])
    report = {(r.table_name, r.check_name): r for r in explain_load(spark, pages, star, path, OPTIONS).collect()}
    assert len(report) == 12 and {r.status for r in report.values()} == {"rejected"}
    assert [k for k, r in report.items() if r.decisive] == [("plays", "no_nulls")]
    counts = {k: (r.violations, r.pages) for k, r in report.items() if r.violations}
    assert counts == {("plays", "not_empty"): (1, 1), ("plays", "no_nulls"): (2, 1), ("plays", "column_limits"): (1, 1),
                      ("albums", "no_nulls"): (1, 1)}
    assert spark.read.parquet(path).count() == 12 and star.read("plays").isEmpty()


def test_a_successful_load_reports_its_warning(spark, star):
    path = f"{new_work_dir(spark, 'test-reports')}/checks"
    full = [item(f"2024-07-01T22:{minute:02}:00Z") for minute in range(50)]
    report = explain_load(spark, pages_df(spark, [page(1, "2024-07-02T00:00:00Z", full)]), star, path, OPTIONS)
    assert report.where("status = 'loaded' and not decisive").count() == 12
    assert [(r.check_name, r.pages) for r in report.where(F.col("violations") > 0).collect()] == [("page_cap", 1)]
    assert star.read("plays").count() == 50
