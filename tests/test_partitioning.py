"""Deduplicated tables do not depend on how the pages are partitioned or ordered. Rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlog.operators.batch import PageBatch

from pages import item, page, pages_df


def _pages():
    rows = []
    for listener in (1, 2, 3):
        for day in (1, 2, 3):
            poll = f"2024-07-0{day + 1}T03:00:00Z"
            items = [item(f"2024-07-0{day + 1}T0{h}:00:00Z", f"T{(listener * h) % 5}", popularity=day * 10 + h,
                          album=(f"A{h % 3}", f"Album {day}", "1999", 10), artists=((f"R{h % 2}", f"Name {day}"),))
                     for h in range(3)]
            items.append(item(f"2024-07-0{day}T05:00:00Z", "T7", popularity=day))  # also on the previous poll
            rows.append(page(listener, poll, items))
            rows.append(page(listener, poll, items, landed_at=f"2024-07-0{day + 1}T09:00:00Z"))  # a late copy
    return rows


def _tables(df):
    batch = PageBatch(df)
    return {name: sorted(tuple(r) for r in getattr(batch, name).collect()) for name in ("plays", "albums", "artists")}


def test_tables_do_not_depend_on_partitioning(spark):
    df = pages_df(spark, _pages())
    one = _tables(df.coalesce(1))
    many = _tables(df.repartition(7).orderBy(F.rand(seed=3)))
    assert one == many
    assert len(one["plays"]) > 0 and len(one["albums"]) == 3 and len(one["artists"]) == 2
