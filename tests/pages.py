"""Builders of small page tables for tests. All names, ids and times here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from playlog.schemas import PAGE


def ts(text: str) -> datetime:
    """An aware UTC datetime from ISO text ending in Z."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def item(played_at, track_id="T1", name="Dawn", popularity=61, artists=(("R1", "Alder"),),
         album=("A1", "First", "2019-05-17", 12), album_artists=("Alder",)):
    """One page item; ``artists`` are (id, name) pairs, urls are derived from ids."""
    artist_structs = None if artists is None else [
        (a_id, a_name, (f"https://example.com/{a_id}",)) for a_id, a_name in artists]
    album_struct = None if album is None else (
        album[0], album[1], album[2], album[3],
        None if album_artists is None else [(n,) for n in album_artists])
    return (played_at, (track_id, name, popularity, artist_structs, album_struct))


def page(listener_id, polled_at, items, landed_at=None):
    polled = ts(polled_at)
    landed = ts(landed_at) if landed_at else polled
    return (listener_id, polled, items, landed)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE)


GOLDEN_POLL = "2024-07-02T03:00:00Z"


def golden_items():
    """The hand-worked page: cutoff 2024-07-01T03:00Z; the third play sits on it, the fourth is 1 ms older."""
    return [
        item("2024-07-02T02:10:00.123Z", "T1", "Dawn", 61, (("R1", "Alder"),), ("A1", "First", "2019-05-17", 12),
             ("Alder",)),
        item("2024-07-01T20:00:00Z", "T2", "Noon", 0, (("R2", "Birch"), ("R4", "Guest")), ("A2", "Mix", "1997", 40),
             ("Various Artists",)),
        item("2024-07-01T03:00:00.000Z", "T1", "Dawn", 60, (("R1", "Alder"),),
             ("A1", "First (old title)", "2019-05-17", 12), ("Alder",)),
        item("2024-07-01T02:59:59.999Z", "T3", "Dusk", 15, (("R3", "Cedar"),), ("A3", "Gone", "2001-06", 8),
             ("Cedar",)),
    ]


def golden_page(spark):
    return pages_df(spark, [page(1, GOLDEN_POLL, golden_items())])
