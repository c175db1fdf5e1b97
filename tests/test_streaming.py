"""The incremental load over JSON landing files: restart from the checkpoint, replay appends nothing.

All pages here are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

from playlog.plans.batch import LoadOptions
from playlog.sources.star import StarTables
from playlog.streaming.loads import start_incremental_load


def _item(played_at, track, artist, album):
    return {"played_at": played_at, "track": {
        "id": track, "name": f"name {track}", "popularity": 10,
        "artists": [{"id": artist, "name": f"artist {artist}", "external_urls": {"web": f"https://example.com/{artist}"}}],
        "album": {"id": album, "name": f"album {album}", "release_date": "2001-06", "total_tracks": 9,
                  "artists": [{"name": f"artist {artist}"}]}}}


def _land(folder, name, pages):
    with open(os.path.join(folder, name), "w") as out:
        for page in pages:
            out.write(json.dumps(page) + "\n")


def test_incremental_json_load_restarts_without_repeats(spark):
    work = tempfile.mkdtemp(prefix="playlog-stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    star = StarTables(spark, os.path.join(work, "star"))
    options = LoadOptions(load_time="2024-07-03T00:00:00Z")
    first = {"listener_id": 1, "polled_at": "2024-07-02T03:00:00Z", "items": [
        _item("2024-07-02T02:00:00Z", "T1", "R1", "A1"), _item("2024-07-02T01:00:00Z", "T2", "R1", "A1"),
        _item("2024-06-20T01:00:00Z", "T9", "R9", "A9")]}
    # The next poll overlaps the first by one play, spelled differently.
    second = {"listener_id": 1, "polled_at": "2024-07-03T03:00:00Z", "items": [
        _item("2024-07-03T02:00:00Z", "T3", "R2", "A2"), _item("2024-07-02T02:00:00.000+00:00", "T1", "R1", "A1")]}
    bad = {"listener_id": 2, "polled_at": "2024-07-03T03:00:00Z", "items": [_item(None, "T4", "R3", "A3")]}

    def run():
        start_incremental_load(spark, landing, star, os.path.join(work, "checkpoint"), options,
                               os.path.join(work, "rejected"), fmt="json").awaitTermination()

    _land(landing, "part-1.json", [first])
    run()
    assert star.read("plays").count() == 2
    _land(landing, "part-2.json", [second, bad])
    run()
    plays = sorted((r.listener_id, r.track_id) for r in star.read("plays").collect())
    assert plays == [(1, "T1"), (1, "T2"), (1, "T3")]
    assert sorted(r.album_id for r in star.read("albums").collect()) == ["A1", "A2"]
    assert spark.read.parquet(os.path.join(work, "rejected")).count() == 1
    run()
    assert star.read("plays").count() == 3
