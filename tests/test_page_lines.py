"""Raw landed JSON lines: declared schema, corrupt-line detection. Lines here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from playlog.sources.pages import parse_page_lines

GOOD = ('{"listener_id": 7, "polled_at": "2024-04-01T00:00:00.000Z", "items": [{"played_at": '
        '"2024-03-31T23:00:00.000Z", "track": {"id": "T1", "name": "Caf\\u00e9", "popularity": 5, "artists": [], '
        '"album": {"id": "A1", "name": "X", "release_date": "1997", "total_tracks": 3, "artists": []}}}]}')
LITERAL = GOOD.replace("Caf\\u00e9", "Café").replace('"listener_id": 7', '"listener_id": 8')
STRING_NUMBER = GOOD.replace('"popularity": 5', '"popularity": "5"').replace('"listener_id": 7', '"listener_id": 9')
EXTRA = GOOD[:-1] + ', "cursors": {"after": "1"}}'
TRUNCATED = GOOD[:80]


def test_line_parsing(spark):
    lines = spark.createDataFrame([("f", 1, GOOD), ("f", 2, LITERAL), ("f", 3, STRING_NUMBER), ("f", 4, EXTRA),
                                   ("f", 5, TRUNCATED), ("f", 6, "   "), ("f", 7, "")],
                                  "file_name string, line_no int, value string")
    got = {r.line_no: r for r in parse_page_lines(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].parsed and got[1].listener_id == 7 and got[1].item_count == 1
    assert got[1].polled_at.replace(tzinfo=timezone.utc) == datetime(2024, 4, 1, tzinfo=timezone.utc) \
        or got[1].polled_at == datetime(2024, 4, 1)
    assert got[2].parsed and got[4].parsed
    assert not got[3].parsed and got[3].listener_id is None
    assert not got[5].parsed


def test_escaped_and_literal_text_parse_alike(spark):
    from playlog.sources.pages import parse_lines
    lines = spark.createDataFrame([("f", 1, GOOD), ("f", 2, LITERAL)], "file_name string, line_no int, value string")
    names = {r.line_no: r.items[0].track.name for r in parse_lines(lines).collect()}
    assert names[1] == names[2] == "Café"


def test_only_one_strict_object_parses(spark):
    # Made-up damage of a good line.
    cases = {
        GOOD + GOOD: False, GOOD + " garbage}": False, GOOD + "," + GOOD: False, GOOD.replace('"', "'"): False,
        GOOD.replace('"id": "T1"', '"id": 5'): False, GOOD.replace('"id": "A1"', '"id": {"x": 1}'): False,
        GOOD + "\r": True, "\t" + GOOD: True, "\t": None, "\r": None, GOOD.replace('"id": "T1"', '"id": null'): True,
        GOOD.replace('"track": {', '"context": {"id": 5}, "device": {"name": 7}, "track": {"images": [{"id": 1}], '): True,
        GOOD.replace('"items"', '"id": 5, "items"'): True, GOOD.replace('"2024-04-01T00:00:00.000Z"', "5"): False,
        "[" + GOOD + "]": False, "5": False, '{"listener_id": 4}': True, "{}": True,
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)], "file_name string, line_no int, value string")
    got = {r.line_no: r.parsed for r in parse_page_lines(lines).collect()}
    assert {line: got.get(i) for i, line in enumerate(cases)} == cases
