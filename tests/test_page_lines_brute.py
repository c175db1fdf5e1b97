"""Raw-line parsing and ingest statuses against a plain-Python reading of the same lines."""

from __future__ import annotations

import json
import re

import pandas as pd

from playlog.jobs import load
from playlog.tables import read_table

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
INT_FIELDS = {"popularity", "total_tracks"}


def _types_ok(value, path=()):
    """True when every present field has the declared JSON type."""
    if isinstance(value, dict):
        for k, v in value.items():
            if v is None:
                continue
            if k in INT_FIELDS or (k == "listener_id" and not path):
                if not isinstance(v, int) or isinstance(v, bool):
                    return False
            elif k in ("items", "artists"):
                if not isinstance(v, list) or not all(isinstance(x, dict) for x in v):
                    return False
                if not all(_types_ok(x, path + (k,)) for x in v):
                    return False
            elif k in ("track", "album", "external_urls"):
                if not isinstance(v, dict) or not _types_ok(v, path + (k,)):
                    return False
            elif k in ("played_at", "id", "name", "release_date", "web", "polled_at"):
                if not isinstance(v, str):
                    return False
    return True


def _brute(lines: pd.DataFrame) -> dict:
    out = {}
    for row in lines.itertuples():
        if row.value is None or not row.value.strip():
            continue
        try:
            doc = json.loads(row.value)
            ok = isinstance(doc, dict) and _types_ok(doc)
        except ValueError:
            ok = False
        out[(row.file_name, row.line_no)] = (ok, doc.get("listener_id") if ok else None,
                                             len(doc["items"]) if ok and isinstance(doc.get("items"), list) else None)
    return out


def test_line_parsing_matches_python(spark, sf001):
    lines = read_table(spark, sf001, "page_lines").toPandas()
    want = _brute(lines)
    got = {(r.file_name, r.line_no): (r.parsed, r.listener_id, r.item_count)
           for r in load.parse_page_lines(spark, sf001).collect()}
    assert got == want


def test_ingest_statuses_cover_every_line(spark, sf001):
    lines = read_table(spark, sf001, "page_lines").toPandas()
    parsed = _brute(lines)
    got = {(r.file_name, r.line_no): (r.status, r.new_plays) for r in load.ingest_page_lines(spark, sf001).collect()}
    assert set(got) == set(parsed)
    seen = set()
    for key in sorted(parsed):
        ok = parsed[key][0]
        status, new = got[key]
        if not ok:
            assert status == "corrupt" and new == 0
            continue
        doc = json.loads(lines.set_index(["file_name", "line_no"]).loc[key].value)
        page = (doc["listener_id"], doc["polled_at"])
        if page in seen:
            assert status == "copy"
        else:
            assert status in ("accepted", "rejected")
        if status != "accepted":
            assert new == 0
        seen.add(page)
