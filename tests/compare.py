"""Compare a Spark result with the same question asked in SQL on DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

INPUT_TABLES = ["play_pages", "page_lines", "polls", "plays", "albums", "artists"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    return ("v", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, float_tol: float = 1e-9) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, float_tol)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b, tol) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "f" and b[0] == "f" and a[1] is not None and b[1] is not None:
            return abs(a[1] - b[1]) <= tol * max(1.0, abs(b[1]))
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return False
