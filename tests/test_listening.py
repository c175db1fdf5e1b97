"""Per-listener ordered scans against a brute force on small made-up play histories."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings, strategies as st

from playlog.operators import listening
from playlog.schemas import PLAYS

BASE = datetime(2024, 3, 1, 20, 0)


def _plays(spark, rows):
    """rows: (listener, minutes after BASE, track, artist); times cross midnight, some listeners are heavy."""
    data = []
    for listener, minutes, track, artist in rows:
        t = BASE + timedelta(minutes=minutes)
        data.append((listener, t, f"name {track}", 10, track, "A1", artist, BASE, t.date()))
    return spark.createDataFrame(data, PLAYS)


def _brute_sessions(rows, gap=30):
    times = {}
    for listener, minutes, _track, _artist in rows:
        times.setdefault(listener, set()).add(minutes)
    out = {}
    for listener, ms in times.items():
        start = prev = None
        for m in sorted(ms):
            if prev is None or m - prev > gap:
                start = m
                out[(listener, start)] = []
            out[(listener, start)].append(m)
            prev = m
    return {(l, BASE + timedelta(minutes=s)): (BASE + timedelta(minutes=ms[-1]), len(ms))
            for (l, s), ms in out.items()}


row = st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.integers(0, 3000), st.sampled_from(["T1", "T2", "T3"]),
                st.sampled_from(["R1", "R2"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_sessions_match_brute_force(spark, rows):
    # Plays sharing a key keep one row (smallest track at equal load time), so dedupe the same way here.
    keyed = {}
    for listener, minutes, track, artist in rows:
        keyed.setdefault((listener, minutes), (listener, minutes, track, artist))
        if track < keyed[(listener, minutes)][2]:
            keyed[(listener, minutes)] = (listener, minutes, track, artist)
    got = {(r.listener_id, r.session_start): (r.session_end, r.plays)
           for r in listening.listening_sessions(_plays(spark, rows)).collect()}
    assert got == _brute_sessions(list(keyed.values()))


def test_repeat_runs_cross_midnight(spark):
    rows = [(1, 200, "T1", "R1"), (1, 230, "T1", "R1"), (1, 300, "T1", "R1"), (1, 310, "T2", "R1"),
            (1, 2000, "T2", "R1"), (2, 10, "T1", "R1")]
    got = [(r.track_id, r.run_length) for r in listening.repeat_listens(_plays(spark, rows)).collect()]
    assert sorted(got) == [("T1", 3), ("T2", 2)]


def test_latest_plays_before_each_poll(spark):
    from playlog.schemas import POLLS
    from tests_time import utc
    rows = [(1, m, f"T{m}", "R1") for m in range(0, 120, 2)]
    plays = _plays(spark, rows)
    # The wall clock is UTC-7, so the poll instants are 7 hours after the wall times.
    polls = spark.createDataFrame([
        (10, 1, utc(BASE + timedelta(hours=7, minutes=10)), utc(BASE + timedelta(hours=7, minutes=10)), "ok", 200, 5),
        (11, 1, utc(BASE + timedelta(hours=7, minutes=200)), utc(BASE + timedelta(hours=7, minutes=200)), "ok", 200, 50),
        (12, 1, utc(BASE + timedelta(hours=7, minutes=50)), utc(BASE + timedelta(hours=7, minutes=50)), "error", 502, 50),
        (13, 2, utc(BASE + timedelta(hours=7, minutes=50)), utc(BASE + timedelta(hours=7, minutes=50)), "ok", 200, 50),
    ], POLLS)
    got = {}
    for r in listening.latest_n_plays(plays, polls).collect():
        got.setdefault(r.poll_id, []).append((r.rank, r.track_id))
    assert sorted(got[10]) == [(1, "T8"), (2, "T6"), (3, "T4"), (4, "T2"), (5, "T0")]
    assert len(got[11]) == 50 and sorted(got[11])[0] == (1, "T118") and sorted(got[11])[-1] == (50, "T20")
    assert set(got) == {10, 11}
