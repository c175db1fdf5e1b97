"""The prefix-filtered Jaccard join against all-pairs brute force on small made-up sets."""

from __future__ import annotations

from itertools import combinations

from hypothesis import HealthCheck, given, settings, strategies as st

from playlog.operators.similarity import jaccard_pairs


def _brute(sets, threshold):
    out = {}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        j = shared / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = (shared, round(j, 12))
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from([f"s{i}" for i in range(12)]),
                       st.sets(st.integers(0, 40), min_size=1, max_size=25), min_size=2, max_size=12),
       st.sampled_from([0.1, 0.3, 0.5]))
def test_jaccard_join_is_exact(spark, sets, threshold):
    sets = dict(sets)
    sets["huge"] = set(range(0, 400))  # one set far larger than the others
    rows = [(name, e) for name, elems in sets.items() for e in elems]
    df = spark.createDataFrame(rows, "s string, e int")
    got = {(r.a, r.b): (r.shared, round(r.jaccard, 12)) for r in jaccard_pairs(df, "s", "e", threshold).collect()}
    assert got == _brute(sets, threshold)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from([f"t{i}" for i in range(10)]),
                       st.sets(st.integers(0, 30), min_size=1, max_size=20), min_size=2, max_size=10),
       st.integers(1, 6))
def test_overlap_join_is_exact(spark, sets, k):
    from playlog.operators.similarity import overlap_pairs
    sets = dict(sets)
    sets["everywhere"] = set(range(0, 31))  # made up: an element set holding every session
    rows = [(name, e) for name, elems in sets.items() for e in elems]
    df = spark.createDataFrame(rows, "s string, e int")
    got = {(r.a, r.b): r.shared for r in overlap_pairs(df, "s", "e", k).collect()}
    want = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= k}
    assert got == want


def test_candidate_pairs_are_not_shuffled(spark, capsys):
    from playlog.operators.similarity import jaccard_pairs
    sets = spark.range(200).selectExpr("id % 20 as s", "id as e")
    jaccard_pairs(sets, "s", "e", 0.3).explain()
    plan = capsys.readouterr().out
    assert "InArrow" in plan and "hashpartitioning(a#" not in plan and "(_small#" not in plan


def test_most_similar_listeners_with_ties(spark, capsys):
    from playlog.operators.similarity import similar_listeners
    # Made up: 30 listeners with the same two tracks, and one who shares one of them.
    plays = spark.range(31).selectExpr("id as listener_id", "explode(if(id < 30, array('x', 'y'), array('x'))) as track_id")
    found = similar_listeners(plays, top=3)
    got = {(r.listener_id, r.rank): (r.neighbour_id, r.similarity) for r in found.collect()}
    want = {(i, n + 1): (j, 1.0) for i in range(30) for n, j in enumerate([j for j in range(4) if j != i][:3])}
    assert got == want | {(30, n + 1): (n, 0.5) for n in range(3)}
    found.explain()
    assert "Union" not in capsys.readouterr().out  # only the most similar leave a comparison, not all pairs twice
