"""Approximate and iterative reports against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from playlog.jobs import audit, insights
from playlog.operators import graph, listening
from playlog.tables import read_table


def test_approx_distinct_tracks_within_tolerance(spark, sf001):
    got = {(r.listener_id, r.month): (r.plays, r.distinct_tracks)
           for r in insights.approx_distinct_tracks(spark, sf001).collect()}
    plays = read_table(spark, sf001, "plays")
    exact = plays.groupBy("listener_id", F.trunc("play_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("track_id").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        n, est = got[(r.listener_id, r.month)]
        assert n == r.n
        assert abs(est - r.d) <= max(0.05 * r.d, 1)


def test_landing_quantiles_rank_error(spark, sf001):
    pages = read_table(spark, sf001, "play_pages").select(
        F.to_date("polled_at").alias("day"),
        ((F.unix_micros("landed_at") - F.unix_micros("polled_at")) / 1e6).alias("lat")).toPandas()
    for r in audit.landing_latency_quantiles(spark, sf001).collect():
        lat = np.sort(pages[pages.day == r.day].lat.to_numpy())
        assert r.pages == len(lat) and abs(r.max_seconds - lat[-1]) < 1e-6
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = np.searchsorted(lat, v, side="left")
            hi = np.searchsorted(lat, v, side="right")
            target = q * len(lat)
            assert lo - 0.01 * len(lat) - 1 <= target <= hi + 0.01 * len(lat) + 1


def test_pagerank_matches_power_iteration(spark, sf001):
    plays = read_table(spark, sf001, "plays")
    edges = graph.artist_transitions(plays).toPandas()
    got = {r.artist_id: r.rank for r in insights.artist_transition_rank(spark, sf001).collect()}
    nodes = sorted(set(edges.src) | set(edges.dst))
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges[["src", "dst", "weight"]].itertuples(index=False):
        m[index[d], index[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in index.items():
        assert abs(got[node] - r[i]) < 1e-9


def test_taste_clusters_cover_every_listener_once(spark, sf001):
    got = insights.taste_clusters(spark, sf001)
    listeners = listening.distinct_plays(read_table(spark, sf001, "plays")).select("listener_id").distinct().count()
    assert got.count() == listeners == got.select("listener_id").distinct().count()


def test_recommendations_are_unplayed_and_ranked(spark, sf001):
    recs = insights.next_track_model(spark, sf001)
    played = read_table(spark, sf001, "plays").select("listener_id", "track_id").distinct()
    assert recs.join(played, ["listener_id", "track_id"]).count() == 0
    assert recs.groupBy("listener_id").agg(F.max("rank").alias("m")).where("m > 10").count() == 0
    listeners = played.select("listener_id").distinct().count()
    assert recs.select("listener_id").distinct().count() == listeners


def test_session_length_quantiles_rank_error(spark, sf001):
    from playlog.jobs import listening as jobs
    sessions = listening.listening_sessions(read_table(spark, sf001, "plays")).select(
        F.trunc(F.to_date("session_start"), "month").alias("month"),
        (F.timestamp_diff("SECOND", "session_start", "session_end") / 60.0).alias("minutes"),
        F.col("plays").cast("double").alias("plays")).toPandas()
    for r in jobs.session_length_quantiles(spark, sf001).collect():
        part = sessions[sessions.month == r.month]
        assert r.sessions == len(part)
        for column, q, v in (("minutes", 0.5, r.p50_minutes), ("minutes", 0.9, r.p90_minutes),
                             ("plays", 0.5, r.p50_plays), ("plays", 0.9, r.p90_plays)):
            values = np.sort(part[column].to_numpy())
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * len(values) - 1 <= q * len(values) <= hi + 0.01 * len(values) + 1


def test_recommendations_find_held_out_tracks(spark, sf001):
    from pyspark.sql import Window
    from playlog.operators.models import next_track_model
    plays = read_table(spark, sf001, "plays")
    first = plays.groupBy("listener_id", "track_id").agg(F.min("timestamp_id").alias("t"))
    later = first.withColumn("q", F.percent_rank().over(Window.partitionBy("listener_id").orderBy("t")))
    held = later.where("q > 0.8").select("listener_id", "track_id")
    train = plays.join(held, ["listener_id", "track_id"], "left_anti")
    recs = next_track_model(train)
    hit_rate = recs.join(held, ["listener_id", "track_id"]).count() / max(recs.count(), 1)
    catalog = train.select("track_id").distinct().count()
    seen = train.select("listener_id", "track_id").distinct().groupBy("listener_id").count()
    chance = held.groupBy("listener_id").count().withColumnRenamed("count", "h").join(seen, "listener_id") \
        .select(F.avg(F.col("h") / (F.lit(catalog) - F.col("count")))).first()[0]
    assert hit_rate > 3 * chance


def test_taste_features_keep_every_decade(spark):
    from playlog.operators.models import listener_taste_features
    plays = spark.sql("select 1L listener_id, timestamp_ntz'2024-01-01 10:00:00' timestamp_id, 't' track_id, 'a' album_id, 'x' artist_id,"
                      " 1S popularity, 'n' track_name, timestamp_ntz'2024-01-02 00:00:00' date_time_inserted, date'2024-01-01' play_date")
    albums = spark.sql("select 'a' album_id, date'1931-05-01' release_date")
    assert [r.top_decade for r in listener_taste_features(plays, albums).collect()] == [1930]


def test_unfinished_ranks_are_refused(spark):
    import pytest

    from playlog.operators.graph import pagerank
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iterations=2, tolerance=1e-12)
