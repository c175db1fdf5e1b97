"""Listener segments (k-means) and track recommendations (implicit ALS) with Spark ML.

Features and candidates are built with DataFrame operations; only model
parameters (cluster centres, factor vectors per id) are learned by Spark ML.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.listening import distinct_plays
from playlog.operators.similarity import dense_index, similar_listeners


def listener_taste_features(plays: DataFrame, albums: DataFrame, artist_dims: int = 512) -> DataFrame:
    """Per listener: ``features`` (shares of plays by release decade and by hashed artist) and summaries.

    Every decade that an album was released in has a feature, and so have albums
    without a release date.
    """
    p = distinct_plays(plays).groupBy("listener_id", "album_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    release = albums.groupBy("album_id").agg(F.min("release_date").alias("release_date"))
    p = p.join(release, "album_id", "left")
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    # A calendar has under a thousand decades, so the list is short whatever the catalogue.
    decades = sorted(r[0] for r in release.select(decade).distinct().collect() if r[0] is not None)
    unknown = len(decades)
    known = F.array(*map(F.lit, decades)).cast("array<int>")
    decade_slot = F.coalesce(F.array_position(known, decade) - 1, F.lit(unknown))
    artist_slot = F.lit(unknown + 1) + F.pmod(F.xxhash64("artist_id"), F.lit(artist_dims))
    slots = p.select("listener_id", "n",
                     F.explode(F.array(decade_slot.cast("int"), artist_slot.cast("int"))).alias("slot"))
    counts = slots.groupBy("listener_id", "slot").agg(F.sum("n").alias("n"))
    dims = unknown + 1 + artist_dims
    per = counts.groupBy("listener_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("m"),
        F.sum(F.when(F.col("slot") <= unknown, F.col("n"))).alias("plays"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)),
                        lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double") / F.col("plays"))
    top_decade = F.array_max(F.transform(known, lambda d, i: F.struct(
        F.coalesce(F.col("m")[i], F.lit(0)).alias("n"), d.alias("decade"))))
    return per.select(
        "listener_id", F.col("plays").cast("long").alias("plays"), array_to_vector(dense).alias("features"),
        F.when(top_decade["n"] > 0, top_decade["decade"]).alias("top_decade"))


def taste_clusters(plays: DataFrame, albums: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Listeners grouped into ``k`` taste clusters: ``listener_id, cluster, plays, top_decade``."""
    features = listener_taste_features(plays, albums).cache()
    try:
        n = features.count()
        if n == 0:
            return features.select("listener_id", F.lit(0).alias("cluster"), "plays", "top_decade")
        model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
        return model.transform(features).select("listener_id", F.col("cluster").cast("int"), "plays", "top_decade")
    finally:
        features.unpersist()


def next_track_model(plays: DataFrame, top: int = 10, rank: int = 16, iterations: int = 10, seed: int = 7,
                     neighbours: DataFrame | None = None) -> DataFrame:
    """Recommend unplayed tracks: ``listener_id, track_id, score, rank``.

    Factors come from implicit-feedback ALS on play counts. Candidates for a
    listener are the unplayed tracks of their most similar listeners and of the
    artists they already play, so scoring is a join rather than every listener
    against every track; each candidate is scored by the dot product of the
    factors.
    """
    counts = plays.where(F.col("listener_id").isNotNull() & F.col("track_id").isNotNull()) \
        .groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))
    users = dense_index(counts, "listener_id", "user")
    items = dense_index(counts, "track_id", "item")
    ratings = counts.join(users, "listener_id").join(items, "track_id")
    als = ALS(rank=rank, maxIter=iterations, regParam=0.05, alpha=1.0, implicitPrefs=True, seed=seed,
              userCol="user", itemCol="item", ratingCol="plays", coldStartStrategy="drop", checkpointInterval=5)
    model = als.fit(ratings)
    tastes = users.join(model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste")), "user").drop("user")
    styles = items.join(model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("style")), "item").drop("item")
    score = sum((F.col("taste")[i] * F.col("style")[i] for i in range(rank)), F.lit(0.0)).alias("score")
    near = neighbours if neighbours is not None else similar_listeners(plays)
    played = counts.select("listener_id", "track_id")
    from_neighbours = near.select("listener_id", "neighbour_id").join(tastes, "listener_id") \
        .join(played.join(styles, "track_id").withColumnRenamed("listener_id", "neighbour_id"), "neighbour_id") \
        .select("listener_id", "track_id", score).join(played, ["listener_id", "track_id"], "left_anti")
    # Other tracks of the artists a listener plays, so listeners without a similar listener get candidates
    # too. What the listener has heard of an artist travels with the pair: candidates are scored and
    # dropped where they arise, and only the best of each task are shuffled.
    artist_tracks = plays.where(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull()) \
        .select("artist_id", "track_id").distinct()
    listener_artists = plays.where(F.col("artist_id").isNotNull() & F.col("listener_id").isNotNull()) \
        .select("listener_id", "artist_id").distinct()
    heard = played.join(artist_tracks, "track_id").groupBy("listener_id", "artist_id").agg(F.collect_list("track_id").alias("heard"))
    from_artists = listener_artists.join(heard, ["listener_id", "artist_id"], "left").join(tastes, "listener_id") \
        .join(artist_tracks.join(styles, "track_id"), "artist_id") \
        .where(~F.coalesce(F.array_contains("heard", F.col("track_id")), F.lit(False))).select("listener_id", "track_id", score)
    # A track that is found twice has one score, so both rows have the same rank.
    ranked = from_neighbours.unionByName(from_artists).withColumn("rank", F.dense_rank().over(
        Window.partitionBy("listener_id").orderBy(F.desc("score"), "track_id")).cast("int"))
    return ranked.where(F.col("rank") <= top).select("listener_id", "track_id", "score", "rank").distinct()
