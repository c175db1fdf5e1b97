"""PageRank over the artist-to-artist transition graph of listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.listening import sessionized
from playlog.operators.sequence import with_previous


def artist_transitions(plays: DataFrame) -> DataFrame:
    """Weighted edges ``(src, dst, weight)``: how often a play of ``dst`` directly follows ``src`` in a session."""
    s = sessionized(plays).where(F.col("artist_id").isNotNull())
    s = with_previous(s, "listener_id", "day", ["timestamp_id"], ["artist_id", "session_start"])
    steps = s.where(F.col("prev__exists") & (F.col("prev_session_start") == F.col("session_start"))
                    & (F.col("prev_artist_id") != F.col("artist_id")))
    return steps.groupBy(F.col("prev_artist_id").alias("src"), F.col("artist_id").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_iterations: int = 200,
             checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank: ``(node, rank)``; ranks sum to 1.

    Each iteration is one join of the edges with the current ranks and one
    aggregation; rank held by nodes without out-edges is spread evenly. Lineage
    is cut with a reliable checkpoint every few iterations.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    links = links.checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left") \
        .select("node", F.col("has_out").isNotNull().alias("has_out")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    for iteration in range(1, max_iterations + 1):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        incoming = ranks.join(links, ranks.node == links.src).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("flow"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(incoming, nodes.node == incoming.dst, "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("rank"))
        new = new.checkpoint(eager=True) if iteration % checkpoint_every == 0 else new.cache()
        change = new.join(ranks.select("node", F.col("rank").alias("old")), "node") \
            .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks.unpersist()
        ranks = new
        if change < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change:.2g} after {max_iterations} iterations")


def artist_transition_rank(plays: DataFrame) -> DataFrame:
    """PageRank of artists over session transitions, with each artist's incoming weight."""
    edges = artist_transitions(plays).checkpoint(eager=True)
    ranks = pagerank(edges)
    incoming = edges.groupBy(F.col("dst").alias("artist_id")).agg(F.sum("weight").cast("long").alias("in_weight"))
    return ranks.select(F.col("node").alias("artist_id"), "rank").join(incoming, "artist_id", "left").select(
        "artist_id", "rank", F.coalesce("in_weight", F.lit(0).cast("long")).alias("in_weight"))
