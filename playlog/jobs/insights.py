"""Jobs over stored plays: approximate counts, overlaps, transitions, segments and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import graph, models, similarity
from playlog.tables import read_table


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def approx_distinct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.approx_distinct_tracks(_plays(spark, tables_dir))


def heavy_hitter_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.heavy_hitter_tracks(_plays(spark, tables_dir))


def track_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.track_cooccurrence(_plays(spark, tables_dir))


def artist_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.artist_overlap(_plays(spark, tables_dir))


def similar_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_listeners(_plays(spark, tables_dir))


def artist_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.artist_transition_rank(_plays(spark, tables_dir))


def taste_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.taste_clusters(_plays(spark, tables_dir), read_table(spark, tables_dir, "albums"))


def next_track_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.next_track_model(_plays(spark, tables_dir))
