"""Jobs over the stored star tables: listening analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import listening as ls
from playlog.tables import read_table


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def daily_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.daily_listening(_plays(spark, tables_dir))


def mainstream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.mainstream_score(_plays(spark, tables_dir))


def release_era_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.release_era_mix(_plays(spark, tables_dir), read_table(spark, tables_dir, "albums"))


def album_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.album_completion(_plays(spark, tables_dir), read_table(spark, tables_dir, "albums"))


def top_tracks_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.top_tracks_monthly(_plays(spark, tables_dir))


def top_artists_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.top_artists_monthly(_plays(spark, tables_dir), read_table(spark, tables_dir, "artists"))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.hourly_profile(_plays(spark, tables_dir))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.listening_sessions(_plays(spark, tables_dir))


def session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.session_length_quantiles(_plays(spark, tables_dir))


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.listening_streaks(_plays(spark, tables_dir))


def artist_discoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.artist_discoveries(_plays(spark, tables_dir))


def repeat_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.repeat_listens(_plays(spark, tables_dir))


def year_in_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.year_in_review(_plays(spark, tables_dir))


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.enrich_plays(_plays(spark, tables_dir), read_table(spark, tables_dir, "albums"),
                           read_table(spark, tables_dir, "artists"))


def latest_n_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.latest_n_plays(_plays(spark, tables_dir), read_table(spark, tables_dir, "polls"))


def poll_frequency_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.poll_frequency_plan(*(read_table(spark, tables_dir, t) for t in ("plays", "play_pages")))


def guest_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.guest_artist_plays(read_table(spark, tables_dir, "play_pages"))


def popularity_drift_on_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.popularity_drift_on_load(*(read_table(spark, tables_dir, t) for t in ("plays", "play_pages")))


def listener_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.listener_churn(*(read_table(spark, tables_dir, t) for t in ("polls", "play_pages")))
