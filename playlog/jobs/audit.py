"""Jobs that audit the stored tables, the landed pages and the poll log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import audit
from playlog.tables import read_table


def stored_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.stored_key_audit(*(read_table(spark, tables_dir, t) for t in ("plays", "albums", "artists")))


def orphan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.orphan_plays(*(read_table(spark, tables_dir, t) for t in ("plays", "albums", "artists")))


def duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_pages(read_table(spark, tables_dir, "play_pages"))


def late_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_landed_pages(read_table(spark, tables_dir, "play_pages"))


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.missing_pages(read_table(spark, tables_dir, "polls"), read_table(spark, tables_dir, "play_pages"))


def poll_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.poll_outcomes_daily(read_table(spark, tables_dir, "polls"))


def poll_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.poll_coverage_gaps(read_table(spark, tables_dir, "play_pages"), read_table(spark, tables_dir, "polls"))


def album_title_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.album_title_drift(read_table(spark, tables_dir, "albums"), read_table(spark, tables_dir, "play_pages"))


def artist_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.artist_name_audit(read_table(spark, tables_dir, "artists"),
                                   read_table(spark, tables_dir, "play_pages"))


def landing_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landing_latency_quantiles(read_table(spark, tables_dir, "play_pages"))


def popularity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.popularity_history(read_table(spark, tables_dir, "play_pages"))
