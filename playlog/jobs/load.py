"""Jobs over landed pages and the stored tables: flattening, parsing, checks and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import functions as fn
from playlog.functions import parse_instant, to_wall_clock, wall_clock_text
from playlog.operators import dedup, items as it, quality
from playlog.operators.batch import PageBatch, with_item_faults
from playlog.plans import batch as plans, repair
from playlog.schemas import ALBUMS, ITEM_KEY, STAR_KEYS
from playlog.session import new_work_dir
from playlog.sources.pages import line_summary, page_row_summary, parse_lines
from playlog.sources.star import StarTables, conform_to_target as conform, scan_loaded_keys as scan_keys, \
    stamp_inserted_at as stamp
from playlog.tables import read_table

# Load time used by jobs so that their output is reproducible.
JOB_LOAD_TIME = "2024-04-03T00:00:00Z"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_pages")


def _batch(spark: SparkSession, tables_dir: str) -> PageBatch:
    return PageBatch(_pages(spark, tables_dir))


def working_star(spark: SparkSession, tables_dir: str, purpose: str, on_stored: bool = True) -> StarTables:
    """Star tables for one run in a fresh folder; by default they continue the stored tables, which stay as they are."""
    base = (lambda table: read_table(spark, tables_dir, table)) if on_stored else None
    star = StarTables(spark, f"{new_work_dir(spark, purpose)}/star", base)
    star.create_if_absent()
    return star


# --- reading and flattening ---------------------------------------------------

def read_play_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page row as read with the declared schema, with its item count."""
    return page_row_summary(_pages(spark, tables_dir))


def explode_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each distinct page, in page order."""
    return it.explode_page_items(_pages(spark, tables_dir))


def project_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per item (stale included), play time as UTC-7 wall clock."""
    return it.project_plays(it.explode_page_items(
        _pages(spark, tables_dir), "played_at", "track_name", "popularity", "track_id", "album_id", "artist_id"))


def project_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One album row per item, release date parsed."""
    return it.project_albums(it.explode_page_items(
        _pages(spark, tables_dir), "album_id", "album_name", "release_date", "total_tracks"))


def project_artists(spark: SparkSession, tables_dir: str, artist_name_from: str = "track") -> DataFrame:
    """One artist row per item from the track's first artist."""
    return it.project_artists(it.explode_page_items(_pages(spark, tables_dir)), artist_name_from)


def filter_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items played in the 24 hours before their poll (unparseable times kept for validation)."""
    return it.filter_lookback(_pages(spark, tables_dir))


def dims_of_kept_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album and first-artist ids that kept items refer to."""
    return it.dims_of_kept_plays(_batch(spark, tables_dir).kept)


def count_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: items, stale items dropped by the lookback, kept items."""
    return it.page_item_counts(_pages(spark, tables_dir))


def _distinct_item_texts(spark: SparkSession, tables_dir: str, field: str) -> DataFrame:
    values = _pages(spark, tables_dir).select(F.explode(field).alias("value"))
    return values.where(F.col("value").isNotNull()).distinct()


def parse_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct release-date text with the date it parses to."""
    texts = _distinct_item_texts(spark, tables_dir, "items.track.album.release_date")
    return texts.select(F.col("value").alias("release_date"), fn.parse_release_date("value").alias("parsed"))


def parse_played_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct play-time text with the instant it parses to."""
    texts = _distinct_item_texts(spark, tables_dir, "items.played_at")
    return texts.select(F.col("value").alias("played_at"), parse_instant("value").alias("instant"))


def _parsed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_played_at(spark, tables_dir).where(F.col("instant").isNotNull())


def to_local_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parseable play time as UTC-7 wall clock."""
    return _parsed_times(spark, tables_dir).withColumn("wall_clock", to_wall_clock("instant"))


def wall_clock_text_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text route to the UTC-7 wall clock next to the direct conversion; they agree."""
    times = _parsed_times(spark, tables_dir)
    return times.select(
        "played_at",
        wall_clock_text(to_wall_clock("instant")).alias("local_text"),
        fn.wall_clock_text_route("instant").alias("text_route"),
        to_wall_clock("instant").alias("direct"),
    ).withColumn("agree", F.coalesce(F.col("text_route") == F.col("direct"), F.lit(False)))


# --- deduplication and anti-joins ----------------------------------------------

def dedup_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).albums


def dedup_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).artists


def dedup_plays_across_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).plays


def scan_loaded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_keys(read_table(spark, tables_dir, "plays"))


def new_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of the last 24 hours of each poll that are not stored yet."""
    stored = read_table(spark, tables_dir, "plays")
    return dedup.new_rows(_batch(spark, tables_dir).plays, stored, STAR_KEYS["plays"])


def new_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "albums")
    return dedup.new_rows(_batch(spark, tables_dir).albums, stored, STAR_KEYS["albums"])


def new_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "artists")
    return dedup.new_rows(_batch(spark, tables_dir).artists, stored, STAR_KEYS["artists"])


def conform_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New album rows in the stored albums table's exact shape."""
    return conform(new_albums(spark, tables_dir), ALBUMS)


def stamp_inserted_at(spark: SparkSession, tables_dir: str, load_time: str = JOB_LOAD_TIME) -> DataFrame:
    """New fact rows with their load time and partition date."""
    return stamp(new_plays(spark, tables_dir), load_time)


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batch's new albums to the stored albums, kept in a folder of their own; return the table afterwards."""
    star = working_star(spark, tables_dir, "append-rows")
    new = plans._materialize(dedup.new_rows(_batch(spark, tables_dir).albums, star.read("albums"), ["album_id"]))
    star.append("albums", new)
    return star.read("albums")


# --- checks -----------------------------------------------------------------------

def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_empty(_batch(spark, tables_dir))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_key(_batch(spark, tables_dir))


def check_no_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_no_nulls(_batch(spark, tables_dir))


def check_freshness(spark: SparkSession, tables_dir: str, filtered: bool = False) -> DataFrame:
    return quality.check_freshness(_batch(spark, tables_dir), filtered)


def check_page_cap(spark: SparkSession, tables_dir: str, page_cap: int = 50) -> DataFrame:
    return quality.check_page_cap(PageBatch(_pages(spark, tables_dir), page_cap=page_cap))


def check_column_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_column_limits(_batch(spark, tables_dir))


def validate_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_plays(_batch(spark, tables_dir))


def validate_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_albums(_batch(spark, tables_dir))


def validate_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_artists(_batch(spark, tables_dir))


def quarantine_bad_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept item that would fail a load, with its reasons, written to a quarantine table."""
    faults = with_item_faults(_batch(spark, tables_dir).kept)
    bad = faults.where(F.size("reasons") > 0).select(*ITEM_KEY, "played_at", "reasons")
    path = f"{new_work_dir(spark, 'quarantine')}/bad_items"
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --- loads ---------------------------------------------------------------------------

def run_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily all-or-nothing load of every page into tables that continue the stored ones."""
    star = working_star(spark, tables_dir, "run-batch")
    options = plans.LoadOptions(load_time=JOB_LOAD_TIME)
    return plans.run_batch(spark, _pages(spark, tables_dir), star, options)


def load_valid_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-page load into tables that continue the stored ones; rejected pages are quarantined."""
    work = new_work_dir(spark, "load-valid-pages")
    star = working_star(spark, tables_dir, "load-valid-pages")
    options = plans.LoadOptions(load_time=JOB_LOAD_TIME)
    return plans.load_valid_pages(spark, _pages(spark, tables_dir), star, options, f"{work}/rejected_pages")


def backfill_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three tables built from nothing out of all landed pages; returns plays."""
    star = working_star(spark, tables_dir, "backfill", on_stored=False)
    options = plans.LoadOptions(load_time=JOB_LOAD_TIME)
    return plans.backfill_star_tables(spark, _pages(spark, tables_dir), star, options)


def parse_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines parsed with the page schema; unparsed lines are kept aside."""
    parsed = parse_lines(read_table(spark, tables_dir, "page_lines"))
    path = f"{new_work_dir(spark, 'corrupt-lines')}/corrupt_lines"
    parsed.where("not parsed").select("file_name", "line_no", "value").write.mode("append").parquet(path)
    return line_summary(parsed)


def ingest_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines loaded into tables that continue the stored ones, per-line status."""
    work = new_work_dir(spark, "ingest-lines")
    star = working_star(spark, tables_dir, "ingest-lines")
    options = plans.LoadOptions(load_time=JOB_LOAD_TIME)
    return plans.ingest_page_lines(spark, read_table(spark, tables_dir, "page_lines"), star,
                                   f"{work}/quarantine", options)


def repair_missing_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album rows rebuilt from pages for ids stored plays use; appended to the stored ones in a folder of their own."""
    star = working_star(spark, tables_dir, "repair-albums")
    rows = plans._materialize(plans.repair_missing_albums(star.read("plays"), star.read("albums"),
                                                          _pages(spark, tables_dir)))
    star.append("albums", rows)
    return rows


def repair_missing_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist rows rebuilt from pages for ids stored plays use; appended to the stored ones in a folder of their own."""
    star = working_star(spark, tables_dir, "repair-artists")
    rows = plans._materialize(plans.repair_missing_artists(star.read("plays"), star.read("artists"),
                                                           _pages(spark, tables_dir)))
    star.append("artists", rows)
    return rows


def explain_refused_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load of every page with its check report, which names the check that refused it."""
    star = working_star(spark, tables_dir, "explain-load")
    return plans.explain_load(spark, _pages(spark, tables_dir), star, f"{new_work_dir(spark, 'load-reports')}/checks",
                              plans.LoadOptions(load_time=JOB_LOAD_TIME))


def repair_stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored plays with one row per key; albums and artists are repaired too, all in a folder of their own."""
    star = working_star(spark, tables_dir, "repair-keys")
    return repair.repair_stored_keys(star, f"{new_work_dir(spark, 'key-conflicts')}/conflicts")


def repair_artist_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored artists under the names that pages give them, in a folder of their own."""
    return repair.repair_artist_names(working_star(spark, tables_dir, "repair-names"), _pages(spark, tables_dir))


def recover_missed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all accepted pages, then recover the plays that this load missed."""
    star = working_star(spark, tables_dir, "recover-plays")
    options = plans.LoadOptions(load_time=JOB_LOAD_TIME)
    plans.load_valid_pages(spark, _pages(spark, tables_dir), star, options)
    return repair.recover_missed_plays(star, _pages(spark, tables_dir), options)
