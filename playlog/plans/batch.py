"""Batch loads into the star tables.

* :func:`run_batch` - the daily load: keep each poll's last 24 hours, deduplicate,
  validate all three tables and append only unstored keys, all or nothing.
* :func:`load_valid_pages` - the same load judged per page: pages with an
  error-level fault are quarantined, the rest load.
* :func:`backfill_star_tables` - build the tables from nothing in one batch,
  equal to loading every poll one by one in poll order.
* :func:`ingest_page_lines` - raw landed JSON lines to the star tables.
* :func:`repair_missing_albums` / :func:`repair_missing_artists` - complete
  loads that stopped after writing facts.

Writes follow one order: albums, artists, then plays, so a stop between writes
leaves dimensions without facts (never the reverse) and a rerun completes the
load; the anti-join makes the rerun add nothing twice. New rows are
checkpointed to the shared checkpoint folder before they are counted and
written, because the anti-join would find nothing new once the write is done.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from playlog.operators import dedup, items as it, quality
from playlog.operators.batch import PageBatch, with_item_faults
from playlog.schemas import PAGE_KEY, STAR_KEYS
from playlog.session import ensure_checkpoint_dir
from playlog.sources.files import path_exists
from playlog.sources.pages import parse_lines
from playlog.sources.star import StarTables, scan_loaded_keys, stamp_inserted_at

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, status string, appended bigint"
EXPLAINED_SCHEMA = ("table_name string, check_name string, severity string, violations bigint, pages bigint, status string, "
                    "decisive boolean")


@dataclass
class LoadOptions:
    """Parameters of a load: lookback hours, page cap, artist naming and the load time."""

    hours: int = it.LOOKBACK_HOURS
    page_cap: int = 50
    artist_name_from: str = "track"
    load_time: datetime | str | None = None

    def stamp(self) -> datetime | str:
        return self.load_time or datetime.now(timezone.utc)


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of rows about to be written (reliable checkpoint in the shared folder)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _batch_date_range(plays: DataFrame) -> tuple | None:
    row = plays.agg(F.min(F.to_date("timestamp_id")).alias("lo"), F.max(F.to_date("timestamp_id")).alias("hi")).first()
    return None if row is None or row.lo is None else (row.lo, row.hi)


def append_new_rows(star, albums: DataFrame, artists: DataFrame, plays: DataFrame,
                    options: LoadOptions, date_range: tuple | None = None,
                    keep_rows: tuple[str, ...] = ()) -> dict:
    """Anti-join deduplicated rows with the stored keys and append them, dimensions first.

    ``star`` is any table store with ``read`` and ``append`` (Parquet or JDBC).
    For the tables named in ``keep_rows`` the appended rows are returned,
    checkpointed before the write so they stay valid after it (the anti-join
    finds nothing new once the rows are stored); for the others only the count
    is returned, observed during the write itself.
    """
    appended: dict = {}
    observed: dict = {}
    for table, rows in (("albums", albums), ("artists", artists), ("plays", plays)):
        stored = star.read(table)
        if table == "plays":
            stored = scan_loaded_keys(stored, STAR_KEYS["plays"],
                                      date_range if date_range is not None else _batch_date_range(plays))
        new = dedup.new_rows(rows, stored, STAR_KEYS[table])
        if table in keep_rows:
            new = _materialize(new)
            appended[table] = new
        else:
            observed[table] = Observation(f"appended_{table}")
        star.append(table, stamp_inserted_at(new, options.stamp()) if table == "plays" else new, observed.get(table))
    appended.update({t: int(o.get["rows"]) for t, o in observed.items()})
    return appended


def checked_load(star: StarTables, batch: PageBatch, options: LoadOptions) -> tuple[list, str, dict]:
    """Run every check before any write, then load unless an error-level check fails.

    Returns what the checks found, the status (``rejected``, ``empty`` if no item survives the
    lookback, else ``loaded``) and the rows appended to each table. What the checks found is also logged.
    """
    star.create_if_absent()
    report = quality.load_report(batch)
    for row in report:
        if row.violations:
            log.log(logging.ERROR if row.severity == "error" else logging.WARNING, "%s in %s: check %s has %d violations",
                    row.severity, row.table_name, row.check_name, row.violations)
    pages_row = next(r for r in report if r.check_name == "not_empty")
    if quality.failed_checks(report):
        return report, "rejected", {}
    if pages_row.violations == pages_row._pages:
        return report, "empty", {}
    return report, "loaded", append_new_rows(star, batch.albums, batch.artists, batch.plays, options)


def run_batch(spark: SparkSession, pages: DataFrame, star: StarTables,
              options: LoadOptions | None = None) -> DataFrame:
    """The daily load over a batch of pages, all or nothing; returns ``(table_name, status, appended)``."""
    options = options or LoadOptions()
    batch = PageBatch(pages, options.hours, options.artist_name_from, options.page_cap).persist()
    try:
        _, status, counts = checked_load(star, batch, options)
    finally:
        batch.unpersist()
    rows = [(t, status, counts.get(t, 0)) for t in ("plays", "albums", "artists")]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def explain_load(spark: SparkSession, pages: DataFrame, star: StarTables, report_path: str,
                 options: LoadOptions | None = None) -> DataFrame:
    """The daily load with its check report kept as a table, also when the load is refused.

    One row per check: ``table_name, check_name, severity, violations, pages`` (how many pages the
    violations come from), the load's ``status``, and ``decisive``, true for the check that refused it.
    """
    options = options or LoadOptions()
    batch = PageBatch(pages, options.hours, options.artist_name_from, options.page_cap).persist()
    try:
        report, status, _ = checked_load(star, batch, options)
        faulty = {(r.table_name, r.check_name): r.pages for r in quality.faulty_page_counts(batch).collect()}
    finally:
        batch.unpersist()
    found = {(r.table_name, r.check_name): r for r in report}
    order = [("plays", check) for check in quality.PLAY_CHECK_ORDER] + [
        (table, check) for table in ("albums", "artists") for check in quality.DIM_CHECK_ORDER]
    decisive = next((k for k in order if found[k].severity == "error" and found[k].violations), None)
    rows = [(*k, found[k].severity, found[k].violations, faulty.get(k, 0), status, k == decisive) for k in order]
    spark.createDataFrame(rows, EXPLAINED_SCHEMA).coalesce(1).write.mode("append").parquet(report_path)
    return spark.createDataFrame(rows, EXPLAINED_SCHEMA)


def quarantine(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append rows whose key is not in the quarantine yet, so that a repeated load adds nothing."""
    if path_exists(rows.sparkSession, path):
        known = rows.sparkSession.read.schema(rows.schema).parquet(path).select(*key).distinct()
        rows = rows.join(known, key, "left_anti")
    rows.write.mode("append").parquet(path)


def page_verdicts(batch: PageBatch) -> DataFrame:
    """Per distinct page: ``accepted``, ``kept_items`` and the sorted fault ``reasons``.

    Both inputs are clustered by page after the page deduplication, so the
    per-page aggregation and the join add no shuffle of the items.
    """
    faults = with_item_faults(batch.kept).groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("kept_items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
    )
    pages = batch.page_counts.select(*PAGE_KEY).join(faults, PAGE_KEY, "left")
    reasons = F.coalesce(F.col("reasons"), F.array().cast("array<string>"))
    return pages.select(
        *PAGE_KEY,
        (F.size(reasons) == 0).alias("accepted"),
        F.coalesce(F.col("kept_items"), F.lit(0)).cast("long").alias("kept_items"),
        reasons.alias("reasons"),
    )


def accepted_items(batch: PageBatch) -> DataFrame:
    """The kept items of pages without a fault.

    Items are clustered by page already, so pages are judged in a window and no item is shuffled again.
    """
    faults = F.max(F.size("reasons")).over(Window.partitionBy(*PAGE_KEY))
    return with_item_faults(batch.kept).withColumn("_faults", faults).where("_faults = 0").drop("reasons", "_faults")


def load_pages_judged(star: StarTables, batch: PageBatch, options: LoadOptions,
                      quarantine_path: str | None = None) -> DataFrame:
    """Load the accepted pages of a batch; quarantine the rejected ones.

    Returns one row per page: ``listener_id, polled_at, accepted, kept_items,
    new_plays, reasons``; a play held by several accepted pages counts for the
    earliest poll only.
    """
    star.create_if_absent()
    verdicts = page_verdicts(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            quarantine(verdicts.where(~F.col("accepted")), quarantine_path, PAGE_KEY)
        accepted = PageBatch.from_kept(accepted_items(batch), batch)
        appended = append_new_rows(star, accepted.albums, accepted.artists, accepted.plays, options,
                                   keep_rows=("plays",))
        per_page = appended["plays"].groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("new_plays"))
        report = verdicts.join(per_page, PAGE_KEY, "left").select(
            *PAGE_KEY, "accepted", "kept_items",
            F.coalesce(F.col("new_plays"), F.lit(0)).cast("long").alias("new_plays"), "reasons",
        )
        return _materialize(report)
    finally:
        verdicts.unpersist()


def load_valid_pages(spark: SparkSession, pages: DataFrame, star: StarTables, options: LoadOptions | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Per-page load at scale: reject only pages with error-level faults, load the rest."""
    options = options or LoadOptions()
    batch = PageBatch(pages, options.hours, options.artist_name_from, options.page_cap).persist()
    try:
        return load_pages_judged(star, batch, options, quarantine_path)
    finally:
        batch.unpersist()


def backfill_star_tables(spark: SparkSession, pages: DataFrame, star: StarTables,
                         options: LoadOptions | None = None) -> DataFrame:
    """Build the three tables from nothing out of all pages; returns the plays table.

    Pages are judged as in :func:`load_valid_pages`. Taking the first row per key
    in poll order over the whole batch gives the same tables as loading the polls
    one by one in poll order, without a loop over polls.
    """
    options = options or LoadOptions()
    batch = PageBatch(pages, options.hours, options.artist_name_from, options.page_cap).persist()
    try:
        accepted = PageBatch.from_kept(accepted_items(batch), batch)
        star.replace("albums", accepted.albums)
        star.replace("artists", accepted.artists)
        star.replace("plays", stamp_inserted_at(accepted.plays, options.stamp()))
    finally:
        batch.unpersist()
    return star.read("plays").drop("date_time_inserted")


def ingest_page_lines(spark: SparkSession, lines: DataFrame, star: StarTables, quarantine_dir: str,
                      options: LoadOptions | None = None) -> DataFrame:
    """Raw JSON lines to the star tables; returns ``file_name, line_no, status, new_plays`` per non-blank line.

    Lines that do not parse, or lack a listener or a poll time, are written to ``quarantine_dir/corrupt_lines`` with
    their file and line number; a later line repeating a page already seen (by
    file name, then line number) is a ``copy``; the remaining pages load with the
    per-page rules (``accepted`` / ``rejected``).
    """
    options = options or LoadOptions()
    parsed = _materialize(parse_lines(lines))
    unnamed = F.col("listener_id").isNull() | F.col("polled_at").isNull()
    quarantine(parsed.where(~F.col("parsed") | unnamed).select("file_name", "line_no", "value"),
               f"{quarantine_dir}/corrupt_lines", ["file_name", "line_no"])
    first_line = Window.partitionBy(*PAGE_KEY).orderBy("file_name", "line_no")
    ranked = parsed.where("parsed").withColumn("_nth", F.row_number().over(first_line))
    pages = ranked.where("_nth = 1").select(*PAGE_KEY, "items", F.lit(None).cast("timestamp").alias("landed_at"))
    batch = PageBatch(pages, options.hours, options.artist_name_from, options.page_cap).persist()
    try:
        per_page = load_pages_judged(star, batch, options, f"{quarantine_dir}/rejected_pages")
    finally:
        batch.unpersist()
    status = (F.when(~F.col("parsed"), F.lit("corrupt"))
              .when(F.col("_nth") > 1, F.lit("copy"))
              .when(F.col("accepted"), F.lit("accepted"))
              .otherwise(F.lit("rejected")))
    lines_out = parsed.select("file_name", "line_no", "parsed", *PAGE_KEY).join(
        ranked.select("file_name", "line_no", "_nth"), ["file_name", "line_no"], "left")
    joined = lines_out.join(per_page.select(*PAGE_KEY, "accepted", "new_plays"), PAGE_KEY, "left")
    return joined.select(
        "file_name", "line_no", status.alias("status"),
        F.when(status == "accepted", F.coalesce(F.col("new_plays"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("new_plays"),
    )


def repair_missing_albums(plays: DataFrame, albums: DataFrame, pages: DataFrame) -> DataFrame:
    """Album rows for ids that stored plays use but the albums table lacks, from the first page item holding them.

    Deduplication runs before the join, so a hot album collapses map-side and
    the join is on unique ids.
    """
    missing = plays.select("album_id").where(F.col("album_id").isNotNull()).distinct() \
        .join(albums.select("album_id"), "album_id", "left_anti")
    candidates = dedup.dedup_albums(it.project_albums(
        it.explode_page_items(pages, "album_id", "album_name", "release_date", "total_tracks")))
    return candidates.join(missing, "album_id", "left_semi")


def repair_missing_artists(plays: DataFrame, artists: DataFrame, pages: DataFrame) -> DataFrame:
    """Artist rows for ids that stored plays use but the artists table lacks (track artist's name and url)."""
    missing = plays.select("artist_id").where(F.col("artist_id").isNotNull()).distinct() \
        .join(artists.select("artist_id"), "artist_id", "left_anti")
    candidates = dedup.dedup_artists(it.project_artists(
        it.explode_page_items(pages, "artist_id", "artist_name", "artist_url")))
    return candidates.join(missing, "artist_id", "left_semi")

