"""Pages to items, items to the three table projections, and the 24-hour lookback.

A page is one poll of one listener, identified by ``(listener_id, polled_at)``;
pages can land more than once, so :func:`distinct_pages` keeps one row per page
(the earliest landing) before anything is flattened. Flattening is a single
``posexplode`` that carries the position in the page, so "first row" rules never
depend on the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import first_element, lookback_cutoff, parse_instant, parse_release_date, to_wall_clock
from playlog.operators.dedup import no_null
from playlog.schemas import ITEM_KEY, PAGE, PAGE_KEY

LOOKBACK_HOURS = 24


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page ``(listener_id, polled_at)``: the items of its earliest landing.

    Rows equal in ``(listener_id, polled_at, landed_at)`` are exact copies, so the
    choice is deterministic; a null landing time sorts first. A page has only a
    few copies, so rows are ranked after one shuffle by page key rather than
    aggregated map-side, and everything downstream that groups by page reuses
    that clustering.
    """
    first = Window.partitionBy(*PAGE_KEY).orderBy(F.col("landed_at").asc_nulls_first())
    ranked = pages.where(no_null(PAGE_KEY)).withColumn("_nth", F.row_number().over(first))
    return ranked.where(F.col("_nth") == 1).select(*PAGE_KEY, "items", "landed_at")


# Where the fields that reports ask for stand in an item.
ITEM_FIELDS = {
    "played_at": "played_at", "track_id": "track.id", "popularity": "track.popularity", "artists": "track.artists",
    "album_id": "track.album.id", "album_name": "track.album.name",
}


def with_item_fields(pages: DataFrame, *names: str) -> DataFrame:
    """Pages whose items hold only the named fields, so that scans read and shuffles carry nothing else of them."""
    fields = [F.col(f"items.{ITEM_FIELDS[name]}") for name in names]
    types = [pages.select(field.alias("f")).schema["f"].dataType.elementType.simpleString() for field in fields]
    shape = ", ".join(f"{name}: {kind}" for name, kind in zip(names, types))
    return pages.select(*PAGE_KEY, "landed_at", F.arrays_zip(*fields).cast(f"array<struct<{shape}>>").alias("items"))


def distinct_page_items(pages: DataFrame, *names: str) -> DataFrame:
    """One row per item of each distinct page, with its page's key and the named fields only."""
    return distinct_pages(with_item_fields(pages, *names)).select(*PAGE_KEY, F.explode("items").alias("item")) \
        .select(*PAGE_KEY, "item.*")


def explode_page_items(pages: DataFrame, *names: str, partitions: int | None = None) -> DataFrame:
    """One row per item of each distinct page, in page order, with the named fields or all that a load reads.

    Values are copied as given. The first element of ``track.artists`` supplies
    the artist columns (null when that list is empty or null). Items are cut down
    to those fields before their pages are shuffled and sorted, into ``partitions`` partitions if given.
    """
    lean = F.transform("items", lambda item: F.struct(*[
        value.alias(name) for name, value in _item_columns(item).items() if name in names or not names]))
    rows = pages.select(*PAGE_KEY, "landed_at", lean.alias("items"))
    return distinct_pages(rows.where(no_null(PAGE_KEY)).repartition(partitions, *PAGE_KEY) if partitions else rows) \
        .select(*PAGE_KEY, F.posexplode("items").alias("pos", "item")).select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"), "item.*")


def explode_page_items_landed(pages: DataFrame) -> DataFrame:
    """Like :func:`explode_page_items` but for every landed row, copies included, with ``landed_at``."""
    exploded = pages.select(*PAGE_KEY, "landed_at", F.posexplode("items").alias("pos", "item"))
    return _flatten(exploded, ["landed_at"])


def _flatten(exploded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return exploded.select(*PAGE_KEY, *(extra or []), F.col("pos").cast("int").alias("pos"),
                           *[value.alias(name) for name, value in _item_columns(F.col("item")).items()])


def _item_columns(item: Column) -> dict[str, Column]:
    track = item.getField("track")
    artist = first_element(track.getField("artists"))
    album = track.getField("album")
    return {
        "played_at": item.getField("played_at"),
        "track_id": track.getField("id"),
        "track_name": track.getField("name"),
        "popularity": track.getField("popularity"),
        "album_id": album.getField("id"),
        "album_name": album.getField("name"),
        "release_date": album.getField("release_date"),
        "total_tracks": album.getField("total_tracks"),
        "artist_id": artist.getField("id"),
        "artist_name": artist.getField("name"),
        "artist_url": artist.getField("external_urls").getField("web"),
        "album_artist_name": first_element(album.getField("artists")).getField("name"),
    }


_NO_LANDING = -(2 ** 63)


def _landing_order() -> Column:
    return F.coalesce(F.unix_micros("landed_at"), F.lit(_NO_LANDING))


def page_landings(pages: DataFrame) -> DataFrame:
    """Per page key: the earliest landing (as an order value) and its number of items.

    Keys and counts only, aggregated map-side: the page payload is not shuffled.
    """
    rows = pages.where(no_null(PAGE_KEY)).select(
        *PAGE_KEY, _landing_order().alias("_landing"),
        F.size(F.coalesce(F.col("items"), F.array().cast(PAGE["items"].dataType))).cast("long").alias("_n"))
    return rows.groupBy(*PAGE_KEY).agg(F.min("_landing").alias("_first"), F.min_by("_n", "_landing").alias("items"))


def kept_items_of_pages(pages: DataFrame, hours: int = LOOKBACK_HOURS) -> tuple[DataFrame, DataFrame]:
    """Kept items of distinct pages (earliest landing) and per-page ``items, kept, stale`` counts.

    Items are flattened and the lookback applied before any shuffle, so stale
    items are never shuffled; the rows of the earliest landing are then kept by
    joining with the per-page landing keys on the page key, which is the only
    shuffle of the items and also clusters them by page for the checks.
    """
    pages = pages.where(no_null(PAGE_KEY))
    landings = page_landings(pages)
    exploded = pages.select(*PAGE_KEY, _landing_order().alias("_landing"),
                            F.posexplode("items").alias("pos", "item"))
    flat = with_lookback(_flatten(exploded, ["_landing"]), hours).where("kept").drop("kept")
    # The merge join clusters the items by page, which the checks and loads rely on. No landing precedes the first
    # one; asking for equality would make the landing time a part of the join key and so of the clustering.
    first = flat.join(landings.select(*PAGE_KEY, "_first").hint("merge"), PAGE_KEY).where(F.col("_landing") <= F.col("_first"))
    # Rows of one page with one landing time are exact copies, so whole-row distinct drops them: a hash
    # aggregate with a map-side step, so even a page landed a million times collapses before its rows
    # meet in one task (adaptive execution splits the skewed join; the partial step runs before the
    # next exchange).
    kept = first.drop("_first").distinct().drop("_landing")
    per_page = kept.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("kept"))
    counts = landings.join(per_page, PAGE_KEY, "left").select(
        *PAGE_KEY, "items", F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"))
    return kept, counts.withColumn("stale", F.col("items") - F.col("kept"))


def with_lookback(items: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Add ``instant`` (parsed play time) and ``kept`` (survives the lookback).

    An item is kept when its instant is at or after ``polled_at - hours`` (no
    upper bound), or when the play time is null or does not parse, so that
    validation sees and rejects it instead of it vanishing silently.
    """
    instant = parse_instant("played_at")
    return items.withColumn("instant", instant).withColumn(
        "kept", F.col("instant").isNull() | (F.col("instant") >= lookback_cutoff("polled_at", hours))
    )


def kept_items(pages: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Items that survive the lookback, with ``instant``."""
    return with_lookback(explode_page_items(pages), hours).where("kept").drop("kept")


def filter_lookback(pages: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Kept items as ``(listener_id, polled_at, pos, played_at, instant)``."""
    return with_lookback(explode_page_items(pages, "played_at"), hours).where("kept").select(*ITEM_KEY, "played_at", "instant")


def project_plays(items: DataFrame) -> DataFrame:
    """One fact row per item, credited to the track's first artist, time as UTC-7 wall clock."""
    if "instant" not in items.columns:
        items = items.withColumn("instant", parse_instant("played_at"))
    return items.select(
        *ITEM_KEY,
        to_wall_clock("instant").alias("timestamp_id"),
        "track_name", "popularity", "track_id", "album_id", "artist_id",
    )


def project_albums(items: DataFrame) -> DataFrame:
    """One album row per item, with the release date parsed."""
    return items.select(
        *ITEM_KEY,
        "album_id",
        F.col("album_name").alias("title"),
        parse_release_date("release_date").alias("release_date"),
        F.col("total_tracks").alias("track_count"),
    )


def project_artists(items: DataFrame, artist_name_from: str = "track") -> DataFrame:
    """One artist row per item from the track's first artist.

    ``artist_name_from="album"`` takes the name from the album's first artist
    instead, which credits compilations to "Various Artists".
    """
    if artist_name_from not in ("track", "album"):
        raise ValueError("artist_name_from must be 'track' or 'album'")
    name = "artist_name" if artist_name_from == "track" else "album_artist_name"
    return items.select(*ITEM_KEY, "artist_id", F.col(name).alias("name"), F.col("artist_url").alias("url"))


def dims_of_kept_plays(kept: DataFrame) -> DataFrame:
    """Album ids and first-artist ids that kept items refer to, with their item counts."""
    refs = kept.select(
        F.explode(F.array(
            F.struct(F.lit("album").alias("kind"), F.col("album_id").alias("id")),
            F.struct(F.lit("artist").alias("kind"), F.col("artist_id").alias("id")),
        )).alias("ref")
    ).select("ref.kind", "ref.id").where(F.col("id").isNotNull())
    return refs.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("items"))


def page_item_counts(pages: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per distinct page: ``items``, ``stale`` and ``kept`` counts (0 for null or empty pages).

    Counted from the page row itself with higher-order functions, so empty pages
    need no outer join and nothing is shuffled beyond the page deduplication.
    """
    cutoff = lookback_cutoff("polled_at", hours)
    items = F.coalesce(F.col("items"), F.array())
    stale = F.filter(items, lambda it: parse_instant(it["played_at"]) < cutoff)
    return distinct_pages(with_item_fields(pages, "played_at")).select(
        *PAGE_KEY,
        F.size(items).cast("long").alias("items"),
        F.size(stale).cast("long").alias("stale"),
    ).withColumn("kept", F.col("items") - F.col("stale"))
