"""Audits of the stored tables, the landed pages and the poller.

Parquet storage enforces no key, pages land late or twice, and polls fail; these
reports find what the loads cannot prevent. Each is a plain aggregation or a
keyed join; where a per-listener time comparison is needed it is bounded by the
times of the rows compared (see :func:`late_landed_pages`), never a
comparison of every page with every other page of the listener.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions import first_element, parse_instant, utc_date
from playlog.functions.time import MICROS_PER_SECOND
from playlog.operators import items as it
from playlog.operators.dedup import first_row_per_key, no_null
from playlog.operators.sequence import segment_start
from playlog.schemas import PAGE_KEY, STAR_KEYS


def key_audit(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """One row: row count, distinct / null / repeated keys, exact copies and conflicting keys.

    Rows are clustered by key once; counting whole distinct rows and then keys
    reuses that clustering, so the table is shuffled a single time.
    """
    key = list(key)
    cols = df.columns
    whole = df.repartition(*key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    overall = whole.agg(
        F.lit(table).alias("table_name"),
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.coalesce(F.sum(F.when(~no_null(key), F.col("_n"))), F.lit(0)).alias("null_keys"),
    )
    per_key = whole.where(no_null(key)).groupBy(*key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    keys = per_key.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
    )
    return overall.join(keys, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("distinct_keys").cast("long"), F.col("null_keys").cast("long"),
        F.col("repeated_keys").cast("long"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("_distinct_rows")).cast("long").alias("exact_copies"),
        F.col("conflicting_keys").cast("long"),
    )


def stored_key_audit(plays: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Key audit of the three stored tables."""
    return (key_audit(plays, "plays", STAR_KEYS["plays"])
            .unionByName(key_audit(albums, "albums", STAR_KEYS["albums"]))
            .unionByName(key_audit(artists, "artists", STAR_KEYS["artists"])))


def _missing_ids(used: DataFrame, column: str, stored: DataFrame) -> DataFrame:
    """Ids used by plays with no row in the dimension; one row per id, so joins on it are not skewed."""
    ids = used.select(column).where(F.col(column).isNotNull()).distinct()
    return ids.join(stored.select(column).where(F.col(column).isNotNull()), column, "left_anti")


def orphan_plays(plays: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Play keys whose album or artist has no dimension row.

    Missing ids are found on distinct ids first; the plays are then joined with
    that (usually small) set, which adaptive execution broadcasts only when its
    measured size allows.
    """
    keys = first_row_per_key(plays, STAR_KEYS["plays"], ["album_id", "artist_id"], ["album_id", "artist_id"])
    missing_album = _missing_ids(keys, "album_id", albums).withColumn("missing_album", F.lit(True))
    missing_artist = _missing_ids(keys, "artist_id", artists).withColumn("missing_artist", F.lit(True))
    flagged = keys.join(missing_album, "album_id", "left").join(missing_artist, "artist_id", "left")
    return flagged.where(F.col("missing_album").isNotNull() | F.col("missing_artist").isNotNull()).select(
        "listener_id", "timestamp_id", "album_id", "artist_id",
        F.coalesce("missing_album", F.lit(False)).alias("missing_album"),
        F.coalesce("missing_artist", F.lit(False)).alias("missing_artist"),
    )


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Pages that landed more than once, with landings and whether all copies hold equal items.

    Items are compared by a digest of their JSON text, so that no page is shuffled with its items. That
    text leaves nulls out, so they differ from empty lists and texts.
    """
    items = F.coalesce(F.sha2(F.to_json("items"), 256), F.lit(""))
    return pages.where(no_null(PAGE_KEY)).select(*PAGE_KEY, "landed_at", items.alias("_items")).groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        (F.min("_items") == F.max("_items")).alias("same_items"),
    ).where("copies > 1")


def late_landed_pages(pages: DataFrame) -> DataFrame:
    """Pages that landed after a later poll of the same listener had already landed.

    A page q overtakes page p when ``q.polled_at > p.polled_at`` and
    ``q.landed_at < p.landed_at``. Either q was polled while p was on its way, or
    q landed before its own poll (a skewed clock) and p landed between the two.
    Both are points in time inside an interval, so a page is compared with what
    happened during a delay and not with the listener's whole history, and a wrong
    date widens the search of its own page only.
    """
    first = pages.groupBy(*PAGE_KEY).agg(F.min("landed_at").alias("landed_at"))
    p = first.select("listener_id", F.unix_micros("polled_at").alias("p_polled"), F.unix_micros("landed_at").alias("p_landed"))
    q = first.select("listener_id", F.unix_micros("polled_at").alias("q_polled"), F.unix_micros("landed_at").alias("q_landed"))
    on_its_way = _points_inside(p, "p_polled", "p_landed", q, "q_polled").where("q_polled <= p_landed")
    skewed = _points_inside(q, "q_landed", "q_polled", p, "p_landed").where("q_polled > p_landed")
    late = on_its_way.unionByName(skewed).where("q_polled > p_polled and q_landed < p_landed") \
        .groupBy("listener_id", "p_polled", "p_landed").agg(F.count(F.lit(1)).alias("overtaken_by"))
    delay = F.floor((F.col("p_landed") - F.col("p_polled")) / F.lit(MICROS_PER_SECOND))
    return late.select("listener_id", F.timestamp_micros("p_polled").alias("polled_at"),
                       F.timestamp_micros("p_landed").alias("landed_at"), "overtaken_by",
                       delay.cast("long").alias("delay_seconds"))


def _points_inside(intervals: DataFrame, start: str, end: str, points: DataFrame, at: str) -> DataFrame:
    """Pairs of a listener's intervals and points, in microseconds, that may lie inside them.

    Time is cut into cells about as long as the interval, from an hour up, so an
    interval touches two cells at most, however long it is. Points are placed only
    in cells of the lengths that their listener's intervals have.
    """
    hours = (F.col(end) - F.col(start)) / F.lit(3600.0 * MICROS_PER_SECOND)
    sized = intervals.where(F.col(end) > F.col(start)).withColumn(
        "_length", F.ceil(F.log2(F.greatest(hours, F.lit(1.0)))).cast("int"))
    cell = F.lit(3600 * MICROS_PER_SECOND).cast("long") * F.pow(F.lit(2.0), "_length").cast("long")
    touched = sized.withColumn("_cell", F.explode(F.sequence(F.floor(F.col(start) / cell), F.floor(F.col(end) / cell))))
    lengths = sized.select("listener_id", "_length").distinct()
    placed = points.join(lengths, "listener_id").withColumn("_cell", F.floor(F.col(at) / cell))
    return touched.join(placed, ["listener_id", "_length", "_cell"]).drop("_length", "_cell")


def missing_pages(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Successful polls within the landed period whose page never landed."""
    period = pages.agg(F.min(F.unix_micros("polled_at")).alias("lo"),
                       F.max(F.unix_micros("polled_at")).alias("hi")).first()
    if period is None or period.lo is None:
        return polls.limit(0).select("poll_id", "listener_id", "scheduled_for", "polled_at")
    in_period = F.unix_micros("polled_at").between(F.lit(period.lo), F.lit(period.hi))
    ok = polls.where((F.col("status") == "ok") & in_period)
    landed = pages.select(*PAGE_KEY).where(no_null(PAGE_KEY))
    return ok.join(landed, PAGE_KEY, "left_anti").select("poll_id", "listener_id", "scheduled_for", "polled_at")


def poll_outcomes_daily(polls: DataFrame) -> DataFrame:
    """Per UTC day of the slot: requests, ok, failed, retries, listeners reached, unserved slots."""
    slots = polls.groupBy("listener_id", "scheduled_for").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "ok").alias("ok"),
    )
    return slots.groupBy(utc_date("scheduled_for").alias("day")).agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("ok").cast("long").alias("ok"),
        (F.sum("n") - F.sum("ok")).cast("long").alias("failed"),
        F.sum(F.col("n") - 1).cast("long").alias("retries"),
        F.count_distinct(F.when(F.col("ok") > 0, F.col("listener_id"))).alias("listeners"),
        F.count_if(F.col("ok") == 0).cast("long").alias("unserved_slots"),
    )


def poll_coverage_gaps(pages: DataFrame, polls: DataFrame, default_limit: int = 50) -> DataFrame:
    """Per page: the previous successful poll, the page size, its oldest play and whether plays were probably lost.

    The previous poll is an as-of lookup done as a two-level scan over a merged
    time line of pages and successful polls (polls sort after pages at the same
    instant, so only strictly earlier polls count).
    """
    distinct = it.distinct_pages(it.with_item_fields(pages, "played_at"))
    oldest = F.array_min(F.transform(F.coalesce("items", F.array()), lambda x: parse_instant(x["played_at"])))
    page_rows = distinct.select(*PAGE_KEY, F.size(F.coalesce("items", F.array())).cast("int").alias("item_count"),
                                oldest.alias("oldest_played"), F.col("items").isNull().alias("_null_items"))
    ok = polls.where(F.col("status") == "ok")
    own = polls.groupBy(*PAGE_KEY).agg(
        F.max_by("requested_limit", F.struct((F.col("status") == "ok"), F.col("poll_id"))).alias("requested_limit"))
    timeline = page_rows.select(*PAGE_KEY, F.lit(0).alias("kind")).unionByName(
        ok.select(*PAGE_KEY, F.lit(1).alias("kind")))
    timeline = timeline.withColumn("_day", utc_date("polled_at")).withColumn("_is_poll", F.col("kind") == 1)
    scanned = segment_start(timeline, "listener_id", "_day", ["polled_at", "kind"], "_is_poll", "polled_at", "_prev")
    previous = scanned.where("kind = 0").select(*PAGE_KEY, F.col("_prev").alias("previous_polled_at")).distinct()
    out = page_rows.join(previous, PAGE_KEY, "left").join(own, PAGE_KEY, "left")
    limit = F.coalesce(F.col("requested_limit"), F.lit(default_limit))
    gap = (F.col("item_count") >= limit) & F.col("previous_polled_at").isNotNull() \
        & F.coalesce(F.col("oldest_played") > F.col("previous_polled_at"), F.lit(False))
    return out.select(
        *PAGE_KEY, "previous_polled_at",
        F.when(~F.col("_null_items"), F.col("item_count")).alias("item_count"),
        "oldest_played", F.coalesce(gap, F.lit(False)).alias("gap"))


def album_title_drift(albums: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored albums whose title in pages differs from the stored one."""
    stored = albums.select("album_id", F.col("title").alias("stored_title")).where(
        F.col("album_id").isNotNull() & F.col("stored_title").isNotNull()).distinct()
    items = it.distinct_page_items(pages, "album_id", "album_name").where(F.col("album_name").isNotNull() & F.col("album_id").isNotNull())
    seen = items.groupBy("album_id", F.col("album_name").alias("page_title")).agg(
        F.min("polled_at").alias("first_seen"), F.count_distinct("listener_id", "polled_at").alias("pages"))
    joined = stored.join(seen, "album_id").where(F.col("page_title") != F.col("stored_title"))
    return joined.select("album_id", "stored_title", "page_title", "first_seen", "pages",
                         (F.lower("stored_title") == F.lower("page_title")).alias("case_only"))


def artist_name_audit(artists: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored artist names that differ from the name most page items give for that track artist."""
    artist = first_element(F.col("artists"))
    items = it.distinct_page_items(pages, "artists").select(
        artist.getField("id").alias("artist_id"), artist.getField("name").alias("artist_name")).where("artist_id is not null")
    per_name = items.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    page_names = per_name.groupBy("artist_id").agg(
        F.min_by(F.when(F.col("artist_name").isNotNull(), F.col("artist_name")),
                 F.when(F.col("artist_name").isNotNull(), F.struct(-F.col("n"), F.col("artist_name"))))
        .alias("page_name"),
        F.sum("n").cast("long").alias("items"))
    stored = artists.select("artist_id", F.col("name").alias("stored_name")).where(F.col("artist_id").isNotNull()) \
        .distinct()
    joined = stored.join(page_names.where(F.col("page_name").isNotNull()), "artist_id")
    joined = joined.where(~F.col("stored_name").eqNullSafe(F.col("page_name")))
    return joined.select("artist_id", "stored_name", "page_name", "items",
                         F.coalesce(F.col("stored_name") == F.lit("Various Artists"), F.lit(False)).alias("various"))


def landing_latency_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the poll: page rows, approximate p50/p95/p99 and the exact maximum landing latency.

    ``percentile_approx`` keeps a bounded sketch per day; its rank error is at
    most ``1/accuracy`` of the day's rows.
    """
    latency = (F.unix_micros("landed_at") - F.unix_micros("polled_at")) / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    per = pages.groupBy(utc_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pages"), q.alias("q"), F.max(latency).alias("max_seconds"))
    return per.select("day", "pages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"), "max_seconds")


def popularity_history(pages: DataFrame) -> DataFrame:
    """Per track and UTC day of the poll: popularity range as pages reported it, items and pages."""
    items = it.distinct_page_items(pages, "track_id", "popularity").where(
        F.col("track_id").isNotNull() & F.col("popularity").between(0, 100))
    return items.groupBy("track_id", utc_date("polled_at").alias("day")).agg(
        F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity"),
        F.count(F.lit(1)).alias("items"), F.count_distinct("listener_id", "polled_at").alias("pages"))
