"""Listening analytics over the stored star tables.

Most reports start from :func:`distinct_plays`: one row per play key
``(listener_id, timestamp_id)``, since Parquet storage does not stop a double
load from writing a play twice. A key with several rows uses the row with the
earliest ``date_time_inserted``, then the smallest ``track_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import lookback_cutoff, parse_instant, to_wall_clock, utc_date, wall_clock_to_instant
from playlog.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND
from playlog.operators.dedup import first_row_per_key
from playlog.operators.items import distinct_page_items, distinct_pages, with_item_fields
from playlog.operators.sequence import running_count, runs, sessionize
from playlog.schemas import PAGE_KEY

SESSION_GAP_MINUTES = 30
PLAY_COLUMNS = ["track_name", "popularity", "track_id", "album_id", "artist_id", "date_time_inserted", "play_date"]


def distinct_plays(plays: DataFrame) -> DataFrame:
    """One row per play key; ``day`` is the UTC-7 date of the play."""
    # Rows tied on load time and track are ordered by every other column, so the pick is the same
    # whenever a partition is recomputed.
    order = ["date_time_inserted", "track_id", "track_name", "popularity", "album_id", "artist_id", "play_date"]
    rows = first_row_per_key(plays, ["listener_id", "timestamp_id"], order, PLAY_COLUMNS, combine=False)
    return rows.withColumn("day", F.to_date("timestamp_id"))


def month_of(date_col: str) -> F.Column:
    return F.trunc(F.col(date_col), "month")


def daily_listening(plays: DataFrame) -> DataFrame:
    """Per listener and local day: plays, distinct tracks and artists, first and last play.

    A listener-day is bounded by a day of listening, so its distinct tracks and
    artists are counted from per-group sets in one aggregate (with a map-side
    step) rather than by expanding every row once per distinct column.
    """
    return distinct_plays(plays).groupBy("listener_id", "play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.size(F.collect_set("track_id")).cast("long").alias("distinct_tracks"),
        F.size(F.collect_set("artist_id")).cast("long").alias("distinct_artists"),
        F.min("timestamp_id").alias("first_play"),
        F.max("timestamp_id").alias("last_play"),
    )


def mainstream_score(plays: DataFrame) -> DataFrame:
    """Per listener and month: plays, rated plays and the mean popularity snapshot."""
    return distinct_plays(plays).groupBy("listener_id", month_of("play_date").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("popularity").alias("rated_plays"),
        F.avg("popularity").cast("double").alias("avg_popularity"),
    )


def _album_release(albums: DataFrame) -> DataFrame:
    return albums.groupBy("album_id").agg(F.min("release_date").alias("release_date"))


def release_era_mix(plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Per listener and release decade (null when unknown): plays and share of the listener's plays.

    Plays are counted per (listener, album) before the join, so a viral album
    is one row per listener rather than a tenth of all plays on one join key;
    the album side has one row per album id.
    """
    per_album = distinct_plays(plays).groupBy("listener_id", "album_id").agg(F.count(F.lit(1)).alias("n"))
    p = per_album.join(_album_release(albums), "album_id", "left")
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    per = p.groupBy("listener_id", decade.alias("decade")).agg(F.sum("n").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("listener_id"))
    return per.withColumn("share", F.col("plays") / total)


def album_completion(plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Per listener and album: distinct tracks played against the album's stored track count."""
    counts = albums.groupBy("album_id").agg(F.max("track_count").cast("int").alias("track_count")) \
        .where(F.col("track_count") > 0)
    played = plays.where(F.col("album_id").isNotNull()).groupBy("listener_id", "album_id") \
        .agg(F.size(F.collect_set("track_id")).cast("long").alias("tracks_played"))  # bounded by the album
    return played.join(counts, "album_id").select(
        "listener_id", "album_id", "tracks_played", "track_count",
        (F.col("tracks_played") / F.col("track_count")).alias("completion"),
    )


def top_tracks_monthly(plays: DataFrame, top: int = 10) -> DataFrame:
    """Each listener's most played tracks per month, rank with ties kept (rank <= ``top``)."""
    per = distinct_plays(plays).groupBy("listener_id", month_of("play_date").alias("month"), "track_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("listener_id", "month").orderBy(F.desc("plays"))).cast("int"))
    return ranked.where(F.col("rank") <= top).select("listener_id", "month", "track_id", "plays", "rank")


def top_artists_monthly(plays: DataFrame, artists: DataFrame, top: int = 20) -> DataFrame:
    """The most played artists of each month across all listeners, with reach (rank <= ``top``).

    The ranking window is per month over per-artist totals, a table that grows
    with the catalog, not with plays.
    """
    p = distinct_plays(plays).where(F.col("artist_id").isNotNull())
    per = p.groupBy(month_of("play_date").alias("month"), "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("listener_id").alias("listeners"))
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("plays"))).cast("int")) \
        .where(F.col("rank") <= top)
    names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    return ranked.join(names, "artist_id", "left").select("month", "artist_id", "name", "plays", "listeners", "rank")


def hourly_profile(plays: DataFrame) -> DataFrame:
    """Plays by local hour of day per listener and their share of the listener's plays."""
    per = distinct_plays(plays).groupBy("listener_id", F.hour("timestamp_id").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("plays"))
    return per.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy("listener_id")))


def sessionized(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Distinct plays with ``session_start``: a play more than ``gap_minutes`` after the previous one starts a session."""
    return sessionize(distinct_plays(plays), "listener_id", "day", "timestamp_id", gap_minutes * 60 * 1_000_000)


def listening_sessions(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: start, end, plays and distinct tracks."""
    return sessionized(plays, gap_minutes).groupBy("listener_id", "session_start").agg(
        F.max("timestamp_id").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
    )


def session_length_quantiles(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                             accuracy: int = 10_000) -> DataFrame:
    """Per month of the session start: sessions, and approximate median and 90th percentile of session
    length in minutes and of plays per session.

    ``percentile_approx`` keeps a bounded sketch per month (rank error at most
    ``1/accuracy``), so months with millions of sessions cost no more memory.
    """
    sessions = listening_sessions(plays, gap_minutes).select(
        F.trunc(F.to_date("session_start"), "month").alias("month"),
        (F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")) / F.lit(60.0)).alias("minutes"),
        F.col("plays").cast("double").alias("plays"))
    q = [0.5, 0.9]
    per = sessions.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("minutes", q, accuracy).alias("m"),
        F.percentile_approx("plays", q, accuracy).alias("p"))
    return per.select("month", "sessions", F.col("m")[0].alias("p50_minutes"), F.col("m")[1].alias("p90_minutes"),
                      F.col("p")[0].alias("p50_plays"), F.col("p")[1].alias("p90_plays"))


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Each listener's longest run of consecutive active days (earliest among equals) and active days.

    Works on one row per listener and day, which the calendar bounds.
    """
    days = plays.where(F.col("play_date").isNotNull()).select("listener_id", "play_date").distinct()
    nth = F.row_number().over(Window.partitionBy("listener_id").orderBy("play_date"))
    runs = days.withColumn("_island", F.date_sub("play_date", nth.cast("int"))) \
        .groupBy("listener_id", "_island").agg(
            F.count(F.lit(1)).cast("int").alias("length"), F.min("play_date").alias("start"),
            F.max("play_date").alias("end"))
    best = runs.groupBy("listener_id").agg(
        F.min_by(F.struct("length", "start", "end"), F.struct(-F.col("length"), F.col("start"))).alias("best"),
        F.sum("length").cast("long").alias("active_days"),
    )
    return best.select("listener_id", F.col("best.length").alias("longest_streak"),
                       F.col("best.start").alias("streak_start"), F.col("best.end").alias("streak_end"),
                       "active_days")


def artist_discoveries(plays: DataFrame) -> DataFrame:
    """When each listener first played each artist, with which track, and how often they came back."""
    p = distinct_plays(plays).where(F.col("artist_id").isNotNull())
    return p.groupBy("listener_id", "artist_id").agg(
        F.min("timestamp_id").alias("first_played"),
        F.min_by("track_id", "timestamp_id").alias("first_track_id"),
        F.count(F.lit(1)).alias("plays"),
        F.size(F.collect_set("play_date")).cast("long").alias("days"),  # bounded by the calendar
    )


def repeat_listens(plays: DataFrame, min_length: int = 2) -> DataFrame:
    """Runs of consecutive plays of the same track by one listener (length >= ``min_length``)."""
    marked = runs(distinct_plays(plays), "listener_id", "day", "timestamp_id", "track_id")
    out = marked.groupBy("listener_id", "run_start").agg(
        F.first("track_id").alias("track_id"),
        F.max("timestamp_id").alias("run_end"),
        F.count(F.lit(1)).alias("run_length"),
    )
    return out.where(F.col("run_length") >= min_length) \
        .select("listener_id", "track_id", "run_start", "run_end", "run_length")


def year_in_review(plays: DataFrame) -> DataFrame:
    """One summary row per listener: volume, variety, favourites and busiest day."""
    p = distinct_plays(plays)
    totals = p.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("artist_id").alias("distinct_artists"),
        F.min("timestamp_id").alias("first_play"),
        F.max("timestamp_id").alias("last_play"),
    )

    def favourite(col: str, out: str) -> DataFrame:
        per = p.where(F.col(col).isNotNull()).groupBy("listener_id", col).agg(F.count(F.lit(1)).alias("n"))
        return per.groupBy("listener_id").agg(
            F.min_by(F.struct(F.col(col).alias("v"), F.col("n")), F.struct(-F.col("n"), F.col(col))).alias(out))

    tracks = favourite("track_id", "_track")
    artists = favourite("artist_id", "_artist")
    busiest = favourite("play_date", "_day")
    joined = totals.join(tracks, "listener_id", "left").join(artists, "listener_id", "left") \
        .join(busiest, "listener_id", "left")
    return joined.select(
        "listener_id", "plays", "distinct_tracks", "distinct_artists",
        F.col("_track.v").alias("top_track_id"), F.col("_track.n").alias("top_track_plays"),
        F.col("_artist.v").alias("top_artist_id"),
        F.col("_day.v").alias("busiest_date"), F.col("_day.n").alias("busiest_date_plays"),
        "first_play", "last_play",
    )


def enrich_plays(plays: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct stored plays joined with one album and one artist row each (missing ones give nulls)."""
    album_order = F.struct(F.col("title").isNull(), F.col("title"), F.col("release_date").isNull(),
                           F.col("release_date"))
    album = albums.groupBy("album_id").agg(F.min_by(F.struct("title", "release_date"), album_order).alias("a"))
    artist = artists.groupBy("artist_id").agg(F.min_by("name", F.struct(F.col("name").isNull(), F.col("name")))
                                              .alias("artist_name"))
    p = plays.distinct()
    return p.join(album, "album_id", "left").join(artist, "artist_id", "left").select(
        "listener_id", "timestamp_id", "play_date", "track_id", "track_name", "popularity", "album_id",
        F.col("a.title").alias("album_title"), F.col("a.release_date").alias("release_date"),
        "artist_id", "artist_name",
    )


LATEST_BUCKET = 50


def latest_n_plays(plays: DataFrame, polls: DataFrame) -> DataFrame:
    """For each successful poll, the ``requested_limit`` most recent distinct plays strictly before it.

    Plays and polls of a listener are merged into one time line and numbered by
    a two-level running count (see :mod:`playlog.operators.sequence`). Play
    numbers are grouped in buckets of 50, so each poll is an equi-join with the
    one or two buckets its window covers, never a comparison with every earlier
    play of the listener.
    """
    distinct = plays.where(F.col("listener_id").isNotNull() & F.col("timestamp_id").isNotNull()) \
        .groupBy("listener_id", "timestamp_id").agg(F.min("track_id").alias("track_id"))
    play_events = distinct.select(
        "listener_id", wall_clock_to_instant("timestamp_id").alias("t"), F.lit(1).alias("kind"),
        "timestamp_id", "track_id", F.lit(None).cast("long").alias("poll_id"), F.lit(None).cast("int").alias("n"))
    ok = polls.where(F.col("status") == "ok")
    poll_events = ok.select(
        "listener_id", F.col("polled_at").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp_id"), F.lit(None).cast("string").alias("track_id"),
        "poll_id", F.col("requested_limit").alias("n"))
    events = play_events.unionByName(poll_events).withColumn("_day", F.to_date(to_wall_clock("t", 0)))
    numbered = running_count(events, "listener_id", "_day", ["t", "kind", "poll_id"], F.col("kind") == 1, "r")
    bucket = F.floor((F.col("r") - 1) / LATEST_BUCKET)
    numbered_plays = numbered.where("kind = 1").select("listener_id", "r", "timestamp_id", "track_id",
                                                        bucket.alias("bucket"))
    polls_c = numbered.where("kind = 0 AND r >= 1 AND n >= 1").select(
        "poll_id", "listener_id", F.col("r").alias("c"), F.greatest(F.col("r") - F.col("n") + 1, F.lit(1)).alias("lo"))
    poll_buckets = polls_c.withColumn("bucket", F.explode(F.sequence(
        F.floor((F.col("lo") - 1) / LATEST_BUCKET), F.floor((F.col("c") - 1) / LATEST_BUCKET))))
    joined = poll_buckets.join(numbered_plays, ["listener_id", "bucket"])
    return joined.where(F.col("r").between(F.col("lo"), F.col("c"))).select(
        "poll_id", (F.col("c") - F.col("r") + 1).cast("int").alias("rank"), "timestamp_id", "track_id")


def poll_frequency_plan(plays: DataFrame, pages: DataFrame, page_cap: int = 50, hours: int = 24) -> DataFrame:
    """How often each listener must be polled so that a page of ``page_cap`` plays never loses one.

    A play is lost when ``page_cap`` later plays push it off the page before the next poll. Plays are numbered in
    time order by a two-level running count, so each meets the play ``page_cap`` places later in an equi-join,
    across days, and no listener is sorted in one task.
    """
    stored = plays.select("listener_id", wall_clock_to_instant("timestamp_id").alias("t"))
    shown = distinct_page_items(pages, "played_at").select("listener_id", parse_instant("played_at").alias("t"))
    known = stored.union(shown).where("listener_id is not null and t is not null").distinct()
    numbered = running_count(known.withColumn("_day", utc_date("t")), "listener_id", "_day", ["t"], F.lit(True), "r") \
        .select("listener_id", "r", F.unix_micros("t").alias("at"))
    later = numbered.select("listener_id", (F.col("r") - page_cap).alias("r"), F.col("at").alias("pushed_off"))
    per = numbered.join(later, ["listener_id", "r"], "left").groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min(F.col("pushed_off") - F.col("at")).alias("tightest"))
    return per.select(
        "listener_id", "plays", F.floor(F.col("tightest") / MICROS_PER_SECOND).cast("long").alias("tightest_seconds"),
        F.coalesce(F.expr(f"({hours * MICROS_PER_HOUR}L + tightest - 1) div tightest"), F.lit(1)).cast("long").alias("polls_per_day"))


def guest_artist_plays(pages: DataFrame) -> DataFrame:
    """Plays of each artist as the first on a track and as a guest; the star tables keep only the first.

    A play takes its artists from the first item that lists any, by poll time and position.
    """
    items = distinct_pages(with_item_fields(pages, "played_at", "artists")).select(*PAGE_KEY, F.posexplode("items").alias("pos", "item"))
    listed = items.select(*PAGE_KEY, "pos", parse_instant("item.played_at").alias("instant"), F.col("item.artists.id").alias("ids")) \
        .where("instant is not null and size(ids) > 0")
    played = first_row_per_key(listed, ["listener_id", "instant"], ("polled_at", "pos"), ["ids"], combine=False)
    each = played.select("listener_id", F.col("ids")[0].alias("lead"), F.explode(F.array_distinct("ids")).alias("artist_id"))
    leads = F.coalesce(F.col("lead") == F.col("artist_id"), F.lit(False))
    per_listener = each.where("artist_id is not null").groupBy("artist_id", "listener_id").agg(
        F.count_if(leads).alias("lead"), F.count_if(~leads).alias("guest"))
    return per_listener.groupBy("artist_id").agg(
        F.sum("lead").alias("lead_plays"), F.sum("guest").alias("guest_plays"), F.count(F.lit(1)).alias("listeners"),
        (F.sum("guest") / F.sum(F.col("lead") + F.col("guest"))).alias("guest_share"))


def popularity_drift_on_load(plays: DataFrame, pages: DataFrame) -> DataFrame:
    """Per local day: the popularity stored with plays against what pages showed for the track on that day.

    The page value is that of the day's first item by poll time, listener and position. Values that are missing or
    outside 0 to 100 aren't compared. Plays are counted per track and value before they meet the page values, so a
    viral track is a few rows.
    """
    rated = F.col("popularity").between(0, 100)
    order = ["date_time_inserted", "track_id", F.col("popularity").asc_nulls_last()]
    stored = first_row_per_key(plays, ["listener_id", "timestamp_id"], order, ["track_id", "popularity", "play_date"], combine=False)
    counted = stored.groupBy("play_date", "track_id", F.when(rated, F.col("popularity")).alias("stored")).agg(F.count(F.lit(1)).alias("n"))
    items = distinct_pages(with_item_fields(pages, "track_id", "popularity")).select(*PAGE_KEY, F.posexplode("items").alias("pos", "item"))
    shown = items.select(*PAGE_KEY, "pos", "item.*").where(rated & F.col("track_id").isNotNull()) \
        .groupBy("track_id", F.to_date(to_wall_clock("polled_at")).alias("play_date")) \
        .agg(F.min_by("popularity", F.struct("polled_at", "listener_id", "pos")).alias("shown"))
    error = F.col("stored") - F.col("shown")
    compared = F.when(error.isNotNull(), F.col("n"))
    return counted.join(shown, ["track_id", "play_date"], "left").groupBy("play_date").agg(
        F.sum("n").alias("plays"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared"),
        F.coalesce(F.sum(F.when(error != 0, F.col("n"))), F.lit(0)).alias("changed"),
        (F.sum(error * F.col("n")) / F.sum(compared)).alias("mean_error"),
        (F.sum(F.abs(error) * F.col("n")) / F.sum(compared)).alias("mean_abs_error"),
        F.max(F.abs(error)).cast("int").alias("max_abs_error"))


def listener_churn(polls: DataFrame, pages: DataFrame, hours: int = 24) -> DataFrame:
    """Per listener and week with a page: do polls succeed but show only plays from before?

    Weeks start on Monday, 00:00 UTC, and go by poll time. A week's plays of one listener are few, so their
    distinct instants are counted from one set per group.
    """
    def week(instant: str) -> F.Column:
        day = utc_date(instant)
        return F.date_sub(day, F.weekday(day)).alias("week")

    times = F.transform(F.coalesce("items", F.array()), lambda item: parse_instant(item["played_at"]))
    per_page = distinct_pages(with_item_fields(pages, "played_at")).select(
        "listener_id", "polled_at", week("polled_at"), F.array_compact(times).alias("times"))
    fresh = F.filter("times", lambda t: t >= lookback_cutoff("polled_at", hours))
    weekly = per_page.groupBy("listener_id", "week").agg(
        F.count(F.lit(1)).alias("pages"), F.size(F.array_distinct(F.flatten(F.collect_list(fresh)))).cast("long").alias("new_plays"),
        F.max(F.array_max("times")).alias("last_played"))
    ok = polls.where("status = 'ok'").groupBy("listener_id", week("polled_at")).agg(F.count(F.lit(1)).alias("ok_polls"))
    joined = weekly.join(ok, ["listener_id", "week"], "left").withColumn("ok_polls", F.coalesce("ok_polls", F.lit(0)))
    return joined.select("listener_id", "week", "ok_polls", "pages", "new_plays", "last_played",
                         F.expr("ok_polls > 0 and new_plays = 0 and last_played is not null").alias("churned"))
