"""Declared schemas. Nothing in the library infers a schema.

``PAGE`` is one landed API response: the listener, the poll time, the items of
the "recently played" list (newest first) and the landing time. ``PAGE_JSON``
is the same page as raw JSON text carries it, with the poll time still text so
that its parsing follows the same strict ISO-8601 rule as play times.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", T.StructType([T.StructField("web", T.StringType())])),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("album", ALBUM),
])

ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", TRACK),
])

PAGE = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("landed_at", T.TimestampType()),
])

CORRUPT_COLUMN = "_corrupt_record"

PAGE_JSON = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("polled_at", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

PAGE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("scheduled_for", T.TimestampType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("requested_limit", T.IntegerType()),
])

# Stored star tables. Keys: plays (listener_id, timestamp_id), albums album_id,
# artists artist_id. All fields stay nullable: Parquet enforces no constraint,
# the quality checks do.
PLAYS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("timestamp_id", T.TimestampNTZType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.ShortType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("date_time_inserted", T.TimestampNTZType()),
    T.StructField("play_date", T.DateType()),
])

ALBUMS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("track_count", T.ShortType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

STAR = {"plays": PLAYS, "albums": ALBUMS, "artists": ARTISTS}
STAR_KEYS = {"plays": ["listener_id", "timestamp_id"], "albums": ["album_id"], "artists": ["artist_id"]}

CHECK_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("violations", T.LongType()),
])

# Page identity: a page is one poll of one listener; copies share it.
PAGE_KEY = ["listener_id", "polled_at"]
ITEM_KEY = ["listener_id", "polled_at", "pos"]
