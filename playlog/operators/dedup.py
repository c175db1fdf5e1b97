"""Deterministic "first row wins" deduplication and the insert-only anti-join.

``dropDuplicates`` keeps an arbitrary row. Here the first row is defined by an
explicit ordering and taken with ``min_by`` over a struct of the whole row, an
aggregate with a map-side partial step: a hot key (one viral album holding a
tenth of all items) collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# First-seen order of an item: earliest poll, then listener, then page position.
FIRST_SEEN = ("polled_at", "listener_id", "pos")


def no_null(columns: Sequence[str]) -> Column:
    """True when none of the columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def first_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                      columns: Sequence[str] | None = None, drop_null_keys: bool = True,
                      combine: bool = True) -> DataFrame:
    """One whole row per key: the row that is smallest in ``order``.

    The row is kept whole, nulls included; a later row never fills a null.
    ``combine=True`` aggregates with ``min_by``, which reduces each key map-side
    before the shuffle: use it when one key can hold a large share of the rows
    (an album, an artist). ``combine=False`` ranks rows in a window after one
    shuffle and one sort: cheaper when every key holds only a few rows (a page,
    a play).
    """
    key = list(key)
    columns = [c for c in (columns or df.columns) if c not in key]
    if drop_null_keys:
        df = df.where(no_null(key))
    if not combine:
        ranked = df.withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
        return ranked.where(F.col("_nth") == 1).select(*key, *columns)
    picked = df.groupBy(*key).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    return picked.select(*key, *[F.col("_first").getField(c).alias(c) for c in columns])


def dedup_albums(album_rows: DataFrame) -> DataFrame:
    """First whole album row per ``album_id``, by first-seen order."""
    return first_row_per_key(album_rows, ["album_id"], FIRST_SEEN,
                             ["title", "release_date", "track_count"])


def dedup_artists(artist_rows: DataFrame) -> DataFrame:
    """First whole artist row per ``artist_id``, by first-seen order."""
    return first_row_per_key(artist_rows, ["artist_id"], FIRST_SEEN, ["name", "url"])


def dedup_plays(play_rows: DataFrame) -> DataFrame:
    """One play per ``(listener_id, timestamp_id)``, its values from the earliest poll.

    Different spellings of one instant share a ``timestamp_id`` and are one play.
    """
    rows = play_rows.where(F.col("timestamp_id").isNotNull())
    return first_row_per_key(
        rows, ["listener_id", "timestamp_id"], ("polled_at", "pos"),
        ["track_name", "popularity", "track_id", "album_id", "artist_id", "polled_at"], combine=False,
    )


def new_rows(batch: DataFrame, stored_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored: a left anti-join on exact equality.

    A null key part never matches. The stored side grows without bound, so no
    broadcast is forced; the planner picks the strategy and AQE revises it.
    """
    return batch.join(stored_keys.select(*key).where(no_null(key)), list(key), "left_anti")
