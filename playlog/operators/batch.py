"""The frames one load derives from a set of pages, built once and shared.

Every check, projection and deduplication of a load reads the same flattened
items. :class:`PageBatch` builds them lazily and can persist the flattened
items so the plan is not re-run per action (Spark does not share sub-plans
across actions). A lost executor only costs a recompute from the source.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import parse_release_date
from playlog.operators import dedup, items as it


class PageBatch:
    """Derived frames of one batch of pages.

    ``items``       all items of distinct pages with ``instant`` and ``kept``.
    ``kept``        items that survive the lookback.
    ``page_counts`` per page: items, stale, kept.
    ``play_rows`` / ``album_rows`` / ``artist_rows``  projections of kept items.
    ``plays`` / ``albums`` / ``artists``  the deduplicated rows to load.
    """

    def __init__(self, pages: DataFrame, hours: int = it.LOOKBACK_HOURS, artist_name_from: str = "track",
                 page_cap: int = 50):
        self.pages = pages
        self.hours = hours
        self.artist_name_from = artist_name_from
        self.page_cap = page_cap
        self._persisted: list[DataFrame] = []

    @cached_property
    def items(self) -> DataFrame:
        return it.with_lookback(it.explode_page_items(self.pages), self.hours)

    @cached_property
    def _kept_and_counts(self) -> tuple[DataFrame, DataFrame]:
        return it.kept_items_of_pages(self.pages, self.hours)

    @cached_property
    def kept(self) -> DataFrame:
        return self._kept_and_counts[0]

    @cached_property
    def page_counts(self) -> DataFrame:
        return self._kept_and_counts[1]

    @cached_property
    def play_rows(self) -> DataFrame:
        return it.project_plays(self.kept)

    @cached_property
    def album_rows(self) -> DataFrame:
        return it.project_albums(self.kept)

    @cached_property
    def artist_rows(self) -> DataFrame:
        return it.project_artists(self.kept, self.artist_name_from)

    @cached_property
    def plays(self) -> DataFrame:
        return dedup.dedup_plays(self.play_rows)

    @cached_property
    def albums(self) -> DataFrame:
        return dedup.dedup_albums(self.album_rows)

    @cached_property
    def artists(self) -> DataFrame:
        return dedup.dedup_artists(self.artist_rows)

    @classmethod
    def from_kept(cls, kept: DataFrame, like: PageBatch) -> PageBatch:
        """A batch whose kept items are given (for example, those of accepted pages only)."""
        batch = cls(like.pages, like.hours, like.artist_name_from, like.page_cap)
        batch.__dict__["kept"] = kept
        return batch

    def persist(self) -> PageBatch:
        """Keep the kept items and page counts for the actions of one run."""
        for df in (self.kept, self.page_counts):
            df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def with_item_faults(items: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted fault codes that would stop an item from loading.

    ``bad_time`` null or unparseable play time; ``duplicate_time`` another item of
    the page with the same instant; ``null_value`` a null in any loaded field;
    ``over_limit`` an id over 22 characters or a number outside SMALLINT. The
    window is keyed by page and instant, which the page deduplication has already
    clustered, so it adds no shuffle.
    """
    same_instant = Window.partitionBy("listener_id", "polled_at", "instant")
    null_fields = ["track_name", "popularity", "track_id", "album_id", "album_name", "_release",
                   "total_tracks", "artist_id", "artist_name", "artist_url"]
    dup = F.when(F.col("instant").isNotNull(), F.count(F.lit(1)).over(same_instant) > 1).otherwise(F.lit(False))
    any_null = _any([F.col(c).isNull() for c in null_fields])
    over = _any([F.coalesce(F.length(c) > 22, F.lit(False)) for c in ("track_id", "album_id", "artist_id")]
                + [F.coalesce(~F.col(c).between(-32768, 32767), F.lit(False)) for c in ("popularity", "total_tracks")])
    codes = F.array(
        F.when(F.col("instant").isNull(), F.lit("bad_time")),
        F.when(dup, F.lit("duplicate_time")),
        F.when(any_null, F.lit("null_value")),
        F.when(over, F.lit("over_limit")),
    )
    return (items.withColumn("_release", parse_release_date("release_date"))
            .withColumn("reasons", F.array_sort(F.array_compact(codes)))
            .drop("_release"))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)
