"""Overlap, co-occurrence and frequency reports over stored plays.

Pairwise questions ("which artists share audiences", "which listeners are
alike") are answered exactly by comparing blocks of sets: every set is one row,
sets are dealt into blocks, and every pair of blocks meets in one task, which
counts the elements that each two sets share. Only pairs that are alike enough
leave a task. So neither candidates nor common elements (a viral track, a
listener who plays everything) are ever written out, and a set is sent once per
block, however many others it resembles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.listening import month_of, sessionized


def approx_distinct_tracks(plays: DataFrame) -> DataFrame:
    """Per listener and month: plays and distinct tracks.

    Both are exact: a listener-month holds few tracks, so a sketch of fixed size
    would save nothing and miss small counts.
    """
    return plays.groupBy("listener_id", month_of("play_date").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").cast("double").alias("distinct_tracks"),
    )


def heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``min_share`` of all plays rows, with their counts.

    Counts per track are aggregated map-side before the shuffle, so the hot
    track costs one partial row per task; the counts are exact, which the
    report allows.
    """
    total = plays.count()
    if total == 0:
        return plays.sparkSession.createDataFrame([], "track_id string, est_plays double, est_share double")
    counts = plays.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "track_id", F.col("n").cast("double").alias("est_plays"), (F.col("n") / F.lit(float(total))).alias("est_share"))


def track_cooccurrence(plays: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Pairs of tracks played in the same session in at least ``min_sessions`` sessions.

    Tracks with fewer sessions leave first. The others are paired within their
    session, which holds what one listener plays without a break, and pairs are
    summed per listener before they meet.
    """
    session = ["listener_id", "session_start"]
    played = sessionized(plays).where(F.col("track_id").isNotNull()).select(*session, "track_id").distinct()
    often = played.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
    played = played.join(often, "track_id", "left_semi")
    pairs = played.withColumnRenamed("track_id", "track_a").join(played.withColumnRenamed("track_id", "track_b"), session) \
        .where("track_a < track_b")
    per_listener = pairs.groupBy("track_a", "track_b", "listener_id").agg(F.count(F.lit(1)).alias("n"))
    return per_listener.groupBy("track_a", "track_b").agg(
        F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("listeners")).where(F.col("sessions") >= min_sessions)


# Sets are dealt into this many blocks, or into more once a block would hold too many elements for one task.
LEAST_BLOCKS = 16
BLOCK_ELEMENTS = 4_000_000
# How many counters, and how many shared elements, a task handles at once.
PORTION = 4_000_000


def dense_index(df: DataFrame, column: str, out: str, buckets: int = 64) -> DataFrame:
    """Distinct values of ``column`` numbered 0..n-1 without a single-partition window.

    Values are spread over ``buckets`` by hash and numbered within their bucket;
    a table of one row per bucket supplies the offsets.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct() \
        .withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    numbered = values.withColumn("_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(column)))
    sizes = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return numbered.join(offsets.select("_bucket", "_offset"), "_bucket") \
        .select(column, (F.col("_offset") + F.col("_n") - 1).cast("int").alias(out))


def _alike(sets: DataFrame, set_col: str, elem_col: str, least_shared: int = 1, least_jaccard: float = 0.0,
           top: int | None = None) -> DataFrame:
    """Pairs ``a < b`` of sets that reach both bounds: ``a, b, shared, jaccard``.

    With ``top``, pairs in both directions: for each ``a`` at least its ``top`` most similar sets ``b``,
    ties by smaller ``b``, and at most that many from each block.
    """
    blocks = max(LEAST_BLOCKS, sets.count() // BLOCK_ELEMENTS + 1)
    packed = sets.join(dense_index(sets, elem_col, "_element"), elem_col).groupBy(F.col(set_col).alias("set")) \
        .agg(F.collect_list("_element").alias("elements")).withColumn("block", F.pmod(F.xxhash64("set"), F.lit(blocks)))
    meetings = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "set", "elements")
    kind = sets.schema[set_col].dataType.simpleString()
    # Comparing takes long for few bytes, so the number of tasks does not follow the bytes.
    return meetings.repartition(4 * blocks, "left", "right").groupBy("left", "right").applyInArrow(
        lambda rows: _compare_blocks(rows, least_shared, least_jaccard, top), f"a {kind}, b {kind}, shared long, jaccard double")


def _compare_blocks(rows: pa.Table, least_shared: int, least_jaccard: float, top: int | None) -> pa.Table:
    """Compare the sets of one block with those of another, or with each other if there is only one block."""
    rows = rows.sort_by("set")
    elements = rows["elements"].combine_chunks()
    sizes = pc.list_value_length(elements).to_numpy().astype(np.int64)
    element, owner = elements.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    block, left, right = rows["block"].to_numpy(), rows["left"][0].as_py(), rows["right"][0].as_py()
    ours, theirs = np.flatnonzero(block == left), np.flatnonzero(block == right)
    # Who has an element: their sets in the order of elements, and where each element of ours begins and ends there.
    has = np.flatnonzero(block[owner] == right)
    has = has[np.argsort(element[has], kind="stable")]
    holder = np.searchsorted(theirs, owner[has])
    asked = element[block[owner] == left]
    begin, end = np.searchsorted(element[has], asked, "left"), np.searchsorted(element[has], asked, "right")
    offsets = np.concatenate([[0], np.cumsum(sizes[ours])])
    found = [np.empty((0, 3), dtype=np.int64)]
    step = max(1, PORTION // max(1, len(theirs)))
    for first in range(0, len(ours), step):
        last = min(first + step, len(ours))
        shared = np.zeros((last - first) * len(theirs), dtype=np.int64)
        part = np.arange(offsets[first], offsets[last])
        meets = end[part] - begin[part]
        line = np.repeat(np.arange(last - first), sizes[ours[first:last]]) * len(theirs)
        for some in np.split(np.arange(len(part)), np.flatnonzero(np.diff(np.cumsum(meets) // PORTION)) + 1):
            n = meets[some]
            at = np.arange(n.sum()) + np.repeat(begin[part[some]] - np.cumsum(n) + n, n)
            shared += np.bincount(np.repeat(line[some], n) + holder[at], minlength=len(shared))
        pair = np.flatnonzero(shared >= least_shared)
        x, y, common = ours[first + pair // len(theirs)], theirs[pair % len(theirs)], shared[pair]
        keep = common / (sizes[x] + sizes[y] - common) >= least_jaccard
        if left == right:
            keep &= x < y
        pairs = np.stack([np.minimum(x, y), np.maximum(x, y), common], axis=1)[keep]
        found = [*found, pairs] if top is None else [_most_similar(np.concatenate([*found, pairs, pairs[:, [1, 0, 2]]]), sizes, top)]
    a, b, common = np.concatenate(found).T
    names = rows["set"].combine_chunks()
    return pa.table({"a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "shared": common,
                     "jaccard": common / (sizes[a] + sizes[b] - common)})


def _most_similar(pairs: np.ndarray, sizes: np.ndarray, top: int) -> np.ndarray:
    """The first ``top`` pairs of every ``a`` by falling similarity, then by ``b``."""
    a, b, common = pairs.T
    pairs = pairs[np.lexsort((b, -common / (sizes[a] + sizes[b] - common), a))]
    a = pairs[:, 0]
    return pairs[np.arange(len(a)) - np.searchsorted(a, a, "left") < top]


def jaccard_pairs(sets: DataFrame, set_col: str, elem_col: str, threshold: float) -> DataFrame:
    """Exact pairs ``(a, b)``, ``a < b``, of sets with Jaccard >= ``threshold``: ``a, b, shared, jaccard``.

    ``sets`` holds one row per distinct (set, element).
    """
    return _alike(sets, set_col, elem_col, least_jaccard=threshold)


def overlap_pairs(sets: DataFrame, set_col: str, elem_col: str, min_shared: int) -> DataFrame:
    """Exact pairs ``(a, b)``, ``a < b``, of sets sharing at least ``min_shared`` elements: ``a, b, shared``."""
    return _alike(sets, set_col, elem_col, least_shared=min_shared).drop("jaccard")


def artist_overlap(plays: DataFrame, min_listeners: int = 5, min_jaccard: float = 0.3) -> DataFrame:
    """Artist pairs whose listener sets have Jaccard similarity >= ``min_jaccard``."""
    audience = plays.where(F.col("artist_id").isNotNull() & F.col("listener_id").isNotNull()) \
        .select("artist_id", "listener_id").distinct()
    big = audience.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_listeners)
    audience = audience.join(big.select("artist_id"), "artist_id", "left_semi")
    pairs = jaccard_pairs(audience, "artist_id", "listener_id", min_jaccard)
    return pairs.select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), "shared", "jaccard")


def similar_listeners(plays: DataFrame, top: int = 5, min_similarity: float = 0.1) -> DataFrame:
    """Each listener's ``top`` most similar listeners by Jaccard of track sets (>= ``min_similarity``)."""
    tracks = plays.where(F.col("track_id").isNotNull() & F.col("listener_id").isNotNull()) \
        .select("listener_id", "track_id").distinct()
    near = _alike(tracks, "listener_id", "track_id", least_jaccard=min_similarity, top=top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("jaccard"), "b")).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        F.col("a").alias("listener_id"), F.col("b").alias("neighbour_id"), F.col("jaccard").alias("similarity"), "rank")
