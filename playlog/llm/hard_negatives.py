"""Hard negatives for contrastive training, found exactly.

Anchors are chosen rows. An anchor's positives are the rows of its own label with the highest
scores (inner products); its hard negatives are rows of other labels that score almost as high
as a positive. Rows that score higher still are likely to be wrongly labelled and are left out.

Every anchor is held against every row, in blocks of a bounded size that tasks work on
independently. Within a pair of blocks few exact scores are needed. Vectors are summarised by
the mean and the deviation of their segments. For two segments of n entries with means m, m'
and deviations s, s', the inner product lies between n(mm' - ss') and n(mm' + ss'). Pairs that
these bounds don't settle are looked at again with shorter segments, and only then scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.components import stored
from playlog.llm.whitening import commonest_length, usable

ROWS_PER_BLOCK = 1 << 16
ANCHORS_PER_BLOCK = 1 << 15
# Segments of a vector on each level of refinement.
LEVELS = (4, 16)
# Pairs looked at together.
PAIRS = 1 << 21

_FOUND = "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double"


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, *, id_col: str = "id",
                        vector_col: str = "vector", label_col: str = "label", positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """Find the hard negatives of every row for which ``anchors`` is true.

    For each of an anchor's ``positives`` best rows of the same label, returns the ``negatives`` best rows of other
    labels whose score is between ``least_percent`` and ``most_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``. Of equal scores, the
    smaller id comes first. Fewer rows are returned where there are no more.

    Ids and labels are whole numbers. Rows without id or label, vectors with null, NaN or infinite entries and
    vectors of another length than most take no part. Of several rows with one id, the smallest by label and
    vector counts. Scores of whole numbers are exact up to 2**53.
    """
    rows = vectors.where(usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null")
    rows = rows.where(F.size("vector") == commonest_length(rows, "vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(spark, rows, "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_BLOCK))
    anchor_blocks = max(1, -(-n_anchors // ANCHORS_PER_BLOCK))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def against_all_rows(chosen: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        """Run a search on every pair of a block of anchors and a block of rows."""
        # Named anew, because columns of one origin can't stand on both sides.
        own = [F.col(name).alias(name) for name in ("id", "label", "vector")]
        row_side = rows.select(*own, block(row_blocks).alias("rows"), every(anchor_blocks).alias("anchors"))
        anchor_side = chosen.select("*", block(anchor_blocks).alias("anchors"), every(row_blocks).alias("rows"))
        pair = ["rows", "anchors"]
        return anchor_side.groupBy(*pair).cogroup(row_side.groupBy(*pair)).applyInArrow(search, _FOUND)

    chosen = rows.where("anchor").drop("anchor")
    near = against_all_rows(chosen, lambda a, r: _best_positives(a, r, positives))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("at", F.row_number().over(first)).where(F.col("at") <= positives)
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    targets = stored(spark, chosen.join(targets, "id"), "positives")
    hard = against_all_rows(targets, lambda a, r: _best_negatives(a, r, negatives, least_percent, most_percent))
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


class Block:
    """Vectors by ascending id, with the means and deviations of their segments on every level."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("id")
        self.ids = self.table["id"].to_numpy()
        self.labels = self.table["label"].to_numpy()
        vectors = self.table["vector"].combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        self.vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % LEVELS[-1])))
        self.summaries = []
        for segments in LEVELS:
            cut = self.vectors.reshape(len(self.ids), segments, -1)
            root = np.sqrt(cut.shape[2])  # shares the factor n between both sides
            self.summaries.append((root * cut.mean(axis=2), root * cut.std(axis=2)))


def _bounds(anchors: Block, some: slice, rows: Block, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score that every pair can have, with room for rounding."""
    (mean, deviation), (row_mean, row_deviation) = anchors.summaries[level], rows.summaries[level]
    middle, apart = mean[some] @ row_mean.T, deviation[some] @ row_deviation.T
    apart += 1e-9 * (1 + np.abs(middle).max() + apart.max())
    return middle - apart, middle + apart


def _open_pairs(anchors: Block, rows: Block, of_interest: Callable, settle: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Score the pairs that no level of bounds settles: an anchor's number, and the numbers and scores of its rows."""
    step = max(1, PAIRS // len(rows.ids))
    for begin in range(0, len(anchors.ids), step):
        some = slice(begin, begin + step)
        still = of_interest(anchors.labels[some, None], rows.labels[None, :]) & (anchors.ids[some, None] != rows.ids[None, :])
        for level in range(len(LEVELS)):
            if still.any():
                still &= settle(some, still, *_bounds(anchors, some, rows, level))
        wanted = np.flatnonzero(still.any(axis=0))
        scores = anchors.vectors[some] @ rows.vectors[wanted].T
        for i, (one, found) in enumerate(zip(still[:, wanted], scores)):
            if one.any():
                yield begin + i, wanted[one], found[one]


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores, ties in their order."""
    if len(scores) > count:
        enough = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return enough[np.argsort(-scores[enough], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")


def _best_positives(anchor_table: pa.Table, row_table: pa.Table, count: int) -> pa.Table:
    found: list[tuple] = []
    if len(anchor_table) and len(row_table):
        anchors, rows = Block(anchor_table), Block(row_table)

        def can_be_best(some: slice, still: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """At least ``count`` rows reach the threshold, so rows that can't reach it are out."""
            if still.shape[1] <= count:
                return still
            return high >= np.partition(np.where(still, low, -np.inf), -count, axis=1)[:, -count, None]

        for at, near, scores in _open_pairs(anchors, rows, np.equal, can_be_best):
            found += [(anchors.ids[at], rows.ids[near[i]], None, scores[i], None) for i in _best(scores, count)]
    return _found_table(found)


def _best_negatives(anchor_table: pa.Table, row_table: pa.Table, count: int, least: int, most: int) -> pa.Table:
    found: list[tuple] = []
    if len(anchor_table) and len(row_table):
        anchors, rows = Block(anchor_table), Block(row_table)
        ids = anchors.table["positive_ids"].to_pylist()
        targets = anchors.table["positive_scores"].to_pylist()
        lowest = np.array([least * min(scores) for scores in targets])[:, None]
        highest = np.array([most * max(scores) for scores in targets])[:, None]

        def can_be_hard(some: slice, still: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (100 * high >= lowest[some]) & (100 * low <= highest[some])

        for at, near, scores in _open_pairs(anchors, rows, np.not_equal, can_be_hard):
            for positive, target in zip(ids[at], targets[at]):
                hard = np.flatnonzero((100 * scores >= least * target) & (100 * scores <= most * target))
                found += [(anchors.ids[at], positive, rows.ids[near[i]], target, scores[i])
                          for i in hard[_best(scores[hard], count)]]
    return _found_table(found)


def _found_table(found: list[tuple]) -> pa.Table:
    kinds = {"anchor_id": pa.int64(), "positive_id": pa.int64(), "negative_id": pa.int64(),
             "positive_score": pa.float64(), "negative_score": pa.float64()}
    columns = zip(*found) if found else ((),) * len(kinds)
    return pa.table({name: pa.array(list(column), kind) for (name, kind), column in zip(kinds.items(), columns)})
