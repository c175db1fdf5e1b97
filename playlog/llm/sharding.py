"""Assign records to weighted shards by rendezvous hashing of a stable key.

Every shard draws a value for every key, from a hash of both and the shard's weight;
the lowest draw takes the record. A shard gets records in proportion to its weight.
Draws of existing shards don't change when a shard is added, so a record either stays
or moves to the new shard, and only that shard's share moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells of rows that are numbered on their own within a shard.
CELLS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that the key belongs to. Null is a key like any other; weight 0 gets nothing."""
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number strictly between 0 and 1.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a weight above 0")
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], *, key: str = "doc_id") -> DataFrame:
    """Add the column ``shard`` to records, in one pass without a shuffle. A column of that name is replaced."""
    return docs.withColumn("shard", rendezvous_shard(F.col(key), weights))


def number_slots(rows: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Add ``slot``, which numbers the rows of every shard from 0 without a gap.

    The numbers depend on the rows alone, not on their order or partitions. Equal rows
    are counted first and numbered as a run, so any number of them is no single task's
    load. Rows should be narrow: keys and sizes, no texts. A column that is already called
    ``slot`` is replaced.
    """
    rows = rows.drop("slot")
    cell = F.pmod(F.xxhash64(*rows.columns), F.lit(CELLS)).alias("__cell")
    counted = rows.select("*", cell).groupBy(*rows.columns, "__cell").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard_col).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.select(shard_col, cell).groupBy(shard_col, "__cell").agg(F.count("*").alias("__all"))
             .select(F.col(shard_col).alias("__shard"), F.col("__cell").alias("__at"),
                     F.coalesce(F.sum("__all").over(before), F.lit(0)).alias("__start")))
    inside = (Window.partitionBy(shard_col, "__cell").orderBy(*rows.columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.withColumn("__offset", F.coalesce(F.sum("__n").over(inside), F.lit(0)))
    first = F.col("__start") + F.col("__offset")
    return (placed.join(cells, F.col(shard_col).eqNullSafe(F.col("__shard")) & (F.col("__cell") == F.col("__at")))
            .select(*rows.columns, F.explode(F.sequence(first, first + F.col("__n") - 1)).alias("slot")))
