"""Connected components of a link table, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.session import new_work_dir


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back, so that later steps never redo it."""
    return _store(spark, frame, name)[0]


def _store(spark: SparkSession, frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = f"{new_work_dir(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path


def _discard(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`_store` wrote and nothing reads any more."""
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Name every linked node by the smallest node it can reach.

    Takes links ``(a, b)`` of long ids in any direction and returns ``(node,
    root)``, one row per node that has a link to another node. Each round first
    ties larger neighbours to the smallest neighbour of a node, then smaller ones;
    the links form stars after a number of rounds that grows with the logarithm of
    the longest path. No node's neighbours are ever gathered in one place.
    """
    ties = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ties, path = _store(spark, ties, "links")
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        earlier = path
        ties, path = _store(spark, smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        _discard(spark, earlier)
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
