"""Turn raw documents into sharded training data.

The stages run in order, each on what the one before kept: toxic documents go, one
document of each group of near-duplicates stays, documents that quote a benchmark go,
sources are mixed to their target weights, and every document gets its shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import stored
from playlog.llm.decontamination import drop_contaminated
from playlog.llm.mixing import mix_sources
from playlog.llm.near_dedup import drop_near_duplicates
from playlog.llm.queries import SHARDS, fold, mixing_levels, read
from playlog.llm.sharding import assign_shards
from playlog.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = fit_toxicity(spark, docs, read(spark, tables_dir, "labels"), learn=fold(4) != 2)
    return drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The budget is the smallest that loses no document; small branches are repeated up to their weight."""
    mixed = mix_sources(spark, docs, mixing_levels(), tokens=F.length("text"), epoch_col="__epoch", tokens_col="__size")
    return mixed.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return assign_shards(docs, [1.0] * SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables. Every stage's output is kept until the run ends."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name)
    return docs
