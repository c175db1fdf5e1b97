"""Ready-made runs of the corpus operators over a folder of tables.

Each takes ``(spark, tables_dir)``; ``tables_dir`` holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.byte_bpe import decode_ids, encode_texts
from playlog.llm.decontamination import benchmark_overlaps
from playlog.llm.hard_negatives import mine_hard_negatives
from playlog.llm.html_text import extract_main_text
from playlog.llm.language import fit_languages, identify_languages
from playlog.llm.mixing import mix_sources, word_count
from playlog.llm.near_dedup import near_duplicates
from playlog.llm.sharding import number_slots, rendezvous_shard
from playlog.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from playlog.llm.url_filter import Rule, judge_urls
from playlog.llm.whitening import fit_whitening, usable, whiten
from playlog.tables import table_path

SHARDS = 16
# Texts of at least so many characters form the long-form domain.
LONG_FORM_CHARS = 4_000
URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/"))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(parts: int) -> Column:
    """A stable split of documents: the checksum of the id's text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def mixing_levels() -> list[Column]:
    """The tree of domain (long form or short), language and source."""
    domain = F.when(F.length("text") >= LONG_FORM_CHARS, "long").otherwise("short")
    return [domain, F.col("lang"), F.col("source")]


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share a passage with a benchmark item, also with a few words changed?"""
    return benchmark_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on runs of four words and an overlap of 80 percent."""
    groups = near_duplicates(spark, read(spark, tables_dir, "documents"), words=4, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "representative")


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the place in it of every document, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return number_slots(rows).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many words as the corpus has, mixed so that small domains, languages and sources count for more."""
    docs = read(spark, tables_dir, "documents")
    tokens = docs.select(F.sum(word_count())).first()[0] or 0
    levels = mixing_levels()
    mixed = mix_sources(spark, docs, levels, total=tokens, max_epochs=4)
    return mixed.select("doc_id", levels[0].alias("domain"), "lang", "source", "epoch", "tokens")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned without the held-out quarter."""
    docs = read(spark, tables_dir, "documents")
    model = fit_toxicity(spark, docs, read(spark, tables_dir, "labels"), learn=fold(4) != 2)
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their URLs alone?"""
    return judge_urls(spark, read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out third."""
    docs = read(spark, tables_dir, "documents")
    model = fit_languages(docs.where(fold(3) != 1))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_round_trips(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens has every document, and what do its ids decode to?

    ``vocabulary`` is a rank file, by default the one for many languages in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    encoded = encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every embedding along the directions that explain most of the variance, in standard deviations.

    Entries are first rounded down to steps of 1/64, as whole numbers above a million. ``deviation`` is
    the squared distance to the mean times the squared number of rows, in whole numbers.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    rows = read(spark, tables_dir, "embeddings").where(usable("embedding")).select("vec_id", steps.alias("x"))
    fitted = fit_whitening(rows, "x", components)
    sums = rows.where(F.size("x") == len(fitted.mean)).select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"))
    sums = F.array(*[F.lit(row["sum"]).cast("long") for row in sums.orderBy("pos").collect()]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, total: (fitted.rows * x - total) * (fitted.rows * x - total))
    explained = F.lit(fitted.explained.tolist()).cast("array<double>")
    rows = rows.where(F.size("x") == len(fitted.mean)).withColumn(
        "deviation", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b))
    return (whiten(rows, fitted, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hard negatives of every hundredth embedding, on entries rounded down to steps of 1/256.

    Every seventh row is moved to the next of the ten labels first, so that some labels are wrong.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, tables_dir, "embeddings").where(usable("embedding")).select(
        "vec_id", moved.alias("label"), F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("steps"))
    found = mine_hard_negatives(spark, rows, F.col("vec_id") % 100 == 0, id_col="vec_id", vector_col="steps")
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
