"""Judge URLs by rules, and where no rule fits, by what labelled URLs of the same shape were.

The paths of a host form a tree. A part that varies, because it has a digit or because it
is one of many page names in a folder, becomes a wildcard, so ``/en/825`` and ``/en/31``
share the template ``/en/*``. Folders never share a template, however many there are, so
labels of one say nothing about another that has none. Labelled templates are judged together
with their siblings, and with the same place in the other folders where there are many, if
their shares of blocked URLs don't differ beyond chance. They are rejected if that share,
pulled towards one half by a few imagined labels, is still high. Templates without labels
are allowed. Everything is a DataFrame operation: counts are taken per template before
anything is shuffled, and URLs only meet the few templates that are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import stored

# More page names than this in a folder are a wildcard; the labels of more folders than this are compared with each other.
MOST_PARTS = 50
IMAGINED_LABELS = 4.0
LEAST_PURITY = 0.8
# Standard errors by which siblings must differ to stay apart.
APART = 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Block or allow a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value: str = "rule") -> Column:
    """The longest rule that fits, as text, or its verdict; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(str(rule))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, str(rule) if value == "rule" else rule.verdict).otherwise(found)
    return found


def judge_urls(spark: SparkSession, urls: DataFrame, rules: Sequence[Rule], *, url_col: str = "url",
               blocked: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    ``blocked`` labels rows: true, false or null. Without it, the URLs that rules decide
    are the labels. A rule's verdict always stands. Null URLs are allowed.
    Columns that already have one of the four names are replaced.
    """
    known = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).withColumns({
        "rule": matching_rule(F.col("host"), F.col("path"), rules),
        "__ruled": matching_rule(F.col("host"), F.col("path"), rules, "verdict")})
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    shape = F.transform(parts, lambda part: F.when(part.rlike("[0-9]"), "*").otherwise(part))
    label = F.col("__ruled") == "block" if blocked is None else blocked
    rows = known.withColumns({"__shape": shape, "__blocked": label.cast("int")})
    rejected = rejected_shapes(spark, rows.select("host", F.col("__shape").alias("shape"), F.col("__blocked").alias("blocked")))
    bad = rejected.select(F.col("host").alias("__host"), F.col("shape").alias("__bad"))
    judged = rows.join(bad, (F.col("host") == F.col("__host")) & (F.col("__shape") == F.col("__bad")), "left")
    verdict = F.coalesce("__ruled", F.when(F.col("__bad").isNotNull(), "block").otherwise("allow"))
    return judged.select(*urls.columns, "host", "path", "rule", verdict.alias("verdict"))


def rejected_shapes(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """The path shapes whose template is rejected, from rows of ``(host, shape, blocked)``, blocked being 1, 0 or null."""
    tree = labelled.groupBy("host", "shape").agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("n"))
    tree = stored(spark, tree.withColumns({"folder": F.slice("shape", 1, F.size("shape") - 1), "page": F.element_at("shape", -1)}),
                  "templates")
    many = tree.groupBy("host", "folder").agg((F.count("*") > MOST_PARTS).alias("many"))
    tree = tree.join(many, ["host", "folder"]).withColumn("page", F.when(F.col("many"), "*").otherwise(F.col("page")))
    # Where a place has many folders, they form one family.
    places = tree.select("host", "folder").distinct().select("host", "folder", F.posexplode("folder").alias("level", "part"))
    places = places.withColumn("above", F.slice("folder", F.lit(1), F.col("level")))
    crowded = places.groupBy("host", "above").agg((F.count_distinct("part") > MOST_PARTS).alias("crowded"))
    part = F.struct("level", F.when(F.col("crowded"), "*").otherwise(F.col("part")).alias("part"))
    families = places.join(crowded, ["host", "above"]).groupBy("host", "folder").agg(
        F.sort_array(F.collect_list(part))["part"].alias("family"))
    leaves = tree.groupBy("host", "folder", "page").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where("n > 0")
    leaves = leaves.join(families, ["host", "folder"], "left").withColumn("family", F.coalesce("family", "folder"))
    # First the same page in all folders of a family is judged together, then all pages of the family.
    leaves = _apart(leaves, ["host", "family", "page"], F.col("folder"), "alone")
    pages = leaves.groupBy("host", "family", "page", "alone").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    pages = _apart(pages, ["host", "family"], F.concat(F.array("page"), "alone"), "own")
    merged = pages.groupBy("host", "family", "own").agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all"))
    pure = merged.where((F.col("all_bad") + IMAGINED_LABELS / 2) / (F.col("all") + IMAGINED_LABELS) >= LEAST_PURITY)
    rejected = leaves.join(pages.join(pure, ["host", "family", "own"], "left_semi"), ["host", "family", "page", "alone"], "left_semi")
    return tree.join(rejected, ["host", "folder", "page"], "left_semi").select("host", "shape")


def _apart(rows: DataFrame, within: list[str], key: Column, name: str) -> DataFrame:
    """Add ``key`` to rows whose share of blocked URLs differs from the common one beyond chance, an empty array to others."""
    common = rows.groupBy(*within).agg((F.sum("bad") / F.sum("n")).alias("share"))
    spread = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.col("n"))
    apart = F.abs(F.col("bad") / F.col("n") - F.col("share")) > APART * spread
    return rows.join(common, within).withColumn(name, F.when(apart, key).otherwise(F.array().cast("array<string>"))).drop("share")
