"""Links between the groups of a family of edited copies, without comparing all its members.

Members of a family share nearly all shingles, so what they share tells little. They are
described by their differences from the family's typical set P, the shingles that more than
half of the members hold: D(X) holds what is in X or in P but not in both. Then

    |A xor B| = |D(A)| + |D(B)| - 2 |D(A) and D(B)|

holds exactly, whatever P is. Two sets overlap by ``percent`` of their union when
(100 + percent) |A xor B| <= (100 - percent) (|A| + |B|). With the *slack* of X,
(100 - percent) |X| - (100 + percent) |D(X)|, they are linked when

    slack(A) + slack(B) + 2 (100 + percent) |D(A) and D(B)| >= 0.

* If the slacks alone suffice, both A and B are linked to the member with the largest slack,
  the *centre*. So linking members to the centre covers all these pairs.
* All other linked pairs have a difference in common, and at least as many as their slacks
  lack. With differences in one order, rare ones first, they share one among the first of
  both, so only members that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import stored


def open_members(lists: DataFrame, roots: DataFrame, families: DataFrame) -> DataFrame:
    """The listed nodes of families with several groups: ``node``, ``root`` (its group) and ``family``."""
    members = (lists.select("node").distinct().join(families, "node").join(roots, "node", "left")
               .select("node", F.coalesce("root", "node").alias("root"), "family"))
    several = members.groupBy("family").agg((F.min("root") < F.max("root")).alias("several")).where("several")
    return members.join(several, "family", "left_semi")


def links_within_families(spark: SparkSession, members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all groups of a family between which any link exists.

    ``members`` has ``node``, ``root``, ``family`` and ``shingles``, the full set without repeats.
    """
    described = _differences(spark, members, percent)
    centres = described.groupBy("family").agg(F.max(F.struct("slack", "node")).alias("centre"))
    placed = stored(spark, described.join(centres, "family").withColumn(
        "central", F.col("slack") + F.col("centre.slack") >= 0), "differences")
    to_centre = placed.where("central and node <> centre.node").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))

    def kept(partner_slack: Column) -> Column:
        """How many differences to look at, if no partner has more slack than given."""
        common = F.ceil(-(F.col("slack") + partner_slack) / (2 * (100 + percent)))
        return F.greatest(F.size("differences") - F.greatest(common, F.lit(1)) + 1, F.lit(0))

    # Partners of a central member aren't central, and those of others can be either.
    outer = -F.col("centre.slack") - 1
    single = placed.select("node", "root", "family", "central", kept(outer).alias("few"),
                           F.when(F.col("central"), kept(outer)).otherwise(kept(F.col("centre.slack"))).alias("many"),
                           F.explode("differences").alias("value"))
    times = single.groupBy("family", "value").agg(F.count("*").alias("times")).where("times > 1")
    # Differences that no other member has stand first and find nobody.
    known = single.join(times, ["family", "value"], "left").select(single["*"], F.coalesce("times", F.lit(1)).alias("times"))
    ordered = known.groupBy("node", "root", "family", "central", "few", "many").agg(
        F.sort_array(F.collect_list(F.struct("times", "value"))).alias("values"))
    rare = ordered.select("node", "root", "family", "central", "few", F.posexplode(F.slice("values", F.lit(1), F.col("many").cast("int"))).alias("at", "one"))
    rare = stored(spark, rare.where("one.times > 1").select(
        "node", "root", "family", "central", (F.col("at") < F.col("few")).alias("early"), "one.value"), "rare-differences")
    pairs = (meeting_pairs(rare, ["family", "value"])
             .where("(x.central <> y.central) or (not x.central and not y.central and x.early and y.early)")
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    side = placed.select("node", "slack", "differences")
    common = F.size(F.array_intersect("differences_a", "differences_b"))
    linked = (pairs.join(side.toDF("a", "slack_a", "differences_a"), "a").join(side.toDF("b", "slack_b", "differences_b"), "b")
              .where(F.col("slack_a") + F.col("slack_b") + 2 * (100 + percent) * common >= 0))
    return to_centre.union(linked.select("a", "b"))


def _differences(spark: SparkSession, members: DataFrame, percent: int) -> DataFrame:
    """Every member's differences from its family's typical set, and its slack."""
    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    typical = (members.select("family", F.explode("shingles").alias("value")).groupBy("family", "value").agg(F.count("*").alias("times"))
               .join(sizes, "family").where("2 * times > size").groupBy("family").agg(F.collect_list("value").alias("typical")))
    both = members.join(typical, "family", "left").withColumn("typical", F.coalesce("typical", F.array().cast("array<long>")))
    differences = F.concat(F.array_except("shingles", "typical"), F.array_except("typical", "shingles"))
    return both.select("node", "root", "family", F.size("shingles").alias("n"), differences.alias("differences")).select(
        "node", "root", "family", "differences",
        ((100 - percent) * F.col("n") - (100 + percent) * F.size("differences")).cast("long").alias("slack"))


def meeting_pairs(rare: DataFrame, key: list[str]) -> DataFrame:
    """Pairs ``x``, ``y`` of rows with one key and different ``root``.

    The largest group under a key is never held against itself.
    """
    largest = (rare.groupBy(*key, "root").agg(F.count("*").alias("times"))
               .groupBy(*key).agg(F.max(F.struct("times", "root"))["root"].alias("largest")))
    others = rare.join(largest, key).where("root <> largest")
    return others.alias("x").join(rare.alias("y"), key).where("x.root <> y.root and (y.root = x.largest or x.node < y.node)")
