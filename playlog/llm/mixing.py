"""Mix sources to target weights along a tree, such as domain, language and source.

A token budget runs down from the root. Children share it by weight, but none gets
more than it can fill with ``max_epochs`` passes over its tokens. What one leaves over
goes to its siblings, and only what a whole branch can't fill goes to the branch's own
siblings. A leaf takes as many whole passes (epochs) over its documents as its budget
holds, then the beginning of another pass in seeded random order.

Only the totals of the tree's nodes reach the Spark driver. Choosing a leaf's prefix
takes sums by slices of the random order and one look into the slice where the budget
ends, so a leaf of any size is shared by all tasks. Documents stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.components import stored

SLICE_BITS = 10
# Trees with up to so many leaves (a few dozen bytes each) are sent to every executor.
BROADCAST_LEAVES = 100_000

Path = tuple[str | None, ...]


def word_count(text_col: str = "text") -> Column:
    """Words between white space, the tokens to count when no other size is given."""
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long")


def smoothed_weights(tokens: Mapping[Path, int], power: float = 0.7) -> dict[Path, float]:
    """Weights for every node of the tree: its tokens to a power under 1, which lifts small branches."""
    totals: dict[Path, int] = {}
    for leaf, count in tokens.items():
        for depth in range(1, len(leaf) + 1):
            totals[leaf[:depth]] = totals.get(leaf[:depth], 0) + count
    return {node: float(count) ** power for node, count in totals.items()}


def leaf_budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], total: float | None,
                 max_epochs: float) -> dict[Path, float]:
    """Share a budget among the leaves of a tree.

    ``tokens`` has the size of every leaf, ``weights`` the weight of every node among
    its siblings (a missing one counts as 0). Without a ``total``, the smallest budget
    is taken with which no leaf loses a document.
    """
    size: dict[Path, int] = {}
    children: dict[Path, set[Path]] = {}
    for leaf, count in tokens.items():
        for depth in range(len(leaf) + 1):
            size[leaf[:depth]] = size.get(leaf[:depth], 0) + count
            if depth:
                children.setdefault(leaf[:depth - 1], set()).add(leaf[:depth])
    if total is None:
        total = 0.0
        for leaf, count in tokens.items():
            share = 1.0
            for depth in range(1, len(leaf) + 1):
                siblings = sum(weights.get(node, 0) for node in children[leaf[:depth - 1]])
                share *= weights.get(leaf[:depth], 0) / siblings if siblings else 0
            total = max(total, count / share if share else 0)
        total *= 1 + 1e-9
    budgets: dict[Path, float] = {}

    def give(node: Path, budget: float) -> None:
        if node in tokens:
            budgets[node] = budget
            return
        open_nodes = {child for child in children[node] if weights.get(child, 0) > 0 and size[child] > 0}
        given = dict.fromkeys(children[node], 0.0)
        # Full children leave; the rest of the budget is shared again among the others.
        while open_nodes:
            per_weight = budget / sum(weights[child] for child in open_nodes)
            full = {child for child in open_nodes if weights[child] * per_weight >= size[child] * max_epochs}
            for child in full or open_nodes:
                given[child] = size[child] * max_epochs if full else weights[child] * per_weight
            budget -= sum(given[child] for child in full)
            open_nodes = open_nodes - full if full else set()
        for child, share in given.items():
            give(child, share)

    if tokens:
        give((), min(total, size[()] * max_epochs))
    return budgets


def mix_sources(spark: SparkSession, docs: DataFrame, levels: Sequence[Column], *, id_col: str = "doc_id",
                text_col: str = "text", tokens: Column | None = None, weights: Mapping[Path, float] | None = None,
                total: float | None = None, max_epochs: float = 4, seed: int = 0, epoch_col: str = "epoch",
                tokens_col: str = "tokens") -> DataFrame:
    """Select documents, repeated by epoch where a leaf is read more than once, to fill the leaves' budgets.

    ``levels`` are the columns of the tree from the root down; null is a value of its
    own. Without ``weights``, branches are weighted by their smoothed size. Returns the
    columns of ``docs``, ``epoch_col`` (from 0) and ``tokens_col``; columns that already have
    these names are replaced. A document without tokens costs nothing and comes once, unless
    its leaf gets no budget.
    """
    count = word_count(text_col) if tokens is None else tokens
    names = [f"__level{i}" for i in range(len(levels))]
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = docs.select("*", *(level.cast("string").alias(name) for name, level in zip(names, levels)),
                        order.alias("__order"), F.coalesce(count.cast("long"), F.lit(0)).alias("__tokens"))
    narrow = stored(spark, sized.select(*names, "__order", "__tokens"), "mixing-sizes")
    slices = (narrow.groupBy(*names, F.shiftright("__order", 64 - SLICE_BITS).alias("slice"))
              .agg(F.sum("__tokens").alias("tokens")).groupBy(*names)
              .agg(F.sum("tokens").alias("all"), F.sort_array(F.collect_list(F.struct("slice", "tokens"))).alias("slices")))
    leaves = {tuple(row[name] for name in names): row for row in slices.toLocalIterator()}
    sizes = {leaf: row["all"] for leaf, row in leaves.items()}
    budgets = leaf_budgets(sizes, smoothed_weights(sizes) if weights is None else weights, total, max_epochs)

    plans = []
    for leaf, row in leaves.items():
        epochs, rest = divmod(budgets[leaf], row["all"]) if row["all"] else (float(budgets[leaf] >= 0), 0.0)
        border = None
        for part in row["slices"] if rest >= 1 else ():
            if part["tokens"] > rest:
                border = part["slice"]
                break
            rest -= part["tokens"]
        plans.append((*leaf, int(epochs), border, int(rest)))
    schema = ", ".join([*(f"{name} string" for name in names), "__epochs int", "__border long", "__rest long"])
    plan = spark.createDataFrame(plans, schema)

    # Inside the slice where a leaf's budget ends, find the last place that still fits.
    texts = _with_plan(narrow, plan, names, len(plans))
    fitting = (texts.where(F.shiftright("__order", 64 - SLICE_BITS) == F.col("__border"))
               .groupBy(*names, "__order", "__rest").agg(F.sum("__tokens").alias("tokens"))
               .withColumn("until", F.sum("tokens").over(Window.partitionBy(*names).orderBy("__order")))
               .where("until <= __rest").groupBy(*names).agg(F.max("__order").alias("__last")))
    ends = {tuple(row[name] for name in names): row["__last"] for row in fitting.toLocalIterator()}
    cuts = []
    for *leaf, epochs, border, _ in plans:
        first = None if border is None else (border << (64 - SLICE_BITS)) - 1
        cuts.append((*leaf, epochs, ends.get(tuple(leaf), max(first, -(1 << 63)) if first is not None else -(1 << 63))))
    schema = ", ".join([*(f"{name} string" for name in names), "__epochs int", "__last long"])
    times = F.col("__epochs") + ((F.col("__order") <= F.col("__last")) & (F.col("__last") > -(1 << 63))).cast("int")
    return (_with_plan(sized, spark.createDataFrame(cuts, schema), names, len(cuts)).withColumn("__times", times)
            .where("__times > 0").select(*(c for c in docs.columns if c not in (epoch_col, tokens_col)),
                                         F.explode(F.sequence(F.lit(0), F.col("__times") - 1)).alias(epoch_col),
                                         F.col("__tokens").alias(tokens_col)))


def _with_plan(rows: DataFrame, plan: DataFrame, names: list[str], leaves: int) -> DataFrame:
    """Join the leaves' plans, one small row per leaf, to the rows; null levels match."""
    other = plan.select(*(F.col(name).alias(f"{name}_of") for name in names),
                        *(c for c in plan.columns if c not in names))
    same = [F.col(name).eqNullSafe(F.col(f"{name}_of")) for name in names]
    return rows.join(F.broadcast(other) if leaves <= BROADCAST_LEAVES else other, same).drop(*(f"{name}_of" for name in names))
