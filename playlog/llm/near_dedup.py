"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set is its distinct runs of ``words`` consecutive words (fewer words
than that: the whole sequence as one run; no words: an empty set, linked with
nothing). Two documents are linked when their sets overlap by at least
``percent`` of their union. Groups are the connected components of the links.

1. One pass over the texts hashes the shingles and keeps the ``sketch_size``
   smallest hashes of each set, together with two sums that tell equal sets apart.
   Documents with equal sets become one class, whatever their number.
2. Inverted lists over the retained values bring classes together. The key is a run
   of three values that stand next to each other in a sketch: sets that overlap by
   four fifths share many such runs, sets that merely quote the same passage hardly
   any.
3. Classes on a short list are all compared with each other. On a long list, which
   a popular text with many edited copies makes, every class is first compared with the
   list's most connected class only, which already groups most of them.
4. The smallest values of the union of two sketches estimate the overlap. Pairs well
   below the threshold end here, all others are compared on their full sets.
5. Where a long list still holds classes of different groups, all links between those
   groups are searched; pairs within a group can't change the result. Classes that the
   estimate of step 4 puts near each other form a family, such as all edited copies of one text.
   Within a family, classes are described by how they differ from its typical set, see
   :mod:`playlog.llm.families`. Between families, sketches that pass step 4 share so many
   values that they also share one of their rarest ones, so only classes that meet there
   are compared.

Repeated rows, repeated ids and null ids are allowed: rows are told apart by id and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import connected_components, stored
from playlog.llm.families import links_within_families, meeting_pairs, open_members
from playlog.llm.wordhash import Words, mix, text_words, window_hashes

# Classes on a list up to this length are all compared with each other.
SHORT_LIST = 16
# Classes whose estimated overlap reaches this belong to one family.
FAMILY_SHARE = 0.25

_SETS = "id long, text_hash long, n_shingles long, set_a long, set_b long, sketch array<long>"


def near_duplicates(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80, sketch_size: int = 64) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per input row: ``id``, ``text_hash`` (of the text; null text: as
    empty), ``n_shingles``, ``component_id`` (smallest id of the group, its own for
    an ungrouped document) and ``representative``, true for exactly one text of
    each group (repeated rows of that text all have it).
    """
    if not 80 <= percent <= 100:
        raise ValueError("runs of retained values find links of 80 percent overlap or more")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), _text_hash(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    sets = stored(spark, rows.mapInArrow(partial(_sets, words=words, size=sketch_size), _SETS), "sets")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    classes = stored(spark, sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(first).alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
    ).withColumn("node", F.monotonically_increasing_id()), "classes")
    lists = _lists(spark, classes)
    akin = stored(spark, _estimated(_listed_pairs(lists), classes, percent, sketch_size, FAMILY_SHARE), "pairs")
    roots = connected_components(spark, _confirmed(akin.where("likely"), classes, rows, words, percent))
    families = connected_components(spark, akin).withColumnRenamed("root", "family")
    members = open_members(lists.where(F.col("length") > SHORT_LIST), roots, families)
    texts = _texts_of(classes, rows, members).join(members, "node")
    sets_of_members = texts.mapInArrow(partial(_full_sets, words=words), "node long, root long, family long, shingles array<long>")
    within = links_within_families(spark, stored(spark, sets_of_members, "families"), percent)
    between = _pairs_between_families(spark, lists, classes, families, percent, sketch_size)
    between = stored(spark, _likely_pairs(between, classes, percent, sketch_size), "pairs")
    links = within.union(_confirmed(between, classes, rows, words, percent))
    roots = connected_components(spark, roots.toDF("a", "b").union(links))
    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    leaders = grouped.groupBy("root").agg(F.min("first").alias("leader"))
    named = grouped.join(leaders, "root").select("set_a", "set_b", "leader")
    alone = F.col("leader").isNull()
    return sets.drop("sketch").join(named, ["set_a", "set_b"], "left").select(
        "id", "text_hash", "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("leader.id")).alias("component_id"),
        (alone | (F.col("id").eqNullSafe(F.col("leader.id"))
                  & (F.col("text_hash") == F.col("leader.text_hash")))).alias("representative"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """Keep one row of each group of near-duplicates, with the columns it came with."""
    kept = (near_duplicates(spark, docs, id_col=id_col, text_col=text_col, **options).where("representative")
            .select(F.struct(F.col("id").isNull(), "id", "text_hash").alias("__row")).distinct())
    row = F.struct(F.col(id_col).isNull(), F.col(id_col).cast("long"), _text_hash(text_col))
    # The join brings repeated rows together, so dropping them takes no other shuffle.
    return docs.withColumn("__row", row).join(kept, "__row").dropDuplicates(["__row"]).select(*docs.columns)


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def shingle_sets(found: Words, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a block."""
    runs = window_hashes(found.hashes, tuple(range(words)))
    for begin, end in zip(found.first[:-1], found.first[1:]):
        if end - begin >= words:
            yield np.unique(runs[begin:end - words + 1].view(np.int64))
        else:
            whole = found.hashes[begin:end]
            yield window_hashes(whole, tuple(range(end - begin))).view(np.int64) if len(whole) else whole.view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sums, others, kept = [], [], [], []
        for _, found in text_words(batch.column(2)):
            for shingles in shingle_sets(found, words):
                counts.append(len(shingles))
                sums.append(shingles.sum())
                others.append(mix(shingles.view(np.uint64)).sum(dtype=np.uint64).view(np.int64))
                kept.append(shingles[:size])
        ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        sketches = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept or [np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(others, pa.int64()), sketches],
            names=["id", "text_hash", "n_shingles", "set_a", "set_b", "sketch"])


def _lists(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """The inverted lists with more than one class: ``run``, ``node`` and the list's ``length``.

    Two sets of 4 and 5 values can differ in the middle one, which leaves runs of
    two; sets that small are listed under those as well.
    """
    run = "xxhash64(sketch[i], sketch[i + 1], sketch[i + 2])"
    listed = classes.where("n >= 4").select("node", F.explode(F.expr(
        f"concat(if(n > 4 or size(sketch) > 4, transform(sequence(0, size(sketch) - 3), i -> {run}), array()),"
        " if(n <= 5, transform(sequence(0, size(sketch) - 2), i -> xxhash64(sketch[i], sketch[i + 1])), array()))",
    )).alias("run"))
    lengths = listed.groupBy("run").agg(F.count("*").alias("length")).where("length > 1")
    return stored(spark, listed.join(lengths, "run"), "lists")


def _listed_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of classes that meet on an inverted list: all of a short list, those with the hub of a long one."""
    short = lists.where(F.col("length") <= SHORT_LIST)
    near = short.alias("x").join(short.alias("y"), "run").where("x.node < y.node").select("x.node", "y.node")
    reach = lists.groupBy("node").agg(F.sum("length").alias("reach"))
    long = lists.where(F.col("length") > SHORT_LIST)
    hubs = long.join(reach, "node").groupBy("run").agg(F.max(F.struct("reach", "node"))["node"].alias("hub"))
    far = long.join(hubs, "run").where("node <> hub").select(F.least("node", "hub"), F.greatest("node", "hub"))
    return near.toDF("a", "b").union(far.toDF("a", "b")).distinct()


def _pairs_between_families(spark: SparkSession, lists: DataFrame, classes: DataFrame, families: DataFrame, percent: int,
                            size: int) -> DataFrame:
    """All pairs from different families that share a long list and can pass :func:`_likely_pairs`.

    Such a pair shares a known part of each sketch, so a class with fewer values that other
    families hold too has no partner. With these values of all remaining sketches in one
    order, rare ones first, a pair also shares a value among the first of both.
    """
    grouped = (lists.where(F.col("length") > SHORT_LIST).join(families, "node", "left")
               .select("run", "node", F.coalesce("family", "node").alias("root")))
    several = F.min("root") < F.max("root")
    mixed = grouped.groupBy("run").agg(several.alias("mixed")).where("mixed")
    # The nodes of families that meet others somewhere.
    open_nodes = grouped.join(mixed, "run", "left_semi").select("node", "root").distinct()
    values = stored(spark, open_nodes.join(classes, "node").select(
        "node", "root", "n", F.size("sketch").alias("size"), F.explode("sketch").alias("value")), "values")
    held = stored(spark, _values_of_able_classes(values, percent, size), "common-values")
    times = held.groupBy("value").agg(F.count("*").alias("times"))
    first = F.slice(F.sort_array(F.collect_list(F.struct("times", "value"))), F.lit(1), F.col("few"))
    rare = (held.join(times, "value").groupBy("node", "root", "n", "few").agg(first.alias("first"))
            .select("node", "root", "n", F.explode("first").alias("one")).select("node", "root", "n", "one.value"))
    rare = stored(spark, rare, "rare-values")
    return (meeting_pairs(rare, ["value"])
            .where(100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _values_of_able_classes(values: DataFrame, percent: int, size: int) -> DataFrame:
    """The values that other families hold too, of classes that have enough of them to be linked there.

    ``few`` says among how many of them, in any common order, every partner shares one.
    """
    # Where no partner can have more values than a sketch holds, sketches are the sets themselves.
    whole = 100 * F.col("n") <= percent * size
    needed = F.when(whole, F.ceil(percent * F.col("n") / 100)).otherwise(
        F.greatest(F.ceil(F.lit(_least_share(percent, size)) * F.col("size")), F.lit(1)))
    common = values.groupBy("value").agg((F.min("root") < F.max("root")).alias("mixed")).where("mixed")
    able = (values.join(common, "value", "left_semi").groupBy("node", "root", "n", "size")
            .agg(F.collect_list("value").alias("values")).where(F.size("values") >= needed))
    return able.select("node", "root", "n", (F.size("values") - needed + 1).cast("int").alias("few"), F.explode("values").alias("value"))


def _least_share(percent: int, size: int) -> float:
    """The part of a union sketch that two sets must share, five standard errors below the threshold."""
    share = percent / 100
    return share - 5 * (share * (1 - share) / size) ** 0.5


def _likely_pairs(pairs: DataFrame, classes: DataFrame, percent: int, size: int) -> DataFrame:
    """Drop pairs that their sizes exclude or whose union sketch lies five standard errors below the threshold."""
    return _estimated(pairs, classes, percent, size).select("a", "b")


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int, size: int, least: float | None = None) -> DataFrame:
    """Pairs that can reach the threshold, as ``likely``, and those whose estimated overlap is at least ``least``.

    Sets that fit into their sketches are held against the threshold itself.
    """
    known = classes.select("node", "n", "sketch")
    both = pairs.join(known.toDF("a", "n_a", "sketch_a"), "a").join(known.toDF("b", "n_b", "sketch_b"), "b")
    sizes_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, size)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    alike = F.when(F.greatest("n_a", "n_b") <= size, 100 * F.size(F.array_intersect("sketch_a", "sketch_b"))
                   >= percent * F.size(F.array_union("sketch_a", "sketch_b"))).otherwise(
        shared >= F.lit(_least_share(percent, size)) * F.least(F.lit(size), F.size(union)))
    if least is None:
        return both.where(sizes_fit).where(alike).select("a", "b", F.lit(True).alias("likely"))
    found = both.select("a", "b", (sizes_fit & alike).alias("likely"), (shared >= least * F.size(union)).alias("near"))
    return found.where("likely or near").drop("near")


def _confirmed(pairs: DataFrame, classes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full sets overlap enough, computed from one text of each class."""
    texts = _texts_of(classes, rows, pairs.select("a").union(pairs.select("b")).distinct().toDF("node"))
    compared = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))
    return compared.mapInArrow(partial(_overlapping, words=words, percent=percent), "a long, b long")


def _texts_of(classes: DataFrame, rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text of every given class."""
    wanted = classes.join(nodes, "node", "left_semi").select("node", "first.id", "first.text_hash")
    same = F.col("w.text_hash").eqNullSafe(F.col("r.text_hash")) & F.col("w.id").eqNullSafe(F.col("r.id"))
    return rows.alias("r").join(wanted.alias("w"), same).select("node", "text").dropDuplicates(["node"])


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, found in text_words(batch.column("text")) for s in shingle_sets(found, words)]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets or [np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("root"), batch.column("family"), lists],
                                         names=["node", "root", "family", "shingles"])


def _overlapping(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(batch.num_rows, dtype=bool)
        column = {name: batch.column(name) for name in ("a", "b", "text_a", "text_b")}
        left, right = ((s for _, w in text_words(column[name]) for s in shingle_sets(w, words))
                       for name in ("text_a", "text_b"))
        for i, (x, y) in enumerate(zip(left, right)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
        mask = pa.array(linked)
        yield pa.RecordBatch.from_arrays([column["a"].filter(mask), column["b"].filter(mask)], names=["a", "b"])
