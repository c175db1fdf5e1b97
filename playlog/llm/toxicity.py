"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Few texts carry a confirmed toxic label, and a missing label says nothing. The
classifier therefore never sees "clean" examples. It minimises a risk in which the
unlabelled texts stand for a mixture with a known toxic share (the class prior): their
loss as clean texts, less the part that toxic texts cause, which is held at zero or
above so that the model can't gain from overfitting.

Features are the words of a text and the beginnings of its words, which carry over to
inflected and derived forms; each counts once when present and once more when repeated.
Only those far commoner in toxic texts than in the
unlabelled ones take part. Spark samples, counts and scores; numpy fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import stored
from playlog.llm.wordhash import PUNCTUATION, Words, mix, span_hashes, text_words

# Bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
# The fit reads at most about so many toxic and unlabelled texts, drawn by hash.
TOXIC_SAMPLE = 4_000
UNLABELLED_SAMPLE = 8_000
# A feature needs this many toxic texts, and this ratio of its shares in toxic and in unlabelled texts.
LEAST_TOXIC_TEXTS = 6
LEAST_RATIO = 3.0
# And more toxic texts than chance explains, by so many standard deviations.
LEAST_SURPRISE = 3.0
MOST_CANDIDATES = 200_000
# Texts with this score or more count as toxic.
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Sorted feature hashes, their weights when present and then when repeated, and the bias.

    Without features every text has the prior as score.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.bias)
        for rows, found in text_words(column, PUNCTUATION):
            text, feature = known_features(found, self.features)
            total[rows] += np.bincount(text, self.weights[feature], minlength=rows.stop - rows.start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def word_features(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and of the words' beginnings, each with the words they come from."""
    yield np.arange(len(found.hashes)), found.hashes
    for size in BEGINNINGS:
        longer = np.flatnonzero(found.ends - found.starts > size)
        begin = found.starts[longer]
        yield longer, mix(span_hashes(found.sums, begin, begin + size) + np.uint64(size))


def known_features(found: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text and the number of a given feature that it has.

    A feature that the text has more than once counts a second time, with its number
    plus the number of features.
    """
    pairs, row = [np.zeros(0, np.int64)], found.row
    if len(features):
        known = np.zeros(1 << 20, dtype=bool)
        known[features >> np.uint64(44)] = True
        for words, hashes in word_features(found):
            likely = np.flatnonzero(known[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(features, hashes[likely]), len(features) - 1)
            hit = features[at] == hashes[likely]
            pairs.append(row[words[likely[hit]]] * len(features) + at[hit])
    pair, times = np.unique(np.concatenate(pairs), return_counts=True)
    text, feature = np.divmod(pair, max(1, len(features)))
    again = times > 1
    return np.concatenate([text, text[again]]), np.concatenate([feature, feature[again] + len(features)])


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, *, learn: Column, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the rows for which ``learn``, an expression on the id, holds.

    ``labels`` has an id and a label, 1 for confirmed toxic texts. The class prior is
    the toxic share of the labelled rows. An id with several labels counts as toxic
    if one of them is 1. Without any toxic text the model gives every text the prior.
    """
    marked = (labels.where(learn & F.col(label_col).isNotNull()).groupBy(id_col)
              .agg(F.max((F.col(label_col) == 1).cast("int")).alias("toxic")))
    labelled, toxic = marked.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (toxic + 1) / (labelled + 10)
    chosen = (marked.where("toxic = 1").orderBy(F.xxhash64(id_col, F.lit("toxic"))).limit(TOXIC_SAMPLE)
              .select(F.col(id_col), F.lit(True).alias("toxic")))
    usable = docs.where(learn & F.col(text_col).isNotNull()).select(id_col, text_col)
    share = min(1.0, UNLABELLED_SAMPLE / max(1, usable.select(id_col).count()))
    drawn = F.pmod(F.xxhash64(id_col, F.lit("unlabelled")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = usable.join(F.broadcast(chosen), id_col).select("toxic", text_col).union(
        usable.where(drawn).select(F.lit(False), text_col))
    sample = stored(spark, sample.toDF("toxic", "text"), "toxicity-sample")
    counts = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))

    seen = (sample.where("toxic").mapInArrow(_count_features, "feature long, texts long")
            .groupBy("feature").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TOXIC_TEXTS))
    candidates = np.sort(seen.orderBy(F.desc("texts"), "feature").limit(MOST_CANDIDATES)
                         .toArrow().column("feature").to_numpy().view(np.uint64))
    both = (sample.mapInArrow(partial(_count_known, features=candidates), "at int, toxic boolean, texts long")
            .groupBy("at").pivot("toxic", [True, False]).sum("texts").na.fill(0).toArrow().to_pydict())
    at, inside, outside = (np.array(both[name], np.int64) for name in ("at", "true", "false"))
    by_chance = (outside + 0.5) * counts[True] / counts[False]
    telling = at[(inside >= LEAST_RATIO * by_chance)
                             & (inside >= by_chance + LEAST_SURPRISE * (1 + np.sqrt(by_chance)))]
    features = candidates[np.unique(telling % max(1, len(candidates)))]
    table = sample.mapInArrow(partial(_list_known, features=features), "toxic boolean, features array<int>").toArrow()
    weights, bias = fit_non_negative(
        table.column("toxic").to_numpy(), [np.array(x, np.int64) for x in table.column("features").to_pylist()],
        2 * len(features), prior)
    return ToxicityModel(features, weights, bias)


def fit_non_negative(toxic: np.ndarray, features: list[np.ndarray], size: int, prior: float, *, steps: int = 400,
                     rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Fit logistic weights by the non-negative positive-unlabelled risk.

    ``toxic`` marks the confirmed texts, all others are unlabelled. ``features`` has
    the feature numbers of every text. Returns the weights and the bias. Holding the
    risk at zero leaves the bias undecided within a range; it is set so that the
    unlabelled texts score the prior on average.
    """
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    column = np.concatenate([*features, np.zeros(0, np.int64)])
    positive, unlabelled = toxic / max(1, toxic.sum()), ~toxic / max(1, (~toxic).sum())
    theta = np.zeros(size + 1)
    theta[-1] = np.log(prior / (1 - prior))
    speed, scale = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, theta[column], minlength=len(toxic)) + theta[-1]
        likely = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # The loss of a text taken as clean is log(1 + exp(margin)); its slope is the probability.
        as_clean = np.logaddexp(0, margin)
        clean_risk = unlabelled @ as_clean - prior * (positive @ as_clean)
        clean_slope = (unlabelled - prior * positive) * likely
        slope = (clean_slope if clean_risk > 0 else 0) - prior * positive * (1 - likely)
        gradient = np.append(np.bincount(column, slope[row], minlength=size), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient ** 2
        theta -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.999 ** step)) + 1e-8)
    margin = np.bincount(row, theta[column], minlength=len(toxic))[~toxic]
    low, high = -20.0, 20.0
    for _ in range(60):
        bias = (low + high) / 2
        if np.mean(1 / (1 + np.exp(-np.clip(margin + bias, -30, 30)))) < prior:
            low = bias
        else:
            high = bias
    return theta[:-1], bias


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, the estimated chance that the whole text is toxic. A null text reads as empty.

    A column that is already called ``score`` is replaced.
    """
    texts = docs.withColumn("__text", F.col(text_col)).drop("score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "__text"), "score double"])
    return texts.mapInArrow(partial(_scored, model=model), schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents with a score below the threshold, with all their columns."""
    return docs.mapInArrow(
        partial(_below, model=model, text=docs.columns.index(text_col), threshold=threshold), docs.schema)


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array(model.scores(batch.columns[-1]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], "score"])


def _below(batches: Iterator[pa.RecordBatch], model: ToxicityModel, text: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(model.scores(batch.column(text)) < threshold))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found in text_words(batch.column("text"), PUNCTUATION):
            row, seen = found.row, []
            for words, hashes in word_features(found):
                order = np.lexsort((hashes, row[words]))
                text, value = row[words][order], hashes[order]
                new = np.ones(len(value), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
                seen.append(value[new])
            value, texts = np.unique(np.concatenate(seen), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(texts)], names=["feature", "texts"])


def _count_known(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 2 * len(features)), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(int)
        for rows, found in text_words(batch.column("text"), PUNCTUATION):
            text, feature = known_features(found, features)
            np.add.at(totals, (toxic[rows][text], feature), 1)
    for toxic in (0, 1):
        at = np.flatnonzero(totals[toxic])
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int32()), pa.array(np.full(len(at), bool(toxic))), pa.array(totals[toxic][at])],
            names=["at", "toxic", "texts"])


def _list_known(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, found_features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows, found in text_words(batch.column("text"), PUNCTUATION):
            text, feature = known_features(found, features)
            sizes.append(np.bincount(text, minlength=rows.stop - rows.start))
            found_features.append(feature)
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found_features), pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], names=["toxic", "features"])
