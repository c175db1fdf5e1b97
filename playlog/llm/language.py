"""Language of a text, word by word.

A word that the model knows adds its log frequency in every language. A word that it
doesn't know is judged by its runs of four characters; if none of them is known, by
runs of three, then two, then single characters. The language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.wordhash import Words, mix, span_hashes, split_words, text_blocks

UNKNOWN = "und"
RUNS = (4, 3, 2, 1)
# Training reads about so many documents of every language, drawn by a hash of the text, and keeps so many of its
# words and runs.
LANGUAGE_DOCUMENTS = 5_000
MOST_KEYS = 50_000

# Words are runs of ASCII letters and of all other characters beyond ASCII.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class LanguageModel:
    """Per key size (0: words), sorted hashes and one row of log frequencies each, a column per language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def look_up(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of those."""
        keys, values = self.tables[size]
        if not len(keys):
            return np.zeros(len(hashes), dtype=bool), values[:0]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, values[at[known]]

    def word_values(self, found: Words, data: np.ndarray) -> np.ndarray:
        """The log frequencies of every word, by the longest keys known."""
        values = np.zeros((len(found.hashes), len(self.languages)), np.float32)
        known, rows = self.look_up(0, found.hashes)
        values[known] = rows
        open_words = np.flatnonzero(~known)
        for size in RUNS:
            word, hashes = character_runs(found, data, open_words, size)
            known, rows = self.look_up(size, hashes)
            times = np.bincount(word[known], minlength=len(values))
            for language in range(len(self.languages)):
                sums = np.bincount(word[known], rows[:, language], minlength=len(values))
                values[open_words, language] += (sums / np.maximum(times, 1))[open_words]
            open_words = open_words[times[open_words] == 0]
        return values

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of every text (-1: no words) and its share of the likelihood."""
        best, score = np.full(len(column), -1), np.zeros(len(column))
        for rows, bounds, data in text_blocks(column):
            found = split_words(bounds, data, NO_LETTER)
            if not len(found.hashes) or not self.languages:
                continue
            sums = np.concatenate([np.zeros((1, len(self.languages))), self.word_values(found, data).cumsum(0, np.float64)])
            totals = sums[found.first[1:]] - sums[found.first[:-1]]
            likely = np.exp(totals - totals.max(1, keepdims=True))
            filled = np.diff(found.first) > 0
            best[rows] = np.where(filled, totals.argmax(1), -1)
            score[rows] = np.where(filled, 1 / likely.sum(1), 0)
        return best, score


def character_runs(found: Words, data: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters in the given words, with the words they are in."""
    begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(begins, found.starts[words])
    count = np.maximum(np.searchsorted(begins, found.ends[words]) - first - size + 1, 0)
    at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    return np.repeat(words, count), mix(span_hashes(found.sums, begins[at], begins[at + size]) + np.uint64(size))


def fit_languages(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a sample of the documents that have a text and a language; a rare language is read whole."""
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    shares = [value for lang, n in usable.groupBy(lang_col).count().collect() for value in (F.lit(lang), F.lit(LANGUAGE_DOCUMENTS / n))]
    share = F.create_map(*shares)[F.col(lang_col)] if shares else F.lit(0.0)
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < share * (1 << 30)
    counts = (usable.where(drawn).select(F.col(lang_col).alias("lang"), F.lower(text_col).alias("text"))
              .mapInArrow(_count_keys, "lang string, size int, key long, n long")
              .groupBy("lang", "size", "key").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "key"))
    table = counts.where("n > 1").withColumn("rank", rank).where(F.col("rank") <= MOST_KEYS).drop("rank").toArrow()
    lang, size, key, n = (table.column(name).to_numpy() for name in ("lang", "size", "key", "n"))
    model = LanguageModel(sorted(set(lang)))
    number = np.searchsorted(np.array(model.languages, dtype=object), lang) if len(lang) else np.zeros(0, np.int64)
    for one in (0, *RUNS):
        here = size == one
        keys, at = np.unique(key[here].view(np.uint64), return_inverse=True)
        seen = np.full((len(keys), len(model.languages)), 0.1)
        np.add.at(seen, (at, number[here]), n[here])
        model.tables[one] = keys, np.log(seen / seen.sum(0)).astype(np.float32) if len(keys) else seen
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, 0 to 1. A text that is null or has no letter gets ``und`` and 0.

    Columns that already have these names are replaced.
    """
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    texts = docs.withColumn("__letters", F.when(lettered, F.lower(text_col))).drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "__letters"), "lang_pred string",
                        "score double"])
    return texts.mapInArrow(partial(_identified, model=model), schema)


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in batches:
        best, score = model.predict(batch.columns[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                                         names=[*batch.schema.names[:-1], "lang_pred", "score"])


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        numbers = lang.indices.to_numpy()
        for rows, bounds, data in text_blocks(batch.column("text")):
            found = split_words(bounds, data, NO_LETTER)
            every = np.arange(len(found.hashes))
            of_word = numbers[rows][found.row]
            for size in (0, *RUNS):
                word, hashes = (every, found.hashes) if size == 0 else character_runs(found, data, every, size)
                for one in np.unique(of_word):
                    key, n = np.unique(hashes[of_word[word] == one], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.dictionary[int(one)].as_py()] * len(key), pa.string()),
                         pa.array(np.full(len(key), size), pa.int32()), pa.array(key.view(np.int64)), pa.array(n)],
                        names=["lang", "size", "key", "n"])
