"""Find benchmark passages in training texts, also where a few words were changed.

Words are runs of letters and digits, lower-cased. Fixed masks pick some positions
of a window and ignore the others, so a changed word at an ignored position leaves
the hash of the window as it was. The masked hashes of the training texts are looked
up among those of the benchmark. Around each hit both texts are laid side by side,
and the best stretch must hold enough equal words to count.

The benchmark is the small side: it is read in blocks of bounded size, and every
block is held against all documents, where they lie. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.wordhash import PUNCTUATION, Words, text_words, window_hashes

# Positions that count. In any twelve words, up to two changed ones leave a window of at least one mask whole.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 2, 3, 5, 6), (0, 1, 4, 5, 6, 7))
# Equal words that make an overlap; of a shorter item, all but a fifth.
MIN_WORDS = 12
# A changed word costs as much as this many equal words give.
MISMATCH_COST = 2
# Items with fewer words identify nothing and are left out.
SHORTEST_ITEM = 5
BLOCK_TEXT_BYTES = 32 << 20

_OVERLAPS = "doc_id long, item_id long, matched_words int, item_words int, doc_word int, item_word int, span_words int"


@dataclass
class BenchmarkIndex:
    """Masked window hashes of some benchmark items, sorted, with the place each stands for."""

    item_ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    windows: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray, np.ndarray]]
    item_of: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[str | None]) -> BenchmarkIndex:
        hashes, first = [np.zeros(0, np.uint64)], [0]
        for _, found in text_words(pa.array(texts, pa.large_string()), PUNCTUATION):
            first.extend(found.first[1:] + first[-1])
            hashes.append(found.hashes)
        words, first = np.concatenate(hashes), np.array(first)
        lengths = np.diff(first)
        item_of = np.repeat(np.arange(len(lengths)), lengths)
        windows = {}
        # Items that no mask fits into are looked up by all their words.
        short = {tuple(range(n)) for n in np.unique(lengths) if SHORTEST_ITEM <= n < MIN_WORDS}
        for mask in (*MASKS, *sorted(short)):
            found = window_hashes(words, mask)
            places = np.arange(len(found))
            inside = places + max(mask) < first[1:][item_of[:len(found)]]
            if mask in short:
                inside &= lengths[item_of[:len(found)]] == len(mask)
            else:
                inside &= lengths[item_of[:len(found)]] >= SHORTEST_ITEM
            order = np.argsort(found[inside], kind="stable")
            keys = found[inside][order]
            known = np.zeros(1 << 20, dtype=bool)
            known[keys >> np.uint64(44)] = True
            windows[mask] = keys, places[inside][order], known
        return cls(np.array(ids, np.int64), words, first, windows, item_of)

    def overlaps(self, found: Words) -> Iterator[tuple[int, int, int, int, int, int]]:
        """The best overlap of every text and item: text, item, equal words, first words, length."""
        doc_of, best = found.row, {}
        for doc, item, shift in self._alignments(found, doc_of):
            text = found.hashes[found.first[doc]:found.first[doc + 1]]
            words = self.words[self.first[item]:self.first[item + 1]]
            begin, end = max(0, -shift), min(len(words), len(text) - shift)
            equal = text[begin + shift:end + shift] == words[begin:end]
            gain = np.cumsum(np.where(equal, 1, -MISMATCH_COST))
            before = np.minimum.accumulate(np.concatenate([[0], gain[:-1]]))
            last = int(np.argmax(gain - before))
            start = int(np.flatnonzero(np.concatenate([[0], gain[:last]]) == before[last])[-1])
            matched = int(equal[start:last + 1].sum())
            if matched >= min(MIN_WORDS, -(-4 * len(words) // 5)) and matched > best.get((doc, item), (0,))[0]:
                best[doc, item] = matched, begin + start + shift, begin + start, last + 1 - start
        for (doc, item), (matched, doc_word, item_word, span) in sorted(best.items()):
            yield doc, item, matched, doc_word, item_word, span

    def _alignments(self, found: Words, doc_of: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift between their words) of all masked hits."""
        hits = [np.zeros((0, 3), np.int64)]
        for mask, (keys, places, known) in self.windows.items():
            hashes = window_hashes(found.hashes, mask)
            at = np.flatnonzero(known[hashes >> np.uint64(44)])
            at = at[doc_of[at] == doc_of[at + max(mask)]]
            low, high = (np.searchsorted(keys, hashes[at], side) for side in ("left", "right"))
            at, low, count = at[high > low], low[high > low], (high - low)[high > low]
            of_hit = np.repeat(np.arange(len(at)), count)
            place = places[low[of_hit] + np.arange(len(of_hit)) - np.repeat(np.cumsum(count) - count, count)]
            item, doc = self.item_of[place], doc_of[at[of_hit]]
            shift = (at[of_hit] - found.first[doc]) - (place - self.first[item])
            hits.append(np.stack([doc, item, shift], axis=1))
        return np.unique(np.concatenate(hits), axis=0)


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[BenchmarkIndex]:
    """Index the benchmark in blocks of about ``BLOCK_TEXT_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BLOCK_TEXT_BYTES + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == block).select(id_col, text_col).toArrow()
        ids = pc.fill_null(rows.column(0).cast(pa.int64()), -1).to_pylist()
        yield BenchmarkIndex.build(ids, rows.column(1).to_pylist())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List every document and benchmark item that share a passage, with its place and length in words.

    One row per (row of ``docs``, item): the best overlap. Null and empty texts and
    items share nothing; a null item id reads as -1.
    """
    texts = docs.select(F.col(id_col).cast("long"), text_col)
    return reduce(DataFrame.unionByName, (texts.mapInArrow(partial(_list_overlaps, index=index), _OVERLAPS)
                                          for index in benchmark_blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Keep the documents that share no passage with the benchmark, with all their columns."""
    for index in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(partial(_keep_clean, index=index, text=docs.columns.index(text_col)), docs.schema)
    return docs


def _list_overlaps(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, values = [], []
        for block, found in text_words(batch.column(1), PUNCTUATION):
            for doc, item, matched, doc_word, item_word, span in index.overlaps(found):
                rows.append(block.start + doc)
                words = int(index.first[item + 1] - index.first[item])
                values.append((int(index.item_ids[item]), matched, words, doc_word, item_word, span))
        item, *counts = zip(*values) if values else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, pa.int64()),
             *(pa.array(column, pa.int32()) for column in counts)],
            names=["doc_id", "item_id", "matched_words", "item_words", "doc_word", "item_word", "span_words"])


def _keep_clean(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = np.ones(batch.num_rows, dtype=bool)
        for block, found in text_words(batch.column(text), PUNCTUATION):
            clean[[block.start + overlap[0] for overlap in index.overlaps(found)]] = False
        yield batch.filter(pa.array(clean))
