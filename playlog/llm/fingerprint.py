"""Short fingerprints of texts that tell how much two texts have in common.

The word runs of a text are hashed once. The upper bits of a hash choose one of
``BINS`` bins, and each bin keeps its smallest hash. A bin that got none borrows from a
filled one; each bin tries the others in an order of its own that is the same for all
texts, so two texts tend to borrow alike. The fingerprint holds the low byte of every
bin in hexadecimal. Bins also agree by chance, once in 256; the likeness corrects this.

Everything is a column expression. Equal texts have equal fingerprints; a null text
reads as empty. Words are split at white space and lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
RUN_WORDS = 5
CHANCE = 1 / 256


def fingerprint(text: Column) -> Column:
    words = F.split(F.lower(F.trim(F.coalesce(text, F.lit("")))), r"[ \t\n\x0B\f\r]+")
    return _with(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _with(
        F.sort_array(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(hashes) - RUN_WORDS, F.lit(0))),
            lambda at: F.xxhash64(*(F.get(hashes, at + step) for step in range(RUN_WORDS))))),
        lambda runs: _with(
            F.filter(runs, lambda run, at: (at == 0) | (_bin(run) != _bin(F.get(runs, at - 1)))), _packed)))


def likeness(one: Column, other: Column) -> Column:
    """Estimate, from two fingerprints, the share of word runs that two texts have in common, 0 to 1."""
    places = F.sequence(F.lit(0), F.lit(BINS - 1))
    same = F.size(F.filter(places, lambda at: F.substring(one, at * 2 + 1, F.lit(2)) == F.substring(other, at * 2 + 1, F.lit(2))))
    return F.greatest(F.lit(0.0), (same / F.lit(BINS) - CHANCE) / (1 - CHANCE))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(run: Column) -> Column:
    return F.shiftrightunsigned(run, 64 - BIN_BITS).cast("int")


def _packed(least: Column) -> Column:
    """Lay out the smallest run of every filled bin, fill the others, and keep the low byte of each."""
    def layout(filled: Column) -> Column:
        def value(at: Column) -> Column:
            tries = [F.try_element_at(filled, F.pmod(F.xxhash64(at, F.lit(turn)), F.lit(BINS)).cast("int"))
                     for turn in range(3)]
            nearest = F.array_min(F.transform(least, lambda run: F.struct(
                F.xxhash64(at, _bin(run)).alias("distance"), run.alias("run"))))["run"]
            return F.coalesce(F.try_element_at(filled, at), *tries, nearest)

        places = F.sequence(F.lit(0), F.lit(BINS - 1))
        return F.array_join(F.transform(places, lambda at: F.substring(
            F.hex(value(at).bitwiseAND(F.lit(255)) + 256), 2, 2)), "")

    return _with(F.map_from_arrays(F.transform(least, _bin), least), layout)
