"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from playlog.llm import wordhash
from playlog.llm.near_dedup import _values_of_able_classes, drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, note string"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def brute_force(rows, words):
    sets = [shingles(text, words) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((row[0], len(s), least[g]) for row, s, g in zip(rows, sets, group))


def corpus():
    """Made-up texts: families of edited copies, short texts that differ in one word, odd ones."""
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Straße", "ÉTÉ", "x"]
    texts = []
    for length in (4, 7, 8, 9, 12, 30, 120, 400):
        base = random.choices(vocabulary, k=length)
        for copy in range(7):
            edited = list(base)
            for _ in range(random.randint(0, max(1, length // 25))):
                edited[random.choice([0, len(edited) - 1, random.randrange(len(edited))])] = random.choice(vocabulary)
            texts.append(" ".join(edited))
    # One text with so many edited copies that they fill long lists.
    base = random.choices(vocabulary, k=150)
    for at in range(60):
        texts.append(" ".join(base[:2 * at] + [f"edit{at}"] + base[2 * at + 1:]))
    texts += ["", " \n\t", None, "one", "ONE", "one", "a b", "a\tb", "c " * 5000]
    return [(i * 3 + 1, text, None) for i, text in enumerate(texts)]


@pytest.mark.parametrize("words", [4, 5])
def test_groups_match_brute_force(spark, words):
    rows = corpus()
    found = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), words=words).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in found) == brute_force(rows, words)
    assert sum(r.representative for r in found) == len({(r.component_id) for r in found})


def test_links_within_a_large_family_that_has_no_middle(spark):
    """Made-up texts with one long passage in common: only two with the same first word are alike enough."""
    passage = " ".join(f"w{i}" for i in range(11))
    rows = [(i, f"first{i // 2} {passage} last{i}", None) for i in range(400)]
    found = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_a_family_whose_original_is_missing(spark):
    """Made-up copies of one text, most less than 80 percent alike, with a few copies of copies among them."""
    random.seed(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for at in range(250):
        source = texts[random.randrange(len(texts))].split() if at % 12 == 11 else base
        edited = list(source)
        for _ in range(random.choice([1, 2]) if at % 12 == 11 else random.randint(4, 9)):
            edited[random.randrange(150)] = f"edit{random.randrange(10_000)}"
        texts.append(" ".join(edited))
    rows = [(i, text, None) for i, text in enumerate(texts)]
    found = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute_force(rows, 5)
    assert len({component for _, _, component in want}) > 50
    assert sorted((r.id, r.n_shingles, r.component_id) for r in found) == want


def test_families_that_share_a_line_only_are_not_compared(spark):
    """Made-up sketches: 50 families share 3 of 20 values, two of them share 16, of which 4 can be left out."""
    rows = [(f, f, 20, 20, v if v < 3 or f < 2 and v < 16 else 100 * f + v) for f in range(50) for v in range(20)]
    values = spark.createDataFrame(rows, "node long, root long, n long, size int, value long")
    found = _values_of_able_classes(values, 80, 64).collect()
    assert sorted((r.node, r.few, r.value) for r in found) == [(f, 1, v) for f in range(2) for v in range(16)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c"), (3, "other words here", "d"), (4, None, "e"), (5, "", "f")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "note"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(spark, docs).count() == 0 and drop_near_duplicates(spark, docs).count() == 0


def test_thresholds_below_80_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark, spark.createDataFrame([], SCHEMA), percent=50)


def test_hashing_takes_little_memory_beside_the_texts():
    column = pa.array(["a few made-up words " * 50] * 8000)
    wordhash._powers.cache_clear()
    tracemalloc.start()
    words = sum(len(found.hashes) for _, found in wordhash.text_words(column))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 8000 * 200 and peak < 30 << 20
