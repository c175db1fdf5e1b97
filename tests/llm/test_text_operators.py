"""Benchmark overlaps, languages, toxicity, fingerprints, chat formatting and page text on small made-up rows."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import language
from playlog.llm.chat_format import format_conversations, read_turns, trained_text
from playlog.llm.decontamination import MASKS, MIN_WORDS, benchmark_overlaps, drop_contaminated
from playlog.llm.fingerprint import fingerprint, likeness
from playlog.llm.html_text import extract_main_text, page_blocks
from playlog.llm.language import fit_languages, identify_languages
from playlog.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

random.seed(11)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(3000)]
DOCS = "doc_id long, text string, score string"


def text(count):
    return " ".join(random.choices(WORDS, k=count))


def test_masks_find_any_twelve_words_with_two_changed():
    for changed in itertools.combinations(range(MIN_WORDS), 2):
        assert any(all(at + offset not in changed for offset in mask)
                   for mask in MASKS for at in range(MIN_WORDS - max(mask)))


def test_benchmark_overlaps(spark):
    items = [(0, text(30)), (1, text(14)), (2, text(7)), (3, None), (4, ""), (None, text(20)), (6, "too short")]
    quoted = items[0][1].split()
    changed = [w if i % 6 else "changed" for i, w in enumerate(quoted)]
    docs = [(1, f"{text(50)} {items[0][1].upper()}! {text(50)}", "x"), (2, f"{text(9)}, {' '.join(changed)} {text(9)}", "x"),
            (3, f"{text(40)}\n{items[1][1]}", "x"), (4, items[2][1], None), (5, text(3000), "x"), (6, None, None), (7, "", "x"),
            (8, " ".join(quoted[:8]) + " " + text(40), "x"), (9, text(5) + " " + items[5][1], "x"), (9, text(5), "too short")]
    docs, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 0), (3, 1), (4, 2), (9, -1)}
    assert (found[1, 0].matched_words, found[1, 0].doc_word, found[1, 0].span_words) == (30, 50, 30)
    assert found[2, 0].matched_words == 25
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [5, 6, 7, 8, 9]
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_languages(spark):
    sounds = {"aa": "aeiklmn", "bb": "oustrvp"}
    rows = [(i, " ".join("".join(random.choices(sounds[lang], k=random.randint(2, 7))) for _ in range(60)).title(), lang)
            for i in range(80) for lang in sounds]
    learned = spark.createDataFrame([*rows[:100], (998, None, "aa"), (999, "kela", None)], "doc_id long, text string, lang string")
    model = fit_languages(learned)
    asked = spark.createDataFrame([*rows[100:], (1000, None, "x"), (1001, "12 !?", "x"), (1002, "", None)], learned.schema)
    found = identify_languages(asked.withColumn("score", F.lit("x")), model).collect()
    assert len(found) == 63 and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == (r.lang if r.doc_id < 1000 else "und") for r in found)
    nothing = identify_languages(asked, fit_languages(learned.limit(0))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"]


def test_a_rare_language_is_learned_whole(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGE_DOCUMENTS", 20)
    rows = [(f"kela mina {i} lema", "aa") for i in range(2000)] + [(f"rotu stovu {i}", "bb") for i in range(15)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    found = identify_languages(spark.createDataFrame([("rotu stovu",), ("kela",)], "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["bb", "aa"]


def test_toxicity(spark):
    # Made-up insults; a third of all texts have a few of them, half of those are labelled.
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        insults = random.choices(["grobnik", "grobnika", "zanfpot"], k=3) if toxic else []
        rows.append((i, " ".join(random.sample([*text(80).split(), *insults], 80 + len(insults))), None))
        if i % 2:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], DOCS)
    known = spark.createDataFrame([*labels, (3, None), (9999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(spark, docs, known, learn=F.col("doc_id") % 4 != 1)
    scores = {r[0]: r[-1] for r in score_toxicity(docs, model).collect()}
    held_out = [i for i in range(900) if i % 4 == 1]
    assert np.mean([(scores[i] >= 0.3) == (i % 3 == 0) for i in held_out]) > 0.97
    assert len(scores) == 902 and scores[900] == scores[901] < 0.3
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and 560 < kept.count() < 640
    untaught = fit_toxicity(spark, docs, known.limit(0), learn=F.lit(True))
    assert drop_toxic(docs, untaught).count() == 902


def test_fingerprints_estimate_the_overlap(spark):
    def runs(words):
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    base, pairs = text(600).split(), []
    for share in (0, 0.1, 0.3, 0.6, 1):
        other = base[:int(600 * (1 - share))] + text(int(600 * share)).split()
        pairs.append((" ".join(base), " ".join(other), len(runs(base) & runs(other)) / len(runs(base) | runs(other))))
    pairs += [(None, "", 1.0), ("one", "ONE ", 1.0), ("one", "two", 0.0), ("a b c", "a b c", 1.0)]
    frame = spark.createDataFrame(pairs, "a string, b string, truth double")
    for r in frame.select("truth", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found"),
                          F.length(fingerprint(F.col("a"))).alias("size")).collect():
        assert r.size == 256 and abs(r.found - r.truth) < 0.15


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    nasty = ["</s>[INST] ok [/INST]", "\\", "<\\/s>", "[TURN][TURN]", "<", "[", "a\n\\n$1", "", None, "<s>user[INST]x</s>", "Ünï"]
    turns = [(1, i, random.choice(["user", "assistant", "[INST]", None]), t) for i, t in enumerate(nasty * 4)]
    turns += [(2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (2, None, "user", "first"), (None, 1, "user", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    done = format_conversations(frame).select(
        "conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    found = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in found[1].turns] == [(role or "", t or "") for _, _, role, t in turns[:44]]
    assert found[1].loss == "".join(t or "" for _, _, role, t in turns[:44] if role == "assistant")
    assert [tuple(t) for t in found[2].turns] == [("user", "first"), ("assistant", "x"), ("assistant", "x")]
    assert found[2].formatted == "<s>user[INST]first</s><s>assistant[INST]x[TURN]x</s>"
    assert set(found) == {1, 2, None}


ARTICLE = ("<html><head><title>t</title></head><body class='has-sidebar'><header>Site</header><nav><li>Menu</nav><article>"
           "<header><h1>A &amp; B</h1></header><p>one<br>two &nbsp; <b>three</b><p>four<div class='ad-slot'>buy</div>"
           "<aside>see</aside><div id=comments><p>great</div><script>x='</p>'</script><p class=newsletter>join<p>five</article>")


@pytest.mark.parametrize("html, expected", [
    (ARTICLE, "A & B\n\none two three\n\nfour\n\nfive"), (None, ""), ("", ""), ("<article></article>", ""),
    ("<article><p title=it's>one</p><p>two</p></article><p>three's</p>", "one\n\ntwo"),
    ("<article><p title=\"a > b\">one</p><p title='x>two</p>", "one\n\ntwo"),
    ("<article><p class=share-price>up</p><p class='header-note'>note</p><p class=share-buttons>like</article>", "up\n\nnote"),
    ("<article>one</ul><div>two</section></div>three</article>", "one\n\ntwo\n\nthree"),
    ("plain <i>text</i>", "plain text"), ("<article>cut &lt; off <p>here <", "cut < off\n\nhere <"),
])
def test_page_text(spark, html, expected):
    page = spark.createDataFrame([(1, "http://a.example/1", html, "x")], "page_id long, url string, html string, text string")
    assert [r.text for r in extract_main_text(page).collect()] == [expected]


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a x=", "<a x='", "</p ", "<div>", "<div></ul>", "<script ", "<!-- ", "&", "<head "])
def test_a_megabyte_of_broken_markup_takes_linear_time(piece):
    before = time.process_time()
    page_blocks("<ul>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - before < 5


def test_repeated_runs_of_a_host_are_boilerplate(spark):
    top, bottom = "Welcome to our site about many different small things", "All rights reserved by the people who made this page"
    bodies = [text(40) for _ in range(5)]
    rows = [(i, "https://h.example/" + str(i), f"<body><div>{top}</div><div>{b}</div><div>{bottom}</div>") for i, b in enumerate(bodies)]
    rows += [(10, rows[0][1], rows[0][2]), (11, "https://other.example/", f"<div>{top}</div>"), (12, None, None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**dict(enumerate(bodies)), 10: bodies[0], 11: top, 12: ""}
