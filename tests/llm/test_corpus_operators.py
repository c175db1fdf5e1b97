"""URL verdicts, sharding, source mixing and the whole pipeline on small made-up rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlog.llm.mixing import leaf_budgets, mix_sources, smoothed_weights
from playlog.llm.queries import source_mixture
from playlog.llm.sharding import assign_shards, number_slots
from playlog.llm.url_filter import Rule, judge_urls

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


def test_url_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://b.net?q": ("b.net", "", None, "allow"), "nothing/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(url,) for url in [*cases, None]], "url string")
    found = judge_urls(spark, rows, RULES).collect()
    assert len(found) == 9 and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)


def test_templates_learn_from_labels(spark):
    rows = [(f"http://h.example/{part}/{i}", label if i < 30 else None)
            for part, label in (("pills", True), ("news", False), ("about", None)) for i in range(40)]
    # More different parts than a place in the tree keeps apart: all of them share one template.
    rows += [(f"http://many.example/x{chr(97 + i // 26)}{chr(97 + i % 26)}", True if i % 2 else None) for i in range(200)]
    judged = judge_urls(spark, spark.createDataFrame(rows, "url string, bad boolean"), [], blocked=F.col("bad"))
    verdicts = {(r.host, r.path.split("/")[1] if r.host[0] == "h" else "", r.verdict) for r in judged.collect()}
    assert verdicts == {("h.example", "pills", "block"), ("h.example", "news", "allow"), ("h.example", "about", "allow"),
                        ("many.example", "", "block")}


def test_labels_of_a_folder_leave_unlabelled_ones_alone(spark):
    letters = "abcdefghij"
    rows = [(f"http://h.example/{x}{y}/{i}", True if x + y in ("aa", "ab") else None)
            for x in letters for y in letters for i in range(8)]
    judged = judge_urls(spark, spark.createDataFrame(rows, "url string, bad boolean"), [], blocked=F.col("bad")).collect()
    assert {r.path.split("/")[1] for r in judged if r.verdict == "block"} == {"aa", "ab"}


def test_deep_folders_are_told_apart(spark):
    rows = [(f"http://h.example/2024/05/17/{part}/{i}", part == "casino") for part in ("casino", "news") for i in range(20)]
    judged = judge_urls(spark, spark.createDataFrame(rows, "url string, bad boolean"), [], blocked=F.col("bad")).collect()
    assert {(r.path.split("/")[4], r.verdict) for r in judged} == {("casino", "block"), ("news", "allow")}


def test_shards_follow_weights_and_grow_into_the_new_one_only(spark):
    docs = spark.range(20000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in assign_shards(docs, [1, 1, 2, 0]).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, [1, 1, 2, 0, 1]).collect()}
    sizes = Counter(before.values())
    assert abs(sizes[2] - 10000) < 400 and sizes[3] == 0
    assert all(after[k] in (before[k], 4) for k in before) and abs(Counter(after.values())[4] - 4000) < 300
    with pytest.raises(ValueError):
        assign_shards(docs, [0])


def test_slots_have_no_gap(spark):
    rows = [(i % 40, i % 3) for i in range(500)] + [(None, 1)] * 300 + [(7, None)] * 2
    numbered = number_slots(spark.createDataFrame(rows, "key int, shard int").withColumn("slot", F.lit("x"))).collect()
    assert Counter((r.key, r.shard) for r in numbered) == Counter(rows)
    for shard in (0, 1, 2, None):
        slots = sorted(r.slot for r in numbered if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "z"): 1}
    assert leaf_budgets(tokens, weights, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert leaf_budgets({("a", "x"): 10, ("b", "z"): 1000}, weights, 400, 2) == {("a", "x"): 20, ("b", "z"): 380}
    assert all(given >= tokens[leaf] for leaf, given in leaf_budgets(tokens, weights, None, 9).items())


def test_mixture_meets_its_budgets(spark):
    rows = [(i, "w " * (i % 7 + 1), "a" if i % 10 else "b", None if i % 2 else "s") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tokens string")
    size = {lang: sum(i % 7 + 1 for i, _, x, _ in rows if x == lang) for lang in "ab"}
    taken = mix_sources(spark, docs, [F.col("lang")], weights={("a",): 1, ("b",): 1}, total=2 * size["b"] + 5000).collect()
    for lang, budget in (("a", size["b"] + 2500), ("b", size["b"] + 2500)):
        given = min(budget, 4 * size[lang])
        assert given - 8 < sum(r.tokens for r in taken if r.lang == lang) <= given
    times = Counter(r.doc_id for r in taken if r.lang == "b")
    assert len(times) == 300 and max(times.values()) - min(times.values()) <= 1
    whole = mix_sources(spark, docs, [F.col("lang")], epoch_col="pass", tokens_col="size")
    assert whole.columns == [*docs.columns, "pass", "size"]
    assert whole.select("doc_id").distinct().count() == 3000
    assert mix_sources(spark, docs.limit(0), [F.col("lang")]).count() == 0


def test_source_mixture_fills_every_leaf_with_words(spark, sf0001):
    words, leaves = {}, {}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        words[r.doc_id] = len((r.text or "").split())
        leaves.setdefault(("long" if len(r.text or "") >= 4000 else "short", r.lang, r.source), []).append(words[r.doc_id])
    sizes = {leaf: sum(counts) for leaf, counts in leaves.items()}
    taken = Counter()
    for r in source_mixture(spark, sf0001).collect():
        assert r.tokens == words[r.doc_id]
        taken[r.domain, r.lang, r.source] += r.tokens
    # Only whole documents are taken, so a leaf stays under its budget by less than its longest one.
    for leaf, budget in leaf_budgets(sizes, smoothed_weights(sizes), sum(sizes.values()), 4).items():
        assert budget - max(leaves[leaf]) - 1 < taken[leaf] <= budget + 1e-6


def test_pipeline_runs_on_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
    done = corpus_pipeline.run(spark, sf0001)
    assert done.columns == [*docs.columns, "shard"] and 0 < done.select("doc_id").distinct().count() < docs.count()
