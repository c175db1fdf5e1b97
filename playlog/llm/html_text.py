"""Main text of web pages: what their articles say, without the furniture around them.

Markup settles what it can. Inside ``<article>`` or ``<main>`` everything is text but
navigation, side notes, forms, footers and elements whose class or role names an advert,
a notice, comments and the like. A page without such an element is judged by its
neighbours: the token streams of a host's pages are compared as in a suffix array, of
which only the first ``RUN_TOKENS`` tokens of each suffix matter. Suffixes that begin
alike on several distinct pages are boilerplate; their tokens go and the runs between
them stay. Suffixes meet by a shuffle on host and first tokens, so no host has to fit
into one task. Pages with the same text count as one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import stored
from playlog.llm.wordhash import text_words, window_hashes

RUN_TOKENS = 8
# Distinct pages of a host that share a run before it counts as boilerplate.
LEAST_PAGES = 3

# Quotes count only after an equals sign and if they are closed. Nothing is ever read again: what begins a tag
# or comment matches up to its end or, if it has none, up to the end of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is never shown as text.
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "textarea", "select", "svg", "iframe", "object"}
FURNITURE = {"nav", "aside", "form", "footer", "dialog", "menu", "button"}
ARTICLE = {"article", "main"}
CONTAINERS = FURNITURE | ARTICLE | {"body", "header", "div", "section", "ul", "ol", "dl", "table", "figure", "blockquote"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "pre", "hr",
                       "address", "figcaption", "details", "summary", "center", "html"}
# Class, id and role names of furniture, alone, with a place before or with what they are made of after them.
NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|user|reader|cookie)[-_])?"
    r"(?:ads?|advert|advertisement|adverts|sponsor|sponsored|promo|banner|cookies?|consent|gdpr|notice|notices|newsletter"
    r"|subscribe|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|replies"
    r"|disqus|share|social|related|widget|search|contentinfo|complementary)"
    r"(?:[-_](?:area|banner|bar|block|box|buttons?|container|form|inner|items?|left|links?|list|menu|notice|posts?|right|section"
    r"|signup|slot|thread|unit|widget|wrapper|wrap|\d+))?", re.I)


def page_blocks(html: str) -> tuple[list[str], list[str]]:
    """The text blocks inside articles, and those that no markup places, in page order."""
    inside: list[str] = []
    unplaced: list[str] = []
    pieces: list[str] = []
    # Open containers with what they mean for the text in them: article, furniture, or None.
    places: list[tuple[str, str | None]] = [("", None)]
    still_open: Counter[str] = Counter()
    hidden_leaf = False
    at, end = 0, len(html)

    def flush() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            place = places[-1][1]
            if text and not hidden_leaf and place != "furniture":
                (inside if place == "article" else unplaced).append(text)

    while at < end:
        tag = TAG.search(html, at)
        pieces.append(html[at:tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.group(1), (tag.group(2) or "").lower(), tag.group(3)
        if name in UNSEEN:
            if not closing and not rest.endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)" + (r"|<body\b" if name == "head" else ""), re.I)
                over = close.search(html, at)
                at = end if not over else over.start() if over.group().lower().startswith("<body") else over.end()
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            flush()
            hidden_leaf = False
            if name in CONTAINERS:
                if not closing:
                    places.append((name, _place(name, rest, places[-1][1])))
                    still_open[name] += 1
                elif still_open[name]:
                    closed = ""
                    while closed != name:
                        closed = places.pop()[0]
                        still_open[closed] -= 1
            elif not closing:
                hidden_leaf = _named_furniture(rest)
    flush()
    return inside, unplaced


def _place(name: str, attributes: str, around: str | None) -> str | None:
    if around == "furniture" or name in FURNITURE or name == "header" and around != "article":
        return "furniture"
    if name in ARTICLE:
        return "article"
    return "furniture" if name != "body" and _named_furniture(attributes) else around


def _named_furniture(attributes: str) -> bool:
    return bool(attributes) and any(
        NAMES.fullmatch(word) for found in ATTRIBUTE.finditer(attributes)
        for word in (found[2] or found[3] or found[4] or "").split())


def extract_main_text(pages: DataFrame, *, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace the markup column by ``text``, the main text: its blocks, two line feeds between them; empty if none.

    One row per input row, repeated rows included. Null markup reads as empty. A column that is
    already called ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept)
    parsed = stored(pages.sparkSession, pages.select(*kept, host.alias("__host"), F.col(html_col).alias("__html")).mapInArrow(
        _parsed, f"{fields}, __host string, text string, __unplaced array<string>"), "page-blocks")
    placed = parsed.where("__unplaced is null").select(*kept, "text")
    others = parsed.where("__unplaced is not null").withColumn("__page", F.xxhash64("__host", "__unplaced"))
    suffixes = (others.select("__host", "__page", "__unplaced").distinct()
                .mapInArrow(_suffixes, "host string, page long, run long").distinct())
    repeated = suffixes.groupBy("host", "run").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    covered = suffixes.join(repeated, ["host", "run"]).groupBy("page").agg(F.collect_set("run").alias("__runs"))
    judged = others.join(covered.withColumnRenamed("page", "__page"), "__page", "left")
    cut = judged.select(*kept, "__unplaced", "__runs").mapInArrow(_without_runs, f"{fields}, text string")
    return placed.unionByName(cut)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, unplaced = [], []
        for html in batch.columns[-1]:
            inside, other = page_blocks(html.as_py() or "")
            texts.append("\n\n".join(inside))
            unplaced.append(other if other and not inside else None)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(unplaced, pa.list_(pa.string()))],
            names=[*batch.schema.names[:-1], "text", "__unplaced"])


def _block_runs(blocks: list[str]) -> Iterator[tuple[list[str], int, np.ndarray]]:
    """The tokens of every block, the length of its runs, and the hashes of the runs. A short block is one run."""
    for _, found in text_words(pa.array(blocks, pa.large_string())):
        for i, (begin, end) in enumerate(zip(found.first[:-1], found.first[1:])):
            size = min(RUN_TOKENS, end - begin)
            yield i, size, window_hashes(found.hashes[begin:end], tuple(range(size))).view(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for host, page, blocks in zip(*(column.to_pylist() for column in batch.columns)):
            runs = np.unique(np.concatenate([runs for _, _, runs in _block_runs(blocks)]))
            yield pa.RecordBatch.from_arrays([pa.array([host] * len(runs)), pa.array([page] * len(runs)), pa.array(runs)],
                                             names=["host", "page", "run"])


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for blocks, repeated in zip(batch.columns[-2].to_pylist(), batch.columns[-1].to_pylist()):
            kept = []
            for block, (_, size, runs) in zip(blocks, _block_runs(blocks)):
                tokens = block.split()
                unique = np.ones(len(tokens), dtype=bool)
                for start in np.flatnonzero(np.isin(runs, repeated or [])):
                    unique[start:start + size] = False
                if unique.any():
                    kept.append(" ".join(np.array(tokens, dtype=object)[unique]))
            texts.append("\n\n".join(kept))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())],
                                         names=[*batch.schema.names[:-2], "text"])
