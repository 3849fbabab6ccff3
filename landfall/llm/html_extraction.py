"""Main text of web pages, by boosted trees over the nodes of the page.

Every container and every text block of a page is a node with features: text
density and links of its subtree, what its tag and attribute tokens mean in the
training pages, depth, and how it compares with its siblings. The trees give
each node the odds of being part of the article. Decoding then labels the whole
hierarchy at once: a container is taken whole, left out whole or left to its
children, whichever explains all odds below it best, so a block never
contradicts the container that was chosen for it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.boosting import BoostedTrees, train
from landfall.llm.page_layouts import Layouts

#: Elements inside a block; all others part blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button option".split())
#: Elements that an opening tag of the same set ends.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
#: Most Python characters of pages handled at once.
BATCH_CHARS = 1 << 20
SPLIT_COST = 1.0


@dataclass
class Page:
    """Nodes in page order: parents come before their children; text blocks have texts."""

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[tuple[str, ...]] = field(default_factory=lambda: [("body",)])
    texts: dict[int, str] = field(default_factory=dict)
    links: dict[int, int] = field(default_factory=dict)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.hidden: list[str] = []
        self.anchors = 0
        self.run: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.page.parents.append(self.open[-1][1])
            self.page.names.append(("#text",))
            self.page.texts[len(self.page.parents) - 1] = text
            self.page.links[len(self.page.parents) - 1] = min(self.linked, len(text))
        self.run, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if self.hidden and tag in ("body", "article", "main"):
            self.hidden.clear()  # an element that was never closed
        if tag == "a":
            self.anchors += 1
        if tag == "br":
            self.run.append(" ")
        if tag in INLINE or self.hidden:
            return
        self.end_block()
        if tag in VOID or tag in ("html", "body"):
            return
        if self.open[-1][0] in SIBLINGS.get(tag, "p").split():
            self.open.pop()
        tokens = [t for name, value in attrs if name in ("class", "id", "role") and value for t in re.split(r"[^a-z0-9]+", value.lower()) if t]
        self.page.parents.append(self.open[-1][1])
        self.page.names.append((tag, *dict.fromkeys(tokens)))
        self.open.append((tag, len(self.page.parents) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
            return
        if tag == "a":
            self.anchors = max(0, self.anchors - 1)
        if tag in INLINE:
            return
        self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.anchors:
                self.linked += len(data.strip())


def read_page(html: str | None) -> Page:
    reader = _Reader()
    reader.feed(re.sub(r"<[a-zA-Z/!][^<>]*$", "", html or ""))  # a page may end inside a tag
    reader.close()
    reader.end_block()
    return reader.page


def features(page: Page, odds: dict[str, float]) -> np.ndarray:
    """One row per node; ``odds`` says how much a tag or attribute token speaks for an article."""
    n = len(page.parents)
    parents = np.array(page.parents)
    chars, links, marks, blocks = (np.zeros(n) for _ in range(4))
    for k, text in page.texts.items():
        chars[k], links[k], blocks[k] = len(text), page.links[k], 1
        marks[k] = text.count(".") + text.count(",") + text.count("!") + text.count("?")
    own = np.array([max((odds.get(t, 0.0) for t in names), key=abs) for names in page.names])
    high, low, depth = own.copy(), own.copy(), np.zeros(n)
    near = own.copy()
    for k in range(1, n):
        p = page.parents[k]
        high[k], low[k], depth[k] = max(high[p], own[k]), min(low[p], own[k]), depth[p] + 1
        near[k] = own[k] if own[k] else near[p]
    for k in range(n - 1, 0, -1):
        p = page.parents[k]
        chars[p] += chars[k]
        links[p] += links[k]
        marks[p] += marks[k]
        blocks[p] += blocks[k]
    up = np.maximum(parents, 0)
    siblings = np.bincount(up[1:], minlength=n)
    texts_below = np.bincount(up[1:], [float(x[0] in ("p", "#text")) for x in page.names[1:]], n)
    whole = max(chars[0], 1)
    return np.stack(
        [own, near, high, low, depth, np.log1p(chars), links / np.maximum(chars, 1), marks / np.maximum(chars, 1), chars / np.maximum(blocks, 1), blocks, chars / whole, chars / np.maximum(chars[up], 1), siblings[up], texts_below, texts_below[up], links[up] / np.maximum(chars[up], 1), np.log1p(chars[up]), np.arange(n) / n],
        axis=1,
    )


def decode(page: Page, odds: np.ndarray) -> list[str]:
    """The texts of the likeliest labelling in which containers and their contents agree."""
    n = len(page.parents)
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    split = np.full(n, -SPLIT_COST)
    split[list(page.texts)] = -np.inf
    best = np.zeros(n)
    for k in range(n - 1, -1, -1):
        best[k] = max(keep[k], drop[k], split[k])
        if k:
            p = page.parents[k]
            keep[p] += keep[k]
            drop[p] += drop[k]
            split[p] += best[k]
    said: list[bool | None] = [None] * n
    for k in range(n):
        said[k] = said[page.parents[k]] if k else None
        if said[k] is None and best[k] > split[k]:
            said[k] = bool(keep[k] >= drop[k])
    return [text for k, text in page.texts.items() if said[k]]


def fit(pages: int = 500, seed: int = 3) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees and token odds from generated pages whose articles are known."""
    layouts = Layouts(seed)
    read = [read_page(layouts.page()) for _ in range(pages)]
    labels = []
    counts: dict[str, list] = defaultdict(lambda: [0.0, 0.0])
    for page in read:
        inside = np.array([[0, 0]] * len(page.parents))
        for k, text in page.texts.items():
            inside[k, int(text in layouts.main)] = 1
        for k in range(len(inside) - 1, 0, -1):
            inside[page.parents[k]] += inside[k]
        label = np.where(inside[:, 0] * inside[:, 1] > 0, -1, (inside[:, 1] > 0).astype(int))
        for k, names in enumerate(page.names):
            if inside[k].sum():
                for t in names:
                    counts[t][int(2 * inside[k, 1] > inside[k].sum())] += 1
        labels.append(label)
    odds = {t: float(np.log((b + 1) / (a + 1))) for t, (a, b) in counts.items() if a + b >= 5 and t != "#text"}
    rows, label = np.concatenate([features(p, odds) for p in read]), np.concatenate(labels)
    pure = label >= 0
    return train(rows[pure], label[pure]), odds


def main_texts(pages: list[str | None], model: tuple[BoostedTrees, dict[str, float]]) -> list[str]:
    """The main text of each page: its blocks in page order, with an empty line between them."""
    trees, token_odds = model
    read = [read_page(html) for html in pages]
    odds = trees.odds(np.concatenate([features(p, token_odds) for p in read])) if read else np.zeros(0)
    ends = np.cumsum([len(p.parents) for p in read])
    return ["\n\n".join(decode(p, odds[end - len(p.parents) : end])) for p, end in zip(read, ends, strict=True)]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, and one without an article, has an empty text.
    Broken markup is read as far as it goes. Other columns are ignored.
    """
    model = fit()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, html = 0, 0, []
            for k, page in enumerate(batch.column("html")):
                html.append(page.as_py())
                size += len(html[-1] or "")
                if size >= BATCH_CHARS or k == batch.num_rows - 1:
                    texts = main_texts(html, model)
                    part = batch.slice(start, len(html))
                    yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
                    start, size, html = k + 1, 0, []

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
