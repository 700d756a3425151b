"""Extract the main text of web pages with a graphical model over the page's tree.

Every element and every piece of text is a node that either belongs to the main text,
or holds some of it, or does not. What speaks for a node is its kind of element, the words in its class and id,
and the length and links of its text. In addition, each node prefers to agree with its
parent, more or less so by its kind. Messages sent up the tree and down again (the
sum-product algorithm) give each node's exact chance to belong, in view of the whole
page. The weights are trained to make the marks of labelled pages most likely.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.llm.arrays import with_text_columns
from mandicast.llm.page_samples import made_up_page

# Elements that start a block, by kind. All others are part of the text around them.
KINDS = (
    ("page", "html body"),
    ("article", "article main"),
    ("section", "div section center details figure hgroup address"),
    ("menu", "nav menu"),
    ("header", "header"),
    ("footer", "footer"),
    ("aside", "aside dialog"),
    ("form", "form fieldset button select option textarea label legend"),
    ("heading", "h1 h2 h3 h4 h5 h6 summary"),
    ("paragraph", "p blockquote pre figcaption"),
    ("list", "ul ol dl"),
    ("item", "li dt dd"),
    ("table", "table caption thead tbody tfoot tr td th"),
)
KIND = {tag: i for i, (_, tags) in enumerate(KINDS) for tag in tags.split()}
PAGE, ARTICLE, SECTION, TEXT = 0, 1, 2, len(KINDS)
OUTSIDE = {KIND[tag] for tag in ("nav", "header", "footer", "aside", "form")}

# A start tag ends these elements where they are still open right above it.
ENDS = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"},
}
NEVER_SHOWN = {"script", "style", "title", "noscript", "template", "iframe", "object", "svg"}

# Words in class, id or role that hint at what an element holds.
AROUND_WORDS = set(
    "ad advert advertisement alert banner breadcrumb comment consent cookie copyright disclaimer footer form header "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo recommended related reply search "
    "share sidebar signup social sponsor sponsored subscribe tag toolbar widget".split()
)
CONTENT_WORDS = set("article body content entry main post story text".split())
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

N_FEATURES = TEXT + 1 + 2 + 7


class PageTree(HTMLParser):
    """The nodes of one page, each after its parent."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds, self.depths = [-1], [PAGE], [0]
        self.hints: list[int] = [0]
        self.marks: list[str | None] = [None]
        self.texts: dict[int, tuple[str, int]] = {}
        self.open, self.count = [("", 0)], Counter()
        self.parts: list[str] = []
        self.links = self.linked = 0
        self.hidden = ""
        self.feed(html)
        if self.rawdata.startswith("<!--"):  # a comment without an end
            self.rawdata = ""
        self.close()
        self.end_block()

    def add(self, kind: int, hint: int = 0, mark: str | None = None) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.kinds.append(kind)
        self.depths.append(self.depths[parent] + 1)
        self.hints.append(hint)
        self.marks.append(mark)
        return len(self.parents) - 1

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.texts[self.add(TEXT)] = text, self.linked
        self.parts, self.linked = [], 0

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and tag != "body":
            return
        self.hidden = tag if tag in NEVER_SHOWN else ""
        if tag == "br":
            self.parts.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag == "a":
            self.links = 1
        elif tag in KIND:
            self.end_block()
            self.links = 0
            ends = ENDS.get(tag, {"p"})
            while self.open[-1][0] in ends:
                self.pop()
            named = dict(attrs)
            words = WORD.findall(" ".join(filter(None, map(named.get, ("class", "id", "role")))))
            words = {w.lower() for w in words}
            words |= {w[:-1] for w in words if w.endswith("s")}
            hint = 1 if words & AROUND_WORDS else 2 if words & CONTENT_WORDS else 0
            self.open.append((tag, self.add(KIND[tag], hint, named.get("data-content"))))
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.links = 0
        elif self.count[tag] > 0:
            self.end_block()
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.links * len(data)


@dataclass
class Forest:
    """The trees of several pages as arrays, one entry per node."""

    parents: np.ndarray
    kinds: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[PageTree]) -> Forest:
        sizes = np.array([len(p.parents) for p in pages])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        parents = np.concatenate([p.parents for p in pages]) + first
        kinds, depths = (np.concatenate([getattr(p, name) for p in pages]) for name in ("kinds", "depths"))
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1)))
        features = np.zeros((len(kinds), N_FEATURES))
        features[np.arange(len(kinds)), kinds] = 1
        hints = np.concatenate([p.hints for p in pages])
        for hint in (1, 2):
            features[hints == hint, TEXT + hint] = 1
        base = 0
        for page, size in zip(pages, sizes):
            for node, (text, linked) in page.texts.items():
                n = text.count(" ") + 1
                length = 0 if n < 4 else 1 if n < 10 else 2 if n < 25 else 3
                row = features[base + node, TEXT + 3 :]
                row[length] = 1
                row[4] = 2 * linked > len(text)
                row[5] = text[-1] in ".!?\"'’”。"
                row[6] = text[0] in "©®"
            base += size
        return cls(parents, kinds, levels, features)

    def marginals(self, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Each node's chance to belong, and those of each pair of parent and child
        (``[child, parent belongs, child belongs]``)."""
        own = np.zeros((len(self.kinds), 2))
        own[:, 1] = self.features @ weights.node
        pair = weights.pair[self.kinds]
        up = np.zeros_like(own)
        for level in reversed(self.levels[1:]):
            down = pair[level] + own[level][:, None, :]
            up[level] = np.logaddexp(down[:, :, 0], down[:, :, 1])
            for side in (0, 1):
                own[:, side] += np.bincount(self.parents[level], up[level, side], len(own))
        # own now holds a node's view of everything below it; what is above comes down.
        both = np.zeros((len(own), 2, 2))
        belief = own.copy()
        for level in self.levels[1:]:
            rest = belief[self.parents[level]] - up[level]
            joint = pair[level] + own[level][:, None, :] + rest[:, :, None]
            belief[level] = np.logaddexp(joint[:, 0], joint[:, 1])
            both[level] = joint
        total = np.logaddexp(belief[:, 0], belief[:, 1])
        return np.exp(belief[:, 1] - total), np.exp(both - total[:, None, None])


@dataclass
class Weights:
    node: np.ndarray
    pair: np.ndarray


def labels(page: PageTree) -> np.ndarray:
    """Which nodes belong or hold what belongs, by the nearest mark above.

    In a page without marks, an ``article`` or ``main`` element stands for one, and
    menus, headers, footers, asides, forms and elements named like them do not belong.
    """
    found = np.zeros(len(page.parents), int)
    marked = any(page.marks)
    for i in range(1, len(found)):
        found[i] = found[page.parents[i]]
        if page.marks[i]:
            found[i] = page.marks[i] == "yes"
        elif not marked and page.kinds[i] == ARTICLE:
            found[i] = 1
        elif not marked and (page.kinds[i] in OUTSIDE or page.hints[i] == 1):
            found[i] = 0
    for i in reversed(range(1, len(found))):
        found[page.parents[i]] |= found[i]
    return found


def fit(labelled: Sequence[str], steps: int = 250, rate: float = 0.15, decay: float = 1e-4) -> Weights:
    """Weights that make the marks of ``labelled`` pages most likely (by Adam)."""
    pages = [PageTree(html) for html in labelled]
    truth = np.concatenate([labels(page) for page in pages])
    for page in pages[::2]:
        # Many pages do not say where their article is; half of them learn without.
        page.kinds = [SECTION if kind == ARTICLE else kind for kind in page.kinds]
    forest = Forest.of(pages)
    child = np.concatenate(forest.levels[1:])
    seen = np.zeros((len(truth), 2, 2))
    seen[child, truth[forest.parents[child]], truth[child]] = 1
    kind_of_child = np.ascontiguousarray(forest.features[:, : TEXT + 1].T)
    kind_of_child[:, forest.levels[0]] = 0
    weights = np.zeros(N_FEATURES + 4 * (TEXT + 1))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        now = Weights(weights[:N_FEATURES], weights[N_FEATURES:].reshape(-1, 2, 2))
        chance, both = forest.marginals(now)
        pairs = kind_of_child @ (seen - both).reshape(-1, 4)
        slope = np.concatenate([(truth - chance) @ forest.features, pairs.ravel()]) / len(pages) - decay * weights
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Weights(weights[:N_FEATURES], weights[N_FEATURES:].reshape(-1, 2, 2))


def train(pages: DataFrame, n_pages: int = 100, n_made_up: int = 400, html: str = "html") -> Weights:
    """Weights learned from up to ``n_pages`` of ``pages`` that mark their one article
    themselves, and from ``n_made_up`` labelled pages of other designs.

    The pages are a random draw of about eight times as many rows.
    """
    tags = F.regexp_count(F.lower(html), F.lit(r"<(article|main)[\s>]"))
    drawn = pages.select(html).sample(min(1.0, 8 * n_pages / max(1, pages.count())), seed=5)
    sample = drawn.filter(tags == 1).orderBy(F.xxhash64(html)).limit(n_pages)
    rnd = random.Random(5)
    return fit([row[0] for row in sample.collect()] + [made_up_page(rnd) for _ in range(n_made_up)])


def main_texts(pages: Sequence[str | None], weights: Weights) -> list[str]:
    trees = [PageTree(html or "") for html in pages]
    chance, _ = Forest.of(trees).marginals(weights)
    found, base = [], 0
    for tree in trees:
        found.append("\n".join(text for node, (text, _) in tree.texts.items() if chance[base + node] > 0.5))
        base += len(tree.parents)
    return found


def extract_main_text(pages: DataFrame, weights: Weights, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each, and ``n_chars``, its length.

    Blocks of text stand on lines of their own in page order; white space within one
    is a single space, and character references are decoded. A null or empty page
    has an empty text. Pages are judged one by one, so repeated rows get equal texts
    and an empty table stays empty; input columns named like a result are replaced.
    """

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, object]:
        found = main_texts(rows.column(rows.schema.get_field_index(html)).to_pylist(), weights)
        return {"text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64())}

    return with_text_columns(pages, {"text": "string", "n_chars": "bigint"}, compute, html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train(pages)).drop("html")
