"""Main text of web pages by boosted trees over DOM nodes.

A page becomes a tree of block elements whose leaves are text blocks.  Boosted
trees judge every node from the text and link density of its subtree, the tokens
in its tag, class and id, its depth and its siblings.  Decoding then picks the
likeliest labels in which no kept node lies under a dropped one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import ROWS_PER_BATCH, map_batches, sample_by_hash

# Pages whose nodes the trees are fitted on.
MAX_TRAINING_PAGES = 400

# Words in tags, classes, ids and roles that mark an article, or what is not part of one.
ARTICLE_TOKENS = frozenset("article main post entry story content articlebody".split())
OTHER_TOKENS = frozenset("""nav navigation navbar menu header masthead footer aside sidebar widget ad ads advert adverts
    advertisement sponsored promo banner notice cookie consent popup modal form login search subscribe newsletter comment
    comments reply respond disqus share social related recommended breadcrumb breadcrumbs pagination toolbar""".split())

_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr br""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
_SILENT = frozenset("""script style noscript template textarea select datalist button svg math iframe object canvas audio
    video head title""".split())
# What a head may hold; anything else ends it.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5
    h6 header hr main menu nav ol p pre section table ul""".split())
# Elements whose content holds no markup, with the tag that ends them.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "textarea", "title")}
# An opening tag also closes an open element of these kinds beside it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}}

# Quotes in a tag count only after an equals sign.  No part can be read in two ways, so broken tags cost no time.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^<>]*+>""", re.S)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")
# Names that begin like this tell something about an element, not what it is: ``has-sidebar``, ``category-social``.
_ABOUT = frozenset("has no not with without is category tag topic type format status".split())

N_FEATURES = 12


@dataclass
class Page:
    """Nodes in page order: parents come before children; ``text`` is None for elements."""

    parent: list[int]
    depth: list[int]
    marker: list[int]
    text: list[str | None]
    linked: list[int]


def _marker(tag: str, attributes: str) -> int:
    """1 if the tag or its attributes name an article, -1 if they name another part, else 0.

    The tag decides first; among the names, one of another part does.
    """
    if tag in ARTICLE_TOKENS or tag in OTHER_TOKENS:
        return 1 if tag in ARTICLE_TOKENS else -1
    tokens: set[str] = set()
    if "=" in attributes:
        for found in _NAMED.findall(attributes):
            for name in "".join(found).lower().split():
                words = _TOKEN.findall(name)
                if words and not (len(words) > 1 and words[0] in _ABOUT):
                    tokens.update(words)
    return -1 if tokens & OTHER_TOKENS else int(bool(tokens & ARTICLE_TOKENS))


def parse(source: str | None) -> Page:
    """Block elements and text blocks of a page, unclosed and stray tags included."""
    page = Page([-1], [0], [0], [None], [0])
    source = source or ""
    open_tags, open_nodes = ["#page"], [0]
    parts: list[str] = []
    linked = at = links = 0
    silent, inside = "", Counter()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = open_nodes[-1]
            page.parent.append(top)
            page.depth.append(page.depth[top] + 1)
            page.marker.append(page.marker[top])
            page.text.append(text)
            page.linked.append(min(linked, len(text)))
        parts.clear()
        linked = 0

    while found := _MARKUP.search(source, at):
        if silent == "head" and source[at : found.start()].strip():
            silent = ""
        if not silent and found.start() > at:
            parts.append(source[at : found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        if found[2] is None:
            continue
        closing, tag = found[1], found[2].lower()
        if silent and tag != silent:
            # A silent element that was never closed ends with the element around it, a head with the page's first part.
            inside[tag] += -1 if closing else tag not in _VOID
            if closing and inside[tag] < 0 and tag in open_tags or silent == "head" and not closing and tag not in _IN_HEAD:
                silent = ""
        if tag in _RAW and not closing and not found[3].endswith("/"):
            end = _RAW[tag].search(source, at)
            at = end.end() if end else len(source)
        elif silent:
            silent = "" if closing and tag == silent else silent
        elif tag in _SILENT:
            silent, inside = "" if closing or found[3].endswith("/") else tag, Counter()
        elif tag in _INLINE:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag == "br":
                parts.append(" ")
        else:
            end_block()
            if closing:
                if tag in open_tags:
                    keep = len(open_tags) - 1 - open_tags[::-1].index(tag)
                    del open_tags[keep:], open_nodes[keep:]
                continue
            if tag in _ENDS_PARAGRAPH and open_tags[-1] == "p" or open_tags[-1] in _CLOSES.get(tag, ()):
                open_tags.pop()
                open_nodes.pop()
            if tag not in _VOID:
                top = open_nodes[-1]
                page.parent.append(top)
                page.depth.append(page.depth[top] + 1)
                page.marker.append(_marker(tag, found[3]) or page.marker[top])
                page.text.append(None)
                page.linked.append(0)
                open_tags.append(tag)
                open_nodes.append(len(page.parent) - 1)
    if not silent:
        parts.append(source[at:])
    end_block()
    return page


def node_features(page: Page) -> np.ndarray:
    """Features of every node; column 0 is the nearest marker among the node and its ancestors."""
    n = len(page.parent)
    chars = [len(t) if t else 0 for t in page.text]
    linked, elements, parent = list(page.linked), [0] * n, page.parent
    for k in range(n - 1, 0, -1):
        up = parent[k]
        chars[up] += chars[k]
        linked[up] += linked[k]
        elements[up] += elements[k] + 1
    up = np.maximum(np.array(parent), 0)
    siblings = np.bincount(up[1:], minlength=n)
    order = np.zeros(n)
    seen = [0] * n
    for k in range(1, n):
        order[k] = seen[parent[k]]
        seen[parent[k]] += 1
    chars, linked, elements = np.array(chars, float), np.array(linked, float), np.array(elements, float)
    links = linked / np.maximum(chars, 1)
    return np.stack([
        np.array(page.marker, float), np.array(page.depth, float), np.log1p(chars), links,
        np.log1p(chars / (elements + 1)), np.log1p(siblings[up]), order / np.maximum(siblings[up], 1),
        chars / np.maximum(chars[up], 1), links[up], chars / max(chars[0], 1), np.log1p(siblings),
        np.array([t is not None for t in page.text], float)], 1).astype(np.float32)


def weak_labels(page: Page) -> np.ndarray:
    """1 for nodes inside an element that names an article and for those around one, else 0."""
    labels = np.array([m == 1 for m in page.marker])
    for k in range(len(labels) - 1, 0, -1):
        labels[page.parent[k]] |= labels[k]
    return labels


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees as arrays, one row per tree; a leaf has feature -1 and its value in ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each node belongs to the main text."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, threshold, left, right in zip(self.feature, self.threshold, self.left, self.right, strict=True):
            at = np.zeros(len(rows), np.int64)
            while (inner := feature[at] >= 0).any():
                lower = rows[each, np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(lower, left[at], right[at]), at)
            total += threshold[at]
        return 1 / (1 + np.exp(-2 * total))


def _as_arrays(model: GBTClassificationModel) -> TreeModel:
    """The fitted trees in a form that Python workers evaluate for many nodes at once."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        rows: list[list[float]] = []

        def add(node, weight=weight, rows=rows) -> int:
            k = len(rows)
            rows.append([-1, 0.0, 0, 0])
            if node.subtreeDepth():
                split = node.split()
                rows[k] = [split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())]
            else:
                rows[k][1] = node.prediction() * weight
            return k

        add(tree._call_java("rootNode"))
        trees.append(rows)
    size = max(map(len, trees))
    table = np.array([rows + [[-1, 0.0, 0, 0]] * (size - len(rows)) for rows in trees])
    return TreeModel(table[..., 0].astype(int), table[..., 1], table[..., 2].astype(int), table[..., 3].astype(int))


def fit(pages: DataFrame, html_col: str = "html", max_pages: int = MAX_TRAINING_PAGES) -> TreeModel | None:
    """Fit the trees on at most ``max_pages`` pages whose markup names an article.

    The markup gives the labels.  Every page is used again without its markers, so
    that the trees also learn to tell text by density and place, and its article
    once more as if it were another part, as reader comments look like text too.
    Returns None if no page names an article; markers alone then decide.
    """
    sample = sample_by_hash(pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(html_col).alias("html")),
                            "html", max_pages).distinct()

    def nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, labels = [], []
        for source in batch.column(0).to_pylist():
            page = parse(source)
            features = node_features(page)
            bare = features.copy()
            bare[:, 0] = 0
            other = features[features[:, 0] == 1]
            other[:, 0] = -1
            rows += [*features.tolist(), *bare.tolist(), *other.tolist()]
            labels += [*2 * weak_labels(page).astype(float).tolist(), *[0.0] * len(other)]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels)], ["row", "label"])

    table = map_batches(sample, nodes, "row array<double>, label double").select(
        array_to_vector("row").alias("features"), "label").cache()
    try:
        if table.select("label").distinct().count() < 2:
            return None
        return _as_arrays(GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(table))
    finally:
        table.unpersist()


def decode(page: Page, probability: np.ndarray) -> np.ndarray:
    """The likeliest labels under which every kept node's parent is kept too."""
    sure = np.clip(probability, 1e-6, 1 - 1e-6)
    keep, drop = np.log(sure).tolist(), np.log1p(-sure).tolist()
    for k in range(len(keep) - 1, 0, -1):
        keep[page.parent[k]] += max(keep[k], drop[k])
        drop[page.parent[k]] += drop[k]
    kept = np.zeros(len(keep), bool)
    kept[0] = keep[0] > drop[0]
    for k in range(1, len(keep)):
        kept[k] = kept[page.parent[k]] and keep[k] > drop[k]
    return kept


def extract(pages: DataFrame, model: TreeModel | None, html_col: str = "html", output_col: str = "text") -> DataFrame:
    """Add the main text of every page, its blocks joined by newlines.

    White space within a block becomes one space and character references are
    decoded.  Null and empty pages, and pages without main text, give an empty
    string.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    @F.arrow_udf("string")
    def main_text(sources: pa.Array) -> pa.Array:
        parsed = [parse(s.as_py()) for s in sources]
        features = [node_features(page) for page in parsed]
        rows = np.concatenate(features)
        scores = model.probability(rows) if model else np.where(rows[:, 0] > 0, 0.9, 0.1)
        parts = np.split(scores, np.cumsum([len(f) for f in features])[:-1])
        return pa.array(["\n".join(t for t, kept in zip(page.text, decode(page, part), strict=True) if kept and t)
                         for page, part in zip(parsed, parts, strict=True)], pa.string())

    return pages.withColumn(output_col, main_text(F.col(html_col)))
