"""Extracting the main text of web pages with boosted trees over their elements.

Every block element gets a score from gradient-boosted trees over its tag, the learned odds of
its attribute words, depth, siblings, and the text density and link share of its subtree. Decoding then picks the
elements with the largest total score under one rule: nothing is kept inside an element that
goes. A menu within an article can go, but no paragraph survives its removed surroundings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.html_layouts import MARK, MARK_AROUND, labelled_pages
from ratewise.llm.html_nodes import PageNodes

TRAINING_PAGES = 1_000
TREES = 24
TREE_DEPTH = 5
NAME_ELEMENTS = 5  # a word's odds count once it occurs on this many elements

#: A tree as rows of (feature, threshold, row if not above, row if above, value); leaves have feature -1.
Tree = np.ndarray


@dataclass(frozen=True)
class PageModel:
    """Log odds of content by attribute word, and weighted trees over the features of elements."""

    names: dict[str, float]
    trees: list[tuple[float, Tree]]


def content_elements(page: PageNodes) -> list[bool | None]:
    """For each element of a labelled page, whether it holds any article text; None without any text."""
    own = [[0, 0] for _ in page.tags]
    for node, data in (segment for block in page.blocks for segment in block):
        own[node][0] += data.count(MARK)
        own[node][1] += data.count(MARK_AROUND)
    for k in range(len(own) - 1, 0, -1):
        for side in (0, 1):
            own[page.parents[k]][side] += own[k][side]
    return [a > 0 if a + b else None for a, b in own]


def _name_odds(pages: list[tuple[PageNodes, list[bool | None]]]) -> dict[str, float]:
    """Smoothed log odds that an element with a word in its attributes is content."""
    seen = Counter((w, label) for page, labels in pages for words, label in zip(page.words, labels)
                   if label is not None for w in words)
    return {w: math.log((seen[w, True] + 1) / (seen[w, False] + 1)) for w in {w for w, _ in seen}
            if seen[w, True] + seen[w, False] >= NAME_ELEMENTS}


def _read_tree(description: str) -> Tree:
    """A tree's published description as an array."""
    lines = re.findall(r"If \(feature (\d+) (<=|in) ([^)]+)\)|Else|Predict: (\S+)", description)
    steps = iter([x for x in lines if any(x)])
    rows: list[list[float]] = []

    def read() -> int:
        feature, _, threshold, value = next(steps)
        at = len(rows)
        rows.append([-1, 0, 0, 0, float(value or 0)])
        if feature:
            rows[at][:4] = [int(feature), float(threshold), read(), read()]
        return at

    read()
    return np.array(rows)


def fit_model(spark: SparkSession) -> PageModel:
    """Learn from the labelled layouts."""
    parsed = [PageNodes(html) for html in labelled_pages(TRAINING_PAGES)]
    pages = [(page, content_elements(page)) for page in parsed]
    names = _name_odds(pages)
    rows = [(list(map(float, x)), float(label)) for page, labels in pages
            for x, label in list(zip(page.features(names), labels))[1:] if label is not None]
    elements = spark.createDataFrame(pd.DataFrame(rows, columns=["values", "label"]), "values array<double>, label double")
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=5).fit(
        elements.coalesce(1).select(array_to_vector("values").alias("features"), "label"))
    return PageModel(names, [(w, _read_tree(t.toDebugString)) for w, t in zip(model.treeWeights, model.trees)])


def element_scores(features: np.ndarray, trees: list[tuple[float, Tree]]) -> np.ndarray:
    """Log odds of being content."""
    total = np.zeros(len(features))
    for weight, tree in trees:
        at = np.zeros(len(features), dtype=int)
        while (inner := tree[at, 0] >= 0).any():
            node = tree[at]
            value = features[np.arange(len(at)), np.maximum(node[:, 0], 0).astype(int)]
            at = np.where(inner, np.where(value <= node[:, 1], node[:, 2], node[:, 3]).astype(int), at)
        total += weight * tree[at, 4]
    return 2 * total


def decode(parents: list[int], scores: np.ndarray) -> list[bool]:
    """Elements to keep: the largest total score such that every kept element's parent is kept."""
    gains = scores.tolist()
    for k in range(len(gains) - 1, 0, -1):
        if gains[k] > 0:
            gains[parents[k]] += gains[k]
    kept = [True] * len(gains)
    for k in range(1, len(gains)):
        kept[k] = kept[parents[k]] and gains[k] > 0
    return kept


def extract_main_text(pages: DataFrame, model: PageModel, html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """The input with the main text of each page in place of its HTML.

    Null and empty pages have an empty text, and so have pages without any content. Blocks are
    lines in page order; character references are decoded. Pages are taken one by one, so
    repeated rows, null keys and empty tables need no care. Other columns stay as they are,
    but for one that already has the name of the text column.
    """
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        out: list[str] = []
        for start in range(0, len(pages), 200):
            parsed = [PageNodes(html or "") for html in pages.iloc[start:start + 200]]
            scores = element_scores(np.array([row for p in parsed for row in p.features(model.names)], dtype=float),
                                    model.trees)
            ends = np.cumsum([len(p.tags) for p in parsed])
            out += [p.text(decode(p.parents, part)) for p, part in zip(parsed, np.split(scores, ends[:-1]))]
        return pd.Series(out, dtype=object)

    others = [pages[c] for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, texts(pages[html_col]).alias(text_col))


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    extracted = extract_main_text(pages.select("page_id", "url", "html"), fit_model(spark))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
