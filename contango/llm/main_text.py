"""Main text of web pages: a probabilistic model over the tree of blocks tells articles from all around them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contango.llm.labelled_pages import labelled_pages
from contango.llm.page_tree import FEATURE, Forest, levels, read_pages

# Pages read at a time.
BLOCK = 64
STEPS, RATE, PENALTY = 400, 0.1, 0.1


class Model(NamedTuple):
    weight: np.ndarray  # of each feature, for main text
    link: np.ndarray  # [kind of child, parent, child]: log probability of a child's label given its parent's


def _log_sum(a: np.ndarray) -> np.ndarray:
    """Sums the last axis, of two log values."""
    return np.logaddexp(a[..., 0], a[..., 1])


def marginals(forest: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each block is main text, and the expected number of links of each kind and pair of labels.

    Sum-product message passing: messages go up from the leaves, then down from
    the first block of every page, one depth at a time for all pages together.
    Every tree is covered exactly.
    """
    n = len(forest.parent)
    belief = np.zeros((n, 2))
    belief[:, 1] = np.bincount(forest.node, model.weight[forest.feature], n)
    up = np.zeros((n, 2))
    depths = levels(forest.depth)
    for level in reversed(depths[1:]):
        up[level] = _log_sum(model.link[forest.holds_text[level]] + belief[level][:, None, :])
        up[level] -= up[level].max(axis=1, keepdims=True)
        np.add.at(belief, forest.parent[level], up[level])
    pairs = np.zeros((2, 2, 2))
    total = belief.copy()
    for level in depths[1:]:
        kind = forest.holds_text[level]
        above = total[forest.parent[level]] - up[level]
        joint = above[:, :, None] + model.link[kind]
        total[level] += _log_sum(joint.transpose(0, 2, 1))
        total[level] -= total[level].max(axis=1, keepdims=True)
        joint += belief[level][:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        np.add.at(pairs, kind, joint / joint.sum(axis=(1, 2), keepdims=True))
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), pairs


def _labels(forest: Forest) -> np.ndarray:
    """The marks, passed down to all blocks below."""
    label = np.maximum(forest.mark, 0)
    for level in levels(forest.depth)[1:]:
        label[level] = np.where(forest.mark[level] < 0, label[forest.parent[level]], forest.mark[level])
    return label


def train(pages: list[str]) -> Model:
    """Fits weights to pages with marked tags, by following the gradient of their likelihood.

    The gradient is the difference between the features seen with the true
    labels and those that the marginals lead to expect.
    """
    forest = read_pages(pages)
    label = _labels(forest)
    seen = np.zeros((2, 2, 2))
    child = np.flatnonzero(forest.parent >= 0)
    np.add.at(seen, (forest.holds_text[child], label[forest.parent[child]], label[child]), 1)
    size = len(FEATURE)

    def model(at: np.ndarray) -> Model:
        link = at[size:].reshape(2, 2, 2)
        return Model(at[:size], link - _log_sum(link)[..., None])

    at, speed, scale = (np.zeros(size + 8) for _ in range(3))
    for step in range(1, STEPS + 1):
        p, pairs = marginals(forest, model(at))
        links = seen - pairs
        links -= np.exp(model(at).link) * links.sum(axis=2, keepdims=True)
        slope = np.r_[np.bincount(forest.feature, (label - p)[forest.node], size), links.ravel()] - PENALTY * at
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        at = at + RATE * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return model(at)


@lru_cache(1)
def default_model() -> Model:
    return train(labelled_pages())


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """The texts of the blocks that are more likely main text than not, in page order with a blank line between."""
    forest = read_pages(pages)
    p, _ = marginals(forest, model)
    return ["\n\n".join(text for block, text in texts if p[block] >= 0.5) for texts in forest.pages]


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """`(page_id, url, text)` of every row of `(page_id, url, html)`, from the whole page.

    Pages without main text, null and empty ones included, get an empty text;
    repeated rows stay. The default model learns from a fixed list of made-up
    pages within a few seconds; it is a hundred numbers.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tuple(model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                part = b.slice(at, BLOCK)
                text = main_texts(part.column("html").to_pylist(), model)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(text, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        pages["html"].cast("string").alias("html")).mapInArrow(run, "page_id long, url string, text string")
