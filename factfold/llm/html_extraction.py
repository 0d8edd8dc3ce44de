"""Main-text extraction from web pages using a tree-structured graphical model over the DOM.

Each node is classified as article content, boilerplate (``CLUTTER``), or a wrapper around the
article. Parent and child labels are inferred jointly, so a short line among article paragraphs is
kept, while a long paragraph in a comment section is dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from factfold.llm.execution import Columns, batch_to_columns, map_texts
from factfold.llm.html_layouts import generate_labelled_layouts
from factfold.llm.html_tree import (
    ARTICLE,
    CUES,
    N_KINDS,
    TEXT,
    TITLE,
    Forest,
    parse_pages,
)
from factfold.llm.rows import sanitize_text
from factfold.llm.tree_model import ROOT_STATE, TreeModel, Trees

WRAPPER, CONTENT, CLUTTER = ROOT_STATE, 1, 2
# Upper bound on the cardinality of any feature.
_FEATURE_VALUES = 4 * max(N_KINDS, len(CUES))


@dataclass(frozen=True)
class ContentModel:
    """Classifies a page's text blocks as article content or boilerplate."""

    model: TreeModel

    @classmethod
    def fit(cls, labelled_pages: DataFrame, max_pages: int = 1_000) -> Self:
        """Train on up to ``max_pages`` rows of ``html`` labelled with their main ``text``."""
        pages = labelled_pages.select(
            sanitize_text("html"), sanitize_text("text")
        ).toDF("html", "text")
        return cls.from_examples(
            pages.orderBy(xxhash64("html", "text")).take(max_pages)
        )

    @classmethod
    def from_examples(cls, pages: Sequence[tuple[str, str]]) -> Self:
        """Train on in-memory ``(html, main_text)`` pairs."""
        if not pages:
            raise ValueError("there are no labelled pages to learn from")
        forest = parse_pages(html for html, _ in pages)
        trees = Trees(forest.parents, forest.depths)
        features = _extract_features(forest, trees)
        states = _label_node_states(
            forest, trees, [set(text.split("\n")) - {""} for _, text in pages]
        )
        return cls(
            TreeModel.fit(
                trees, features, states, (features.shape[1] * _FEATURE_VALUES, 3)
            )
        )

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return each page's main text, keeping blocks with a content probability above 0.5."""
        forest = parse_pages(pages)
        trees = Trees(forest.parents, forest.depths)
        content_probs = self.model.marginals(trees, _extract_features(forest, trees))[
            :, CONTENT
        ]
        content_nodes = np.flatnonzero((forest.kinds == TEXT) & (content_probs > 0.5))
        blocks = [[] for _ in pages]
        for node, page in zip(
            content_nodes.tolist(), forest.pages[content_nodes].tolist()
        ):
            blocks[page].append(forest.texts[node])
        return list(map("\n".join, blocks))


@cache
def default_model() -> ContentModel:
    """Return a model trained on the synthetic pages from ``html_layouts``."""
    return ContentModel.from_examples(generate_labelled_layouts(500))


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, including the headline.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order; ``<br>`` ends a block. Pages that are null,
    empty or have no article produce an empty string. Malformed HTML never raises an error.
    """
    model = model or default_model()

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return batch_to_columns(batch) | {
            "text": model.main_texts(batch["html"].to_pylist())
        }

    pages = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    return map_texts(
        pages, extract_batch, "page_id bigint, url string, text string", text="html"
    )


def _extract_features(forest: Forest, trees: Trees) -> np.ndarray:
    """Return a matrix of categorical feature indices with one row per node."""
    page_indices = forest.pages
    is_text = forest.kinds == TEXT
    roots = trees.roots[page_indices]
    parents = np.where(forest.parents < 0, roots, forest.parents)
    total_chars = trees.subtree_sums(
        np.fromiter(map(len, forest.texts), int, len(page_indices))
    )
    non_link_chars = total_chars - trees.subtree_sums(forest.link_chars)
    page_share_bin = np.digitize(
        non_link_chars / np.maximum(non_link_chars[roots], 1),
        [0.03, 0.15, 0.4, 0.7, 0.95],
    )
    parent_share_bin = np.digitize(
        non_link_chars / np.maximum(non_link_chars[parents], 1), [0.2, 0.5, 0.999]
    )

    def encode_relative_position(kind: int) -> np.ndarray:
        """Encode each node's position relative to the ``kind`` elements on its page.

        0: the page has none; 1: the node's subtree has one; 2: it precedes all; 3: it follows one.
        """
        is_kind = forest.kinds == kind
        subtree_count = trees.subtree_sums(is_kind)
        running_count = np.cumsum(is_kind)
        return np.select(
            [
                subtree_count[roots] == 0,
                subtree_count > 0,
                running_count == running_count[roots],
            ],
            [0, 1, 2],
            3,
        )

    title_pos = encode_relative_position(TITLE)
    article_pos = encode_relative_position(ARTICLE)
    has_landmark = (title_pos == 1) | ((article_pos == 1) & (forest.kinds != ARTICLE))
    columns = [
        2 * forest.kinds + has_landmark,
        2 * forest.cues + has_landmark,
        2 * forest.named_content + (forest.cues > 0),
        2
        * np.digitize(
            1 - non_link_chars / np.maximum(total_chars, 1), [0.01, 0.3, 0.6, 0.9]
        )
        + is_text,
        2 * np.digitize(total_chars, [1, 20, 60, 150, 400, 1_200]) + is_text,
        np.digitize(trees.subtree_sums(is_text), [1, 2, 3, 6]),
        2 * page_share_bin + is_text,
        2 * parent_share_bin + is_text,
        2 * title_pos + is_text,
        2 * article_pos + is_text,
        2 * forest.kinds[parents] + is_text,
    ]
    return np.column_stack(columns) + _FEATURE_VALUES * np.arange(len(columns))


def _label_node_states(
    forest: Forest, trees: Trees, articles: Sequence[set[str]]
) -> np.ndarray:
    """Return the training label of each node.

    ``CONTENT`` covers the paths from the lowest element containing the whole article down to the
    article's text blocks.
    """
    page_indices = forest.pages
    is_content = np.array(
        [text in articles[page] for text, page in zip(forest.texts, page_indices)]
    )
    content_counts = trees.subtree_sums(is_content)
    has_full_article = (
        (content_counts > 0)
        & (content_counts == content_counts[trees.roots[page_indices]])
        & (forest.kinds != TEXT)
    )
    states = np.where(content_counts > 0, CONTENT, CLUTTER)
    states[forest.parents[has_full_article & (forest.parents >= 0)]] = WRAPPER
    states[trees.roots[content_counts[trees.roots] == 0]] = WRAPPER
    return states
