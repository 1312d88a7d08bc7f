"""Train the page model on labelled pages and use it to extract article text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, octet_length, struct

from tallyhouse.llm.batches import sliced_udf
from tallyhouse.llm.expressions import text_or_empty, uniform
from tallyhouse.llm.pages.blocks import Node, parse_blocks
from tallyhouse.llm.pages.features import (
    Layout,
    is_link_list,
    get_node_kind,
    strip_markup_hints,
)
from tallyhouse.llm.pages.tree_model import PRIOR, Forest
from tallyhouse.llm.rows import with_struct_fields

# Pages labelled from their own markup tend to share a few layouts, so they use a stronger prior.
_PRIOR_STRENGTH = 0.02
_PRIOR_STRENGTH_IF_SELF_LABELLED = 0.2
_BLOCKS_TYPE = pa.list_(pa.struct({"text": pa.string(), "content": pa.float64()}))


@dataclass(frozen=True)
class PageModel:
    """Content extraction model with a weight per feature and parent-child transition type."""

    weights: Mapping[str, float]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add `blocks` (each text run with its `content` probability) and `text` columns.

        `text` joins the blocks with probability >= 0.5 with newlines, in document order. It is
        empty if no block qualifies, as with null or empty `html`. Pages are parsed in full,
        regardless of length, depth or malformed markup. Rows are processed independently, so
        duplicate rows get identical results and empty input gives empty output. Existing `blocks`
        and `text` columns are overwritten.
        """
        score_udf = sliced_udf(
            self.score_blocks, "array<struct<text string, content double>>"
        )
        scored = with_struct_fields(
            pages, struct(score_udf(text_or_empty("html")).alias("blocks"))
        )
        content_blocks = F.filter("blocks", lambda block: block["content"] >= 0.5)
        return scored.withColumn("text", array_join(content_blocks["text"], "\n"))

    def score_blocks(self, html_batch: pa.Array) -> pa.ListArray:
        pages = [parse_blocks(html) for html in html_batch.to_pylist()]
        weights = np.array([self.weights[name] for name in PRIOR])
        probabilities = iter(Forest(pages).marginals(weights)[0].tolist())
        blocks = [
            [(n.text, p) for n, p in zip(nodes, probabilities) if n.text]
            for nodes in pages
        ]
        return pa.array(blocks, _BLOCKS_TYPE)


def train_page_model(
    pages: DataFrame, labels: str | None = None, sample_bytes: int = 2**22
) -> PageModel:
    """Train on about `sample_bytes` of `html`, skipping pages over a quarter of that size.

    `labels` names a column containing each page's article, one block per line, or null if unknown.
    If omitted, labels are inferred for pages whose markup identifies the article. Each page is
    augmented with a copy stripped of tag and name hints, so the model generalizes to pages without
    them. If no page is labelled, the model keeps its prior weights.
    """
    page_bytes = octet_length("html")
    label_filter = col(labels).isNotNull() if labels else lit(True)
    eligible = pages.filter(label_filter & page_bytes.between(1, sample_bytes // 4))
    total_bytes = eligible.agg(F.sum(page_bytes)).first()[0] or 0
    sampled = eligible.filter(uniform(col("html")) * total_bytes < sample_bytes)
    sample_rows = sampled.groupBy("html").agg(F.max(labels or lit(None))).collect()

    trees, targets = [], []
    for html, article in sorted(sample_rows):
        nodes = parse_blocks(html)
        in_article = (
            _label_by_text(nodes, article) if labels else _label_by_markup(nodes)
        )
        if in_article is not None:
            trees += [nodes, strip_markup_hints(nodes)]
            targets += 2 * _label_elements(nodes, in_article)
    prior_strength = _PRIOR_STRENGTH if labels else _PRIOR_STRENGTH_IF_SELF_LABELLED
    weights = Forest(trees).fit(np.array(targets, bool), prior_strength)
    return PageModel(dict(zip(PRIOR, weights.tolist())))


def _label_by_text(nodes: list[Node], article: str) -> list[bool]:
    lines = set(article.split("\n"))
    return [node.text in lines for node in nodes]


def _label_by_markup(nodes: list[Node]) -> list[bool] | None:
    """Label nodes inside the article element, excluding boilerplate and link lists.

    Return None if the markup doesn't identify an article.
    """
    layout = Layout(nodes)
    if layout.article is None:
        return None
    in_article = layout.below([node.parent == layout.article for node in nodes])
    link_list_mask = [
        get_node_kind(node) == "container" and is_link_list(node) for node in nodes
    ]
    in_link_list = layout.below(
        [inside and is_list for inside, is_list in zip(in_article, link_list_mask)]
    )
    return [
        a and not (b or c)
        for a, b, c in zip(in_article, in_link_list, layout.in_furniture)
    ]


def _label_elements(nodes: list[Node], in_article: list[bool]) -> list[bool]:
    """Label article text nodes and their ancestors as content, up to the lowest common container."""
    text_counts = [
        int(bool(node.text) and inside) for node, inside in zip(nodes, in_article)
    ]
    for idx in range(len(nodes) - 1, 0, -1):
        text_counts[nodes[idx].parent] += text_counts[idx]
    containers = (
        idx for idx, node in enumerate(nodes) if get_node_kind(node) == "container"
    )
    content_root = max(idx for idx in containers if text_counts[idx] == text_counts[0])
    return [count > 0 and idx >= content_root for idx, count in enumerate(text_counts)]
