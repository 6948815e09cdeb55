"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

All pages from a host are merged into one tree whose nodes are positions in the site's layout. A
node is important if it varies across pages, either in presentation (high entropy of its child
arrangements) or in content (low entropy of its texts across the site's pages). Subtrees that repeat
across a site are treated as template boilerplate and pruned from each page.

The tree is a DataFrame with one row per node, built by aggregation, so no task has to load an
entire host. Pages with the same layout share one classification result.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from junctionflow.distributed.joins import salted_join
from junctionflow.llm.html_outline import Outline, Role
from junctionflow.llm.joins import is_broadcastable
from junctionflow.llm.runtime import (
    Batches,
    chunk_batches,
    map_batches,
    stored,
    to_utf8_bytes,
)

# Descendants' share of a node's importance is this factor raised to the node's number of styles.
_ATTENUATION = 0.9
# Content that exceeds this share of a page's important text overrides the labels in its markup.
_DOMINANCE_THRESHOLD = 0.75
_STYLE, _CONTENT = 0, 1
_DIGITS = re.compile("[0-9]+")
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_OBSERVATION_SCHEMA = (
    "site long, layout long, elements array<struct<node: long, parent: long, role: long>>, "
    "features array<struct<node: long, kind: long, feature: long, size: long, linked: long, "
    "times: long>>"
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and main `text`, with blocks joined by \\n in document order.

    A subtree is pruned if nothing in it reaches `threshold` times the importance of the page's main
    content. Entropy alone misses rotating ads and gives no signal for single-page hosts, so link
    text and subtrees labelled as navigation, forms, ads and so on get zero importance. All
    remaining text is kept, unless at least a quarter of it is marked up as articles, in which case
    the main text comes from the smallest subtree that contains all of them.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML yields empty text. Pages without a URL are grouped as one host. Duplicate rows and
    null ids are preserved, and other columns are ignored.
    """
    host = F.lower(
        F.regexp_extract(F.coalesce(url_column, F.lit("")), _HOST_PATTERN, 1)
    )
    rows = pages.select(
        F.struct(id_column, url_column).alias("page"),
        F.xxhash64(host).alias("site"),
        to_utf8_bytes(html_column).alias("html"),
    )
    observations = stored(
        map_batches(
            rows.select("site", "html"), _extract_observations, _OBSERVATION_SCHEMA
        )
    )
    keep_masks = stored(
        _classify_elements(
            observations, stored(_build_style_tree(observations)), threshold
        )
    )

    page_type = rows.schema["page"].dataType.simpleString()
    parsed = map_batches(
        rows,
        _parse_pages,
        f"page {page_type}, layout long, blocks array<struct<element: long, text: string>>",
    )
    if is_broadcastable(keep_masks, F.size("kept") + 32):
        joined = parsed.join(F.broadcast(keep_masks), "layout")
    else:
        joined = salted_join(parsed, keep_masks, ["layout"], "page")
    blocks = F.filter(
        "blocks", lambda block: F.get("kept", block["element"].cast("int"))
    )
    return joined.select("page.*", F.array_join(blocks["text"], "\n").alias("text"))


def _build_style_tree(observations: DataFrame) -> DataFrame:
    """Compute each node's style count, `presentation` and `content` importance, and mean `size`."""
    frequency = F.col("times")
    features = (
        observations.select("site", F.inline("features"))
        .groupBy("site", "node", "kind", "feature")
        .agg(
            F.sum(frequency).alias("times"),
            F.sum(frequency * F.log(frequency)).alias("bunching"),
            F.max("size").alias("size"),
            F.max("linked").alias("linked"),
        )
    )

    def sum_for_kind(kind: int, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    # Entropy of a text across pages, in nats: 0 if it is on one page, log m if uniform over m.
    text_entropy = F.log(frequency) - F.col("bunching") / frequency
    non_link_chars = F.col("size") - F.col("linked")
    nodes = stored(
        features.groupBy("site", "node").agg(
            sum_for_kind(_STYLE, frequency).alias("pages"),
            sum_for_kind(_STYLE, F.lit(1)).alias("styles"),
            sum_for_kind(_STYLE, frequency * F.log(frequency)).alias("bunching"),
            sum_for_kind(_CONTENT, frequency * F.col("size")).alias("characters"),
            (
                sum_for_kind(_CONTENT, non_link_chars)
                / sum_for_kind(_CONTENT, F.col("size"))
            ).alias("unlinked"),
            (
                sum_for_kind(_CONTENT, non_link_chars * text_entropy)
                / sum_for_kind(_CONTENT, F.col("size"))
            ).alias("spread"),
        )
    )
    sites = nodes.filter("node = site").select(
        "site", F.log("pages").alias("most_entropy")
    )

    def normalize(entropy: Column) -> Column:
        return F.coalesce(
            F.round(F.try_divide(entropy, F.col("most_entropy")), 9), F.lit(0.0)
        )

    return salted_join(nodes, sites, ["site"], "node").select(
        "node",
        "styles",
        normalize(F.log("pages") - F.col("bunching") / F.col("pages")).alias(
            "presentation"
        ),
        F.greatest(F.col("unlinked") - normalize(F.col("spread")), F.lit(0.0)).alias(
            "content"
        ),
        F.coalesce(F.col("characters") / F.col("pages"), F.lit(0.0)).alias("size"),
    )


def _classify_elements(
    observations: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return a `kept` mask for each layout, marking the elements whose text is retained."""
    exploded = observations.select(
        "layout", F.posexplode("elements").alias("place", "element")
    )
    elements = stored(exploded.select("layout", "place", "element.*").distinct())
    scored = salted_join(elements, tree, ["node"], "layout")
    node = F.struct(
        "place", "parent", "role", "styles", "presentation", "content", "size"
    )
    layouts = scored.groupBy("layout").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )
    classify = partial(_classify_layout_batches, threshold=threshold)
    return map_batches(layouts, classify, "layout long, kept array<boolean>")


def _iter_outlines(batch: pa.RecordBatch) -> Iterator[tuple[int, Outline]]:
    """Yield the layout hash and outline of each page."""
    for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
        outline = Outline(html.decode(errors="replace"), site)
        yield _hash(
            str([(element.key, int(element.role)) for element in outline.elements])
        ), outline


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1


def _extract_observations(batches: Batches) -> Batches:
    """Extract each page's elements and their style and text features for the site style tree."""

    def to_list_array(values: list, *field_names: str) -> pa.Array:
        return pa.array(
            values, pa.list_(pa.struct(dict.fromkeys(field_names, pa.int64())))
        )

    for batch in chunk_batches(batches, "html"):
        layouts, elements, features = [], [], []
        for layout, outline in _iter_outlines(batch):
            layouts.append(layout)
            elements.append(
                [
                    (element.key, element.parent, element.role)
                    for element in outline.elements
                ]
            )
            features.append(
                [
                    (*feature, count)
                    for feature, count in Counter(_extract_features(outline)).items()
                ]
            )
        yield pa.record_batch(
            {
                "site": batch["site"],
                "layout": layouts,
                "elements": to_list_array(elements, "node", "parent", "role"),
                "features": to_list_array(
                    features, "node", "kind", "feature", "size", "linked", "times"
                ),
            }
        )


def _extract_features(outline: Outline) -> Iterator[tuple[int, ...]]:
    for element in outline.elements:
        style = [(label, len(siblings)) for label, siblings in element.children.items()]
        yield element.key, _STYLE, _hash(str(style)), 0, 0
    for block in outline.blocks:
        text_hash = _hash(_DIGITS.sub("0", block.text))
        yield outline.elements[block.element].key, _CONTENT, text_hash, len(
            block.text
        ), block.linked


def _parse_pages(batches: Batches) -> Batches:
    blocks_type = pa.list_(pa.struct({"element": pa.int64(), "text": pa.string()}))
    for batch in chunk_batches(batches, "html"):
        layouts, outlines = zip(*_iter_outlines(batch))
        blocks = [
            [(block.element, block.text) for block in outline.blocks]
            for outline in outlines
        ]
        columns = [batch["page"], pa.array(layouts), pa.array(blocks, blocks_type)]
        yield pa.record_batch(columns, ["page", "layout", "blocks"])


def _classify_layout_batches(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        keep_masks = [
            _Layout(nodes.as_py()).kept(threshold) for nodes in batch["nodes"]
        ]
        yield pa.record_batch({"layout": batch["layout"], "kept": keep_masks})


class _Layout:
    """The style tree nodes of a single layout, ordered with parents before children."""

    def __init__(self, nodes: list[dict]):
        self._nodes = nodes
        self._children: list[list[int]] = [[] for _ in nodes]
        for i, node in enumerate(nodes[1:], 1):
            self._children[node["parent"]].append(i)

    def kept(self, threshold: float) -> list[bool]:
        is_boilerplate = self._within(self._furniture())
        sizes = [
            0 if excluded else node["size"]
            for node, excluded in zip(self._nodes, is_boilerplate)
        ]
        # Break ties by text length when a site's pages are identical and all have zero importance.
        weights = [
            size * (node["content"] + 0.01) for node, size in zip(self._nodes, sizes)
        ]
        main_index = max(range(len(sizes)), key=weights.__getitem__)

        is_important = self._important(
            sizes, threshold * self._nodes[main_index]["content"]
        )
        is_important[main_index] = not is_boilerplate[main_index]
        main_root = self._main_branch(
            [weight * keep for weight, keep in zip(weights, is_important)]
        )
        return [
            keep and inside
            for keep, inside in zip(is_important, self._within({main_root}))
        ]

    def _furniture(self) -> set[int]:
        """Return the roots of subtrees labelled as boilerplate, except main content wrappers."""
        content_weights = self._totals(
            [node["size"] * node["content"] for node in self._nodes]
        )
        article_counts = self._totals(
            [node["role"] == Role.ARTICLE for node in self._nodes]
        )
        boilerplate_counts = self._totals(
            [node["role"] == Role.FURNITURE for node in self._nodes]
        )

        def wraps_main_content(i: int) -> bool:
            if article_counts[0]:
                return (
                    article_counts[i] == article_counts[0]
                    and content_weights[i] > _DOMINANCE_THRESHOLD * content_weights[0]
                )
            return (
                boilerplate_counts[i] > 1
                and content_weights[i] == content_weights[0] > 0
            )

        candidates = [
            i for i, node in enumerate(self._nodes) if node["role"] == Role.FURNITURE
        ]
        return {i for i in candidates if not wraps_main_content(i)}

    def _important(self, sizes: list[float], min_importance: float) -> list[bool]:
        """Flag nodes that have direct text and a composite importance of at least `min_importance`.

        Composite importance combines a node's presentation importance with the length-weighted
        importance of its contents. Paragraphs in an article score at least as high as the article.
        """
        subtree_sizes = self._totals(sizes)
        composite = [0.0] * len(sizes)
        for i, node in reversed(list(enumerate(self._nodes))):
            if subtree_sizes[i]:
                children_score = sum(
                    subtree_sizes[child] * composite[child]
                    for child in self._children[i]
                )
                attenuation = _ATTENUATION ** node["styles"] if self._children[i] else 1
                content = (sizes[i] * node["content"] + children_score) / subtree_sizes[
                    i
                ]
                composite[i] = (1 - attenuation) * node[
                    "presentation"
                ] + attenuation * content

        in_article = [False] * len(sizes)
        for i, node in enumerate(self._nodes):
            in_article[i] = node["role"] == Role.ARTICLE
            if node["role"] == Role.PARAGRAPH and in_article[node["parent"]]:
                in_article[i], composite[i] = True, max(
                    composite[i], composite[node["parent"]]
                )
        return [
            size > 0 and importance >= min_importance
            for size, importance in zip(sizes, composite)
        ]

    def _main_branch(self, weights: list[float]) -> int:
        """Return the lowest common ancestor of all articles, falling back to the page root."""
        roles = [node["role"] for node in self._nodes]
        is_article = self._within(
            {i for i, role in enumerate(roles) if role == Role.ARTICLE}
        )
        article_weights = self._totals(
            [weight * inside for weight, inside in zip(weights, is_article)]
        )
        if article_weights[0] < (1 - _DOMINANCE_THRESHOLD) * sum(weights):
            return 0
        i = 0
        while roles[i] != Role.ARTICLE:
            children_with_articles = [
                child for child in self._children[i] if article_weights[child]
            ]
            if len(children_with_articles) != 1:
                break
            i = children_with_articles[0]
        return i

    def _totals(self, values: list) -> list[float]:
        """Return the sum of `values` over each node's subtree, including the node itself."""
        totals = list(values)
        for i in range(len(totals) - 1, 0, -1):
            totals[self._nodes[i]["parent"]] += totals[i]
        return totals

    def _within(self, roots: set[int]) -> list[bool]:
        in_subtree = [0 in roots]
        for i, node in enumerate(self._nodes[1:], 1):
            in_subtree.append(i in roots or in_subtree[node["parent"]])
        return in_subtree
