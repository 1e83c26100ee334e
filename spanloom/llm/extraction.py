"""Extracting the main text of web pages with a graphical model over the tree of each page.

A node is *on* if it is, or holds, a text of the article. Features speak for or against single texts, and the
potentials between parents and children let a text share the fate of its neighbours: a short line amid the article
stays, and a long sentence amid the menus goes.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    isnotnull,
    make_valid_utf8,
    struct,
    xxhash64,
)

from spanloom.llm.arrays import iter_text_chunks
from spanloom.llm.corpus import PassthroughFrame
from spanloom.llm.dom import Node, parse_html
from spanloom.llm.page_features import (
    PRIOR_WEIGHTS,
    NodeKind,
    extract_node_features,
    furniture,
    classify_nodes,
    extract_marked_article,
)
from spanloom.llm.sampling import sample_distinct
from spanloom.llm.tree_model import Forest, TreeModel

BLOCK_SEPARATOR = "\n\n"

# Before training, the only dependence is that content hardly ever lies in an element that is off.
PRIOR_MODEL = TreeModel(
    np.array(list(PRIOR_WEIGHTS.values())),
    np.tile([[0.0, -6.0], [-0.5, 0.0]], (len(NodeKind), 1, 1)),
)

_EXAMPLE_SCHEMA = "parents array<bigint>, kinds array<bigint>, features array<double>, is_on array<boolean>"


def _build_feature_tree(nodes: Sequence[Node], markup: bool = True) -> Forest:
    values = [
        [known.get(name, 0) for name in PRIOR_WEIGHTS]
        for known in extract_node_features(nodes, markup)
    ]
    return Forest.of_tree(
        [node.parent for node in nodes], classify_nodes(nodes), np.array(values, float)
    )


def _extract_marked_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        (
            BLOCK_SEPARATOR.join(extract_marked_article(parse_html(page.as_py())))
            or None
            for page in pages
        ),
        pa.string(),
    )


def label_by_markup(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Labelled pages for free: of a sample of `max_pages`, those whose tags declare their article, as `main_text`."""
    sample = sample_distinct(
        pages.select(make_valid_utf8("html").alias("html")), "html", max_pages
    )
    # Marked so, the function is not run a second time for the filter.
    marked_text = arrow_udf(_extract_marked_texts, "string").asNondeterministic()
    return sample.withColumn("main_text", marked_text("html")).where(
        isnotnull("main_text")
    )


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[bool]:
    """Which nodes are on. Where a block's words also stand in the furniture, the other place is meant."""
    wanted = Counter(main_text.split(BLOCK_SEPARATOR))
    is_on = [False] * len(nodes)
    for i in np.argsort(furniture(nodes), kind="stable").tolist():
        if nodes[i].text and wanted[nodes[i].text] > 0:
            wanted[nodes[i].text] -= 1
            while i >= 0 and not is_on[i]:
                is_on[i], i = True, nodes[i].parent
    return is_on


def _build_training_examples(
    max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch["page"].to_pylist()):
        nodes = parse_html(page["html"])
        if len(nodes) <= max_nodes:
            is_on = _label_nodes(nodes, page["main_text"])
            for tree in (
                _build_feature_tree(nodes, markup) for markup in (True, False)
            ):
                row = {
                    "parents": tree.parents,
                    "kinds": tree.kinds,
                    "features": tree.features.ravel(),
                    "is_on": is_on,
                }
                yield pa.RecordBatch.from_pylist([row])


def fit_extractor(
    labelled: DataFrame, max_pages: int = 300, max_nodes: int = 2000
) -> TreeModel:
    """Train on a sample of at most `max_pages` rows of `html` and `main_text`, less those of over `max_nodes` nodes.

    The main text is the page's blocks, joined by two line ends. Each page is shown twice, once with its telling tags
    and names hidden, so that the model also learns to do without them. With no labelled page it stays `UNTRAINED`.
    """
    page = struct(
        *[make_valid_utf8(name).alias(name) for name in ("html", "main_text")]
    ).alias("page")
    sample = sample_distinct(
        labelled.dropna(subset=["html", "main_text"]).select(page), "page", max_pages
    )
    examples = sample.mapInArrow(
        partial(_build_training_examples, max_nodes), _EXAMPLE_SCHEMA
    )
    table = examples.withColumn("order", xxhash64("*")).toArrow().sort_by("order")
    if not len(table):
        return PRIOR_MODEL
    columns = (
        [cell.values.to_numpy() for cell in table[name]]
        for name in ("parents", "kinds", "features")
    )
    trees = [
        Forest.of_tree(parents, kinds, flat.reshape(len(parents), -1))
        for parents, kinds, flat in zip(*columns)
    ]
    return PRIOR_MODEL.trained(
        Forest.joined(trees), np.concatenate(table["is_on"].to_pylist())
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add `text`: the blocks of the whole `html` that are more likely content than not, joined by two line ends.

    Each row is handled on its own, with no shuffle. Null, empty and textless pages give an empty text. Broken markup
    is read as far as possible, and neither length nor depth of nesting is limited.
    """

    def chunk_texts(chunk: pa.Array) -> list[str]:
        parsed = [parse_html(html) for html in chunk.to_pylist()]
        chances = iter(
            model.marginals(
                Forest.joined([_build_feature_tree(nodes) for nodes in parsed])
            ).tolist()
        )
        chosen = (
            [
                node.text
                for node, chance in zip(nodes, chances)
                if node.text and chance > 0.5
            ]
            for nodes in parsed
        )
        return list(map(BLOCK_SEPARATOR.join, chosen))

    def main_texts(html: pa.Array) -> pa.Array:
        return pa.array(
            (
                text
                for part in iter_text_chunks(html)
                for text in chunk_texts(html[part])
            ),
            pa.string(),
        )

    carrier = PassthroughFrame(pages, ["html"])
    return carrier.restore(
        carrier.rows, text=arrow_udf(main_texts, "string")(make_valid_utf8("html"))
    )
