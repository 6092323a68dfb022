"""Extract the main text of web pages using a graphical model over each page's DOM tree.

A node is content if it is the article's root element or a descendant that contains article text.
The model learns parent-child state transitions from labelled pages, so it keeps a short line inside
an article and drops a long comment next to it.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, explode, octet_length

from wardledger.llm.dom import TEXT_TAG, Node, parse_blocks
from wardledger.llm.dom_features import SubtreeStats, node_features
from wardledger.llm.executors import map_texts, prepare_executors, text_or_empty
from wardledger.llm.samples import bounded_sample
from wardledger.llm.tree_model import Trees, fit_weights

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_NODES = 300_000
# A larger page would dominate the training sample. Extraction has no such limit.
MAX_TRAINING_PAGE_BYTES = 256 << 10


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Return `html` and `main_text` for pages with exactly one `<article>` that contains prose.

    This provides weak labels for training when no manual labels exist. The main text is the
    `<article>` text, excluding link lists and elements marked as boilerplate.
    """

    def extract_article(html: str) -> str | None:
        stats = SubtreeStats(parse_blocks(html))
        prose_nodes = [
            node
            for node, n_chars in zip(stats.nodes, stats.prose, strict=True)
            if n_chars
        ]
        if sum(node.tag == "article" for node in prose_nodes) != 1:
            return None
        return "\n".join(
            node.text
            for node in prose_nodes
            if node.text and stats.in_article[node.parent]
        )

    text_col = map_texts(
        pages_df,
        "html",
        lambda htmls: list(map(extract_article, htmls.tolist())),
        "string",
    )
    return pages_df.select(
        "html", explode(array_compact(array(text_col))).alias("main_text")
    )


def train_content_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> np.ndarray:
    """Fit the model weights on pages with `html` and `main_text` (one block per line).

    Samples up to `max_pages` pages of at most `max_page_bytes` each, stopping after the page that
    brings the node count to at least `max_nodes`. Rows with a null in either column are ignored.
    Raises ValueError if the sample is empty.
    """

    @arrow_udf("parents array<int>, states array<boolean>, features array<float>")
    def build_examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        pages = list(map(parse_blocks, htmls.tolist()))
        columns = {
            "parents": (
                [[node.parent for node in nodes] for nodes in pages],
                pa.int32(),
            ),
            "states": (
                list(map(content_states, pages, main_texts.tolist())),
                pa.bool_(),
            ),
            "features": (
                [node_features(nodes).ravel() for nodes in pages],
                pa.float32(),
            ),
        }
        arrays = [
            pa.array(values, pa.list_(dtype)) for values, dtype in columns.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(columns))

    prepare_executors(labelled_df.sparkSession)
    valid_df = labelled_df.select("html", "main_text").dropna()
    valid_df = valid_df.filter(octet_length("html") <= max_page_bytes)
    sample_df = bounded_sample(valid_df, max_pages, "html", "main_text")
    examples_df = sample_df.select(
        build_examples(text_or_empty("html"), text_or_empty("main_text"))
    )
    parents, states, features = [], [], []
    for (page,) in examples_df.toLocalIterator():
        parents.append(page.parents)
        states += page.states
        features.append(
            np.array(page.features, np.float32).reshape(len(page.parents), -1)
        )
        if len(states) >= max_nodes:
            break
    if not parents:
        raise ValueError("there is no labelled page to learn from")
    return fit_weights(Trees(parents), np.vstack(features), np.array(states, np.int64))


def extract_main_text(pages_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` that are classified as content.

    Blocks are joined with newlines in document order. Null or empty HTML and pages without an
    article produce an empty string. Duplicate rows are preserved, and an existing `text` column
    is replaced. Does not trigger a shuffle.
    """
    text_col = map_texts(
        pages_df,
        "html",
        lambda htmls: extract_main_text_batch(htmls.tolist(), weights),
        "string",
    )
    return pages_df.withColumn("text", text_col)


def extract_main_text_batch(htmls: list[str], weights: np.ndarray) -> list[str]:
    """Extract each page's main text, running belief propagation on all trees in one batch."""
    pages = list(map(parse_blocks, htmls))
    trees = Trees([[node.parent for node in nodes] for nodes in pages])
    is_content = iter(
        trees.beliefs(np.vstack(list(map(node_features, pages))), weights) > 0.5
    )
    return [
        "\n".join(node.text for node in nodes if next(is_content) and node.text)
        for nodes in pages
    ]


def content_states(nodes: list[Node], main_text: str) -> list[bool]:
    """Label each node as content or not, given `main_text` with one article block per line.

    A menu may repeat a line of the article, so the article's root is located using unambiguous
    lines: those that occur no more often on the page than in the article.
    """
    line_counts = Counter(
        filter(None, (" ".join(line.split()) for line in main_text.split("\n")))
    )
    block_counts = Counter(node.text for node in nodes)
    has_article_text = [node.text in line_counts for node in nodes]
    n_unambiguous = [
        int(
            node.text in line_counts
            and block_counts[node.text] <= line_counts[node.text]
        )
        for node in nodes
    ]
    n_unambiguous = (
        n_unambiguous if any(n_unambiguous) else list(map(int, has_article_text))
    )
    for index in range(len(nodes) - 1, 0, -1):
        n_unambiguous[nodes[index].parent] += n_unambiguous[index]
        has_article_text[nodes[index].parent] |= has_article_text[index]
    article_root = max(
        index
        for index, node in enumerate(nodes)
        if n_unambiguous[index] == n_unambiguous[0] and node.tag != TEXT_TAG
    )
    states = []
    for index, node in enumerate(nodes):
        states.append(
            has_article_text[index]
            and (index == article_root or (index > 0 and states[node.parent]))
        )
    return states
