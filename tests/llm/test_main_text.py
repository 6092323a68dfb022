"""Tests for HTML parsing, tree marginals and main-text extraction on held-out pages."""

import html
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from wardledger.llm.dom import parse_blocks
from wardledger.llm.dom_features import node_features
from wardledger.llm.main_text import (
    content_states,
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from wardledger.llm.tree_model import Trees

MARKUP_FRAGMENTS = '< > </ <p> </p> <div <b> </b> <li> <svg> <!-- <![ <? <a~href=x> & &# 9 ; " x <h1>'.split()


def page(seed):
    """Return a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)

    def random_text(max_words):
        return " ".join(prose(rng.randrange(10**6), rng.randint(1, max_words)).split())

    blocks = [
        random_text(8),
        *(f"{random_text(80)} & <co>" for _ in range(rng.randint(1, 6))),
    ]
    article_parts = [f"<p>{html.escape(block)}</p>" for block in blocks[1:]]
    article_parts.insert(
        rng.randint(0, len(article_parts)),
        f'<div class="ad">{random_text(30)}</div>' * (seed % 2),
    )
    menu = "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4))
    comments = "".join(f"<div><p>{random_text(200)}</p></div>" for _ in range(seed % 5))
    return (
        f"<ul>{menu}</ul><article><h1>{blocks[0]}</h1>{''.join(article_parts)}</article>"
        f'<div id="comments">{comments}</div><footer>{random_text(20)}</footer>'
    ), "\n".join(blocks)


def build_pages_df(spark, html_pages):
    return spark.createDataFrame([(markup,) for markup in html_pages], "html string")


@pytest.fixture(scope="module")
def weights(spark):
    html_pages = [page(seed)[0] for seed in range(60)] + [None, "", "<p>no article</p>"]
    return train_content_model(
        with_conflicting_columns(label_by_markup(build_pages_df(spark, html_pages)))
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x1F600; </p>", ["a bc &lt; é😀"]),
        ("<p><b>a<br><p>b</p>c<hr>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('a<span hidden>b</span><div style="display: none"><p>c</div>d', ["ad"]),
        ("<div><button>a<svg><title>b</title></div>c <svg/>d", ["c d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table></div>d", ["a", "b", "c", "d"]),
        (
            "1 < 2 <![if x]>and<![endif]> &#" + "0" * 5000 + "65;&#" + "9" * 5000,
            ["1 < 2 and A\ufffd"],
        ),
    ],
    ids=range(7),
)
def test_parse_blocks_handles_malformed_and_hidden_markup(markup, blocks):
    assert [node.text for node in parse_blocks(markup) if node.text] == blocks


def test_elements_with_omitted_end_tags_parse_as_siblings():
    nodes = parse_blocks("<ul><li><p>a<li>b</ul><p>c<p>d")
    assert [nodes[node.parent].tag for node in nodes if node.tag in ("li", "p")] == (
        ["ul", "li", "ul", "body", "body"]
    )


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=300, deadline=None)
def test_arbitrary_markup_parses_to_tree_with_finite_features(markup):
    nodes = parse_blocks(markup.replace("~", " "))
    assert all(node.parent < index for index, node in enumerate(nodes))
    assert np.isfinite(node_features(nodes)).all()


def test_message_passing_marginals_match_brute_force():
    trees = Trees([[-1, 0, 0, 1, 1, 3], [-1], [-1, 0]])
    potentials = np.random.default_rng(0).normal(0, 2, (9, 2, 2))
    expected = np.zeros_like(potentials)
    for states in product((0, 1), repeat=9):
        indices = np.arange(9), np.append(states, 0)[trees.parents], np.array(states)
        expected[indices] += np.exp(potentials[indices].sum())
    assert np.allclose(trees.marginals(potentials), expected / expected[0].sum())


def test_content_states_handles_title_in_nav_and_many_duplicate_lines():
    nodes = parse_blocks(
        f"<nav>Title</nav><div><h1>Title</h1>{'<p>again' * 30_000}</div><p>end"
    )
    states = content_states(nodes, "Title" + "\nagain" * 30_000)
    assert states == [False] * 3 + [True] * 60_003 + [False] * 2


def test_held_out_pages_are_extracted_exactly(spark, weights):
    html_pages, expected_texts = zip(*map(page, range(100, 160)), strict=True)
    assert (
        tuple(
            row.text
            for row in extract_main_text(
                build_pages_df(spark, html_pages), weights
            ).collect()
        )
        == expected_texts
    )


def test_extraction_handles_edge_case_pages(spark, weights):
    lines = [f"Line {number} of a very long article." for number in range(20_000)]
    long_page = f"<article><h1>Title</h1><p>{'<p>'.join(lines)}</article>"
    html_pages = [
        None,
        "",
        "<nav>menu</nav>",
        "<div>" * 5000,
        page(1)[0],
        page(1)[0],
        long_page,
    ]
    pages_df = with_conflicting_columns(build_pages_df(spark, html_pages)).selectExpr(
        "*", "1 AS text"
    )
    assert [row.text for row in extract_main_text(pages_df, weights).collect()] == (
        [""] * 4 + [page(1)[1]] * 2 + ["\n".join(["Title", *lines])]
    )


def test_empty_input_extracts_no_rows_and_fails_training(spark, weights):
    assert extract_main_text(build_pages_df(spark, []), weights).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(label_by_markup(build_pages_df(spark, [])))
