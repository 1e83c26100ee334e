"""Tests for main text extraction from web pages. Hand-built pages, reader comments and malformed HTML are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm.corpus import read_corpus_table
from spanloom.llm.dom import parse_html
from spanloom.llm.extraction import (
    PRIOR_MODEL,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from spanloom.llm.queries import main_texts
from spanloom.llm.tree_model import Forest, TreeModel
from tests.builders import make_df
from tests.llm.builders import (
    LONG,
    collect_checking_passthrough,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

MENU = "<ul>" + '<li><a href="/x">Section</a>' * 5 + "</ul>"

# {title} and {body} are the article; {short} and {long} are boilerplate text.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        <p>{short}</p></header>{body}<aside><p>{long}</p></aside><footer>{short}</footer></article>
        <section id="comments"><h2>Replies</h2><article><p>{long}</p></article></section></main><form><p>{short}</p>
        <input></form><footer>{short}</footer>""",
    "classes": """<div class="cookie-banner"><p>{long}</p></div><div class="page has-sidebar">
        <div class="topMenu">{menu}</div><div class="post"><h1>{title}</h1>
        <div class="entry-content">{body}<div class="ad">{short}</div></div></div><div class="sidebar"><p>{long}</p>
        </div><div class="comment"><div class="content"><p>{long}</p></div></div></div>""",
    "nameless": """<div class="k3x9">{menu}</div><div class="q7w1">We use cookies. {short}</div><div class="z2p8">
        <div class="m4n6"><h1>{title}</h1>{body}</div><div class="r5t0"><h3>More</h3>{menu}</div><div class="c8v2">
        <div><b>Sam</b><p>{long}</p></div><div><b>Kim</b><p>{short}</p></div></div></div><div>© {short}</div>""",
    "table": """<table><tr><td colspan=2>{short}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>© {short}</table>""",
    "flat": """<div>{menu}</div><div>{short}</div><h1>{title}</h1>{body}<div>{menu}</div><div>© {short}</div>""",
    "in a form": """<form id="all"><div id="nav">{menu}</div><div id="content"><h1>{title}</h1>{body}</div></form>""",
    "split": """<div class="a1b2">{menu}</div><div class="c3d4"><div class="e5f6"><h1>{title}</h1></div>
        <div class="g7h8">{body}</div></div><div class="i9j0"><h3>About</h3><p>{long}</p></div><div class="k1l2">
        <p>{short}</p></div>""",
    "wrapped": """<div id="top">{menu}</div><div id="main"><div class="x1y"><h1>{title}</h1>{body}</div>
        <div class="x2y"><p>{short}</p>{menu}</div><div class="x3y"><h3>3 replies</h3><div><a href="/u">Sam</a>
        <p>{long}</p></div></div></div>""",
    "teasers": """<main><article><h1>{title}</h1>{body}<section><article><b>Sam</b><p>{long}</p></article></section>
        </article><section><article><h3>Elsewhere</h3><p>{long}</p></article></section></main>""",
    "site name": """<div><h1>Site name</h1>{menu}</div><div><div><h2>{title}</h2>{body}</div><div>
        <p>{short}</p>{menu}</div></div><div><p>{short}</p></div>""",
    "blog": """<main><article class="post tag-social author-sam"><header class="entry-header"><h1>{title}</h1>
        <div>{short}</div></header><div class="entry-content">{body}</div><div id="thread"><p>{long}</p></div>
        </article><ol><li class="comment"><article><p>{long}</p><p>{long}</p></article></ol></main>""",
}

HTML_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <? <!-- --> & &# &#x 9999999999 ; p li td a script h1 = ' x".split(),
]

# (opening, closing) markup for each paragraph style.
PARAGRAPH_DELIMITERS = [("<p>", "</p>"), ("<div>", "</div>"), ("", "<br> <br>")]


def _make_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title = make_prose(6, (seed, "title"))[:-1]
    paragraph_template = "{}".join(rng.choice(PARAGRAPH_DELIMITERS))
    blocks = [
        (paragraph_template, make_prose(rng.choice([2, 15, 60]), (seed, n)))
        for n in range(rng.randint(1, 6))
    ]
    optional_blocks = [
        ("<h2>{}</h2>", "A heading"),
        ("<ul><li>{}</ul>", "An item"),
        ("<blockquote>{}</blockquote>", "A quote."),
    ]
    blocks = [
        *blocks,
        *rng.sample(optional_blocks, rng.randint(0, 3)),
        (paragraph_template, make_prose(30, seed)),
    ]
    blocks_with_links = (
        markup.format(text.replace(" ", ' <a href="/y"></a>', 1))
        for markup, text in blocks
    )
    boilerplate = {
        "menu": MENU,
        "short": make_prose(8, -seed),
        "long": make_prose(45, (seed, "long")),
    }
    html = LAYOUTS[layout].format(
        title=title, body="".join(blocks_with_links), **boilerplate
    )
    return html, "\n\n".join([title, *(text for _, text in blocks)])


def _make_pages_df(spark, rows):
    return make_df(spark, "html string, main_text string", rows)


def _extract_node_texts(html: str) -> list[str]:
    return [node.text for node in parse_html(html) if node.text]


def test_parser_decodes_entities_and_collapses_whitespace():
    html = """<title>no</title><script>if (a<b) x = "</p>"</script><p>Fish &amp;\n\t chips&#33;<br>Un<b>bro</b>ken
        <p hidden>no<p>caf&eacute; &lt;p&gt;<span style="display: none">no</span><!-- no -->
        <div>a<ul><li>b<li>c</ul>d"""
    assert _extract_node_texts(html) == [
        "Fish & chips! Unbroken",
        "café <p>",
        "a",
        "b",
        "c",
        "d",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_tolerates_malformed_markup(fragments):
    nodes = parse_html("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 0, 1, 1, 3, 2, 0]
    tree = Forest.of_tree(parents, rng.integers(2, size=8), rng.normal(size=(8, 3)))
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    states = np.array(list(itertools.product((0, 1), repeat=8)))
    edge_scores = sum(
        model.potentials[tree.kinds[i], states[:, parents[i]], states[:, i]]
        for i in range(1, 8)
    )
    scores = np.exp(states @ tree.features @ model.weights + edge_scores)
    assert np.allclose(
        model.marginals(Forest.joined([tree, tree])),
        np.tile(scores @ states / scores.sum(), 2),
    )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_extractor(
        label_by_markup(read_corpus_table(spark, str(data_dir / "sf0.01"), "pages"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, model, layout):
    extracted = extract_main_text(
        _make_pages_df(spark, [_make_page(layout, seed) for seed in range(1, 41)]),
        model,
    ).collect()
    assert [row.text for row in extracted] == [row.main_text for row in extracted]


def test_training_labels_override_prior_model(spark):
    def make_pages_with_title_unlabelled(seeds: range):
        pages = [_make_page(layout, seed) for layout in LAYOUTS for seed in seeds]
        return _make_pages_df(
            spark, [(html, text.partition("\n\n")[2]) for html, text in pages]
        )

    holdout_df = make_pages_with_title_unlabelled(range(50, 60))
    assert (
        extract_main_text(holdout_df, PRIOR_MODEL).where("text = main_text").isEmpty()
    )
    trained_model = fit_extractor(make_pages_with_title_unlabelled(range(1, 40)))
    assert (
        extract_main_text(holdout_df, trained_model).where("text = main_text").count()
        >= 0.95 * holdout_df.count()
    )


def test_handles_edge_case_rows(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        ("Just a sentence without any markup.", "Just a sentence without any markup."),
        ("<div>" * 20_000 + "<p>Deep down.", "Deep down."),
        (f"<article><p>No such &#{'9' * 5000};.</p></article>", "No such \ufffd."),
        ("<article><p>" + LONG.replace("\n", "<p>"), LONG.replace("\n", "\n\n")),
    ] * 2
    pages = with_clashing_columns(_make_pages_df(spark, cases), "text")
    assert_rows(
        collect_checking_passthrough(extract_main_text(pages, model), "html", "text"),
        cases,
    )


def test_handles_empty_inputs(spark):
    assert (
        fit_extractor(label_by_markup(_make_pages_df(spark, [(None, None)])))
        is PRIOR_MODEL
    )
    assert extract_main_text(_make_pages_df(spark, []), PRIOR_MODEL).isEmpty()


def test_sample_page_text_matches_article_element(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    pages = read_corpus_table(spark, corpus_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            "\n\n".join(_extract_node_texts(page.html.split("article>")[1][:-2])),
        )
        for page in pages
    ]
    assert_rows(main_texts(spark, corpus_dir).select("page_id", "text"), expected)
