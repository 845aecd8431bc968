"""All hand-written HTML in these tests, including the malformed pages, is synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm import queries
from lauter.llm.extraction import PRIOR_MODEL, extract_articles, fit_extractor
from lauter.llm.page_features import node_features
from lauter.llm.page_tree import parse_page
from lauter.llm.tree_model import TreeModel, stack_trees
from lauter.sources.inputs import read_input
from tests.llm.samples import generate_text, read_sample_rows, create_partitioned_df
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
PARTS = {
    "title": "A title",
    "one": generate_text(1, 60),
    "two": generate_text(2, 40),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>",
    "note": generate_text(3, 9),
    "talk": "".join(f"<div><p>{generate_text(n, 80)}</p></div>" for n in range(10, 30)),
}
FRAGMENTS = [*"<>/![]-&#;'\" =x", "<p", "</p>", "<td>", "<a href", "9" * 5_000]
STORY = "<h1>{title}</h1><p>{one}</p><p>{two}</p>"
LAYOUTS = {
    "landmarks": "<header><h1>Site</h1>{menu}</header><main><article>{story}</article>"
    "<aside>{talk}</aside></main><footer>{note}</footer>",
    "furniture in the article": '<article><h1>{title}</h1><div class="share-bar">{note}</div>'
    '<p>{one}<span class="ad">{note}</span><p>{two}<form><label>{note}</label></form>'
    '<section id="comments"><article>{talk}</article></section></article>',
    "classes": '<div class="page has-sidebar"><div id="cookieNotice">{note}</div><div class="post">'
    '{story}</div><div class="comment-list">{talk}</div><div class="footer">{note}</div></div>',
    "classes on the furniture only": '<div class="nav">{menu}</div><div>{story}</div>'
    '<div class="comments">{talk}</div>',
    "no names": '<div class="x1">{menu}</div><div class="x2"><div class="x3">{story}</div>'
    '<div class="x4"><h3>More</h3>{menu}</div></div><div class="x5"><p>{note}</p></div>',
    "a table": "<table><tr><td>{menu}<td>{title}<br><br>{one}<br>{two}<tr><td>{note}</table>",
    "sections": "<div>{menu}</div><div><h1>{title}</h1><section><p>{one}</p></section>"
    "<section><p>{two}</p></section></div><div>{note}</div>",
    "containers as paragraphs": "<div>{menu}</div><div><h1>{title}</h1><div>{one}</div>"
    "<div>{two}</div></div><div>{note}</div>",
    "a form around all": '<form><nav>{menu}</nav><div id="content">{story}</div></form>',
    "an unclosed header": "<header><nav>{menu}</nav><article>{story}</article><footer>{note}",
    "bare": "<body><nav>{menu}</nav>{story}<footer>{note}</footer>",
    "unshown": '<title>No</title><script>"</p><p>no"</script><style>p{{}}</style><!-- <p>no -->'
    '<main>{story}<p hidden>no<div style="display: none">no</div><noscript>no</noscript></main>',
}


def extract_texts(spark, pages, model):
    pages_df = create_partitioned_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [text for _, _, text, _ in rows(extract_articles(pages_df, model))]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(read_input(spark, sample_dir, "pages"), max_pages=100)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [[-1, 0, 0, 1, 1, 4], [-1]]
    features = rng.random((7, 4))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    edges = list(enumerate(parents[0]))[1:]
    scores = features @ model.weights
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((3, 3))
    for states in itertools.product(range(3), repeat=7):
        transitions = tuple(
            zip(*[(states[parent], states[child]) for child, parent in edges])
        )
        weight = np.exp(scores[range(7), states].sum() + model.edges[transitions].sum())
        node_totals[range(7), states] += weight
        np.add.at(edge_totals, transitions, weight)
    node_marginals, edge_marginals = model.marginals(stack_trees(parents, features))
    assert np.allclose(node_marginals, node_totals / node_totals[0].sum())
    assert np.allclose(edge_marginals, edge_totals / node_totals[0].sum())


def test_extracts_articles_from_unseen_layouts(spark, model):
    pages = [
        layout.replace("{story}", STORY).format(**PARTS) for layout in LAYOUTS.values()
    ]
    expected = "{title} {one} {two}".format(**PARTS)
    for extractor in (model, PRIOR_MODEL):
        assert dict(
            zip(LAYOUTS, extract_texts(spark, pages, extractor))
        ) == dict.fromkeys(LAYOUTS, expected)


def test_extractor_learns_content_from_labelled_pages(spark):
    def build_page(n, label_attr=""):
        links = f'<div {label_attr}><a href="/">{generate_text(n, 5)}</a></div>'
        return f"<div {label_attr}><p>{generate_text(-n, 50)}</p></div>{links}<div>{generate_text(n + 99, 4)}</div>"

    labelled_pages = [
        (n, None, build_page(n, 'data-content="yes"')) for n in range(1, 20)
    ]
    trained_model = fit_extractor(
        create_partitioned_df(spark, labelled_pages, PAGES_SCHEMA)
    )
    assert extract_texts(spark, [build_page(50)], PRIOR_MODEL) == [
        generate_text(-50, 50)
    ]
    assert extract_texts(spark, [build_page(50)], trained_model) == [
        f"{generate_text(-50, 50)} {generate_text(50, 5)}"
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(4, 20_000)
    cases = {
        None: "",
        "": "",
        "plain words": "plain words",
        "<nav>Home</nav><article></article><div>Other</div>": "",
        '<div class="ad">Buy</div><footer>Imprint</footer>': "",
        "<main><p> a\n\tb&nbsp;&amp;amp; <b>c</b>d<br>&#233; 1 < 2<p>e": "a b &amp; cd é 1 < 2 e",
        f"<article>{'<div>' * 5_000}deep": "deep",
        "<article><p>" + long_text.replace(" ", "<p>"): long_text,
    }
    assert extract_texts(spark, cases, model) == list(cases.values())
    duplicate_pages = create_partitioned_df(
        spark, [(None, None, "<p>same")] * 2, PAGES_SCHEMA
    )
    assert (
        rows(extract_articles(duplicate_pages, model), "page_id", "text")
        == [(None, "same")] * 2
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_text_parses_into_a_tree(fragments):
    nodes = parse_page("".join(fragments)).nodes
    assert len(node_features(nodes)) == len(nodes)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_partitioned_df(spark, [], PAGES_SCHEMA)
    assert extract_articles(empty_df, fit_extractor(empty_df)).count() == 0


def test_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in sorted(
        read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.article_texts(spark, sample_dir).drop("confidence")) == expected
