"""Main-text extraction on hand-written pages, none of which the model was trained on."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factfold.llm.html_extraction import ContentModel, default_model, extract_main_text
from factfold.llm.html_layouts import generate_labelled_layouts
from factfold.llm.html_tree import parse_pages
from factfold.llm.inputs import CORPUS_SCHEMAS
from factfold.llm.tree_model import Trees
from tests.llm.corpora import add_conflicting_columns

# The article and reader comments are synthetic test data.
FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the town stood in water. " * 3
    + "So."
)
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the old bridge will stay closed until the spring."
READER_COMMENT = (
    "I have lived here for forty years and have never seen anything like it, truly. "
    * 4
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nWhat next?\n{SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>What next?</h2><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"<header><p>The Daily</p><nav>{MENU}</nav></header><main><article><h1>Flood</h1>"
    f"{BODY}</article><aside><p>{READER_COMMENT}</p></aside></main><footer>&copy; The Daily</footer>",
    "named": f'<div id="cookie-bar">We use cookies to improve this site.</div><div class="menu">'
    f'{MENU}</div><div class="wrap"><div class="post"><h1>Flood</h1>{BODY}</div>'
    f'<div id="comments"><h3>Comments</h3><div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div>'
    '</div></div><div class="siteFooter">All rights reserved.</div>',
    "bare": f"<div>{MENU}</div><div><h1>Flood</h1>{BODY}</div><div>{MENU}Imprint 2020</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}</table><p>Last changed in May",
    "clutter within": f'<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">Boots '
    f"today, half price</div><h2>What next?</h2><p>{SECOND_PARAGRAPH}<form><label>Your address</label>"
    f'<button>Send</button></form><section class="comments"><p>{READER_COMMENT}</section></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert default_model().main_texts([LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_accuracy_on_held_out_layouts():
    pages, texts = zip(*generate_labelled_layouts(200, seed=1))
    extracted = default_model().main_texts(pages)
    actual, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(page_texts)
            for block in text.splitlines()
        }
        for page_texts in (extracted, texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.97


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;&#x41;&lt;p&gt;<br>e", ["a bc d &A<p>", "e"]),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- c -->x',
            ["x"],
        ),
        ('<div hidden><div>a</div>b</div>c<span style="display: none">d</span>', ["c"]),
        (
            "<p hidden>a<p>b<noscript><p>c</p></noscript><svg><title>d</title></svg>",
            ["b"],
        ),
        ("</div>1 < 2<![odd]> &amp", ["1 < 2 &"]),
        ('text<a href="cut off', ["text"]),
        pytest.param(
            f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"], id="endless number"
        ),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert list(filter(None, parse_pages([html]).texts)) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;!-[\"' x\x00", "<p", "<li>", "</p>", "<div", "hidden"])
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert len(default_model().main_texts(["".join(fragments)])) == 1


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1])
    depths = np.array([0, 1, 2, 2, 1, 0])
    scores = np.random.default_rng(0).normal(size=(6, 3, 3))
    expected = np.zeros_like(scores)
    for states in map(np.array, product(range(3), repeat=6)):
        indices = np.arange(6), np.where(parents < 0, 0, states[parents]), states
        expected[indices] += np.exp(scores[indices].sum())
    marginals = Trees(parents, depths).edge_marginals(scores)
    assert marginals == pytest.approx(expected / expected[0].sum())


def test_model_learns_content_from_custom_labels(spark):
    labelled_rows = [(LAYOUTS["semantic"], READER_COMMENT.strip()), (None, None)]
    model = ContentModel.fit(
        spark.createDataFrame(labelled_rows, "html string, text string")
    )
    assert model.main_texts([LAYOUTS["semantic"]]) == [READER_COMMENT.strip()]


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 3_000 + LAYOUTS["semantic"]
    long_html = f"<article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (4, "u", long_html),
    ]
    rows += [(None, "u", nested_html)] * 2
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, CORPUS_SCHEMAS["pages"])
    )
    result = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in result] == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        "",
        "\n".join([SECOND_PARAGRAPH] * 20_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
