import itertools
import random

import numpy as np
import pytest

from fleetzones.llm.html.dom import parse_html
from fleetzones.llm.html.extract import (
    ContentModel,
    extract_main_text,
    fit_content_model,
)
from fleetzones.llm.html.tree_model import Forest, TreeCRF
from tests.llm.corpora import generate_text, with_clashing_columns

MAIN_CONTENT_ATTR = ' data-main="true"'
BOILERPLATE_ATTR = ' data-main="false"'


def generate_labelled_page(rng: random.Random) -> tuple[str, str]:
    """Return a labelled HTML page and its main text. The ads and reader comments are synthetic."""
    lines = [
        generate_text(rng, rng.choice([2, 30, 60])) for _ in range(rng.randint(3, 7))
    ]
    blocks = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}" for line in lines[1:])]
    blocks.insert(
        rng.randint(1, len(blocks)),
        f'<div class="ad"{BOILERPLATE_ATTR}>{generate_text(rng, 20)}</div>',
    )
    tag = rng.choice(["article", "div"])
    parts = [
        f"<div><ul>{f'<li><a href=/>{generate_text(rng, 1)}</a>' * 4}</ul></div>",
        f"<{tag}{MAIN_CONTENT_ATTR}>{''.join(blocks)}</{tag}>",
        f'<div id="comments"><p>{generate_text(rng, 90)}<p>{generate_text(rng, 9)}</div>'
        * rng.randint(0, 1),
        f"<footer>{generate_text(rng, 15)}</footer>",
    ]
    return "<div>" * rng.randint(0, 2) + "".join(parts), "\n".join(lines)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_content_model(
        make_pages_df(
            spark,
            [(0, None, generate_labelled_page(rng)[0]) for _ in range(60)]
            + [(1, None, None)],
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a\n <b>b</b>c </p><P>d<br>e", ["a bc", "d", "e"]),
        (
            "x &amp;amp; &#233;&#x41;&copy &bogus; &lt;p&gt;",
            ["x &amp; éA© &bogus; <p>"],
        ),
        (
            '<title>t</title><script>a="</p><!--"</script><style>p{}</style>a<!-- <p>no -->b',
            ["ab"],
        ),
        ('<p title="a>b" class=x>1 < 2 <3', ["1 < 2 <3"]),
        (
            'a<span hidden>no</span> b<div style="display: none"><p>no</div><select><option>no</select>c',
            ["a b", "c"],
        ),
        ("a <span hidden><span>no</span>no</span>b", ["a b"]),
        ("</div></p>a<svg/><table><tr><td>b<td>c</table>d<div", ["a", "b", "c", "d"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert list(parse_html(html).texts.values()) == blocks


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parents = [-1, 0, 1, 1, 0, 4, 5]
    crf = TreeCRF(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    tree = (parents, [[str(node)] for node in range(7)])
    marginals, pair_counts = crf.infer(
        Forest.of([tree, tree], {str(node): node for node in range(7)})
    )
    expected = np.zeros((7, 3))
    expected_pair_counts = np.zeros((3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edges = (states[parents[1:]], states[1:])
        weight = np.exp(
            crf.node_weights[range(7), states].sum() + crf.edge_weights[edges].sum()
        )
        expected[range(7), states] += weight
        np.add.at(expected_pair_counts, edges, weight)
    assert marginals == pytest.approx(np.tile(expected / expected[0].sum(), (2, 1)))
    assert pair_counts == pytest.approx(2 * expected_pair_counts / expected[0].sum())


def test_extracts_main_text_from_held_out_pages(spark, model):
    rng = random.Random(2)
    held_out = [generate_labelled_page(rng) for _ in range(100)]
    rows = [
        (
            page_id,
            "u",
            html.replace(MAIN_CONTENT_ATTR, "").replace(BOILERPLATE_ATTR, ""),
        )
        for page_id, (html, _) in enumerate(held_out)
    ]
    actual = sorted(
        extract_main_text(
            make_pages_df(spark, rows), ContentModel.from_json(model.to_json())
        ).collect()
    )
    assert [row.text for row in actual] == [text for _, text in held_out]


def test_handles_null_empty_large_and_malformed_pages(spark, model):
    long_page = "<article><h1>title</h1>" + "<p>some more words</p>" * 50_000
    malformed_pages = [
        "<div>" * 20_000 + "</span>" * 20_000,
        "<a b='" * 50_000,
        "<" * 100_000,
        "<!--" * 50_000,
    ]
    rows = [
        (None, None, None),
        (None, None, None),
        (1, "u", ""),
        (2, None, long_page),
        *((3, "u", html) for html in malformed_pages),
    ]
    actual = extract_main_text(make_pages_df(spark, rows), model).collect()
    assert [tuple(row) for row in actual[:3]] == [
        (None, None, ""),
        (None, None, ""),
        (1, "u", ""),
    ]
    assert actual[3].text == "title" + "\nsome more words" * 50_000
    assert len(actual) == len(rows)


def test_model_fit_on_empty_input_extracts_no_text(spark):
    empty_model = fit_content_model(make_pages_df(spark, []))
    assert extract_main_text(make_pages_df(spark, []), empty_model).count() == 0
    assert empty_model.main_texts(["<p>words"]) == [""]
