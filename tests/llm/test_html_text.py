"""Test article extraction and boilerplate removal. The pages defined here are synthetic."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm import dom, queries, wrappers
from tallyhall.llm.html_text import extract_main_text
from tallyhall.llm.wrappers import extract_articles
from tallyhall.operators.reshaping import local_table
from tests.llm.corpus import generate_text, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"


def article(seed):
    return [
        generate_text(seed, 4),
        *(generate_text(100 * seed + index, 25) for index in range(1, 3 + seed % 3)),
    ]


def render_html_blocks(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def make_non_semantic_page(seed):
    """Build a page with no semantic markup whose longest blocks are boilerplate."""
    links = "".join(
        f"<li><a href=/{n}>{generate_text(seed + n, 3)}</a>"
        for n in range(2 + seed % 4)
    )
    return (
        f"<div><ul>{links}</ul></div>{'<div>We are closed today</div>' * (seed % 2)}"
        f"<div><div>{render_html_blocks(article(seed))}<div>{generate_text(-1, 200)}</div><ul>{links}</ul></div>"
        f"<div>{generate_text(1000 + seed, 5)}</div></div><div><p>{generate_text(-2, 300)}</p></div>"
    )


def test_removes_constant_nodes_as_boilerplate():
    pages = [make_non_semantic_page(seed) for seed in range(1, 7)]
    assert extract_articles(pages) == ["\n".join(article(seed)) for seed in range(1, 7)]
    assert generate_text(-1, 200) in extract_articles(pages[:1])[0]


def test_paragraph_is_boilerplate_only_if_on_nearly_all_pages():
    articles = [
        [*article(seed), *["A popular saying."] * (seed % 2)] for seed in range(1, 13)
    ]
    pages = [
        f"<article>{render_html_blocks([*blocks, 'Please subscribe.'])}"
        for blocks in articles
    ]
    assert extract_articles(pages) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("ending", ["The end.", "Version {}."])
def test_duplicate_and_revised_articles_are_not_boilerplate(ending):
    articles = [[*article(1), ending.format(version)] for version in range(12)]
    pages = [
        f"<nav>{n}</nav><article>{render_html_blocks(blocks)}"
        for n, blocks in enumerate(articles)
    ]
    assert extract_articles(pages) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain\n text", "plain text"),
        ("<p>a&amp;b &#233;&nbsp; <b>c<i>d</b>e<br>f<p>g", "a&b é cde\nf\ng"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p>x<![a]>",
            "x",
        ),
        (
            "<div>a<p>b</p>c<ul><li>d<li>e</ul><table><tr><td>f<td>g</table>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("<article><p>a<span hidden>b</span><p style='display: none'>c<p>d", "a\nd"),
        (
            "<article><header><h1>Title</h1>by us</header><p>The body text",
            "Title\nThe body text",
        ),
        (
            "<article><header><h1>A long title</h1>by us</header><p>Short",
            "A long title\nShort",
        ),
        (
            "<form class=has-sidebar><main><p>body</main><aside>beside</aside></form>",
            "body",
        ),
        (
            "<article><p>body<form>name<button>send</form><div class=ad-1>buy</div>end",
            "body\nend",
        ),
        (
            "<article><p>body</article><div id=comments><article><p>a far longer opinion",
            "body",
        ),
        (
            "<article class='post category-social'><p>body</p></article><div>other</div>",
            "body",
        ),
        (
            "<div class=t><h1>Title</h1><p>first</div><hr><p></p><div class=t>2",
            "Title\nfirst\n2",
        ),
        (
            "<h1>T</h1><p>a<table><td>a table that outweighs it",
            "T\na\na table that outweighs it",
        ),
        (
            "<p>Please see <a href=/>the earlier report</a>",
            "Please see the earlier report",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_articles([page]) == [text]


def test_preserves_all_content_of_very_long_pages():
    articles = [
        [f"{kind} {page} {n}" for n in range(4000) for kind in "hp"]
        for page in range(2)
    ]
    tags = {"h": "<h2>{}</h2>", "p": "<p>{}</p>"}
    pages = [
        "".join(tags[block[0]].format(block) for block in blocks) for blocks in articles
    ]
    assert extract_articles(pages) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("long_page", [0, 3, 5])
@pytest.mark.parametrize("sections", [20, 300])
def test_removes_boilerplate_after_long_article(long_page, sections):
    pages, expected = [], []
    for page in range(6):
        num_sections = sections if page == long_page else 2
        page_sections = [
            (f"Part {page}.{n}", generate_text(1000 * page + n, 12))
            for n in range(num_sections)
        ]
        body = "".join(
            f"<h2>{title}</h2><p>{text}</p>" for title, text in page_sections
        )
        pages.append(f"{body}<div>Thank you for reading</div>")
        expected.append(
            "\n".join(block for section in page_sections for block in section)
        )
    assert extract_articles(pages) == expected


def test_vectorized_and_loop_tree_matching_agree(monkeypatch):
    rng = random.Random(1)
    fragments = "<div> </div> </div> <p> <h2>a</h2> <ul><li> </ul> a b".split()
    for _ in range(100):
        wrapper = wrappers._Slot(("body", "", ""))
        for _ in range(4):
            tree = wrappers._Node([dom.parse("".join(rng.choices(fragments, k=60)))])
            monkeypatch.setattr(wrappers, "_PAIRS_FOR_ARRAYS", math.inf)
            expected = wrappers._match(wrapper, tree)
            monkeypatch.setattr(wrappers, "_PAIRS_FOR_ARRAYS", 1)
            assert wrappers._match(wrapper, tree) == expected
            wrappers._merge(wrapper, tree, expected[1], counts=True)


HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <h1> <article> <main> <nav> <svg> <a </ <![ <!-- &# ; x > 9"


@given(
    st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map("".join), max_size=4)
)
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_html_yields_trimmed_non_empty_lines(pages):
    texts = extract_articles(pages)
    assert len(texts) == len(pages)
    assert all(
        line and line == line.strip() for text in texts for line in text.splitlines()
    )


def test_handles_edge_cases_and_host_skew(spark):
    cases = [
        (n, f"http://Big.example/{n}", make_non_semantic_page(n), article(n))
        for n in range(1, 90)
    ]
    cases += [
        (None, None, "<p>😀 é", ["😀 é"]),
        (0, "::", None, []),
        (0, "", "", []),
        cases[0],
    ]
    pages = add_conflicting_columns(
        local_table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, "\n".join(blocks)) for page_id, url, _, blocks in cases]
    result = extract_main_text(pages.repartition(3), cohort_pages=16)
    assert_same_rows(result, [(*row, len(row[2])) for row in expected])
    assert not rows_of(extract_main_text(pages.limit(0)))


def test_extracts_article_text_from_sample_data(spark, small_dir):
    def build_expected_row(page_id, url, page):
        article_html = re.search("<article>(.*)</article>", page, re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.main_text(spark, small_dir),
        [build_expected_row(*page) for page in pages],
    )
