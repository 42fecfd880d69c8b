"""Wrapper induction on sample pages and on hosts that are made up for the tests."""

import html
import random
import re
from functools import cache

import pyarrow.parquet as pq
import pytest

from salesmart.llm import html_extraction, queries
from salesmart.llm.tables import PAGES_SCHEMA
from salesmart.llm.wrappers import SlottedPage, simple_tree_matching
from salesmart.sources.tables import create_literal_df, get_table_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    replace_words,
    prose,
    with_conflicting_columns,
)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(get_table_path(sample_dir, "pages")).to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("plain &amp; simple < text", ["plain & simple < text"]),
        (
            "<P>a\n <B>b</b>c<p>&lt;i&gt; &#233;&#x1F600;&amp;amp;<br>d<br> <br>e",
            ["a bc", "<i> é😀&amp; d", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</script><p title="a>b">x<!-- <p>no --></p><style>',
            ["x"],
        ),
        (
            "<article><header><h1>H</h1><p>by</p></header><p>a</p><footer>f</footer></article><p>out</p>",
            ["H", "a"],
        ),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            list("abcde"),
        ),
        (
            "<main><p>a</p><div class=topAd>x</div><p hidden>x</p><form>x</form><p>b<button>x</button>",
            ["a", "b"],
        ),
        (
            "<form><div class=has-sidebar><h1>H</h1><p>a</p><div id=comments><p>long x</p></div></div>",
            ["H", "a"],
        ),
        (
            "<div><h1>H</h1><p>a</p><div><h3>2 comments</h3><p>x</p></div><div><a>x</a> <a>x</a></div></div>",
            ["H", "a"],
        ),
        (
            "<div><h1>H</h1></div><div><section><p>aaaa</p></section><section><p>b</p></section>",
            ["H", "aaaa", "b"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>a &#" + "9" * 5000 + "; b <a href='never closed", ["a � b"]),
        ("<nav>only a menu</nav>", []),
        (
            "<h1><a>Site</a></h1><table><tr><td><a>x</a><td><h1>H</h1><p>aa<p>b<td><p>longer</table>",
            ["H", "aa", "b"],
        ),
    ],
    ids=range(13),
)
def test_single_page_extraction_uses_markup_heuristics(markup, blocks):
    page = SlottedPage(markup)
    assert [page.blocks[index].text for index in page.article().blocks] == blocks


def test_tree_matching_finds_maximum_matching():
    rng = random.Random(1)

    def make_random_tree(depth):
        children = tuple(
            make_random_tree(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        )
        return rng.choice("aab"), 1 + sum(child[1] for child in children), children

    @cache
    def count_max_matches(left, right):
        if not left or not right:
            return 0
        subtree_matches = (
            1 + count_max_matches(left[0][2], right[0][2])
            if left[0][0] == right[0][0]
            else 0
        )
        return max(
            count_max_matches(left[1:], right),
            count_max_matches(left, right[1:]),
            subtree_matches + count_max_matches(left[1:], right[1:]),
        )

    for left, right in ((make_random_tree(3), make_random_tree(3)) for _ in range(300)):
        pairs = sorted(simple_tree_matching(left, right))
        assert len(pairs) == count_max_matches((left,), (right,))
        assert [right_node for _, right_node in pairs] == sorted(
            {right_node for _, right_node in pairs}
        )


def make_unlabelled_page(paragraphs, comment):
    """Build a page with no semantic markup to distinguish the article from boilerplate or the user comment."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=a><p>{prose('notice', 200)}</p></div><div class=b>{body}<p>Sign up today.</p></div>"
        f"<div class=c><p>{comment}</p></div>"
    )


def test_drops_template_nodes_and_extracts_content_slot(spark):
    cases = []
    for i in range(12):
        # One article is shorter than its comment, so its slot must be inferred from the other pages.
        paragraphs = [prose(i, 3 if i == 0 else 60), prose(i + 100, 2)]
        markup = make_unlabelled_page(paragraphs, prose(i + 200, 20))
        cases.append((f"https://Plain.example:8080/{i}", markup, paragraphs))
    for i in range(9):
        paragraphs = [
            "Headline",
            prose("same", 30),
            prose("also", 30),
            replace_words(prose("story", 30), i // 2),
        ]
        markup = "<article><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></article>".format(
            *paragraphs
        )
        cases.append((f"http://copies.example/{i}", markup, paragraphs))
    long_article = [f"line {i}" for i in range(20_000)]
    cases.append(
        (
            "http://long.example",
            "<article>" + "".join(f"<div><p>{line}</p></div>" for line in long_article),
            long_article,
        )
    )
    cases += [
        (None, "<p>homeless</p>", ["homeless"]),
        ("http://plain.example/", None, []),
        ("%%", "", []),
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [*rows, rows[1]], PAGES_SCHEMA)
    )
    actual = html_extraction.extract_main_text(pages_df).collect()
    assert len(actual) == len(cases) + 1
    assert {row.page_id: row.text for row in actual} == {
        n: "\n\n".join(case[2]) for n, case in enumerate(cases)
    }
    assert_conflicting_columns_preserved(actual)


def test_induces_wrapper_for_each_host_layout(spark):
    rows, expected = [], []
    for layout, n_pages in enumerate([40, 4, 4, 3, 3, 3, 3, 3]):
        for page_id in range(len(rows), len(rows) + n_pages):
            paragraphs = [prose(page_id, 60), prose(page_id + 100, 2)]
            markup = make_unlabelled_page(paragraphs, prose(page_id + 200, 20))
            markup = "<section>" * layout + markup + "</section>" * layout
            rows.append((page_id, f"http://mixed.example/{page_id}", markup))
            expected.append((page_id, "\n\n".join(paragraphs)))
    rows += [
        (-1, "http://mixed.example/", ""),
        (-2, "http://mixed.example/", "<ul><li>a<li>b</ul>"),
    ]
    extracted_df = html_extraction.extract_main_text(
        create_literal_df(spark, rows, PAGES_SCHEMA)
    )
    assert_rows_equal(
        extracted_df.select("page_id", "text"), [*expected, (-1, ""), (-2, "a\n\nb")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        html_extraction.extract_main_text(
            create_literal_df(spark, [], PAGES_SCHEMA)
        ).collect()
        == []
    )
