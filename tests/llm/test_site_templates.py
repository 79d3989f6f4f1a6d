"""Tests for main text extraction and boilerplate removal. All sites and pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linekin.llm.page_outline import extract_article_text, parse_outline
from linekin.llm.queries import page_texts
from linekin.llm.site_templates import extract_main_text
from tests.comparison import in_order, collect_sorted_rows
from tests.llm.made_up import LONG_TEXT, table, with_conflicting_columns


def collect_main_texts(spark, pages: list[tuple[str | None, str]]) -> list[str]:
    records = [
        {"page_id": n, "url": url, "html": page} for n, (url, page) in enumerate(pages)
    ]
    return [
        row.text
        for row in sorted(extract_main_text(table(spark, "pages", records)).collect())
    ]


def test_page_texts_returns_full_article_text(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                [
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ],
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, medium_dir)) == in_order(expected)


def test_removes_host_boilerplate_without_markup_hints(spark):
    def make_page(n: int) -> str:
        quote = "<p>A saying that a third quote.</p>" * (n % 3 == 0)
        return f"<div>Welcome</div><div><p>Story {n}</p>{quote}<div class=x>Offer {n % 6}</div><p>Tell a friend</div>"

    url_variants = [
        "https://Big.example/",
        "http://user@big.example:80/",
        "big.example/",
    ]
    texts = collect_main_texts(
        spark,
        [(f"{url_variants[n % 3]}{n}", make_page(n)) for n in range(30)]
        + [("//other.example", make_page(1))],
    )
    assert texts[:30] == [
        f"Story {n}" + "\nA saying that a third quote." * (n % 3 == 0)
        for n in range(30)
    ]
    assert texts[30] == "Welcome\nStory 1\nOffer 1\nTell a friend"


def test_removes_section_boilerplate_only_within_that_section(spark):
    page_keys = [(lang, n) for lang in ("en", "de", "fr") for n in range(25)]
    pages = [
        (f"https://a.example:80/{lang}/{n}", f"<p>Story {lang} {n}<p>Notice in {lang}")
        for lang, n in page_keys
    ]
    pages += [
        (f"https://a.example/draft/{n}", f"<p>Version {n}<p>Notice in en")
        for n in range(5)
    ]
    expected = [f"Story {lang} {n}" for lang, n in page_keys] + [
        f"Version {n}\nNotice in en" for n in range(5)
    ]
    assert collect_main_texts(spark, pages) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    stories = ["The same story"] * 40 + [f"Story {n}" for n in range(5)]
    pages = [
        ("https://a.example", f"<p>Motto<p>{story}<footer>{n} visits</footer>")
        for n, story in enumerate(stories)
    ]
    assert collect_main_texts(spark, pages) == stories


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n <b>b</b>c &amp;amp; &#233;&lt;p&gt;<p>d<br>e<ul><li>f<li>g</ul>",
            "a bc &amp; é<p>\nd\ne\nf\ng",
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p hidden>h</p><p>kept",
            "kept",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>kept</p><aside>s</aside><form>f</form><footer>f",
            "kept",
        ),
        (
            "<div id=cookieNotice>c</div><p>kept<span class=ad>buy</span></p><div class='comment-list'><p>c",
            "kept",
        ),
        (
            "<article><header><h1>T</h1></header><p><a href=x>link</a></p></article><p>outside",
            "T\nlink",
        ),
        (
            "<article><p>kept</p><div id=comments><article><p>a far longer comment</article></div></article>",
            "kept",
        ),
        (
            "<form><div class='with-sidebar'><h1>T</h1><p>story</div><div class=sidebar>s</div></form>",
            "T\nstory",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><div><h1>T</h1><p>story</div><div>reader",
            "T\nstory",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p><![x[ y ]]>", "a\nb\nc"),
        (
            "<div><h1>T</h1><p class=c3ad9>the whole story</div><article>ad</article>",
            "T\nthe whole story",
        ),
        (
            "<article><h1>T</h1>story</article><article>what a reader has to say</article>",
            "T\nstory",
        ),
        ("plain text &amp", "plain text &"),
        ("<p>cut off in a tag<a href='/mo", "cut off in a tag"),
        ("<p>cut off in a comment<!-- <p>old", "cut off in a comment"),
        pytest.param(
            "a&#" + "9" * 5_000 + ";b" + "<a " * 30_000,
            "a\ufffdb",
            id="endless number and tag",
        ),
    ],
)
def test_extracts_article_text_from_single_page(page, expected):
    assert extract_article_text(parse_outline(page)) == expected


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    "section", ["<section><h2>U</h2><p>{}</p></section>", "<div>U<br>{}</div>"]
)
@pytest.mark.parametrize("chars", [25, 700])
def test_keeps_all_sections_without_article_tag(wrapper, section, chars):
    lead, body = "a" * 300, "b" * chars
    article_html = wrapper.format(
        f"<section><h1>T</h1><p>{lead}</p></section>{section.format(body)}"
    )
    assert (
        extract_article_text(
            parse_outline(f"<nav>menu</nav>{article_html}<footer>f</footer>")
        )
        == f"T\n{lead}\nU\n{body}"
    )


def test_keeps_links_and_labels_inside_main_tag():
    page = "<main><div><h1>T</h1><p>story</div><h2><a href=#u>U</a></h2><div>end</div><nav>m</nav></main><p>outside"
    assert extract_article_text(parse_outline(page)) == "T\nstory\nU\nend"


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <h1> <article> <main> <li> <td> <svg> <b hidden> <![ <!-- <? < &# & x".split()


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"])))
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = extract_article_text(parse_outline("".join(fragments)))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<div>" * 5_000 + LONG_TEXT.replace("\n", "<p>")
    rows = [
        (1, None, "<p>x", "x"),
        (2, "", None, ""),
        (None, "??", "", ""),
        *[(3, "a.example", nested_html, LONG_TEXT)] * 2,
    ]
    pages_df = table(
        spark,
        "pages",
        [{"page_id": n, "url": url, "html": page} for n, url, page, _ in rows],
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumns(
            {"text": pages_df.url, "host": pages_df.page_id}
        )
    )
    assert collect_sorted_rows(result_df) == in_order(
        (n, url, text) for n, url, _, text in rows
    )
    assert collect_main_texts(spark, []) == []
