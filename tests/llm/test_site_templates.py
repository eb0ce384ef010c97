"""Tests for main-text extraction. All pages are synthetic."""

import time

import pytest

from loadcast.llm.html_outline import Outline
from loadcast.llm.site_templates import extract_main_text
from tests.comparison import values
from tests.llm.texts import prose, table

SCHEMA = "page_id long, url string, html string"


def unlabelled_page(article: str, banner: str = "Visit our shop") -> str:
    return f"<div><div>{banner}</div></div><div><p>{article}</p><p>Follow us</p></div>"


def extract_article_text(html: str) -> str:
    outline = Outline(html)
    return " ".join(
        outline.blocks[block] for block in sorted(outline.article_blocks()[0])
    )


@pytest.mark.parametrize("large", [False, True])
def test_boilerplate_is_removed_only_on_hosts_where_it_repeats(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    urls = [
        "http://a.example/1",
        "HTTPS://A.example:8080/2",
        "//user@a.example?3",
        "a.example/4",
    ] * 3
    pages = [
        (page_id, url, unlabelled_page(prose(page_id)))
        for page_id, url in enumerate(urls)
    ]
    pages += [
        (20, "http://b.example/", unlabelled_page("Alone")),
        *((n, None, unlabelled_page(n)) for n in (21, 22, 23)),
    ]
    assert values(
        extract_main_text(table(spark, pages, SCHEMA)),
        "page_id",
        "text",
        "template_blocks",
    ) == [
        *((page_id, prose(page_id), 2) for page_id in range(12)),
        (20, "Visit our shop Alone Follow us", 0),
        *(
            (page_id, f"Visit our shop {page_id} Follow us", 0)
            for page_id in (21, 22, 23)
        ),
    ]


def test_duplicate_articles_and_quoted_paragraphs_are_not_boilerplate(spark):
    articles = (
        [["Copied"]] * 30
        + [["Quoted", prose(n)] for n in range(6)]
        + [[prose(n)] for n in range(6, 10)]
    )
    pages = [
        (
            page_id,
            "http://a.example/",
            f"<div class=ad>{page_id}</div><article><p>{'<p>'.join(article)}</article>",
        )
        for page_id, article in enumerate(articles)
    ]
    actual = values(extract_main_text(table(spark, pages, SCHEMA)), "page_id", "text")
    assert actual == list(enumerate(map(" ".join, articles)))


def test_edge_case_pages(spark):
    words = [f"word{i}" for i in range(20_000)]
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "?", "<p>"),
        (4, "x", "a"),
        (4, "x", "a"),
        (None, "x", "<div>".join(words)),
    ]
    actual = values(
        extract_main_text(table(spark, pages, SCHEMA)), "page_id", "url", "text"
    )
    assert actual == [
        (None, "x", " ".join(words)),
        (1, None, ""),
        (2, "", ""),
        (3, "?", ""),
        (4, "x", "a"),
        (4, "x", "a"),
    ]
    assert extract_main_text(table(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;lt; &#x41;&copy;\n\t b&nbsp;</p>", "a&lt; A© b"),
        ("<P>un<B>bro</B>ken<br>next<p>1 < 2 > 0</i></div>", "unbroken next 1 < 2 > 0"),
        (
            '<!DOCTYPE html><title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c -->a',
            "a",
        ),
        ('<p title="a > b">c</p><script>never closed', "c"),
        (
            "<nav>n</nav>outside<article><header><h1>H</h1>by X</header><p>a<footer>f</footer></article>",
            "H a",
        ),
        (
            "<header><h1>Site</h1></header><main>a<aside>s</aside><form><label>f</form>b</main>",
            "a b",
        ),
        (
            "<article>a<div class='x ad-slot'>buy</div>b <span class=share><span>s</span>t</span></article>",
            "a b",
        ),
        (
            "<article>a</article><section id=comments><article>c</article></section>",
            "a",
        ),
        ("<form><div class='layout sidebar-left'><main><p>a</main></div></form>", "a"),
        ("<form><h1>H</h1><p>the story<div id=sidebar>s</div></form>", "H the story"),
        (
            "<header><h1>Site</h1></header><div id=post><div class=post-header><h1>H</h1></div>story</div>",
            "H story",
        ),
        (
            "<body class=ads><div class='has-sidebar reader'><p>a <a href=x>link</a><p hidden>h</div>",
            "a link",
        ),
        (
            "<ul><li><a>Home</a> | <a>News</a></ul><p>a</p><div><h3>2 Comments</h3><p>c</p></div>",
            "a",
        ),
        (
            "<div>hi</div><h1>H</h1><div class=post><p>the story</p></div>",
            "H the story",
        ),
    ],
)
def test_markup_rules(html, text):
    assert extract_article_text(html) == text


@pytest.mark.parametrize(
    "fragment",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<div>x",
        "</p>",
        "<!",
        "&",
        "<a b='>\"=",
    ],
)
def test_malformed_markup_parses_in_linear_time(fragment):
    start_time = time.process_time()
    extract_article_text(fragment * 50_000)
    assert time.process_time() - start_time < 20
