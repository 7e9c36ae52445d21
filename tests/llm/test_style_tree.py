"""Main text extraction from synthetic HTML pages."""

import html
import random
import re

import pytest

from aerolake.llm import plans
from aerolake.llm.markup import parse_text_blocks
from aerolake.llm.style_tree import extract_main_text
from tests.llm.corpus import random_text, with_conflicting_columns


def extract(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    return sorted(extracted_df.select("page_id", "text").collect())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e f"]),
        ("x &amp;lt; &eacute;&#x41;&nbsp;y", ["x &lt; éA y"]),
        ('<SCRIPT>a="</p><p>no"</SCRIPT><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ("<div title='a>b' data-x=it's>1 < 2</div></span></div>3", ["1 < 2", "3"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("a<p class=", ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_text_blocks(markup, "site")] == blocks


def test_entropy_detects_template_without_semantic_class_names(spark):
    rng = random.Random(1)
    slogans = [random_text(rng, 20) for _ in range(3)]
    shared_text = random_text(rng, 8)
    articles = [
        [random_text(rng, 30), shared_text, random_text(rng, 25)] for _ in range(30)
    ]
    pages = [
        f"<div class=k><div class=x>{slogans[0]}</div><div class=y><p>{'<p>'.join(article)}</div>"
        f"</div><div class=z>{slogans[1 + n % 2]}</div>"
        for n, article in enumerate(articles)
    ]
    rows = [(n, f"https://Site.example:80/{n}", page) for n, page in enumerate(pages)]
    expected = [(n, "\n".join(article)) for n, article in enumerate(articles)]
    # A single-page site has no repetition to identify the same blocks as boilerplate.
    full_text = "\n".join([slogans[0], *articles[0], slogans[1]])
    assert extract(spark, [*rows, (30, "//other.example", pages[0])]) == [
        *expected,
        (30, full_text),
    ]


def test_elements_without_class_or_id_are_distinguished_by_position(spark):
    rng = random.Random(3)
    about = random_text(rng, 40)
    articles = [random_text(rng, 30) for _ in range(6)]
    pages = [
        f"<table><tr><td>{about}<td>{article}<td>Imprint</table>"
        for article in articles
    ]
    rows = [(n, "http://plain.example", page) for n, page in enumerate(pages)]
    page_with_comment = f"<div><h1>Title</h1><div>{articles[0]}</div></div><div><p>{random_text(rng, 9)}</div>"
    expected = [*enumerate(articles), (6, f"Title\n{articles[0]}")]
    assert extract(spark, [*rows, (6, None, page_with_comment)]) == expected


def test_removes_tagged_boilerplate_and_nav_links_even_if_not_repeated(spark):
    page = """<body><div class="page has-sidebar"><header>Name</header><div><a href=/>Home</a></div>
        <p id=cookieNotice>Accept</p>
        <article><header><h1>Title</h1></header><p>One <a href=x>two</a>
        <div class="ad-slot-3">Buy</div><p hidden>Secret</p><blockquote>Three</blockquote>
        <section id=comments><article><p>First!</p></article></section></article>
        <aside>More</aside><form>Mail <input></form></div><footer>End</footer>"""
    assert extract(spark, [(1, None, page)]) == [(1, "Title\nOne two\nThree")]


def test_removes_unlabelled_menus_and_keeps_content_lists(spark):
    rng = random.Random(4)
    menu = "<ul><li><a href=/>Home</a><li><a href=/all>Posts</a></ul>"
    shared = "<ol><li>Salt</ol>"
    articles = [[random_text(rng, size) for size in (4, 30, 5)] for _ in range(10)]
    bodies = [
        f"{menu}<h1>{title}</h1><p>{text}<ul><li>{item}</ul>"
        for title, text, item in articles
    ]
    rows = [(n, "//flat.example", body + shared) for n, body in enumerate(bodies)]
    rows += [
        (n, "//a.example", f"<article>{body}{shared}")
        for n, body in enumerate(bodies, 10)
    ]
    expected = [*articles, *([*article, "Salt"] for article in articles)]
    assert extract(spark, rows) == list(enumerate(map("\n".join, expected)))


def test_edge_case_pages(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 60_000)
    duplicate = random_text(rng, 40)
    rows = [(1, "http://a.example", None), (2, None, ""), (3, "", "<nav>menu</nav>")]
    rows += [
        (4, "http://b.example", "<div>" * 20_000 + long_text),
        (None, "http://b.example", "no id"),
    ]
    rows += [
        (n, "http://c.example", f"<nav>{n}</nav><div><p>{duplicate}</div>")
        for n in (5, 6, 6)
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (5, duplicate),
        (6, duplicate),
        (6, duplicate),
    ]
    assert extract(spark, rows) == expected


def test_empty_input(spark):
    assert extract(spark, []) == []


def test_extraction_plan_returns_sample_articles(spark, sample_archive):
    expected = []
    for page_id, url, page in plans.read_table(
        spark, sample_archive, "pages"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(plans.html_extraction(spark, sample_archive).collect()) == sorted(
        expected
    )
