"""Tests for main text extraction using markup and per-host repeats. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from leadsieve.llm import jobs
from leadsieve.llm.html_blocks import extract_text_blocks
from leadsieve.llm.main_text import extract_main_text, find_host_repeats
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    TABLE_SCHEMAS,
    make_random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, get_sample_dir

SEMANTIC_HTML_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p>b{}</style></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><li>Home<li>Shop</nav>
<div class="cookie-notice">We use cookies</div><script>if (a<b) s = "<p>no</p>"</script>
<article><header><h1 title="a > b">The  title</h1><p>By someone</p></header>
<p>One <b>bo</b>ld&nbsp;&amp;lt; 1 < 2<br>line<!-- <p>no</p> --><p>Two <a href=/x>links</a>
<div id="ad_top">Buy</div><ul><li>First<li>Second</ul><form><p>Subscribe</p></form>
<p hidden>Unseen</p><section class="comments"><article><p>Nice!</p></article></section></article>
<aside><p>More</p></aside><div>Stray</div><footer>&copy; Site</footer></body></html>"""


def collect_main_texts(spark, pages, **options):
    pages_df = make_df(
        spark, TABLE_SCHEMAS["pages"], [(n, *page) for n, page in enumerate(pages)]
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


def make_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def make_non_semantic_page(*texts):
    """Build a page whose markup does not distinguish boilerplate from content."""
    header = f"<div><div>Home</div><div>Shop</div><div>{make_random_text('banner', 40)}</div></div>"
    return f"{header}<div>{make_html_paragraphs(*texts, make_random_text('plug', 9))}</div><div>{make_random_text('legal', 30)}</div>"


def test_extracts_main_text_from_single_page_using_markup(spark):
    expected = "The title\n\nOne bold &lt; 1 < 2 line\n\nTwo links\n\nFirst\n\nSecond"
    assert collect_main_texts(spark, [("http://a.test/", SEMANTIC_HTML_PAGE)]) == [
        expected
    ]


@pytest.mark.parametrize("slice_tokens", [1, 20_000])
def test_removes_host_repeats_without_semantic_markup(spark, slice_tokens):
    articles = [
        [make_random_text(n, 20), "Yes.", make_random_text(n, 20)] for n in range(6)
    ]
    articles[1].append(make_random_text("quote", 12))
    articles[2].append(make_random_text("quote", 12))
    pages = [
        (f"http://a.test/{n}", make_non_semantic_page(*article))
        for n, article in enumerate(articles)
    ]
    pages += [
        (
            "http://A.test/mirror",
            make_non_semantic_page(*articles[0]) + "<!-- mirror -->",
        )
    ]
    pages += [
        (
            "http://b.test/",
            make_html_paragraphs(
                make_random_text("legal", 30), make_random_text("plug", 9)
            ),
        )
    ]
    expected = [
        *articles,
        articles[0],
        [make_random_text("legal", 30), make_random_text("plug", 9)],
    ]
    assert collect_main_texts(spark, pages, slice_tokens=slice_tokens) == [
        *map("\n\n".join, expected)
    ]


def test_keeps_untagged_article_sections_and_removes_unique_asides(spark):
    first = make_random_text("first", 300)
    second = make_random_text("second", 30)
    sections = "".join(
        f'<div class="c1">{make_html_paragraphs(text)}</div>'
        for text in (first, second)
    )
    page = (
        f'<div class="x">{make_random_text("offer", 9)}</div><h1>Title</h1>{sections}'
        f'<div class="y"><div>{make_html_paragraphs(make_random_text("reader", 20))}</div></div>'
    )
    wrapped = f'<form class="sidebar-left"><main>{page}</main><p>{make_random_text("other", 900)}</p></form>'
    actual = collect_main_texts(
        spark, [("http://a.test/", page), ("http://b.test/", wrapped)]
    )
    assert actual == [f"Title\n\n{first}\n\n{second}"] * 2


def test_removes_boilerplate_inside_articles_but_keeps_mirrored_articles(spark):
    def make_page(host, *texts):
        return f"http://{host}/", f"<article>{make_html_paragraphs(*texts)}</article>"

    pages = [
        make_page("a.test", make_random_text(n, 30), make_random_text("plug", 8))
        for n in range(10)
    ]
    pages += [
        make_page("b.test", make_random_text("same", 60), f"Copy {n}")
        for n in range(10)
    ]
    expected = [make_random_text(n, 30) for n in range(10)]
    expected += [f"{make_random_text('same', 60)}\n\nCopy {n}" for n in range(10)]
    assert collect_main_texts(spark, pages) == expected


@pytest.mark.parametrize("slice_tokens", [40, 20_000])
def test_host_repeats_match_brute_force(spark, slice_tokens):
    rng = random.Random(0)
    block_pool = [make_random_text(n, 1 + n % 6) for n in range(14)]
    pages = {
        (n % 3, tuple(rng.choices(block_pool, k=rng.randint(0, 12)))) for n in range(60)
    }

    def iter_substrings(host, blocks):
        for start in range(len(blocks)):
            windows = (blocks[start:end] for end in range(start, len(blocks) + 1))
            if window := next(
                (w for w in windows if sum(len(b.split()) + 1 for b in w) >= 6), None
            ):
                yield start, (host, window)

    page_counts = Counter(
        key for page in pages for key in {key for _, key in iter_substrings(*page)}
    )
    expected = [
        [
            (start, len(key[1]), page_counts[key])
            for start, key in iter_substrings(*page)
            if page_counts[key] > 1
        ]
        for page in pages
    ]
    rows = [
        (0, f"http://{host}.test", make_html_paragraphs(*blocks))
        for host, blocks in pages
    ] * 2
    actual = find_host_repeats(
        make_df(spark, TABLE_SCHEMAS["pages"], rows), 6, slice_tokens
    ).collect()
    repeats = [sorted(map(tuple, row.repeats)) for row in actual]
    assert sorted(repeats) == sorted(filter(None, expected))


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    long_text = make_random_text("long", 100_000)
    pages = [(None, None), ("x", ""), (None, "plain"), ("http://a/", "<nav>menu")]
    pages += [("http://a/", None), *[("http://a/", f"<p>{long_text}")] * 2]
    assert collect_main_texts(spark, pages) == [
        "",
        "",
        "plain",
        "",
        "",
        long_text,
        long_text,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["pages"], [(None, "http://a/", "<p>x")])
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, "http://a/", "<p>x", *CONFLICTING_COLUMNS, "x")
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>", "</i>", "<script>", "&"]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert extract_text_blocks("kept " + piece * 100_000)[0].text.startswith("kept")


def test_job_returns_each_sample_article(spark):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(b).split())
            for b in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(
        jobs.page_texts(spark, get_sample_dir("sf0.1"))
    ) == sorted(expected)
