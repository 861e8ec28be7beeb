"""Test malformed HTML parsing and template inference. All pages, including broken ones, are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parcelmill.llm import queries
from parcelmill.llm.page_slots import extract_article_text, build_template
from parcelmill.llm.page_templates import extract_main_text
from tests.helpers import LARGE_DATA_CONFIG, configured, rows
from tests.llm.sites import LAYOUTS, SyntheticSite

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</B>c\n d<p>e<br>f", "a bc d\ne\nf"),
        ("<p>1 < 2 &amp;&nbsp;&#x41;&eacute; &amp;lt;</p>", "1 < 2 & Aé &lt;"),
        ('<script>"</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}', "yes"),
        (
            "<header>no</header><ul><li><a href=x>no</a></ul><p>a <a href=x>b</a> cd",
            "a b cd",
        ),
        (
            "<article><header><h1>T</h1></header><p>a</p><aside>no</aside></article>",
            "T\na",
        ),
        (
            '<p>a<span hidden>no</span></p><div class="cookieNotice">no</div><form>no</form>',
            "a",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>a</p><p id=ad-1>no</p></div></form>',
            "T\na",
        ),
        (
            '<div class="banner"><h1>Site</h1></div><main><h1>T</h1><p>a</p></main>',
            "T\na",
        ),
        (
            "<main><section><p>a long part</section><section><p>b</section>",
            "a long part\nb",
        ),
        (
            "<div><div>one long paragraph</div><div>short</div></div>",
            "one long paragraph\nshort",
        ),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>" * 5000 + "deep</p></span><a href='", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_text_without_template(page, expected):
    assert extract_article_text(page, build_template([])) == expected


def test_template_removes_boilerplate_without_tag_or_class_hints(spark, frame, prose):
    tagline = prose(6)
    call_to_action = prose()
    ads = [prose(), prose()]

    def render_page(page_number, title, paragraphs):
        replies = "".join(
            f"<div class=k>Jo<p>{prose()}</div>" for _ in range(page_number % 3)
        )
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        return (
            f"<div>{tagline}</div><div><div><h1>{title}</h1>{body}"
            f"<p class=x>{ads[page_number % 2]}</p><p>{call_to_action}</p></div>"
            f"<div>{replies}</div></div><div>Page {page_number}</div>"
        )

    articles = [[prose(), *(prose(2) for _ in range(1 + n % 4))] for n in range(12)]
    articles[5] = ["Brief", "Shorter than its replies."]
    for article in articles[6:]:
        article.append("A phrase that half of the articles have.")
    pages = [
        (n, f"https://A.example/{n}", render_page(n, a[0], a[1:]))
        for n, a in enumerate(articles)
    ]
    pages.append((12, "http://b.example/", f"<p>{call_to_action}</p>"))
    with configured(spark, LARGE_DATA_CONFIG):
        texts = rows(
            extract_main_text(frame(PAGE_SCHEMA, *pages).repartition(3)),
            "page_id",
            "text",
        )
    assert texts == list(enumerate([*map("\n".join, articles), call_to_action]))


def test_extracts_nearly_all_articles_exactly_across_layouts(frame):
    sites = [SyntheticSite(layout, seed) for seed, layout in enumerate(LAYOUTS)]
    samples = [
        (f"{site.layout}.example", *site.page()) for site in sites for _ in range(60)
    ]
    pages_df = frame(
        PAGE_SCHEMA, *[(n, host, page) for n, (host, page, _) in enumerate(samples)]
    )
    mismatch_counts = Counter(
        url
        for n, url, text in rows(extract_main_text(pages_df))
        if text != samples[n][2]
    )
    assert {host: count for host, count in mismatch_counts.items() if count > 3} == {}


def test_text_with_varying_order_is_not_treated_as_template(frame, prose):
    articles = [[prose(), *["one", "two"][:: 1 if n % 2 else -1]] for n in range(6)]
    pages = [
        (n, "a.example", "<main><p>" + "<p>".join(a)) for n, a in enumerate(articles)
    ]
    texts = rows(extract_main_text(frame(PAGE_SCHEMA, *pages)), "page_id", "text")
    assert texts == list(enumerate(map("\n".join, articles)))


def test_handles_edge_case_rows_and_host_with_duplicate_articles(frame):
    duplicate_rows = [
        (1, "a.example", f"<p class=ad>{n}</p><article><p>same") for n in range(9)
    ]
    input_rows = [
        (None, None, "<p>a"),
        *duplicate_rows,
        (2, "a.example", None),
        (3, "", ""),
    ]
    pages_df = frame(
        f"{PAGE_SCHEMA}, host int, text int", *input_rows, (4, "::", "<p>word" * 50_000)
    )
    assert rows(extract_main_text(pages_df), "page_id", "text") == [
        *[(None, "a"), *[(1, "same")] * 9, (2, ""), (3, "")],
        (4, "\n".join(["word"] * 50_000)),
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []


def test_query_extracts_sample_articles_exactly(spark, small):
    def extract_expected_text(page):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pq.read_table(f"{small}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_expected_text(p["html"]), len(text))
        for p in pages
    ]
    assert rows(queries.page_texts(spark, small)) == sorted(expected)
