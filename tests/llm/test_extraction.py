"""Tests for main text extraction, using synthetic pages."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from adloom.llm import extraction, queries
from tests.llm.support import make_df, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
TERMS_BOILERPLATE = (
    "Our terms and conditions apply to every visit of this site, and to all that you do here. "
    * 3
)


def make_article(number: int) -> list[str]:
    return [
        f"Headline {number}",
        f"First part of story {number}, " * 5 + "end.",
        f"Second part of {number}.",
    ]


def unlabelled_page(number: int, remark: str = "Nice") -> str:
    """Build a page whose boilerplate can only be identified by comparing it with other pages from the same host."""
    headline, *paragraphs = make_article(number)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    article = f"<div><h1>{headline}</h1>{body}<p>Join our mailing list!</p></div>"
    return f"<div><div>The Daily</div>{article}<div><p>{remark} {number}</p></div><div>{TERMS_BOILERPLATE}</div></div>"


def extract(pages_df) -> list[str]:
    extracted_df = extraction.extract_main_text(
        pages_df, extraction.infer_templates(pages_df)
    )
    return [row.text for row in collect_sorted(extracted_df, "page_id")]


@pytest.mark.parametrize("max_broadcast_bytes", [0, extraction.MAX_BROADCAST_BYTES])
def test_template_extracts_article_from_unlabelled_markup(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    sources = [
        unlabelled_page(0, remark="A remark longer than the story. " * 8),
        *map(unlabelled_page, range(1, 12)),
    ]
    pages_df = make_df(
        spark,
        [(n, f"https://News.example/{n}", source) for n, source in enumerate(sources)],
        PAGES_SCHEMA,
    )

    assert extract(pages_df) == [
        "\n".join(make_article(number)) for number in range(12)
    ]
    assert "Join our mailing list!" in extraction.main_text(sources[1], [])


def test_excludes_optional_and_labelled_blocks_with_opaque_class_names(spark):
    def make_page(number: int, host: str) -> str:
        headline, *paragraphs = make_article(number)
        body = f"<h1>{headline}</h1><p>{'<p>'.join(paragraphs)}"
        comments = f"<div class=c9><p>{f'A remark on story {number}. ' * 30}</div>" * (
            number % 2
        )
        menu = f"<div><a href=/{number}>Next story</a> | <a href=/>Front page</a></div>"
        return {
            "beside": f"<div class='c1ad7 has-sidebar'>{body}{menu}</div>{comments}",
            "inside": f"<div>{body}<div><h3>Sponsored</h3>Buy {number} now</div></div>",
            "table": f"<table><tr><td>{menu}Weather: {number}<td>{body}<tr><td>{TERMS_BOILERPLATE}</table>",
        }[host]

    hosts = [host for host in ("beside", "inside", "table") for _ in range(8)]
    pages_df = make_df(
        spark,
        [(n, f"http://{host}/", make_page(n, host)) for n, host in enumerate(hosts)],
        PAGES_SCHEMA,
    )

    assert extract(pages_df) == [
        "\n".join(make_article(number)) for number in range(24)
    ]


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_boilerplate(spark):
    duplicate_rows = [
        (n, "http://a.example/", "<nav>Home</nav><article><p>Same story</p></article>")
        for n in range(6)
    ]
    texts = [[f"Story {n}", *["A much quoted line"] * (n > 7)] for n in range(6, 16)]
    quoting_rows = [
        (n, "http://b.example/", f"<article><p>{'<p>'.join(paragraphs)}</article>")
        for n, paragraphs in enumerate(texts, 6)
    ]

    assert extract(make_df(spark, duplicate_rows + quoting_rows, PAGES_SCHEMA)) == [
        "Same story"
    ] * 6 + list(map("\n".join, texts))


@pytest.mark.parametrize(
    "source, text",
    [
        ("plain &amp;lt; text < 3 &#233;", "plain &lt; text < 3 é"),
        (
            "<p>a\n  <b>b</b>c<br>d<p>e<ul><li>f<li>g</ul></span></div>",
            "a bc d\ne\nf\ng",
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><P title="a>b">kept<style>p{}',
            "kept",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>By me</header><p>Body</article>",
            "T\nBody",
        ),
        (
            "<h1>T</h1><div class=post><p>The long body</p></div><div id=comments><p>Hi</div>",
            "T\nThe long body",
        ),
        (
            "<form><main><p>Body<div class='ad top'>Buy</div><p hidden>x</p><form>Find</form></main></form>",
            "Body",
        ),
        (
            "<div><div>A much longer first paragraph</div><div>Then</div></div>",
            "A much longer first paragraph\nThen",
        ),
        (
            "<div><a href=/>Home</a></div><aside>More</aside><footer>Fine print</footer>",
            "",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";&#xD800;", "\ufffd\ufffd"),
    ],
    ids=range(10),
)
def test_extracts_main_text_without_template(source, text):
    assert extraction.main_text(source, []) == text


def test_rejects_interleaved_and_out_of_order_classes():
    outer, repeated, interleaved, out_of_order = (
        {"token": tokens} for tokens in ([1, 2, 3], [4, 5], [6, 7], [8, 9])
    )

    valid_classes = extraction.select_nested_classes(
        [1, 4, 0, 5, 4, 5, 6, 2, 7, 9, 8, 3],
        [outer, repeated, interleaved, out_of_order],
    )

    assert valid_classes == [outer, repeated]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, "no url", "<p>a"),
        (2, "no url", "<p>a"),
        (None, "//h/", f"<p>{long_text}"),
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {name: lit(1) for name in ("text", "host", "template")}
    )

    assert extract(pages_df) == ["", "", "a", "a", long_text.strip()]
    assert extract(make_df(spark, [], PAGES_SCHEMA)) == []


def test_extracts_articles_from_sample_pages(spark, data_dir, sample):
    def parse_article(page: dict) -> str:
        blocks = re.split(
            "</?(?:h1|p)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    rows = collect_sorted(queries.page_texts(spark, data_dir), "page_id")

    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in map(parse_article, sample("pages"))
    ]
