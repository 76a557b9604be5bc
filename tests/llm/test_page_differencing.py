"""Main text extraction removes site boilerplate and preserves the full article."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest

from feedloom.llm.markup import extract_text_lines
from feedloom.llm.page_differencing import extract_main_text, build_main_text
from feedloom.llm.queries import page_texts
from tests.compare import collect_sorted_rows
from tests.llm.corpus import TextGenerator, make_df, read_sample_rows


def pages(spark, rows, ids=None):
    urls, bodies = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    page_ids = pa.array(range(len(rows)) if ids is None else ids, pa.int64())
    return make_df(
        spark, page_id=page_ids, url=urls, html=bodies, text=urls, host=urls, block=urls
    )


def extract_texts(spark, rows, **kwargs) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows), **kwargs), "page_id", "text"
        )
    ]


def make_html_blocks(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a <b>b</b>c\n &amp;&#x20;&eacute;<br>d<p>e", "a bc & é d e"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<article><header><h1>t</h1></header>x<div class='adSlot'>a</div><a href=y>y</a></article>",
            "t x y",
        ),
        (
            "<div class=has-sidebar><article>text</article><div id=comments><article>c</article></div></div>",
            "text",
        ),
        (
            "<ul><li><a href=/>Home</a> | <li><a href=/a>About</a></ul><p>See <a href=/b>this</a>.",
            "See this.",
        ),
        (
            "<p class=cookie-notice>c<p>a<span hidden>h</span>b</i></div> 1 < 2 <![x[y]]>",
            "ab 1 < 2",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    lines, zones = zip(*extract_text_lines(markup), strict=True)
    assert build_main_text(lines, bytes(zones), set()) == expected


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(
        page_texts(spark, sample_dir).drop("n_shared_lines")
    ) == sorted(expected)


def test_differencing_removes_boilerplate_without_semantic_markup(spark):
    generator = TextGenerator(10)
    articles = [generator.text(30) for _ in range(24)]
    rows = [
        (
            f"http://a.example/{section}/{n}",
            make_html_blocks(
                "Our site", f"All about {section}", article, "Rights reserved"
            ),
        )
        for n, (section, article) in enumerate(
            zip(["cars", "pets"] * 12, articles, strict=True)
        )
    ]
    # Duplicate pages keep their article, lines out of template order are kept, and hosts are independent.
    rows += [("http://a.example/cars/0?print", rows[0][1])]
    rows += [
        (
            "http://a.example/pets/z",
            make_html_blocks(
                "Our site", "All about pets", "x", "Our site", "Rights reserved"
            ),
        )
    ]
    rows += [("http://b.example/cars/1", make_html_blocks("Our site", "y"))]
    assert extract_texts(spark, rows, min_block_pages=4) == [
        *articles,
        articles[0],
        "x Our site",
        "Our site y",
    ]


def test_removes_article_lines_only_if_shared_by_all_neighbours(spark):
    articles = [
        ["Pass it on", f"story {n}", *["A quotation"] * (n in (3, 4))] for n in range(7)
    ]
    rows = [
        (f"http://a.example/{n}", f"<article>{make_html_blocks(*lines)}</article>")
        for n, lines in enumerate(articles)
    ]
    assert extract_texts(spark, rows)[2:5] == [
        "story 2",
        "story 3 A quotation",
        "story 4 A quotation",
    ]


def test_keeps_shared_article_line_when_position_varies(spark):
    articles = [
        [
            f"part {part} of {n}" if part != n % 3 else "A common saying"
            for part in range(3)
        ]
        for n in range(7)
    ]
    rows = [
        (f"http://a.example/{n}", f"<article>{make_html_blocks(*lines)}</article>")
        for n, lines in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == [" ".join(lines) for lines in articles]


def test_output_is_independent_of_block_size(spark):
    rng = TextGenerator(11).random
    rows = [
        (
            f"http://{n % 2}.example/{rng.random()}",
            make_html_blocks(*rng.choices("abcdefgh", k=6)),
        )
        for n in range(90)
    ]
    assert extract_texts(spark, rows, min_block_pages=4) == extract_texts(
        spark, rows, min_block_pages=1000
    )


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (None, None),
        (None, "<p>a"),
        ("nowhere", "<p>a<p>b"),
        ("http://a.example/", ""),
        (None, "<p"),
    ]
    rows += [("http://b.example/", "<p>twice")] * 2
    rows += [
        ("http://c.example/1", make_html_blocks("top", *long_page_lines)),
        ("http://c.example/2", make_html_blocks("top", "short")),
    ]
    result_df = extract_main_text(pages(spark, rows, [None, 1, 2, 3, 4, 5, 5, 6, 7]))
    texts = [
        text
        for page_id, text in collect_sorted_rows(result_df, "page_id", "text")
        if page_id != 4
    ]
    assert texts == [
        "",
        "a",
        "a b",
        "",
        "twice",
        "twice",
        " ".join(long_page_lines),
        "short",
    ]
    assert extract_texts(spark, []) == []
