"""Tests for main text extraction. All sites and pages here are synthetic."""

import html
import os
import re

import pyarrow.parquet as pq
import pytest

from rowtide.llm.html_outline import parse_outline
from rowtide.llm.plans import main_texts
from rowtide.llm.site_templates import (
    TemplateThresholds,
    extract_main_text,
    extract_page_text,
    site_templates,
)
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.frames import make_df_with_extra_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_SECTION_RECURRENCE = TemplateThresholds(min_share=0.5, min_pages_at_any_share=4)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>e &amp;lt; &#x1F600;&eacute;<br>f",
            "a bc d\ne &lt; 😀é\nf",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2',
            "1 < 2",
        ),
        (
            "<p title='a>b' class=x>kept<img src=a/b></i></div> on<p hidden>no<p>cut <a href=",
            "kept on\ncut",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>1<td>2<tr><td>3</table>",
            "a\nb\nc\n1\n2\n3",
        ),
        (
            "<header>h</header><nav>n</nav><div>text</div><aside>s</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            '<div id="cookie-notice">c</div><div class="page has-sidebar">a <span class=ad>x</span>b</div>',
            "a b",
        ),
        (
            "<p>teaser</p><article><header><h1>T</h1></header><p>a</p><div class='ad-slot'>x</div></article>",
            "T\na",
        ),
        (
            "<main><p>a</p><section id=comments><article>first!</article></section></main><p>b</p>",
            "a",
        ),
        ("<form><nav>n</nav><article>wrapped</article></form>", "wrapped"),
        ("<p>a<svg><g/><text>x</text></svg><svg/><button>b</button>c</p>", "ac"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(13),
)
def test_extracts_single_page_text_using_only_markup(page, text):
    assert extract_page_text(parse_outline(page), (), ()) == (text, 0)


def test_detects_unlabelled_templates_by_frequency_per_host(spark):
    menu = "<div><ul><li>Home<li>Shop</ul></div>"
    footer = "<div><p>All rights kept.</p></div>"
    quote = "An old saying."

    def make_article_lines(index):
        return [f"Title {index}", f"Body {index}.", *[quote] * (index % 2)]

    def make_page(index):
        title, *paragraphs = make_article_lines(index)
        return f"<body>{menu}<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Tell a friend!</div>{footer}"

    rows = [
        (index, f"https://Big.example/{index}", make_page(index)) for index in range(30)
    ]
    expected = {index: "\n".join(make_article_lines(index)) for index in range(30)}
    # The same blocks do not count as a template on another host, on duplicates of one page, or without a host.
    for index, url in enumerate(
        ["https://small.example/", *["http://mirror.example/"] * 14], start=30
    ):
        rows.append((index, url, f"{footer}<p>Own text"))
        expected[index] = "All rights kept.\nOwn text"
    for index in range(50, 54):
        rows.append((index, None, f"{footer}{index}"))
        expected[index] = f"All rights kept.\n{index}"
    rows += [
        rows[0],
        (60, "https://big.example/", None),
        (None, "https://big.example/", ""),
        (61, "", "<p>x" * 50_000),
    ]
    expected |= {60: "", None: "", 61: "\n".join("x" * 50_000)}

    actual = collect_sorted_rows(
        extract_main_text(make_df_with_extra_columns(spark, PAGE_SCHEMA, rows))
    )
    assert len(actual) == len(rows)
    for page_id, _, text, n_chars, n_template_blocks in actual:
        assert (text, n_chars) == (expected[page_id], len(text))
        assert n_template_blocks == (4 if page_id in range(30) else 0)


def test_removes_recurring_blocks_from_article_elements_but_keeps_table_cells(spark):
    teaser = "<article><h2>Most read</h2></article>"
    buttons = "<ul><li>Mail<li>Print</ul>"
    pages = [
        f"{teaser * (page_id < 5)}<article><p>Body {page_id}{buttons * (page_id > 14)}"
        f"<table><tr><td>Row {page_id}<td>{page_id % 2}</table></article>"
        for page_id in range(20)
    ]
    result_df = extract_main_text(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(n, "http://a.example/", page) for n, page in enumerate(pages)],
        )
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, f"Body {n}\nRow {n}\n{n % 2}") for n in range(20)
    ]


def test_detects_small_section_menus_as_templates_on_large_host(spark):
    def make_page(page_id):
        section_menu = f"<div><ul><li>Section {page_id // 110}</ul></div>" * (
            page_id < 225
        )
        return f"<body><div>Home</div>{section_menu}<div><p>Body {page_id}</div>"

    # Two sections have 110 pages each, under 2% of the host. The third has too few pages to be detected.
    rows = [
        (page_id, "http://a.example/", make_page(page_id)) for page_id in range(6000)
    ]
    expected = [
        (n, "Section 2\n" * (220 <= n < 225) + f"Body {n}", 1 + (n < 220))
        for n in range(6000)
    ]
    rows += [rows[0], (6000, "http://b.example/", make_page(0))]
    expected += [expected[0], (6000, "Home\nSection 0\nBody 0", 0)]
    result_df = extract_main_text(make_df(spark, PAGE_SCHEMA, rows))
    assert collect_sorted_rows(
        result_df, "page_id", "text", "n_template_blocks"
    ) == sorted(expected)


def pages_in_sections(spark):
    """Return sections of 8, 5, 5 and 3 (below threshold) pages, with expected texts and template block counts."""
    sections = list(enumerate("A" * 8 + "B" * 5 + "C" * 5 + "D" * 3))
    rows = [
        (n, "http://a.example/", f"<div>Home</div><div>{name}</div><div>Body {n}</div>")
        for n, name in sections
    ]
    expected = [
        (n, f"D\nBody {n}", 1) if name == "D" else (n, f"Body {n}", 2)
        for n, name in sections
    ]
    rows += [
        rows[8],
        (30, "http://b.example/", rows[0][2]),
        (31, None, rows[8][2]),
        (32, "http://a.example/", None),
    ]
    expected += [
        expected[8],
        (30, "Home\nA\nBody 0", 0),
        (31, "Home\nB\nBody 8", 0),
        (32, "", 0),
    ]
    return make_df(spark, PAGE_SCHEMA, rows), sorted(expected)


def test_removes_section_menus_without_shuffling_pages(spark):
    pages_df, expected = pages_in_sections(spark)
    result_df = extract_main_text(pages_df, SMALL_SECTION_RECURRENCE)
    # Only the join on host remains, and its lookup table does not grow with the number of pages per host.
    assert re.findall(
        r"Left keys \[(\d+)\]: \[(\w+)", get_physical_plan(result_df)
    ) == [("1", "host")]
    assert not re.search(
        r"^\(\d+\) Exchange", get_physical_plan(result_df), re.MULTILINE
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_template_blocks")
        == expected
    )


@pytest.mark.parametrize(
    ("max_broadcast", "n_broadcast", "n_joined_pages"),
    [(0, 0, 18), (2, 1, 10), (3, 3, 0)],
)
def test_removes_section_menus_beyond_broadcast_limit(
    spark, max_broadcast, n_broadcast, n_joined_pages
):
    pages_df, expected = pages_in_sections(spark)
    result_df = extract_main_text(pages_df, SMALL_SECTION_RECURRENCE, max_broadcast)
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_template_blocks")
        == expected
    )
    templates_df = site_templates(
        pages_df.withColumnRenamed("url", "host"),
        SMALL_SECTION_RECURRENCE,
        max_broadcast,
    )
    assert collect_sorted_rows(
        templates_df.selectExpr("count(subtree)", "count(page)")
    ) == [(n_broadcast, n_joined_pages)]


def test_main_text_of_crawled_pages_matches_article_content(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        expected.append((page["page_id"], "\n".join(lines)))
    assert collect_sorted_rows(
        main_texts(spark, data_dir), "page_id", "text"
    ) == sorted(expected)


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).isEmpty()
