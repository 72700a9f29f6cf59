"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest

from pacegrid.llm import jobs
from pacegrid.llm.html_blocks import ParsedPage
from pacegrid.llm.html_extraction import extract_main_text, select_content_paths
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import prose, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

A = prose(1, 40)
B = prose(2, 30)
LONG = prose(3, 300)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"
BODY = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"

LAYOUTS = {
    "semantic": (
        f"<header>Site</header><nav>{MENU}</nav><article>{BODY}</article><aside>{LONG}</aside>"
    ),
    "named divs": f"""<div id=masthead><h1>Site</h1></div><div class='cookie-notice'>{LONG}</div>
        <div class="wrap has-sidebar"><div class=story>{BODY}</div><div id=sideBar1 class=widget>
        {LONG}</div></div><div class=pageFooter>{B}</div>""",
    "opaque divs": f"<div class=a>{MENU}</div><div class=b>{BODY}</div><div class=c><p>{A}</div>",
    "long comments": f"""<main><article>{BODY}</article><section id=comments><article><p>{LONG}
        </article></section></main>""",
    "furniture inside": f"""<article><header><h1>Title</h1></header><div><p>{A}<span class=ad>Buy
        <span>it</span> now</span><div class=advert>{LONG}</div>{MENU}<form>Sign up</form>
        <p hidden>x<p>{B}</div><footer>Filed under</footer></article>""",
    "page-wide form": f"<form><div class=menu>{MENU}</div><div>{BODY}</div></form>",
    "layout table": f"<table><tr><td>{MENU}<td class=x>{BODY}<tr><td>Imprint</table>",
    "sections": (
        f"<div><h1>Title</h1><section><p>{A}</section><section><p>{B}</section></div>{MENU}"
    ),
    "broken markup": f"""<TITLE>x</TITLE><script>a="</p><p>"</script><!-- <p>no --></b></div>
        <ARTICLE data-x="a>b"><h1>Title<p><b>{A}<br><p>{B}<style>p{{}}""",
}


def extract_best_container_text(markup):
    page = ParsedPage(markup, {})
    return page.text_of([page.best_container()])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_best_container_text(LAYOUTS[layout]) == f"Title\n{A}\n{B}"


def test_decodes_entities_and_normalizes_whitespace():
    markup = "<p> a&amp;lt;b &#233;\n\t<i>c</i><b>d</b>&nbsp;1 < 2 <a href=x>link</a> </p><p> </p><li>e"
    assert extract_best_container_text(markup) == "a&lt;b é cd 1 < 2 link\ne"


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, markup in read_parquet_rows(
        sample_tables, "pages", "page_id", "url", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page_id, url, text, len(text)))
    result_df = jobs.page_texts(spark, sample_tables)
    assert_rows_equal(
        sorted_rows(result_df, "page_id", "url", "text", "n_chars"), expected
    )


def test_host_content_path_overrides_per_page_selection(spark, many_partitions):
    def build_page(page_id, num_words):
        article = (
            f"<div class='box item-{page_id}'><p>{prose(page_id, num_words)}</div>"
        )
        return f"<div class=legal><p>{prose(0, 100)}</div>{article}"

    word_counts = {page_id: 200 if page_id < 4 else 5 for page_id in range(1, 12)}
    rows = [
        (n, f"HTTPS://www.Example.org:80/{n}", build_page(n, count))
        for n, count in word_counts.items()
    ]
    rows += [
        (20, "http://other.example/", build_page(20, 5)),
        (21, "//example.org", f"<main>{A}</main>"),
    ]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA)
    assert sorted_rows(select_content_paths(pages_df)) == [
        ("example.org", ["body>div.box.item-*"])
    ]
    expected = [
        *((n, prose(n, count)) for n, count in word_counts.items()),
        (20, prose(0, 100)),
        (21, A),
    ]
    assert_rows_equal(
        sorted_rows(extract_main_text(pages_df), "page_id", "text"), expected
    )


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    cases = [
        (1, "http://a/", None, ""),
        (2, None, "", ""),
        (3, "no url", f"<nav>{A}</nav>", ""),
        *[(None, None, "plain", "plain")] * 2,
        (4, "http://b/", "<div><span>" * 30_000 + "deep", "deep"),
        (
            5,
            "http://c/",
            "<p>x" * 100_000 + '<a href="' + "<" * 100_000,
            "\n".join("x" * 100_000),
        ),
    ]
    pages_df = create_local_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 as text", "2 as _host", "3 as paths")
    )
    assert_rows_equal(
        sorted_rows(result_df, "page_id", "text", "_host"),
        [(c[0], c[3], 2) for c in cases],
    )


def test_empty_input(spark):
    assert extract_main_text(create_local_df(spark, [], PAGES_SCHEMA)).collect() == []
