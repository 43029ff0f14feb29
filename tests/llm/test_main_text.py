"""Article extraction tests. All pages are synthetic, and some are intentionally malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytrace.llm import queries
from skytrace.llm.main_text import extract_article_text, extract_main_text
from tests.llm.samples import read_rows, table, with_clashing_columns

FIRST_PARAGRAPH = "The first paragraph runs on, with commas, clauses, and plenty of words to earn its points."
SECOND_PARAGRAPH = "A second one follows, a little shorter, but still clearly prose."
BOILERPLATE_TEXT = "This is long, chatty, and full of commas, yet it is no part of the article, not at all."
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Title\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
LINKS = "".join(
    f"<li><a href='/{n}'>Another story, number {n}, to read</a>" for n in range(12)
)
BOILERPLATE_HTML = f"<div><p>{BOILERPLATE_TEXT}</p></div>" * 9
MALFORMED_FRAGMENTS = ["<div>x", "<b>x", "</p>", "<a href='", "<!--", "<script>", "&#9"]
TAG_PATTERN = "</?(p|div|li|td|tr|a|b|br|h1|h2|article|main|form|header|body)/?>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "named divisions": f"""<div id="site-header"><h1>Site</h1></div>
        <div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="layout has-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div class="side_bar widget">{BOILERPLATE_HTML}</div></div>""",
    "no names at all": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div>
        <div>Written by someone</div>""",
    "meaningless names": f"""<div class="a"><h1>Site</h1></div><p class="b">{BOILERPLATE_TEXT}</p>
        <div class="c">{ARTICLE_HTML}</div><div class="d">{BOILERPLATE_HTML[: len(BOILERPLATE_HTML) // 3]}</div>
        <div class="text-muted"><p>{BOILERPLATE_TEXT}</p></div><p>Imprint.</p>""",
    "unnamed sidebar in main": f"<main><div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_TEXT}</p></div></main>",
    "title in a box of its own": f"""<div><h1>Title</h1></div><div>{ARTICLE_HTML[14:]}</div>
        <div>Imprint</div>""",
    "teasers": f"""<div class="post">{ARTICLE_HTML}</div>
        <div>{"<article><h2>Other story</h2><p>In brief.</p></article>" * 4}</div>""",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "longer comments": f"""<article>{ARTICLE_HTML}<section id="comments">
        <article class="comment">{BOILERPLATE_HTML}</article></section></article>""",
    "comments known by their heading": f"<div>{ARTICLE_HTML}</div><div><h3>9 comments</h3>{BOILERPLATE_HTML}</div>",
    "comments without a container": f"<article>{ARTICLE_HTML}<h2>Comments</h2>{BOILERPLATE_HTML}</article>",
    "comments that quote the title": f"""<div>{ARTICLE_HTML}</div>
        <div><h2>9 thoughts on “Title”</h2>{f"<p>{BOILERPLATE_TEXT}</p>" * 9}</div>""",
    "comments and their form": f"""<article>{ARTICLE_HTML}<div><h2>Comments</h2>{BOILERPLATE_HTML}</div>
        <div><h2>Leave a reply</h2><p>{BOILERPLATE_TEXT}</p></div></article>""",
    "comments as articles": f"<article>{ARTICLE_HTML}{f'<article>{BOILERPLATE_HTML}</article>' * 2}</article>",
    "one signed comment": f"""<article>{ARTICLE_HTML}
        <article><footer>A reader</footer><p>{BOILERPLATE_TEXT}</p></article></article>""",
    "embedded comments": f"<div>{ARTICLE_HTML}<div id='disqus_thread'>{BOILERPLATE_HTML}</div></div>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST_PARAGRAPH}
        <span class="ad">Buy</span><div class="advert"><p>{BOILERPLATE_TEXT}</div><p>Short.<ul>{LINKS}</ul>
        <form><p>{BOILERPLATE_TEXT}<button>Send</button></form><p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}</article>""",
    "more links than prose": f"<article><div>{ARTICLE_HTML}<ul>{LINKS}</ul></div></article>",
    "form around the page": f"<form><div id='content'>{ARTICLE_HTML}</div><input name=q></form>",
    "misleading wrapper": f"<div class='sidebar-layout'><main>{ARTICLE_HTML}</main></div>",
    "split by an advert": f"""<div><h1>Title</h1><div class="x"><p>{FIRST_PARAGRAPH}</p><p>Short.</p></div>
        <div class="y">Buy now</div><div class="x"><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "sections": f"""<article><h1>Title</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section><p>Short.</p></section><div><div><p>{SECOND_PARAGRAPH}</div></div></article>""",
    "line breaks only": f"<ul>{LINKS}</ul><div><b>Title</b><br>{FIRST_PARAGRAPH}<br><br>Short.<br/>{SECOND_PARAGRAPH}</div>",
    "no container": f"<title>Tab</title><style>p>a{{}}</style><SCRIPT>x='</p><p>y'</SCRIPT>{ARTICLE_HTML}",
    "cut off": f"<nav>Menu</nav><!-- <p>{BOILERPLATE_TEXT}</p> --><article>{ARTICLE_HTML[:-4]}<a href='/unfinished",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_includes_only_high_scoring_siblings():
    page = f"<div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_TEXT}</p></div><div>{f'<p>{FIRST_PARAGRAPH}</p>' * 3}</div>"
    assert extract_article_text(page) == "\n".join(
        [ARTICLE_TEXT, FIRST_PARAGRAPH, FIRST_PARAGRAPH, FIRST_PARAGRAPH]
    )


@pytest.mark.parametrize(
    "part, blocks",
    [
        ("<p>It is <b class='share-price'>42</b> now.</p>", ["It is 42 now."]),
        ("<p>It is <b class='ad'>Buy</b> now.</p>", ["It is now."]),
        (
            f"<section id='related-work'><h2>Related work</h2><p>{SECOND_PARAGRAPH}",
            ["Related work", SECOND_PARAGRAPH],
        ),
        (f"<section id='related'><h2>More to read</h2><p>{SECOND_PARAGRAPH}", []),
        ("<table><tr class='header'><th>Name<tr><td>Value</table>", ["Name", "Value"]),
        (
            f"<section><h2>Responses</h2><p>{FIRST_PARAGRAPH}</section><section><h2>Errors</h2><p>{SECOND_PARAGRAPH}",
            ["Responses", FIRST_PARAGRAPH, "Errors", SECOND_PARAGRAPH],
        ),
    ],
)
def test_boilerplate_keywords_do_not_drop_article_content(part, blocks):
    assert extract_article_text(
        f"<article>{ARTICLE_HTML}{part}</article>"
    ) == "\n".join([ARTICLE_TEXT, *blocks])


@pytest.mark.parametrize(
    "part, blocks",
    [
        (f"<article><p>{FIRST_PARAGRAPH}</p></article>", [FIRST_PARAGRAPH]),
        (
            f"<article class='entry'><p>{FIRST_PARAGRAPH}</p></article>" * 2,
            [FIRST_PARAGRAPH, FIRST_PARAGRAPH],
        ),
        (
            f"<article><h2>Update</h2><p>{FIRST_PARAGRAPH}</p></article>" * 2,
            ["Update", FIRST_PARAGRAPH] * 2,
        ),
    ],
    ids=["alone", "named as content", "with headings"],
)
def test_includes_content_from_nested_articles(part, blocks):
    assert extract_article_text(
        f"<article>{ARTICLE_HTML}{part}</article>"
    ) == "\n".join([ARTICLE_TEXT, *blocks])


def test_comment_count_below_title_does_not_drop_paragraphs():
    page = f"<article><h1>Title</h1><h4>3 comments</h4><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_article_text(page).endswith(f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")


def test_prefers_short_article_over_longer_surrounding_text():
    assert (
        extract_article_text(
            f"<div><p>{BOILERPLATE_TEXT}</p></div><article><h2>Hi</h2>Yes.</article>"
        )
        == "Hi\nYes."
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><p title="a > b">caf&eacute; &amp;lt; &#x1F600;&#0000000065;\t in<i>li</i>ne,
        1 < 2 <a href=/x>linked</a></p><p><a href=/y>Only a link</a></p><ul><li>one<li>two</ul>
        <pre> x  <span class="comment">y</span> </pre><table><tr><td>a<td>b</table></article>"""
    blocks = [
        "café &lt; 😀A inline, 1 < 2 linked",
        "Only a link",
        "one",
        "two",
        "x y",
        "a",
        "b",
    ]
    assert extract_article_text(page) == "\n".join(blocks)


@pytest.mark.parametrize("piece", MALFORMED_FRAGMENTS)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    def measure_cpu_seconds(repeats: int) -> float:
        start = time.process_time()
        extract_article_text(piece * repeats + "9" * repeats)
        return time.process_time() - start

    assert measure_cpu_seconds(20_000) < 30 * measure_cpu_seconds(2000) + 0.2


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(TAG_PATTERN, fullmatch=True)
        | st.sampled_from(
            ["text, ", "comments", " ", "<", "&", "<div class=post>", "<i hidden>"]
        ),
        max_size=25,
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_page_texts_match_article_elements_of_sample_pages(spark, medium_dir):
    def build_expected_row(page: dict) -> tuple:
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        return page["page_id"], page["url"], text, len(text)

    actual = queries.page_texts(spark, medium_dir).collect()
    assert sorted(actual) == sorted(
        map(build_expected_row, read_rows(medium_dir, "pages"))
    )


def test_extraction_handles_edge_case_rows_and_preserves_other_columns(spark):
    tied_scores_html = (
        "<div><div><p>first</p></div></div><div><div><p>other</p></div></div>"
    )
    pages = [
        None,
        "",
        "<nav>Menu</nav>",
        "plain",
        "plain",
        tied_scores_html,
        f"<p>{'word ' * 200_000}",
    ]
    pages_df = with_clashing_columns(
        table(spark, "pages", [(None, None, page) for page in pages])
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "1 AS text"))
    assert extracted_df.columns == [*pages_df.drop("html").columns, "text"]
    expected_texts = [
        "",
        "",
        "",
        "plain",
        "plain",
        "first",
        ("word " * 200_000).strip(),
    ]
    assert sorted(row.text for row in extracted_df.collect()) == sorted(expected_texts)
