import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import queries
from tallybook.llm.html_extraction import extract_main_text, main_text
from tallybook.sources.local_rows import create_local_df
from tests.llm.corpus import generate_prose, read_table_rows

# All pages in this file, including their notices and comments, are synthetic test data.
TITLE = "A headline"
PARAGRAPHS = [
    generate_prose(1, 60),
    "Short",
    generate_prose(2, 45),
    generate_prose(3, 30),
]
PARTS = {
    "h1": f"<h1>{TITLE}</h1>",
    "p": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "boxed": "".join(f"<div><p>{text}</p></div>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "sections": "".join(f"<section><p>{text}</p></section>" for text in PARAGRAPHS),
    "broken": "<br><br>".join(PARAGRAPHS),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_prose(i, 12)}</a>' for i in range(20))
    + "</ul>",
    "note": f"<p>{generate_prose(4, 40)}</p>",
    "talk": "".join(
        f'<div class="k"><b>Reader</b><p>{generate_prose(i, 70)}</p></div>'
        for i in range(10, 16)
    ),
}
LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{h1}</header>{p}<footer>{note}</footer>"
    '</article><section id="comments">{talk}</section></main><aside>{note}</aside><form>{note}</form>',
    '<div class="cookie-notice">{note}</div><div class="content-sidebar-wrap"><div class="post has-comments">{h1}'
    '<div class="entry">{p}<div class="adSlot">{note}</div>{menu}</div></div><div class="sidebar">{note}</div></div>',
    "<div>{menu}</div><div>{note}</div><div>{h1}{p}</div><div>{talk}</div><div>{note}</div>",
    '<div class="q1"><div class="q2">{note}</div><div class="q3">{h1}<div class="q4">{p}</div>'
    "<div>{talk}</div></div></div>",
    "<table><tr><td>{note}<tr><td>{menu}<td>{h1}{broken}<td>{note}<tr><td>{note}</table>",
    "<form><div>{menu}</div><div>{h1}{boxed}</div><footer>{note}</footer></form>",
    "<div>{note}</div><div><div>{menu}</div><div>{h1}{divs}</div><div>{note}</div></div>",
    "<div>{note}</div><article>{h1}{sections}<div hidden>{note}</div><button>Like</button></article>{note}",
    "<title>Site</title>{menu}{h1}{p}<div>{note}</div><script>write('<p>x</p>')</script><!-- {note} -->",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(layout.format(**PARTS)) == "\n\n".join([TITLE, *PARAGRAPHS])


def test_ratio_heuristics_find_article_without_markup_hints():
    page = "<div>{menu}</div><div>{note}</div><div>{p}</div><div>{note}</div>".format(
        **PARTS
    )
    assert main_text(page + f"<div>{'keyword ' * 200}</div>") == "\n\n".join(PARAGRAPHS)


def test_strips_markup_and_preserves_block_order():
    page = (
        "<article><p> One,\n\ttw<b>o</b> &amp;lt; <a href=x>three</a>&nbsp;&#x1F600;.<br>Four <h2>Five</h2>"
        "<ul><li>six<li>seven</ul>eight<blockquote><p>nine</blockquote><table><tr><td>1<td>2</table><pre>a\n  b"
    )
    blocks = [
        "One, two &lt; three 😀. Four",
        "Five",
        "six",
        "seven",
        "eight",
        "nine",
        "1",
        "2",
        "a b",
    ]
    assert main_text(page) == "\n\n".join(blocks)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <tr> <td> <h1> <svg> <![ <!-- < > &# a.".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_page_texts_extracts_articles_from_sample_data(spark, sample_dir):
    expected = {}
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: tuple(row[1:])
        for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "<nav>{menu}</nav><footer>{note}</footer>".format(**PARTS): "",
        "plain text": "plain text",
        "<div>Tie, one.</div><div>Tie, two.</div>": "Tie, one.\n\nTie, two.",
        "<div>" * 20_000 + "Deep.": "Deep.",
        "<p>Long." * 20_000: "\n\n".join(["Long."] * 20_000),
    }
    rows = [(None, None, page, 1) for page in expected] * 2
    pages = create_local_df(
        spark, rows, "page_id long, url string, html string, text int"
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        *expected.values()
    ] * 2
    assert extract_main_text(pages.limit(0)).collect() == []
