import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm.html_text import extract_main_text, main_text
from barledger.llm.queries import page_texts
from tests.llm.corpus import generate_text, read_sample_table, to_sorted_tuples

FIRST, SECOND, OTHER = (" ".join(generate_text(seed).split()) for seed in range(3))
LINKS = "".join(f'<div><a href="/{i}">Section {i}</a></div>' for i in range(12))


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<div>{LINKS}</div>
        <div><h1>Title</h1><div><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div></div>
        <div><div>© Someone</div><div><a href="/">Imprint</a></div></div>"""
    assert main_text(page) == f"Title {FIRST} Short. {SECOND}"


def test_includes_second_subtree_above_density_threshold():
    body = f"<div><p>{FIRST}</p><p>{SECOND}</p></div>"
    page = f"<div>{LINKS}</div>{body}<div>{LINKS}</div><div><p>{OTHER[:300]}</p></div>"
    assert main_text(page) == f"{FIRST} {SECOND} {OTHER[:300].strip()}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<header>{}</header>",
        "<aside><p>{}</aside>",
        "<form><label>{}</label></form>",
        "<script>'</p>{}'</script>",
        "<!-- {} -->",
        '<div class="cookie-notice"><div>x</div>{}</div>',
        '<section id="readerComments"><article>{}</article></section>',
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}',
    ],
)
def test_removes_boilerplate_even_when_longer_than_article(furniture):
    boilerplate = furniture.format(OTHER)
    assert (
        main_text(f"{boilerplate}<div><h1>Title</h1><p>Text.</p></div>{boilerplate}")
        == "Title Text."
    )


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<p> a\n\tb&nbsp;c </p><p></p><ul><li>d<li>e</ul>f<br>g", "a b c d e f g"),
        (
            "<p>un<b>bro</b><a href=x>ken</a> &amp;lt; &#x1F600; &copy</p>",
            "unbroken &lt; 😀 ©",
        ),
        (
            "<header><h1>Top</h1></header><p>a<div class=ad>Buy</div>b<footer>x</footer>",
            "Top a b",
        ),
        ("<p><b>open<p>next</b> one</p></span></div><p>1 < 2", "open next one 1 < 2"),
        (
            f"<p><a href=x>one</a> <a href=y>two</a></p><div><p>{FIRST}</div>",
            f"one two {FIRST}",
        ),
        ("<p>a<svg><g><text>x</text></g></svg>b <select><option>y</select>c", "ab c"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![odd]>&#" + "9" * 5000 + ";",
            "a b c \ufffd",
        ),
    ],
    ids=[
        "blocks",
        "references",
        "inner furniture",
        "misnested",
        "links",
        "controls",
        "table",
    ],
)
def test_extracts_full_article_text(inside, text):
    assert (
        main_text(f'<div class="has-sidebar">{LINKS}<article>{inside}</article></div>')
        == text
    )


def test_extracts_main_element_nested_in_boilerplate():
    assert (
        main_text("<form>Search<div id=sidebar-wrap><main><p>Text.</main>Side</div>")
        == "Text."
    )


def test_unclosed_anchor_without_href_is_not_treated_as_link():
    assert (
        main_text(f"<a name=top><div>{FIRST}</div><div>{SECOND}</div>")
        == f"{FIRST} {SECOND}"
    )


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>some words" * 20_000) == " ".join(["some words"] * 20_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <b> </b> <nav> </body> <li> <! < & x".split()
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, "a", None, 0), (2, None, "", 0), *[(None, "c", "<p>x", 0)] * 2]
    pages_df = spark.createDataFrame(rows, schema)
    expected = [(1, "a", ""), (2, None, ""), (None, "c", "x"), (None, "c", "x")]
    assert to_sorted_tuples(extract_main_text(pages_df)) == expected
    # Deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS html")
    assert to_sorted_tuples(extract_main_text(invalid_utf8_df, keep=())) == [
        ("a\ufffdb",)
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_query_extracts_every_article(spark, sample_dir):
    results_by_id = {
        row.page_id: row for row in page_texts(spark, sample_dir).collect()
    }
    for page in read_sample_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert results_by_id.pop(page["page_id"])[1:] == (page["url"], text, len(text))
        assert main_text(page["html"].replace("article>", "div>")) == text
    assert not results_by_id
