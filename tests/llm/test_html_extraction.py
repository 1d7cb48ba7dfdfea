"""Tests for HTML main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

import pytest

from firmweave.llm import jobs
from firmweave.llm.html_extraction import extract_main_text, extract_page_text
from firmweave.sources.literals import literal_frame
from tests.llm.corpora import (
    random_text,
    read_test_rows,
    colliding_columns_preserved,
    with_colliding_columns,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir


def random_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{random_text(100 * seed + n, 6)}, {random_text(-100 * seed - n - 1, 7)}."
        for n in range(count)
    )


A = random_sentences(1, 4)
B = random_sentences(2, 3)
C = random_sentences(3, 1)
BODY = f"<p>{A}</p><h2>Part two</h2><ul><li>one<li>two</ul><blockquote><p>{C}</blockquote><p>{B}</p><p>Ok."
TEXT = f"Title {A} Part two one two {C} {B} Ok."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 5)}</a></li>' for n in range(12))
    + "</ul>"
)
BOILERPLATE = random_sentences(4, 2)
COMMENTS_HTML = "".join(
    f'<div class="c7"><b>{random_text(n, 2)}</b><p>{random_sentences(n, 3)}</p></div>'
    for n in range(10, 30)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{BOILERPLATE}</p></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1><p>By someone</p></header>{BODY}<div class="ad-slot">{BOILERPLATE}</div>
        <aside>{BOILERPLATE}</aside><form><p>{BOILERPLATE}<textarea>x</textarea></form>{LINKS}<footer>{BOILERPLATE}</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{random_sentences(5, 40)}</article></section></main>""",
    "named boxes": f"""<div class="cookieNotice">{BOILERPLATE}</div><div class="page has-sidebar"><div class="post">
        <h1>Title</h1><div class="entry">{BODY}</div></div><div id="sidebar"><p>{random_sentences(6, 30)}</div></div>""",
    "meaningless names": f"""<div class="c1">{LINKS}</div><div class="c2"><div class="c3"><h1>Title</h1>{BODY}</div>
        <div class="c4"><h3>More</h3><p>{BOILERPLATE}</p></div><div class="c6">{COMMENTS_HTML}</div></div><div>{BOILERPLATE}</div>""",
    "no names": f"<div>{LINKS}</div><div><p>{BOILERPLATE}</div><div><h1>Title</h1>{BODY}</div><div><p>{BOILERPLATE}<p>{C}</div>",
    "table": f"<table><tr><td colspan=2>{C}<tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td><p>{BOILERPLATE}<tr><td>{C}</table>",
    "form around all": f'<form><div class="menu">{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>',
    "line breaks": f'<div><div class="c1">{TEXT.replace(". ", ".<br>")}</div><div class="c2"><p>{C}</div></div>',
    "a box per block": f"<div>{C}</div><div><div>{TEXT.replace('. ', '.</div><div>')}</div></div>",
    "long remarks": f'<main><article><h1>Title</h1>{BODY}</article><div>{f"<p>{A}" * 8}</div></main>',
    "bare": f"<h1>Title</h1>{BODY}<div>{C}</div>",
    "sections": f"""<div>{BOILERPLATE}</div><article><h1>Title</h1><div><p>{A}</p><h2>Part two</h2></div><section><ol><li>one
        <li>two</ol></section><div><div>{C}</div><div>{B}<br>Ok.</div></div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = "</p><p>no"</script></head>'
    assert extract_page_text(f"{head}<body>{LAYOUTS[layout]}") == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &eacute;&#x1F600;&#233;\n\t c<b>d</b>e<br>f<!-- no --></p>",
            "a&b <p> é😀é cde f",
        ),
        (
            "<p>Read <a href=x>this</a> first, <span hidden><span>no</span>no</span>please.",
            "Read this first, please.",
        ),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (
            f"<nav>{LINKS}</nav><div class=ad>{BOILERPLATE}</div><article></article><footer>{BOILERPLATE}</footer>",
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"</div></p><![odd]><p>x &#{'9' * 5_000};", "x \N{REPLACEMENT CHARACTER}"),
    ],
    ids=["references", "inline", "no markup", "no article", "deep", "broken"],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_handles_fuzzed_html():
    rng = Random(0)
    fragments = re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))
    fragments += ["<", ">", "&", "<!", "<![", "text. ", "<svg>", '"'] * 30
    for _ in range(3_000):
        text = extract_page_text("".join(rng.choices(fragments, k=30)))
        assert text == " ".join(text.split())


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_null_empty_and_large_pages(spark, copies):
    cases = [(None, ""), ("", ""), (f"<p>{A}" * 5_000, " ".join([A] * 5_000))] * copies
    pages_df = literal_frame(
        spark, [(page, "replaced") for page, _ in cases], "html string, text string"
    )
    actual = dicts(extract_main_text(with_colliding_columns(pages_df)))
    assert_same_rows(((row["html"], row["text"]) for row in actual), cases)
    assert colliding_columns_preserved(actual)


def test_job_returns_article_text_for_each_page(spark):
    expected = []
    for page in read_test_rows("sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        map(tuple, jobs.main_texts(spark, get_test_data_dir("sf0.1")).collect()),
        expected,
    )
