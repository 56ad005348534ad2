"""Main text of made-up web pages."""

from __future__ import annotations

import time

import pytest

from salesmart.llm.pages import page_text, page_texts, read_page

SCHEMA = "page_id long, url string, html string, host string, text string"


def texts(spark, pages):
    rows = [(i, url, source, "h", "t") for i, (url, source) in enumerate(pages)]
    found = page_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


@pytest.mark.parametrize(("source", "expected"), [
    ("", ""),
    ("plain text only", "plain text only"),
    ("<article><h1>A &amp; B</h1><p>One\n two&nbsp;three<p>Four <b>fi</b>ve<br>six</article><p>after", "A & B\n\nOne two three\n\nFour five six"),
    ("<article>a < b &lt;p&gt; c > d<script>var t='</p><p>no'</script><style>p{}</style></article>", "a < b <p> c > d"),
    ("<main><header><h1>Title</h1></header>Text<footer>by X</footer><section id='comments'><p>Nice!</section></main>", "Title\n\nText"),
    ("<header><h1>Site</h1></header><div class='side-bar sidebar'>x</div><div>Body <span class=\"ad\">buy</span>text</div>", "Body text"),
    ("<article><!-- <p>hidden</p> --><ul><li>one<li>two<ul><li>deep</ul><li>three</ul></article>", "one\n\ntwo\n\ndeep\n\nthree"),
    ("<article><p>open <a href='x>y'>link</a> end", "open link end"),
    ("<article><form>Name <input></form><nav>m</nav><aside>s</aside><p>Text</p></article>", "Text"),
    ("<article>text <!-- never closed", "text"),
])
def test_one_page(source, expected):
    assert page_text(source, None, frozenset()) == expected


def test_template_of_a_host_without_article_elements(spark):
    """Menu, fixed notices and footer go though nothing marks them; a sentence
    that many pages repeat in their own text stays."""
    page = (
        "<html><body><div id='top'><a href='/'>Home</a> <a href='/{n}'>Part {n}</a></div><div id='post-{n}'><h2>Title {n}</h2>"
        "<p>Words of page {n} that go on for a while, as articles do.</p><p>See you soon.</p>{more}<h6>Switch on your printer now</h6></div>"
        "<div id='end'>Page {n}</div></body></html>"
    )
    more = "<p>See you soon.</p>"
    found = texts(spark, [("http://made-up.example/%d" % n, page.format(n=n, more=more * (n % 2))) for n in range(30)])
    for n, text in enumerate(found):
        assert text.split("\n\n") == [f"Title {n}", f"Words of page {n} that go on for a while, as articles do."] + ["See you soon."] * (1 + n % 2)


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("no address", "<p>a"), ("http://h.example", "<article>x"), ("http://h.example", "<article>x"), ("http://h.example", "<div>y</div>")]
    assert texts(spark, pages) == ["", "", "a", "x", "x", "y"]
    assert texts(spark, [("http://h.example", None)]) == [""]
    assert page_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("piece", ["<div>", "<p>a", "<b>x<p>", "<li>", "<a href=\"", "<!--", "<script>", "</p>", "&amp;", "< "])
def test_time_follows_the_length(piece):
    took = []
    for n in (20_000, 80_000):
        start = time.perf_counter()
        read_page(piece * n)
        took.append(time.perf_counter() - start)
    assert took[1] < 12 * took[0] + 0.5
