"""Main text of small made-up pages in several layouts, also broken ones."""

import time

import pytest

from lakeshelf.llm.html_text import extract_text, main_text


def prose(start: str, sentences: int = 12) -> str:
    return " ".join([f"{start} goes on, with several words."] * sentences)


MARKED = f"""<!DOCTYPE html><html class="no-js"><head><title>Site</title><style>p{{margin:0}}</style></head><body class="has-sidebar">
<header><h1>Site name</h1><nav><ul><li><a href="/">Home</a></li></ul></nav></header><div class="ad banner">{prose("An advert")}</div>
<article class="post comments-open"><header><h1>The  title</h1></header><p>Short.<p><b>{prose("First")}<br>tail &amp; more</b>
<script>var x = "</p><p>no";</script><ul><li>one<li>two</ul><aside>{prose("Aside")}</aside><div hidden>secret</div>
<section id="comments"><p>{prose("A reader", 50)}</p></section></article><footer>&copy; us</footer></body></html>"""

UNMARKED = f"""<body><div id="menu"><a href="1">One</a> <a href="2">Two</a></div><div><a href="3">Three</a>, <a href="4">four</a></div>
<div class="cookieNotice">{prose("Cookies", 30)}</div><div id="content"><h1>A title</h1><p>Lead.</p><div class="story"><p>{prose("First")}</p>
<h2>Between</h2><p>{prose("Second")}</p><table><tr><td>cell<td>next</table></div><div class="links"><a href="5">Read on</a></div></div>
<ol class="comment-list"><li>{prose("A reader", 50)}</li></ol><form><label>Name</label></form></body>"""


@pytest.mark.parametrize("page, text", [
    (MARKED, ["The title", "Short.", f"{prose('First')} tail & more", "one", "two"]),
    (UNMARKED, ["A title", "Lead.", prose("First"), "Between", prose("Second"), "cell", "next"]),
    ("<main><p>Only\n\t&eacute;t&#233;&nbsp;<i>1</i>23</p></main>", ["Only été 123"]),
    ("<article><p>Be.</p></article><div class='promo'><p>" + prose("Buy") + "</p></div>", ["Be."]),
    ("no markup, a < b", ["no markup, a < b"]),
    ("<nav>Home</nav><footer>End</footer>", []),
    ("", []), ("<", ["<"]), ("<p", []), ("<!-- open", []), ("<script>open", []), ("a</div></p>b", ["a", "b"]),
])
def test_main_text(page, text):
    assert main_text(page) == "\n".join(text)


@pytest.mark.parametrize("page", ["<div>" * 50_000 + "x", "<p>x" * 20_000, "<div a='" * 20_000, "<!--" * 50_000, "<li><b>x" * 20_000])
def test_broken_pages_take_no_longer(page):
    began = time.perf_counter()
    main_text(page)
    assert time.perf_counter() - began < 20


def test_keeps_columns_and_counts_characters(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Ça va 😀</p>", "x"), (1, None, None, "x"), (None, "u", " \n", None)],
                                  "page_id long, url string, html string, path string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "path", "text", "n_chars"]
    assert [tuple(r) for r in found.collect()] == [(1, "u", "x", "Ça va 😀", 7), (1, None, "x", "", 0), (None, "u", None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
