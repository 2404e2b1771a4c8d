"""Main text of made-up pages with known content."""

import time

import numpy as np
import pytest

from demographix.llm.html_content import extract_pages, main_text, smoothed, threshold

LONG = "This paragraph has enough plain words to look like the body of an article, and then some more of them."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(12)) + "</ul>"
CELLS = [f"c{i}" for i in range(12)]
TABLE = "<table>" + "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in zip(CELLS[::2], CELLS[1::2])) + "</table>"
ITEMS = "<ul>" + "".join(f"<li>{c}</li>" for c in CELLS) + "</ul>"

PAGES = [
    (None, ""), ("", ""), ("<p></p><script>var a='<p>x</p>'</script>", ""),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><div class='ad'>{LONG}</div>"
     f"<article><h1>Head &amp; more</h1><p><b>{LONG}<br><p>Short\n\t one.</p><p>{LONG}</p></article>"
     f"<footer>&copy; {LONG}</footer></body></html>", f"Head & more\n\n{LONG}\n\nShort one.\n\n{LONG}"),
    (f"<body>{MENU}<div id=main-text><h2>A</h2><p>{LONG}<p>B<p>{LONG}</div><div class='user-comments'><p>{LONG}</div>"
     f"<form>{LONG}</form>", f"A\n\n{LONG}\n\nB\n\n{LONG}"),
    (f"<article><header><h1>Title</h1></header><p>One.</p></article><footer>{LONG}", "Title\n\nOne."),
    (f"<header>{LONG}</header><main><section><p>{LONG}</p></section><section><p>{LONG}</p></section></main>",
     f"{LONG}\n\n{LONG}"),
    (f"<article><p>{LONG}</p><p>cut off &am", f"{LONG}\n\ncut off &am"),
    (f"<body>{MENU}<article><p>{LONG * 4}</p><p>{LONG * 4}</p>{TABLE}<section>{ITEMS}</section></article>",
     "\n\n".join([LONG * 4, LONG * 4, *CELLS, *CELLS])),
    (f"<body>{MENU}<div><div>{LONG * 4}</div><div>{LONG * 4}</div>{TABLE}<section>{ITEMS}</section></div>",
     "\n\n".join([LONG * 4, LONG * 4, *CELLS, *CELLS])),
    *((f"<body>{before}<article><h1>Head</h1><p>{LONG}</p></article><div class=sidebar><p>{LONG}</p></div>{after}",
       f"Head\n\n{LONG}")
      for before, after in (("<div class='content-sidebar-wrap'>", "</div>"), ("<form id=page>", "</form>"),
                            ("<form><div class='layout has-sidebar'>", "</div></form>"))),
    (f"<div class='layout has-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=share>{LONG}</div></div>", f"{LONG}\n\n{LONG}"),
    (f"<article><p>{LONG}</p></article><div class=comments><h1>Replies</h1><p>{LONG * 3}</p></div>", LONG),
    (f"<article><h2 id=social-impact>Impact</h2><p>{LONG}</p><section id=search-algorithms><h2 class=share>Search</h2>"
     f"<p>{LONG}</p></section><div id=share-buttons>Share</div></article>", f"Impact\n\n{LONG}\n\nSearch\n\n{LONG}"),
    (f"<article><p>{LONG}</p></article><section class='wide comment-list'><article><p>{LONG}</p></article></section>", LONG),
    (f"<body><div><p>{LONG}</p></div><div id=comments><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    (f"<div class='page has-comments'><article><p>{LONG}</p></article></div>", LONG),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_whole_table(spark):
    rows = [(i, None, h, "x") for i, (h, _) in enumerate(PAGES)] + [(99, "u", "<article><p>" + "a " * 500_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_pages(pages).collect()}
    assert [got[i].text for i in range(len(PAGES))] == [t for _, t in PAGES]
    assert got[99].n_chars == 999_999
    assert extract_pages(pages.limit(0)).count() == 0


def test_smoothing_and_threshold():
    assert np.allclose(smoothed(np.full(5, 3.0)), 3.0)
    assert 2 < threshold(np.array([1.0, 1, 2, 9, 10])) < 9


@pytest.mark.parametrize("noise", ["</i>", "<i>", "<b><div></b>", "<i><hr>", "<div class=share><header>"])
def test_bad_markup_takes_time_in_proportion_to_its_length(noise):
    def seconds(repeats):
        html = "<i>" * repeats + noise * repeats + f"<p>{LONG}"
        start = time.process_time()
        main_text(html)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 20 * max(0.02, min(seconds(5_000) for _ in range(3)))
