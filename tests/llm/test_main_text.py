"""Main texts of made-up pages, and minimum cuts against a search of all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from campaignkit.llm.main_text import extract_main_text, minimum_cut, read_blocks

FILLER = "This sentence is long enough to look like a part of the story, and it ends with a stop. " * 2
STORY = " ".join(FILLER.split())

PAGES = {
    "article between menu, advert and footer": (
        f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul>"
        f"<li><a href='/'>Home</a></li></ul></nav><!-- <p>no --><div class='ad'>{FILLER}</div><article><h1>Title</h1><p>{FILLER}</p>"
        f"<p>Short</p></article><footer>&copy; {FILLER}</footer></body></html>", f"Title {STORY} Short"),
    "no article element": (
        f"<body><div id='top-menu'><a href='/'>Home</a> <a href='/b'>About us</a></div><div class='post-body'><h2>Title</h2><p>{FILLER}"
        f"</p><p>{FILLER}</p></div><div class='cookie-notice'>{FILLER}</div><div class='site-footer'>{FILLER}</div>",
        f"Title {STORY} {STORY}"),
    "boilerplate inside the article": (
        f"<article class='post comments-open'><header><h1>Title</h1></header><p>{FILLER}</p><form><input>{FILLER}<button>Send</button></form>"
        f"<aside>{FILLER}</aside><p>End.</p><section id='comments'><article class='comment'><p>{FILLER}</p></article></section></article>",
        f"Title {STORY} End."),
    "tags missing, crossed and cut off": (
        f"<article><p><b>One<br><p>{FILLER}<p>a < b &amp;&amp; c<i>d</b>e</i><ul><li>x<li>y</ul></article><p class='", 
        f"One {STORY} a < b && cde x y"),
    "form around the whole page": (f"<form id='page'><p>Search</p><main><p>{FILLER}</p></main></form>", STORY),
    "white space and references": (f"<main><p>  a\n\t b&nbsp;&#99;&eacute;</p>{FILLER}</main>", f"a b cé {STORY}"),
    "menu only": ("<nav><a href='/'>Home</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(k, name, html, "clash") for k, (name, (html, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame([*rows, rows[0], (None, None, "<main>x</main>", "clash")],
                                  "page_id long, url string, html string, text string")
    return extract_main_text(pages).collect()


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of(extracted, name):
    found = {row.text for row in extracted if row.url == name}
    assert found == {PAGES[name][1]}


def test_every_row_has_a_result(extracted, spark):
    assert len(extracted) == len(PAGES) + 2
    assert all(row.n_chars == len(row.text) for row in extracted)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_very_long_and_deep_pages_are_read():
    assert len(read_blocks("<div>" * 20_000 + "x" + "</span>" * 20_000)) == 1
    assert len(read_blocks("<p>x" * 50_000)) == 50_000


def test_minimum_cut_equals_the_best_of_all_labellings():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(1, 8)
        costs = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(sides, costs=costs, edges=edges):
            return (sum(abs(c) for c, s in zip(costs, sides) if c and (c > 0) != s)
                    + sum(w for a, b, w in edges if sides[a] != sides[b]))

        best = min(price(sides) for sides in itertools.product([True, False], repeat=n))
        assert price(minimum_cut(costs, edges)) == pytest.approx(best)
