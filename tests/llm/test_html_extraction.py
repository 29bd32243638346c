from __future__ import annotations

import time

import pytest

from strata.llm.html_extraction import extract_main_text, main_text

WEIGHTS = {t: 2.0 for t in ("a", "li", "ul", "div", "nav", "footer", "body", "html", "head")}

PAGES = {
    "<article><h1>Title &amp; more</h1><p>One <b>bo</b>ld\n word.<p>Last.</article><footer>&copy; us</footer>": "Title & more One bold word. Last.",
    "<nav><a>Home</a></nav><main>Text <a href='x>y'>with a link</a><ul><li>and</li><li>a list</li></ul>.</main>": "Text with a link and a list .",
    "<article>Before<div class='ad-box'>Buy this now, buy it, buy it</div>after<!-- <p>no --></article>": "Before after",
    "<body><div><a>One</a> <a>Two</a></div><div>This page has no element for its article at all.</div><div id=comments>Nice nice nice</div></body>":
        "This page has no element for its article at all.",
    "<article>a < b and 1<2 &lt;p&gt; &#233;&nbsp;x</article>": "a < b and 1<2 <p> é x",
    "<article><header><h1>Own header</h1></header>text<script>var t='</p>';</script></article>": "Own header text",
    "<article>cut off in a <b>tag</b> <a hre": "cut off in a tag",
    "<article><p>text</p><form>Name <input> <button>Send</button></form><section class='reader comments'><p>so true</p></section></article>": "text",
    "<div class='site has-sidebar'><article>In a wrapper</article><div class=sidebar>More</div></div>": "In a wrapper",
    "<div class='sidebar-layout'><article>In a layout</article><div class='sidebar-box'>More</div></div>": "In a layout",
    "<article><div class='content-with-sidebar no-comments'>Wrapped inside</div></article>": "Wrapped inside",
    "<div id='sidebar-right'><p>No article element here</p><footer>us</footer></div>": "No article element here",
    "<main>text</main><div class='comment-list'><article>so true, so very true</article></div>": "text",
    "<div class='header'>My Site Name</div><article>The text itself</article><div class='copyright'>All rights</div>": "The text itself",
    "<article>One<div class='share-price'>The share price rose by a third today</div><div class=share><a>Mail</a> <a>Post</a></div>two</article>":
        "One The share price rose by a third today two",
    "<article><section id='search'><h2>Search</h2><p>They went on to search for the lost ship</p></section></article>":
        "Search They went on to search for the lost ship",
    "<div><p>This paragraph stands before a list</p><ul>" + "<li>item of three</li>" * 7 + "</ul><p>and after</p></div>":
        "This paragraph stands before a list " + "item of three " * 7 + "and after",
    "<article>a <a title=it's>link</a> and 'more'</article>": "a link and 'more'",
    "no markup at all": "no markup at all", "": "", "<p></p>": "", "&am": "&am",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html, WEIGHTS) == PAGES[html]


@pytest.mark.parametrize("part", ["<a ", "<a =\"", "<div>", "<div></b>", "<p><div class='share'>", "<!", "<script ", "</script", "&", "<b><i>"])
def test_broken_pages_are_read_in_linear_time(part):
    started = time.process_time()
    main_text("<p>" + part * (1_000_000 // len(part)) + "\"", WEIGHTS)
    assert time.process_time() - started < 10  # a page of 1 MB; twice through it on a slow machine


def test_all_pages_come_back(spark):
    pages = [(i, "u", html, "x") for i, html in enumerate(PAGES)] + [(50, None, None, None), (50, None, None, None),
                                                                   (51, "u", f"<article>{'long ' * 100_000}</article>", None)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(pages) and texts[50] == "" and texts[51] == ("long " * 100_000).strip()
    assert [texts[i] for i in range(3)] == list(PAGES.values())[:3]
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
