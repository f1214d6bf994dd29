"""Pages with broken markup: no text is lost, none is added, and time grows with the page."""

from __future__ import annotations

import time

import pytest

from orderlens.llm.html_text import main_text, parts_of

# Pages made up for the test.
PAGES = {
    "<article><p>One<b title=it's>two</b> three</p><p>it's four</p></article>": "Onetwo three\nit's four",
    "<article><p>One</p></article><script>var text = 'x'": "One",
    "<article><p>One</p><style>p { }": "One",
    "<article><p>One</p><!-- <p>never closed": "One",
    "<article><p>One <!-- a > b -->two</p><!--> three</article>": "One two\nthree",
    "<article><p title=\"a > b\" data-x='>'>One</p></article>": "One",
    "<article><p title=\"never closed>One</p><p>Two</p></article>": "One\nTwo",
    "<article><script>if (a</b) '</script' </script >One</article>": "One",
    "<article><p data-id=header title='class=ad'>One</p></article>": "One",
    "<article>a < b <> c </ d> e</article>": "a < b <> c e",
    "<article><p>One</p></article><div class='post-comments'><p>Nice!</p></div><div id=comment-section>So nice!</div>": "One",
    "<article><p>One</p><section id=handling-comments><p>Two</p></section></article>": "One\nTwo",
}


@pytest.mark.parametrize("page", PAGES)
def test_broken_markup(page):
    assert main_text(page) == PAGES[page]


def test_borders_hold_without_a_marked_article():
    story = ["By a writer", "A long line of the story. " * 6, "One", "Two", "Three", "Four", "And so it ends. " * 8, "End"]
    page = "<p><a href=x>Home</a><div>" + "".join(f"<p>{line}</p>" for line in story) + "</div><p><a href=y>More stories</a><p><a href=y>Contact</a>"
    assert main_text(page) == "\n".join(line.strip() for line in story)


@pytest.mark.parametrize("piece", ["<a ", "<a b='", '<a b="', "<a b=\">' ", "<", "<!--", "<!", "</", "<script>", "<b x=", "aaaa", "<a b=c\" d='>", "class ", "< a"])
def test_time_grows_with_the_page(piece):
    for page in (piece * (300_000 // len(piece)), "<p " + piece * (300_000 // len(piece)) + ">"):
        start = time.perf_counter()
        sum(1 for _ in parts_of(page))
        main_text(page)
        assert time.perf_counter() - start < 10
