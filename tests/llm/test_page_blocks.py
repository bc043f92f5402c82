"""Page parsing on awkward markup made up for the test: odd names, and tags that never close."""

import time

import pytest

from listenlake.llm.html_text import page_blocks


def test_names_that_only_contain_a_word_for_chrome_keep_their_text():
    page = (
        '<article><p class="navy">one</p><p data-id="share">two</p><p title="a id=share">three</p><p class=share>no</p>'
        '<p class="nav-item 2">no</p><p class="promotional">four</p><é>five</article>'
    )
    assert [text for role, text in page_blocks(page) if role == "article"] == ["one", "two", "three", "four", "<é>five"]


def test_quotes_and_comments():
    assert page_blocks('<main><a title="x > y">one</a> <!-- <p> --> two <b title="never closed>three</b></main>')[0][1] == "one two three"
    assert page_blocks("a < b <!-- never closed <p>c") == [("plain", "a < b")]


@pytest.mark.parametrize("page", [
    '<div class="{}!">x</div>'.format("nav_" * 50_000), "<a " * 50_000, '<a "' * 50_000, '<a "> " ' * 50_000,
    "<div>" * 50_000 + "</p>" * 50_000, "<! " * 50_000, "<nav>" * 50_000 + "<h1>a" * 50_000, "<a b" + " " * 50_000,
])
def test_time_grows_in_proportion(page):
    began = time.process_time()
    page_blocks(page)
    # Quadratic scans take minutes here.
    assert time.process_time() - began < 20
