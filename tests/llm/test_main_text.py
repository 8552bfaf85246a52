"""Which parts of made-up web pages count as their main text."""

from __future__ import annotations

import time

import pytest

from dispatchscope.llm.maintext import main_text

PARAGRAPHS = [f"Paragraph {i} of the story, which is long enough, has commas, and ends here." for i in range(4)]
STORY = "".join(f"<p>{x}</p>" for x in PARAGRAPHS)
OFFER = "<p>Buy this thing now, it is good.</p>"


def _page(body: str) -> list[str]:
    return main_text(f"<html><body>{body}</body></html>").split("\n\n")


def test_a_form_around_the_whole_page_keeps_its_story():
    assert _page(f"<form action=/x><div>{STORY}</div><label>Name</label><input><button>Send</button></form>") == PARAGRAPHS
    assert _page(f"<article>{STORY}<form><p>Your mail, please.</p><input></form></article>") == PARAGRAPHS


def test_names_of_headings_and_inline_elements_say_nothing():
    story = STORY.replace("Paragraph 0", "<span class=share>Paragraph</span> 0")
    assert _page(f'<article><h1 class="ui header">A title</h1>{story}</article>') == ["A title", *PARAGRAPHS]


@pytest.mark.parametrize("name", ["promo-box", "sidebar-left", "box"])
def test_short_boxes_beside_a_story_are_left_out(name):
    assert _page(f"<div class=story>{STORY}</div><div class={name}>{OFFER}</div>") == PARAGRAPHS
    assert _page(f"<div class={name}>{OFFER}</div><article>{STORY}</article>") == PARAGRAPHS


def test_comments_within_an_article_are_left_out_however_long():
    replies = STORY.replace("story", "reply") * 3
    assert _page(f'<article>{STORY}<div class="comment-thread">{replies}</div></article>') == PARAGRAPHS


def test_a_teaser_in_an_article_of_its_own_is_left_out():
    teaser = "<article><h2>Another story</h2><p>It begins, as others do.</p></article>"
    assert _page(f"{teaser}<article>{STORY}</article>{teaser}") == PARAGRAPHS
    assert _page(f"<main>{teaser}<article>{STORY}</article></main>") == PARAGRAPHS


def test_a_page_without_containers_keeps_short_blocks_but_no_menu():
    body = f"<ul class=links><li><a href=/a>All about things</a></ul><h1>A title</h1>{STORY}<ul><li>milk<li>eggs</ul>"
    assert _page(body) == _page(f"<form>{body}</form>") == ["A title", *PARAGRAPHS, "milk", "eggs"]


def test_a_heading_before_the_story_counts_with_it():
    assert _page(f"<div class=title><h1>A title</h1></div><div class=story>{STORY}</div>") == ["A title", *PARAGRAPHS]


@pytest.mark.parametrize("opening, closing", [("<div>x", ""), ("<div>x", "</b></i></div>"), ("<b>x", "<p>y</q>"), ("<ul><li>x", "</li><li>y")])
def test_twenty_thousand_unclosed_tags_take_seconds(opening, closing):
    start = time.perf_counter()
    assert main_text(opening * 20_000 + closing * 20_000).count("x") == 20_000
    assert time.perf_counter() - start < 20


def test_a_long_page_is_read_whole():
    assert len(_page(f"<article>{STORY * 10_000}</article>")) == 40_000
