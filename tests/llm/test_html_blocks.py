"""Tests for segmenting HTML into text blocks. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import sys
from unittest.mock import patch

from cinefold.llm import html_blocks
from cinefold.llm.html_blocks import ARTICLE, FURNITURE, read_blocks, read_pages


def test_tag_classification_is_cached_regardless_of_href():
    pages = [
        f'<li class="item"><a href="/{n}">Page {n}</a></li>' * 5 for n in range(20)
    ]
    with patch.object(
        html_blocks, "_last_words", wraps=html_blocks._last_words
    ) as last_words_spy:
        assert [len(blocks) for blocks in read_pages(pages)] == [5] * 20
    assert last_words_spy.call_count == 2


def test_zone_of_cached_tag_depends_on_ancestors():
    pages = [
        "<header>a</header><article><header>b</header>c</article>",
        "<div hidden><header>d",
        "",
        " ",
    ]
    actual = [
        [(block.text, block.zone) for block in blocks]
        for blocks in read_pages(2 * pages)
    ]
    assert actual == 2 * [
        [("a", FURNITURE), ("b", ARTICLE), ("c", ARTICLE)],
        [],
        [],
        [],
    ]


def test_slots_are_stable_for_empty_numeric_and_duplicate_class_attributes():
    tags = [
        "<p>",
        "<p class>",
        '<p class="">',
        "<p class=1>",
        "<p class=22>",
        "<p class=ad class=3>",
    ]
    slots = [
        blocks[0].slot
        for blocks in read_pages(f"<div class=outer>{tag}x" for tag in tags)
    ]
    assert slots[0] == slots[1] == slots[2] != slots[3] == slots[4] == slots[5]


def test_collapses_all_unicode_whitespace():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        page = f"<p>{space}a{space}b{space}<p>c{space}{space}d<p>{space}<p>e\u200bf"
        assert [block.text for block in read_blocks(page)] == ["a b", "c d", "e\u200bf"]
