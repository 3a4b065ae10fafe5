"""Tests for HTML tag parsing. All markup is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import random
from html.parser import HTMLParser
from unittest.mock import patch

from cinefold.llm.html_blocks import read_blocks
from cinefold.llm.html_tags import TagParser

TAGS = "p DIV a br o:p x-y a.b script Style title textarea scripts".split()
ATTRIBUTES = [
    *(
        "hidden",
        'class=""',
        'CLASS="a b"',
        "id='\"'",
        "href=/a/",
        'href="?a=1&amp;b=2"',
        'alt="<p>"',
    ),
    *(
        "a = b",
        "a==b",
        "a=",
        "a=b=c",
        'a="1"b="2"',
        'a=b"c',
        "a=b\xa0c",
        '"',
        "/",
        "\vx",
    ),
]
TAG_ENDINGS = [">"] * 6 + ["/>", " />", "\n>", "/ >", ""]
TEXTS = [
    *("some words", " ", "é", "&lt;p&gt;", "&#65", "&am", "&", "<", ">", '"', "\0"),
    *("<!-- <p> -->", "<!--", "<!DOCTYPE html>", "<?x>", "</>", "</ p>", "</p x>"),
]


def collect_parser_events(parser: HTMLParser, html: str) -> list[tuple]:
    events = []
    for kind in ("starttag", "endtag", "data", "comment"):
        setattr(
            parser,
            f"handle_{kind}",
            lambda *args, kind=kind: events.append((kind, *args)),
        )
    parser.feed(html)
    parser.close()
    return events


def test_events_match_stdlib_parser_on_random_markup():
    rng = random.Random(0)

    def generate_fragment() -> str:
        tag_body = " ".join(
            [rng.choice(TAGS), *rng.choices(ATTRIBUTES, k=rng.randrange(3))]
        )
        return rng.choice(
            [
                f"<{tag_body}{rng.choice(TAG_ENDINGS)}",
                f"</{rng.choice(TAGS)}>",
                rng.choice(TEXTS),
            ]
        )

    for _ in range(5_000):
        html = "".join(generate_fragment() for _ in range(rng.randrange(20)))
        assert collect_parser_events(TagParser(), html) == collect_parser_events(
            HTMLParser(), html
        ), html


def test_only_scripts_and_malformed_tags_fall_back_to_stdlib_parser():
    items = (
        "<li class='item'><a href=\"/?a=1&amp;b=2\" rel=next>Next</a><br/></li>" * 50
    )
    page = f"{items}<script>'<p>'</script>{items}<!-- note --><div a = b>{items}"
    original_parse = HTMLParser.parse_starttag
    with patch.object(
        HTMLParser, "parse_starttag", autospec=True, side_effect=original_parse
    ) as parse_spy:
        assert [block.text for block in read_blocks(page)] == ["Next"] * 150
    assert parse_spy.call_count == 2
