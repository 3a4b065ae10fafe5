"""An ``HTMLParser`` subclass with a fast path for well-formed tags."""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Depending on the Python version, the base class parses the content of these tags as raw text.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)

_SPACE = r"[ \t\n\r\f]"
_NAME = r"[a-zA-Z][-a-zA-Z0-9:_]*+"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'=>]++)"""
_ATTRIBUTE = re.compile(rf"({_NAME})(?:=({_VALUE}))?")
_TEXT_AND_TAG = re.compile(
    rf"""
    (?P<text> [^<]*+ )
    (?: </ (?P<closed> {_NAME} ) >
      | < (?P<opened> {_NAME} ) (?P<attributes> (?: {_SPACE}++ {_NAME} (?: = {_VALUE} )? )* )
        {_SPACE}*+ (?P<slash> /? ) >
    )
    """,
    re.VERBOSE,
)


class TagParser(HTMLParser):
    """Emits tags and decoded text like ``HTMLParser``, without tracking source text or position.

    The base class needs several regexes and calls per tag. This parser consumes a well-formed tag and
    the preceding text in one match. Comments, scripts and malformed markup fall back to the base class.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def parse_starttag(self, i: int) -> int:
        """Parse the tag at ``i`` and the run of well-formed tags after it, and return the end offset."""
        html, end = self.rawdata, i
        while match := _TEXT_AND_TAG.match(html, end):
            text, end_tag, start_tag, attributes, self_closing = match.groups()
            tag = (end_tag or start_tag).lower()
            if tag in _RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if start_tag:
                self.handle_starttag(
                    tag, _parse_attributes(attributes) if attributes else []
                )
            if end_tag or self_closing:
                self.handle_endtag(tag)
            end = match.end()
        return end if end > i else super().parse_starttag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Advance to ``j`` without tracking line numbers."""
        return j


def _parse_attributes(source: str) -> list[tuple[str, str | None]]:
    return [
        (
            name.lower(),
            unescape(value[1:-1] if value[0] in "\"'" else value) if value else None,
        )
        for name, value in _ATTRIBUTE.findall(source)
    ]
