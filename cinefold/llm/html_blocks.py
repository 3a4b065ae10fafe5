"""Split HTML pages into blocks of visible text and classify each block by its markup."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from numpy.typing import ArrayLike

from cinefold.llm.html_tags import TagParser

# Block labels derived from markup. FURNITURE is the boilerplate surrounding the article.
UNMARKED, ARTICLE, FURNITURE = range(3)

MAX_LINK_SHARE = 0.7

# Markup is only a heuristic signal. Each point of markup score (``credit``) doubles the weight of a
# region's word count when ranking regions to find the page's article.
MAIN_SCORE = ARTICLE_CREDIT = 1
HEADLINE_SCORE = 2
WRAPPER_SCORE = -1
BOILERPLATE_SCORE = -2
COMMENT_SCORE = -6
# Minimum word count for a boilerplate region without a headline to be an article candidate.
MIN_OVERRIDE_WORDS = 20

# HTML tags grouped by how the parser handles them. Any other tag starts a new block.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select textarea".split()
)
IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
STRUCTURE_TAGS = set(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li pre summary td th".split()
)

# Only these attributes affect how an element's text is classified.
RELEVANT_ATTRIBUTES = set("class hidden id itemprop role style".split())
MAX_CACHED_TAGS = 1_024

# A class, id or ARIA role indicates boilerplate if it ends in one of these words, ignoring generic
# container words. For example, ``related-posts`` matches; ``related-work`` and ``comments-open`` do not.
COMMENT_WORDS = set("comment commentlist comments replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo "
    "related share sidebar social sponsored subscribe".split()
)
GENERIC_CONTAINER_WORDS = set(
    "area articles author bar block body bottom box button buttons container content form icons inner item "
    "items left link links list main meta outer panel post posts primary right secondary section signup "
    "slot stories text thread top unit widget widgets wrap wrapper".split()
)
_MODIFIER_PREFIX = re.compile(r"\b(?:has|no|with|category|tag)[-_]")
# Forms, and boilerplate elements with names matching this pattern, often wrap the entire page.
_LAYOUT = re.compile(
    r"(?:content|layout|main|page)[-_]sidebar|sidebar[-_]content[-_]wrap"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile("[0-9]+")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block of visible text and its markup features.

    ``slot`` is a hash of the block's position in the page template. ``depth`` is the number of
    enclosing elements, and ``shared_depth`` is how many of them also enclose the previous block.
    ``region`` is the index of the innermost enclosing region, with label ``zone`` and markup score
    ``credit``. ``is_structure`` flags headings, quotations, list items and table cells that are not links.
    """

    text: str
    slot: int
    is_headline: bool
    is_structure: bool
    is_link: bool
    depth: int
    shared_depth: int
    region: int
    zone: int = UNMARKED
    credit: int = 0


@dataclass
class _Region:
    """The page root, or an element marked up as main content, an article or boilerplate."""

    number: int
    outer: _Region | None
    mark: int
    credit: int
    in_article: bool = False
    has_headline: bool = False
    n_words: int = 0

    @property
    def is_content(self) -> bool:
        """Whether this is an article or main content region, where a header is not boilerplate."""
        return self.mark != FURNITURE and self.outer is not None

    @property
    def full_credit(self) -> int:
        return self.credit + HEADLINE_SCORE * self.has_headline


@dataclass
class _Element:
    tag: str
    block_tag: str
    path: int
    slot: int
    region: _Region
    is_hidden: bool
    depth: int
    ends_block: bool


def score_region(n_words: ArrayLike, markup_score: ArrayLike) -> ArrayLike:
    """Score a region as a candidate for the page's article. Accepts scalars or arrays."""
    can_override = (n_words >= MIN_OVERRIDE_WORDS) & (
        markup_score > COMMENT_SCORE + ARTICLE_CREDIT
    )
    return (
        n_words
        * 2.0**markup_score
        * ((markup_score > BOILERPLATE_SCORE) | can_override)
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return tag in HIDDEN_TAGS or "hidden" in attributes or "display:none" in style


def _last_words(names: str) -> set[str]:
    last_words = set()
    for name in names.split():
        words = [
            word
            for word in map(str.lower, _NAME_WORD.findall(name))
            if word not in GENERIC_CONTAINER_WORDS
        ]
        last_words.update(() if _MODIFIER_PREFIX.search(name.lower()) else words[-1:])
    return last_words


class _TagInfo:
    """Element features derived from the tag and its attributes, independent of position in the page."""

    def __init__(self, tag: str, *attrs: tuple[str, str | None]) -> None:
        attributes = dict(attrs)
        is_root = tag in ("html", "body")
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        keywords = _last_words(names)
        class_name = attributes.get("class")
        self.is_hidden = _is_hidden(tag, attributes)
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.is_comments = not keywords.isdisjoint(COMMENT_WORDS)
        self.is_furniture = tag in BOILERPLATE_TAGS or not keywords.isdisjoint(
            BOILERPLATE_WORDS
        )
        self.is_article_body = attributes.get("itemprop") == "articleBody"
        self.is_marked = not is_root and (
            self.is_main
            or self.is_furniture
            or self.is_article_body
            or tag in ("article", "header")
        )
        self.may_wrap = self.is_marked and (
            tag == "form" or bool(_LAYOUT.search(names))
        )
        self.label = (
            _NUMBER.sub("", class_name).encode() if class_name and not is_root else None
        )


def _classify_region(
    tag: str, tag_info: _TagInfo, parent: _Region
) -> tuple[int, int] | None:
    """Return the label and markup score of the region a marked element opens, or None if there is none."""
    if tag_info.is_main:
        return None if parent.mark == ARTICLE else (UNMARKED, MAIN_SCORE)
    if tag_info.is_comments:
        return FURNITURE, COMMENT_SCORE
    if tag == "article" and parent.in_article:
        return FURNITURE, min(parent.credit, 2 * BOILERPLATE_SCORE)
    if tag_info.is_furniture or tag == "header" and not parent.is_content:
        return FURNITURE, min(
            parent.credit, WRAPPER_SCORE if tag_info.may_wrap else BOILERPLATE_SCORE
        )
    if tag == "article" or tag_info.is_article_body and parent.mark != ARTICLE:
        return ARTICLE, parent.credit + ARTICLE_CREDIT
    return None


class _BlockParser(TagParser):
    def __init__(self, get_tag_info: Callable[..., _TagInfo]) -> None:
        super().__init__()
        # Block fields up to and including ``region``. The rest are only known after parsing the whole page.
        self.blocks: list[tuple] = []
        self.regions = [_Region(0, None, UNMARKED, 0)]
        self._describe = get_tag_info
        self._open = [_Element("", "", 0, 0, self.regions[0], False, 1, True)]
        self._n_open: defaultdict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._linked_chars = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        is_block = tag not in INLINE_TAGS
        open_tag = self._open[-1].block_tag
        if is_block and (
            open_tag == "p"
            and tag not in HIDDEN_TAGS
            or open_tag == tag in IMPLICITLY_CLOSED_TAGS
        ):
            self.handle_endtag(open_tag)
        relevant_attrs = attrs and [
            attr for attr in attrs if attr[0] in RELEVANT_ATTRIBUTES
        ]
        parent = self._open[-1]
        tag_info = self._describe(tag, *relevant_attrs)
        is_hidden = parent.is_hidden or tag_info.is_hidden
        region = parent.region
        if (
            tag_info.is_marked
            and not is_hidden
            and (label_and_score := _classify_region(tag, tag_info, region))
        ):
            region = _Region(
                len(self.regions),
                region,
                *label_and_score,
                region.in_article or tag == "article",
            )
            self.regions.append(region)
        if not is_hidden and (is_block or region is not parent.region):
            self.end_block()
            # The slot hashes the tag path and the nearest class name, with digits stripped from the class.
            tag_bytes = tag.encode()
            path = zlib.crc32(tag_bytes, parent.path)
            slot = (
                zlib.crc32(tag_bytes, parent.slot)
                if tag_info.label is None
                else zlib.crc32(tag_info.label, path)
            )
            element = _Element(
                tag, tag, path, slot, region, False, parent.depth + 1, True
            )
        else:
            block_tag = tag if is_block else parent.block_tag
            element = _Element(
                tag,
                block_tag,
                parent.path,
                parent.slot,
                region,
                is_hidden,
                parent.depth,
                False,
            )
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            if self._open[-1].ends_block:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if self._open[-1].depth < self._shared_depth:
                self._shared_depth = self._open[-1].depth

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := _collapse_whitespace("".join(self._pieces)):
            element = self._open[-1]
            is_headline = element.block_tag == "h1"
            is_link = self._linked_chars > MAX_LINK_SHARE * len(text)
            is_structure = (
                element.block_tag in STRUCTURE_TAGS or self._n_open["blockquote"] > 0
            )
            flags = is_headline, is_headline or is_structure and not is_link, is_link
            position = element.depth, self._shared_depth, element.region.number
            self.blocks.append((text, element.slot, *flags, *position))
            element.region.has_headline |= is_headline
            element.region.n_words += (
                0 if is_headline or is_link else text.count(" ") + 1
            )
            self._shared_depth = element.depth
        self._pieces, self._linked_chars = [], 0


def _collapse_whitespace(text: str) -> str:
    """Strip the text and collapse each run of whitespace to a single space.

    The fast path relies on the space being the only printable whitespace character.
    """
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def read_pages(pages: Iterable[str]) -> Iterator[list[Block]]:
    """Yield the blocks of each HTML page, caching tag features within and across pages."""
    get_tag_info = lru_cache(MAX_CACHED_TAGS)(_TagInfo)
    return (read_blocks(html, get_tag_info) for html in pages)


def read_blocks(
    html: str, get_tag_info: Callable[..., _TagInfo] = _TagInfo
) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Blocks inside a boilerplate element are labelled ``FURNITURE`` unless that element contains the
    highest-scoring region. This stops a wrapper's tag or name from turning the article into boilerplate.
    """
    parser = _BlockParser(get_tag_info)
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    regions = parser.regions
    wrapper_ids = set()
    zones = [UNMARKED]
    # Comments come after the article, so the first region with a headline and body text is not a
    # comment section, regardless of its name.
    for region in [
        candidate
        for candidate in regions
        if candidate.has_headline and candidate.n_words
    ][:1]:
        region.credit = max(region.credit, BOILERPLATE_SCORE)
    content_region = max(
        regions, key=lambda region: score_region(region.n_words, region.full_credit)
    )
    while content_region:
        wrapper_ids.add(content_region.number)
        content_region = content_region.outer
    for region in regions[1:]:
        if region.number in wrapper_ids or region.mark == UNMARKED:
            zones.append(
                ARTICLE if region.mark == ARTICLE or region.in_article else UNMARKED
            )
        else:
            zones.append(max(region.mark, zones[region.outer.number]))
    region_fields = [(zone, region.full_credit) for zone, region in zip(zones, regions)]
    return [Block._make(fields + region_fields[fields[-1]]) for fields in parser.blocks]
