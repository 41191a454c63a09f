"""Parse a web page into visible text blocks and classify each block from its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash


class Zone(IntEnum):
    """Page region of a block, ordered from least to most likely to be main content. ``FURNITURE`` is boilerplate."""

    HIDDEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """The words between two block-level tags. Blocks with the same DOM path share a ``slot`` hash."""

    zone: Zone
    slot: int
    words: list[str]


_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements whose end tag may be omitted, since the next start tag of the same type implicitly closes them.
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe widget""".split()
)
# Classes such as "has-sidebar" and "tag-cookies" describe the page rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def blocks_of(html: str) -> list[Block]:
    """Return visible blocks in page order, decoding character references. Tolerates missing or duplicate end tags."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas Python's parser fails on those it does not recognise.
    parser.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD;", html.replace("<![", "<! [")))
    parser.close()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    zone: Zone
    title_zone: Zone
    slot: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, Zone.UNMARKED, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._zone, self._slot = Zone.UNMARKED, 0
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
        if tag not in _VOID_TAGS:
            parent, attributes = self._open[-1], dict(attrs)
            inherits_path = tag in _INLINE_TAGS or tag == "p" and not attributes
            path_hash = parent.slot if inherits_path else _slot(parent, tag, attributes)
            self._open.append(
                _Element(tag, *_zones(parent, tag, attributes), path_hash)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
        remaining = max(0, self._open_tags[tag] - 1)
        while self._open_tags[tag] > remaining:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        zone = self._open[-1].zone
        if zone == Zone.HIDDEN:
            return
        if zone != self._zone:
            self._end_block()
            self._zone = zone
        self._slot = self._open[-1].slot
        self._pieces.append(data)
        self._only_links = self._only_links and (
            self._open_tags["a"] > 0 or not any(map(str.isalnum, data))
        )

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            is_menu = self._only_links and self._zone == Zone.UNMARKED
            self.blocks.append(
                Block(Zone.FURNITURE if is_menu else self._zone, self._slot, words)
            )
        self._pieces, self._only_links = [], True


def _slot(parent: _Element, tag: str, attributes: dict[str, str | None]) -> int:
    """Hash a new element's DOM path. The hash is stable across processes."""
    return (
        xxhash.xxh3_64_intdigest(
            f"{tag} {attributes.get('class')!r}".encode(), parent.slot
        )
        >> 1
    )


def _zones(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> tuple[Zone, Zone]:
    """Return the zones for a new element and for headings inside it. They differ within an article's own header."""
    role = attributes.get("role")
    boilerplate_names = _find_boilerplate_names(attributes)
    if parent.zone == Zone.HIDDEN or tag in _NON_TEXT_TAGS or _is_invisible(attributes):
        zone = Zone.HIDDEN
    elif tag in ("html", "body"):
        zone = parent.zone
    elif "main" in (tag, role):
        zone = max(parent.zone, Zone.MAIN)
    elif tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or boilerplate_names:
        is_content_header = parent.zone >= Zone.MAIN and (
            tag == "header" or boilerplate_names == {"header"}
        )
        return Zone.FURNITURE, parent.zone if is_content_header else Zone.FURNITURE
    elif parent.zone != Zone.FURNITURE and (
        "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    ):
        zone = Zone.ARTICLE
    else:
        return (
            parent.title_zone if tag in ("h1", "h2") else parent.zone
        ), parent.title_zone
    return zone, zone


def _find_boilerplate_names(attributes: dict[str, str | None]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    class_and_id = _DESCRIPTIVE_CLASS.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return _BOILERPLATE_NAMES.intersection(
        map(str.lower, _NAME_PART.findall(class_and_id))
    )


def _is_invisible(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _INVISIBLE_STYLE.search(style))
