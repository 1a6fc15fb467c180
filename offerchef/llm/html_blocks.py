"""Parse a web page into leaf text blocks, each annotated with its tag path."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML elements grouped by parsing behaviour: those that start a block, those with no visible text,
# and those whose start tag implicitly closes an open element of the listed types.
_BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu"
    " nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
_INVISIBLE_TAGS = (
    "iframe noscript object script select style svg template textarea title".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords that commonly identify page sections in class, id and role attributes.
_CUE_WORDS = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "masthead": "banner header masthead topbar",
    "colophon": "contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "teaser": "popular recommended related share sharing social tags teaser trending",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "signup": "login newsletter search signup subscribe",
    "comment": "comment comments discussion disqus replies reply respond",
}
_CUE_BY_WORD = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}

MARKS = [*_BLOCK_TAGS, *(f".{cue}" for cue in (*_CUE_WORDS, "hidden"))]
_BIT_BY_MARK = {name: 1 << index for index, name in enumerate(MARKS)}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _INVISIBLE_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A leaf text block. ``outer``, ``inner`` and ``leaf`` are bitmasks over ``MARKS``.

    ``outer`` covers the tag path above the nearest article or main element, ``inner`` the path from
    that element down (the whole path if there is none), and ``leaf`` the block's own element.
    ``climb`` counts the elements closed since the previous block, and ``descent`` those opened.
    """

    text: str
    link_share: float
    outer: int
    inner: int
    leaf: int
    climb: int
    descent: int


def build_mark_mask(names: str) -> int:
    return sum(_BIT_BY_MARK[name] for name in names.split())


_LANDMARKS = build_mark_mask("article main")


def extract_leaf_blocks(page: str) -> list[Block]:
    """Extract the visible text blocks in page order. Accepts any string and runs in linear time.

    Character references are decoded. Whitespace and line breaks in a block collapse to one space.
    """
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            parser.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    parser.text(page[position:])
    parser.finish_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open block elements, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._path = [("", 0, 0, 0)]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._in_link, self._linked_chars = False, 0
        self._last_depth = self._least_depth = 1

    def text(self, raw: str) -> None:
        # Truncate numeric character references: Python rejects integers with thousands of digits,
        # and eight digits already exceed the largest code point.
        decoded = (
            html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._parts.append(decoded)
        self._linked_chars += len(decoded.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _BIT_BY_MARK:
            self._in_link |= tag == "a"
            if tag == "br":
                self._parts.append(" ")
            return
        self.finish_block()
        while self._path[-1][0] == "p" or self._path[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag != "hr":
            leaf_mask = _BIT_BY_MARK[tag] | (
                _extract_cues(attributes) if attributes and tag != "body" else 0
            )
            _, outer, inner, _ = self._path[-1]
            path_masks = (
                (outer | inner, leaf_mask)
                if leaf_mask & _LANDMARKS
                else (outer, inner | leaf_mask)
            )
            self._path.append((tag, *path_masks, leaf_mask))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            self.finish_block()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag == "p":
            self.finish_block()

    def finish_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            depth = len(self._path)
            min_depth = self._least_depth
            link_density = min(self._linked_chars / len(text), 1.0)
            depth_changes = self._last_depth - min_depth, depth - min_depth
            self.blocks.append(
                Block(text, link_density, *self._path[-1][1:], *depth_changes)
            )
            self._last_depth = self._least_depth = depth
        self._parts, self._linked_chars = [], 0

    def _close(self) -> str:
        tag = self._path.pop()[0]
        self._n_open[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._path))
        return tag


@lru_cache(maxsize=256)
def _extract_cues(attributes: str) -> int:
    cue_mask = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(value):
                cue_mask |= _BIT_BY_MARK.get(f".{_CUE_BY_WORD.get(word.lower())}", 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            cue_mask |= _BIT_BY_MARK[".hidden"]
    return cue_mask
