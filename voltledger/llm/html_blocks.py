"""Parse a web page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# Standard HTML elements, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}

# Class or id tokens that indicate an advert, even on an inline element within a sentence.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored".split()
)

# Labels such as has-sidebar or tag-social describe an element's state or topic, not its purpose.
_QUALIFIER = re.compile(
    r"^(?:category|has|no|tag|topic|with|without)[-_A-Z]|^layout|-(?:enabled|layout|open)$"
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A node in the page's tag-path tree: a tag and the tokens of its class, id and role."""

    tag: str
    names: frozenset[str]
    parent: TagPath | None
    children: dict[tuple[str, frozenset[str]], TagPath] = field(default_factory=dict)


@dataclass(frozen=True, slots=True)
class Block:
    """A contiguous block of text; ``linked`` counts the characters inside links."""

    path: TagPath
    text: str
    linked: int


@lru_cache(maxsize=4096)
def _tokenize_labels(labels: str) -> frozenset[str]:
    filtered_labels = " ".join(
        label for label in labels.split() if not _QUALIFIER.search(label)
    )
    return frozenset(token.lower() for token in _NAME_PART.findall(filtered_labels))


def _attribute_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    return _tokenize_labels(
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath("", frozenset(), None)]
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, path); the path is None in hidden or ignored content.
        self._open: list[tuple[str, TagPath | None]] = [("", self.paths[0])]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked, self._in_link = 0, False
        self._blocks_before_link: int | None = None

    def end_block(self) -> None:
        """Flush the buffered text as a block under the innermost visible path."""
        if self._text and (text := " ".join("".join(self._text).split())):
            path = next(path for _, path in reversed(self._open) if path)
            self.blocks.append(Block(path, text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _push(self, tag: str, path: TagPath | None) -> None:
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, path = self._open[-1]
        if path:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _is_inline(self, tag: str) -> bool:
        """Check whether a tag is inline. Custom elements are inline only within a paragraph."""
        return tag in _INLINE_TAGS or not tag.isalnum() and self._open[-1][0] == "p"

    def _end_implied(self, tag: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()

    def _open_block(self, tag: str, names: frozenset[str]) -> None:
        self.end_block()
        parent = self._open[-1][1]
        if (tag, names) not in parent.children:
            parent.children[tag, names] = TagPath(tag, names, parent)
            self.paths.append(parent.children[tag, names])
        self._push(tag, parent.children[tag, names])

    def _end_link(self) -> None:
        """Close the current link and mark the blocks after its first as link text.

        This waits for the end tag so that an unclosed link cannot cover the rest of the page.
        """
        if self._blocks_before_link is not None:
            tail = slice(self._blocks_before_link + 1, None)
            self.blocks[tail] = [
                Block(b.path, b.text, len(b.text)) for b in self.blocks[tail]
            ]
        self._in_link, self._blocks_before_link = False, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_inline = self._is_inline(tag)
        if not (is_inline or tag in _VOID_TAGS or tag in _IGNORED_TAGS):
            self._end_implied(tag)
        attributes = dict(attrs)
        is_visible = self._open[-1][1] is not None
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr" and is_visible:
            self.end_block()
        elif tag in _VOID_TAGS:
            return
        elif not is_visible or tag in _IGNORED_TAGS or attrs and _is_hidden(attributes):
            self._push(tag, None)
        elif not is_inline:
            self._open_block(tag, _attribute_tokens(attributes))
        elif attrs and not ADVERT_NAMES.isdisjoint(_attribute_tokens(attributes)):
            self._push(tag, None)
        elif tag == "a":
            self._in_link = "href" in attributes
            self._blocks_before_link = len(self.blocks) if self._in_link else None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and self._open[-1][1]:
            self._end_link()
        while self._open_tags.get(tag) and self._pop() != tag:
            continue

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._text.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class may reject it."""
        return self.parse_bogus_comment(i, report)


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the visible blocks in document order, and all paths with parents before children.

    Inline tags neither end a block nor appear in its path. End tags may be missing or unmatched.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, parser.paths
