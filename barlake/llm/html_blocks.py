"""Parse a web page into leaf text blocks in a single linear pass that tolerates malformed HTML."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden=["']?true"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{8,}+;?|(&#)0++(?=[0-9])")

# HTML tag categories that affect block segmentation.
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title"
)
_VOID_TAGS = "area base br col embed hr img input link meta param source track wbr"
_INLINE_TAGS = (
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr"
)
_SIBLING_CLOSED_TAGS = "dd dt li option td th tr"

_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS.split()
}
_VOID_NAMES = frozenset(_VOID_TAGS.split())
_INLINE_NAMES = frozenset(_INLINE_TAGS.split())
_SIBLING_CLOSED_TAG_SET = frozenset(_SIBLING_CLOSED_TAGS.split())

# Separators between consecutive blocks, from lowest to highest precedence.
_SEPARATORS = ("", " ", "\n")


class Block(NamedTuple):
    """A line of text, or part of a line delimited by an inline element that has its own `marks`."""

    text: str
    joint: str
    linked_share: float


@dataclass(slots=True)
class Element:
    """An element spanning blocks [`first`, `stop`). `marks` holds its dot-prefixed class tokens."""

    name: str
    marks: list[str]
    first: int
    stop: int = 0

    @property
    def is_inline(self) -> bool:
        return self.name in _INLINE_NAMES


class Page(NamedTuple):
    """A parsed page. The `elements` that contain a block form its tag path, outermost first."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(page: str) -> Page:
    """Extract visible text blocks in document order, decoding entities and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        parser.text(page[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups()
        name = name and name.lower()
        if name in _NON_RENDERED_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                end_tag = _NON_RENDERED_END_PATTERNS[name].search(page, position)
                position = end_tag.start() if end_tag else len(page)
        elif name:
            parser.tag(name, attributes, bool(closing))
    parser.text(page[position:])
    return parser.finish()


def joined(blocks: Iterable[Block], keep_mask: Iterable[bool]) -> str:
    """Concatenate the kept blocks, using the highest-precedence separator across skipped blocks."""
    parts, separator = [], ""
    for block, is_kept in zip(blocks, keep_mask):
        separator = max(separator, block.joint, key=_SEPARATORS.index)
        if is_kept:
            parts += separator, block.text
            separator = ""
    return "".join(parts[1:])


class _BlockParser:
    def __init__(self):
        self._page = Page([], [])
        # Stack of open elements, each paired with the innermost block-level tag at that depth.
        self._open = [(Element("", [], 0), "")]
        self._depths = Counter[str]()
        self._pieces: list[str] = []
        self._line: list[tuple[str, str]] = []
        self._joint, self._size, self._linked = "\n", 0, 0
        self._in_link = False

    def text(self, raw: str) -> None:
        if raw:
            self._pieces.append(_decode_entities(raw) if "&" in raw else raw)
            self._size += len(raw)
            self._linked += len(raw) * self._in_link

    def tag(self, name: str, attributes: str, closing: bool) -> None:
        if name == "a":
            self._in_link = not closing
        elif name == "br":
            self._pieces.append(" ")
        elif name not in _INLINE_NAMES:
            self._end_line()
        if closing:
            self._close(name)
        elif name not in _VOID_NAMES:
            self._enter(name, _extract_attribute_marks(attributes))

    def finish(self) -> Page:
        self._end_line()
        blocks, elements = self._page
        for element, _ in self._open:
            element.stop = len(blocks)
        return Page(
            blocks, [element for element in elements if element.first < element.stop]
        )

    def _enter(self, name: str, marks: list[str]) -> None:
        block_tag = self._open[-1][1]
        if name not in _INLINE_NAMES:
            if (
                block_tag in ("p", "head")
                or block_tag == name
                and name in _SIBLING_CLOSED_TAG_SET
            ):
                self._close(block_tag)
            block_tag = name
        elif marks:
            self._end_block()
        elif not self._depths[name]:
            # Track an unmarked inline element only if its end tag could close a marked one.
            return
        element = Element(name, marks, len(self._page.blocks) + len(self._line))
        # Page-level classes carry no information about individual blocks.
        if name not in ("html", "body") and (marks or block_tag == name):
            self._page.elements.append(element)
        self._open.append((element, block_tag))
        self._depths[name] += 1

    def _close(self, name: str) -> None:
        """Close an element and its unclosed descendants. Unmatched end tags are ignored."""
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            element, _ = self._open.pop()
            if element.marks:
                self._end_block()
            element.stop = len(self._page.blocks) + len(self._line)
            self._depths[element.name] -= 1

    def _end_block(self) -> None:
        raw, self._pieces = "".join(self._pieces), []
        self._joint = self._joint or " " * raw[:1].isspace()
        if text := " ".join(raw.split()):
            self._line.append((text, self._joint))
            self._joint = " " * raw[-1].isspace()

    def _end_line(self) -> None:
        if self._size:
            self._end_block()
            self._page.blocks.extend(
                Block(*part, self._linked / self._size) for part in self._line
            )
            self._line, self._joint, self._size, self._linked = [], "\n", 0, 0


def _extract_attribute_marks(attributes: str) -> list[str]:
    if not attributes:
        return []
    tokens = _NAME_WORD_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return [f".{token.lower()}" for token in tokens] + [".hidden"] * bool(
        _HIDDEN_PATTERN.search(attributes)
    )


def _decode_entities(raw: str) -> str:
    """Decode HTML entities, first shortening long numeric ones to avoid Python's int digit limit."""
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub(lambda match: match[1] or "�", raw)
    )
