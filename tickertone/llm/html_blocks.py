"""Parse HTML into blocks of visible text, each linked to its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

# Block-level elements start a new text block; all others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements, raw text elements, and elements whose content is excluded from the extracted text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Custom elements are treated as inline within these text elements, and as block-level elsewhere.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Class and id tokens that identify an ad, even inside a paragraph.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising sponsor sponsored".split()
)
# Class names are truncated at these tokens: what follows describes an element's contents or topic, not its role.
QUALIFIERS = frozenset("category has no tag topic with without".split())

# Limit nesting depth, as browsers do. Deeper elements become siblings and keep their text.
_MAX_DEPTH = 256

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references far outside the Unicode range, which can exceed Python's int conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id and role tokens, and ``path`` is its tag path id.

    Cells in the same row get different path ids because they are often used as layout columns.
    """

    tag: str
    names: frozenset[str] = frozenset()
    parent: Element | None = None
    path: int = 0
    depth: int = 0
    cells: int = 0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then its ancestors, up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False)
class Block:
    element: Element
    text: str
    link_chars: int

    @property
    def plain_chars(self) -> int:
        return len(self.text) - self.link_chars


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize an element's class, role, id and custom tag name. Heading ids only repeat the text and are skipped."""
    labels = " ".join(attributes.get(name, "") for name in ("class", "role")).split()
    labels += [
        tag if "-" in tag else "",
        "" if tag in HEADINGS else attributes.get("id", ""),
    ]
    name_tokens = {"aria-hidden"} if attributes.get("aria-hidden") == "true" else set()
    for label in filter(None, labels):
        name_tokens.update(
            takewhile(
                lambda word: word not in QUALIFIERS,
                map(str.lower, _NAME_WORD.findall(label)),
            )
        )
    return frozenset(name_tokens)


@dataclass
class _BlockParser:
    """HTML parser that collects text blocks with browser-style error recovery."""

    blocks: list[Block] = field(default_factory=list)
    open: list[Element] = field(default_factory=lambda: [Element("html")])
    open_tags: Counter = field(default_factory=Counter)
    paths: dict[tuple, int] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    in_link: bool = False
    line_is_empty: bool = True
    # Hidden subtree state: its root tag, that tag's nesting count, and the block depth where it started.
    hiding_tag: str = ""
    hiding_count: int = 0
    hiding_depth: int = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self.hiding_count:
            self.parts.append(unescape(_OVERLONG_CHAR_REF.sub("\ufffd", raw_text)))
            self.link_chars += len(self.parts[-1].strip()) * self.in_link
            self.line_is_empty &= raw_text.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                Block(self.open[-1], text, min(self.link_chars, len(text)))
            )
        self.parts, self.link_chars = [], 0

    def _break_line(self) -> None:
        """Treat a single line break as a space and a blank line as the end of the block."""
        if self.line_is_empty:
            self.end_block()
        self.text(" ")
        self.line_is_empty = True

    def _close_innermost(self) -> str:
        self.end_block()
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        self.in_link = False
        if len(self.open) < self.hiding_depth:
            self.hiding_count = 0
        return tag

    def _open_block(self, tag: str, name_tokens: frozenset[str]) -> None:
        self.end_block()
        while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        if tag not in VOID_TAGS:
            parent = self.open[min(len(self.open), _MAX_DEPTH) - 1]
            parent.cells += tag == "td"
            path_id = self.paths.setdefault(
                (parent.path, tag, name_tokens, parent.cells), len(self.paths) + 1
            )
            self.open.append(
                Element(tag, name_tokens, parent, path_id, parent.depth + 1)
            )
            self.open_tags[tag] += 1

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        name_tokens = _extract_name_tokens(tag, attributes)
        is_block = tag in BLOCK_TAGS or (
            "-" in tag
            and self.open[-1].tag not in TEXT_TAGS
            and not raw_attrs.endswith("/")
        )
        if is_block:
            self._open_block(tag, name_tokens)
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self.in_link = "href" in attributes
        if tag in VOID_TAGS or (raw_attrs.endswith("/") and not is_block):
            return
        is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        )
        if self.hiding_count:
            self.hiding_count += tag == self.hiding_tag
        elif (
            tag in SKIPPED_TAGS
            or is_hidden
            or (not is_block and name_tokens & ADVERT_NAMES)
        ):
            self.hiding_tag, self.hiding_count, self.hiding_depth = (
                tag,
                int(tag != "body"),
                len(self.open),
            )

    def end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif self.hiding_count and tag == self.hiding_tag:
            self.hiding_count -= 1
        elif tag == "a":
            self.in_link = False
        elif tag == "p":
            self.end_block()


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.text(html[position : markup.start()])
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        position = markup.end()
        if is_end_tag:
            parser.end_tag(tag)
        elif tag in RAW_TAGS:
            position = _RAW_END[tag].search(html, position).start()
        elif tag:
            parser.start_tag(tag, markup[3])
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks
