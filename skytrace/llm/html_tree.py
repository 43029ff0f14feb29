"""A lenient HTML parser that builds an element tree and a list of text blocks.

Parsing is single-pass and non-recursive, so it runs in linear time even on malformed or deeply
nested markup.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Standard HTML elements, grouped by nesting behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_CONTAINER_TAGS = _BREAK_TAGS | frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTE_TEXT = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>])
          {_ATTRIBUTE_TEXT}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_TEXT})>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text blocks from ``first`` to ``end`` (exclusive).

    ``box`` is the nearest enclosing block-level element, which may be the element itself.
    """

    tag: str
    parent: "Element | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    first: int = 0
    end: int = 0

    def __post_init__(self) -> None:
        self.box = (
            self.parent.box if self.parent and self.tag not in BLOCK_TAGS else self
        )


@dataclass
class TextRun:
    """A run of decoded text that contains no markup."""

    text: str
    element: Element
    in_link: bool


class ParsedPage:
    """A page's ``elements`` in document order, and its ``blocks`` of text runs between breaks."""

    def __init__(self, page: str) -> None:
        self.elements = [Element("body")]
        self.blocks: list[list[TextRun]] = []
        self._runs: list[TextRun] = []
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()

        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), markup["attributes"], bool(markup["closing"])
                )
        self._add_text(page[position:])
        self._close("body")

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        if text and (self._runs or not text.isspace()):
            self._runs.append(TextRun(text, self._open[-1], self._open_tags["a"] > 0))

    def _add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if is_closing and self._open_tags[tag]:
            if tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS or tag == "a":
                self._close(tag)
        elif tag in _BREAK_TAGS or is_closing and tag == "p":
            self._end_block()
        elif not is_closing and tag not in _NON_CONTAINER_TAGS:
            self._start(tag, attributes)
            if attributes[-2:] in ("/", " /", '"/', "'/") and tag not in BLOCK_TAGS:
                self._close(tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open[-1].box.tag == "p":
                self._close("p")
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            current := self._open[-1].box if tag in BLOCK_TAGS else self._open[-1]
        ).tag in tags_to_close:
            self._close(current.tag)
        values = {
            name.lower(): "".join(groups)
            for name, *groups in _ATTRIBUTE.findall(attributes)
        }
        element = Element(tag, self._open[-1], values, first=len(self.blocks))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while self._open:
            element = self._open.pop()
            if element.box is element:
                self._end_block()
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(self._runs)
            self._runs = []
