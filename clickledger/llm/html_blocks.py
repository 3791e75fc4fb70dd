"""Parses possibly malformed HTML into blocks of visible text, each linked to its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import Self

# HTML tag categories used by the parser.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds the tokens of its class, id, role and itemprop; ``box`` is its enclosing block.

    ``role`` is 'link' for hyperlinks, the role attribute if that is 'main' or 'article', and otherwise the tag name.
    """

    tag: str
    role: str = ""
    classes: str = ""
    names: frozenset[str] = frozenset()
    parent: Self | None = None
    box: Self | None = None
    depth: int = 0
    is_hidden: bool = False


@dataclass(slots=True)
class Block:
    """The ``text`` between two block boundaries, with the number of characters each element directly contains."""

    text: str
    box: Element
    sizes: list[tuple[Element, int]]


class Page:
    """A parsed HTML page, with ``elements`` in start tag order and non-empty ``blocks`` in document order."""

    def __init__(self, html: str):
        self._current = self._box = Element("")
        self.elements, self.blocks = [self._current], []
        self._open, self._runs = Counter(), []
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                pos = (
                    pos
                    if markup["attributes"].endswith("/")
                    else _RAW_TEXT_ENDS[tag].search(html, pos).end()
                )
            elif tag:
                self._start(tag, markup["attributes"])
        self._add_text(html[pos:])
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
            while self._box.tag == "p" or self._box.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._box.tag)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a" == self._current.tag:
            self._end(tag)
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        role, classes, names, is_hidden = _parse_attributes(tag, attributes)
        is_hidden = (
            is_hidden
            and tag not in ("html", "body")
            or tag in SKIPPED_TAGS
            or self._current.is_hidden
        )
        self._current = Element(
            tag,
            role,
            classes,
            names,
            self._current,
            self._box,
            self._box.depth + 1,
            is_hidden,
        )
        if tag in BLOCK_TAGS:
            self._box = self._current
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its unclosed descendants. An unmatched end tag closes nothing."""
        if tag in BLOCK_TAGS:
            self._finish_block()
        while self._open.get(tag):
            closed = self._current
            if closed is self._box:
                self._finish_block()
            self._current, self._box = closed.parent, closed.box
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._runs.append(
                (
                    self._current,
                    (
                        unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                )
            )

    def _finish_block(self) -> None:
        if self._runs:
            if text := " ".join("".join([run for _, run in self._runs]).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._box,
                        [(element, len(run.strip())) for element, run in self._runs],
                    )
                )
            self._runs = []


def tree_distance(left: Element, right: Element, limit: int) -> int:
    """Return the path length between two block elements, capped at ``limit``."""
    distance = 0
    while left is not right and distance < limit:
        left, right = (
            (left.box, right) if left.depth > right.depth else (left, right.box)
        )
        distance += 1
    return distance


@lru_cache(maxsize=64)
def _parse_attributes(
    tag: str, attributes: str
) -> tuple[str, str, frozenset[str], bool]:
    """Return ``(role, classes, names, is_hidden)``. Heading ids are ignored since they only repeat the heading text."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = values["role"] if values.get("role") in ("main", "article") else tag
    if tag == "a" and "href" in values:
        role = "link"
    if tag in HEADINGS:
        values.pop("id", None)
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE.search(values.get("style", ""))
    return (
        role,
        values.get("class", ""),
        frozenset(map(str.lower, _NAME_PART.findall(names))),
        bool(is_hidden),
    )
