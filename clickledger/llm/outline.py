"""Structural features of a page's HTML markup and nesting, used by the block classifier."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

from clickledger.llm.html_blocks import HEADINGS, Block, Element, Page

# Tags and class, id or role keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
# Headings that start comment or ad sections, in English, German, French and Spanish.
BOILERPLATE_HEADING = re.compile(
    r"[\d ]*+((reader )?comments?|leave a (comment|reply)|kommentare?|commentaires?|comentarios?"
    r"|advertisement|anzeige|publicité|publicidad)[\d ():]*",
    re.IGNORECASE,
)
CORE_BLOCKS = 3

_ROOT_TAGS = "", "html", "body"


class ElementContext(NamedTuple):
    """Flags that are set when they apply to an element or any of its ancestors. ``furniture`` marks boilerplate."""

    link: bool = False
    furniture: bool = False
    named_content: bool = False
    article: bool = False
    main: bool = False


class Outline:
    """Structural analysis of a page, computed in time linear in the page size.

    ``titles`` holds the <h1> elements, falling back to the first <h2>. *Prose* is text outside links and boilerplate.
    """

    def __init__(self, page: Page):
        self._page = page
        headings = [block for block in page.blocks if block.box.tag in HEADINGS]
        self._announcing = {
            block.box for block in headings if BOILERPLATE_HEADING.fullmatch(block.text)
        }
        sections = [
            block.box
            for block in headings
            if block.box.tag == "h2" and block.box not in self._announcing
        ]
        self.titles = {
            element for element in page.elements if element.tag == "h1"
        } or set(sections[:1])
        self.settings = self._settings(self._wrappers(sections))

    def prose(self, block: Block) -> list[tuple[ElementContext, int]]:
        """Return the context and size of each run of prose in the block."""
        runs = ((self.settings[element], size) for element, size in block.sizes)
        return [
            (context, size)
            for context, size in runs
            if not (context.furniture or context.link)
        ]

    @cached_property
    def core(self) -> set[Element]:
        """The elements of the main content region, inferred from nesting alone. Empty if none is found.

        The region is the innermost container with all top-level headings, at least ``CORE_BLOCKS`` blocks and a third
        of the prose, plus any siblings with the same tag and classes that contain more than one block. The page root
        qualifies only if it contains enough blocks directly.
        """
        sizes = [
            (block.box, sum(size for _, size in self.prose(block)))
            for block in self._page.blocks
        ]
        boxes = [box for box, size in sizes if size]
        top_heading_tag = min(
            (box.tag for box in boxes if box.tag in HEADINGS), default=None
        )
        n_chars = self._held(sizes)
        n_blocks = self._held((box, 1) for box in boxes)
        n_headings = self._held((box, 1) for box in boxes if box.tag == top_heading_tag)
        containers = [
            element
            for element in self._page.elements
            if n_headings.get(element) == n_headings[None]
        ]
        eligible = [
            node
            for node in containers
            if n_blocks[node] >= CORE_BLOCKS and n_chars[node] * 3 >= n_chars[None]
        ]
        deepest = eligible[-1] if eligible else None
        if (
            deepest is None
            or deepest.tag in _ROOT_TAGS
            and sum(box.box is deepest for box in boxes) < CORE_BLOCKS
        ):
            return set()
        core = set()
        signature = attrgetter("parent", "tag", "classes")
        for element in self._page.elements:
            if (
                element.parent in core
                or signature(element) == signature(deepest)
                and n_blocks[element] > 1
            ):
                core.add(element)
        return core

    def _settings(self, wrappers: set[Element]) -> dict[Element, ElementContext]:
        boilerplate_sections = self._announced()
        contexts = {None: ElementContext()}
        has_h1 = any(title.tag == "h1" for title in self.titles)
        has_lead_article = has_h1 and any(
            element.role == "article" for element in wrappers
        )
        for element in self._page.elements:
            parent_context = contexts[element.parent]
            role = element.role
            names = element.names
            in_content = (
                parent_context.article
                or parent_context.main
                or not names.isdisjoint(CONTENT_NAMES)
            )
            is_page_header = (role == "header" or "header" in names) and not in_content
            is_reply_or_teaser = role == "article" and (
                parent_context.article or has_lead_article
            )
            has_boilerplate_label = (
                element in boilerplate_sections
                or not names.isdisjoint(BOILERPLATE_NAMES)
            )
            likely_boilerplate = (
                role == "form"
                or is_page_header
                or is_reply_or_teaser
                or has_boilerplate_label
            )
            is_code = element.box is not None and element.box.tag == "pre"
            is_boilerplate = (
                role in BOILERPLATE_TAGS
                or likely_boilerplate
                and element not in wrappers
                and not is_code
            )
            contexts[element] = ElementContext(
                parent_context.link or role == "link",
                parent_context.furniture or is_boilerplate,
                parent_context.named_content or not names.isdisjoint(CONTENT_NAMES),
                parent_context.article or role == "article",
                parent_context.main or role == "main",
            )
        return contexts

    def _announced(self) -> set[Element]:
        """Return the containers that start with a comment or ad heading."""
        boilerplate_sections, visited = set(), set()
        for block in self._page.blocks if self._announcing else ():
            if block.box in self._announcing and block.box.box not in visited:
                boilerplate_sections.add(block.box.box)
            box = block.box
            while box is not None and box not in visited:
                visited.add(box)
                box = box.box
        return boilerplate_sections

    def _wrappers(self, sections: Iterable[Element]) -> set[Element]:
        """Return the content wrappers, for which boilerplate signals such as 'has-sidebar' or <form> are ignored.

        A wrapper contains <main>, or a title and half of the page's characters, or a qualifying <article>. An article
        qualifies if it has a title, or half of the page's characters and one of the headings in ``sections``.
        """
        n_chars = self._held(run for block in self._page.blocks for run in block.sizes)
        large = {
            element
            for element in self._page.elements
            if n_chars[element] * 2 >= n_chars[None]
        }
        with_title = self._holders(self.titles)
        content = [
            element
            for element in self._page.elements
            if element.role in (*_ROOT_TAGS, "main")
        ]
        content += [
            element
            for element in with_title | large & self._holders(sections)
            if element.role == "article"
        ]
        return self._holders(content) | {
            element for element in with_title & large if element.role != "header"
        }

    @staticmethod
    def _holders(elements: Iterable[Element]) -> set[Element]:
        """Return the elements and all their ancestors."""
        ancestors = set()
        for element in elements:
            while element is not None and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        return ancestors

    def _held(self, counts: Iterable[tuple[Element, int]]) -> Counter:
        """Sum ``counts`` over each subtree that has any entries. The page total is stored under ``None``."""
        totals = Counter()
        for element, count in counts:
            totals[element] += count
        for element in reversed(self._page.elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals
