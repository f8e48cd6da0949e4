"""Fault-tolerant HTML parser that produces an element tree and a stream of tag and text events."""

import re
from collections import Counter
from functools import cached_property
from html import unescape
from typing import NamedTuple

LINK_WORD = "word in a link"

# HTML layout containers, and the other elements that delimit a block of text.
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header html main nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote br caption center dd details dl dt fieldset figcaption figure hgroup hr li
    ol p pre summary table tbody td tfoot th thead tr ul""".split()
    )
)
# Void elements, and elements that are implicitly closed by the next opening tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# HTML elements whose content is never body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# These are not valid code points, and can exceed Python's digit limit for int conversion.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element, with word and link counts aggregated over its subtree."""

    def __init__(self, name: str, parent: "Element | None", attributes: str = ""):
        self.name = name
        self.parent = parent
        self.children = []
        matches = _ATTRIBUTE_PATTERN.findall(attributes)
        self.attributes = {key.lower(): "".join(values) for key, *values in matches}
        self.block = self if name in BLOCK_TAGS else parent.block
        self.linked = name == "a" or bool(parent and parent.linked)
        self.in_headline = name == "h1" or bool(parent and parent.in_headline)
        self.has_headline = name == "h1"
        self.words = self.linked_words = 0
        self.links = int(name == "a")

    @cached_property
    def shows_no_text(self) -> bool:
        """Whether the element is hidden or is non-text content, such as a control or graphic."""
        display_none = _DISPLAY_NONE_PATTERN.search(self.attributes.get("style", ""))
        return (
            self.name in _NON_TEXT_TAGS
            or "hidden" in self.attributes
            or bool(display_none)
        )


class Event(NamedTuple):
    """A parser event for ``element``: a tag such as ``<p`` or ``</p``, or ``count`` words of text.

    ``text`` has character references decoded. It is None for block-level tags and an empty string
    for all other tags.
    """

    kind: str
    element: Element
    count: int
    text: str | None


def parse_html(html: str) -> tuple[list[Element], list[Event]]:
    """Return the elements in document order, root first, and all tag and text events.

    Comments, scripts, styles and the title are dropped.
    """
    stack = [Element("html", None)]
    elements = stack.copy()
    events = []
    open_tag_counts = Counter()
    pos = 0

    def add_text(raw: str) -> None:
        if raw:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw))
            element = stack[-1]
            count = len(text.split())
            element.words += count
            element.linked_words += count * element.linked
            kind = LINK_WORD if element.linked else f"word in {element.block.name}"
            events.append(Event(kind, element, count, text))

    def close_element(name: str) -> Element:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return element

    for match in _MARKUP_PATTERN.finditer(html):
        add_text(html[pos : match.start()])
        pos = match.end()
        _, closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            element = close_element(name) if open_tag_counts[name] else stack[-1]
        else:
            if open_tag_counts["p"] and name in BLOCK_TAGS and name != "br":
                close_element("p")
            if name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
                close_element(name)
            elements.append(element := Element(name, stack[-1], attributes))
            stack[-1].children.append(element)
            is_self_closing = (
                attributes.endswith("/") and name not in _IMPLICITLY_CLOSED_TAGS
            )
            if name not in _VOID_TAGS and not is_self_closing:
                stack.append(element)
                open_tag_counts[name] += 1
        events.append(
            Event(f"<{closing}{name}", element, 1, None if name in BLOCK_TAGS else "")
        )
    add_text(html[pos:])

    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.linked_words += element.linked_words
        element.parent.links += element.links
        element.parent.has_headline |= element.has_headline
    return elements, events
