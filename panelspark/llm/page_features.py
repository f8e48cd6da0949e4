"""Feature extraction for detecting page boilerplate, such as menus, adverts and comments.

This module does not classify. Each element gets a list of features whose weights sum to the
log-odds that it is boilerplate, so an element's content can outweigh a suspicious class or id.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping

from panelspark.llm.markup import HEADING_TAGS, Element, Event

# Minimum words in a paragraph. Shorter blocks may be bylines, dates or captions.
PARAGRAPH_WORDS = 10
BYLINE = "byline"
# The log-odds of an element with no features, and the weight of each feature before training.
# Each word in a class, id or role is also a feature, with zero weight until learned from labels.
BASE_LOG_ODDS = -5.0
PRIOR_WEIGHTS = {
    "comment name": 24.0,
    "furniture name": 15.0,
    "layout name": 11.0,
    "content name": -2.0,
    **{f"tag {name}": 18.0 for name in ("aside", "dialog", "footer", "menu", "nav")},
    **{f"tag {name}": 11.0 for name in ("form", "header")},
    "mostly links": 12.0,
    "signed boxes": 11.0,
    BYLINE: 11.0,
    "most of the prose": -11.0,
    "anchored section": -14.0,
    "article's own header": -22.0,
    "wraps the article": -45.0,
}

# Keywords matched against class, id and role: comment prefixes in several languages, other
# boilerplate, layout regions, and main content markers.
_COMMENT_PATTERN = re.compile("comment(?!ary)|coment|komment|koment|disqus|repl(y|ies)")
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog footer gdpr nav navbar navigation newsletter
    notice pager pagination popup promo related share sharing signup social sponsor sponsored
    subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    "banner header masthead menu modal sidebar toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names such as "has-sidebar", "tag-social" and "ad-free" describe content, not purpose.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
    r"|(?<![a-z])[a-z]+[-_](?:free|enabled|disabled|open|closed)\b"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generic tags that give no signal about an element's purpose.
_NEUTRAL_TAGS = frozenset("body div html p span".split())
_BOX_TAGS = frozenset("article blockquote div li".split())
_LIST_TAGS = frozenset("div dl ol section ul".split())
_MENU_LINKS, _MENU_SHARE = 3, 0.8
_THREAD_BOXES, _MOST = 3, 0.6


def extract_attribute_words(element: Element, *attributes: str) -> set[str]:
    """Return the lowercased words in the given attributes (by default class, id and role)."""
    if not element.attributes:
        return set()
    values = (
        element.attributes.get(name, "")
        for name in attributes or ("class", "id", "role")
    )
    return {
        part.lower()
        for part in _NAME_PART_PATTERN.findall(
            _MODIFIER_PATTERN.sub("", " ".join(values))
        )
    }


class PageFeatures:
    """Feature extractor for a page's elements. With ``blind``, main content markers are ignored."""

    def __init__(
        self, elements: list[Element], events: list[Event], blind: bool = False
    ):
        self.blind = blind
        self.names = {
            e: extract_attribute_words(e) - (_CONTENT_WORDS if blind else set())
            for e in elements
        }
        self.claims = set() if blind else set(filter(self._claims, elements))
        articles = {element for element in self.claims if element.name == "article"}
        main_elements = (
            e
            for e in self.claims
            if e.name == "main" or e in articles and e.has_headline
        )
        self.wrappers = with_ancestors(
            [*main_elements, *(e for e in elements if e.name == "body")]
        )
        self._in_claim = with_descendants(elements, self.claims)
        self._near_claim = self._in_claim | with_ancestors(self.claims)

        block_words = Counter()
        for _, element, count, text in events:
            block_words[element.block] += count * bool(text and not element.linked)
        long_blocks = {b: n for b, n in block_words.items() if n >= PARAGRAPH_WORDS}
        self.paragraphs = {
            block: n
            for block, n in long_blocks.items()
            if block.name not in HEADING_TAGS
        }
        self._prose = subtree_sums(elements, self.paragraphs)
        self._unsigned = subtree_sums(
            elements,
            {
                e: e.words
                for e in elements
                if e in long_blocks or e.name in HEADING_TAGS
            },
        )
        self._threads = set(self._find_threads(elements)) - with_descendants(
            elements, articles
        )
        self._bulk = self._holders_of_most_prose(elements)
        self.headers = set(filter(self._is_own_header, elements))
        self._in_header = with_descendants(elements, self.headers)

    def of(self, element: Element) -> Iterator[str]:
        """Yield the element's features."""
        attr_words = self.names[element]
        tag = element.name
        if tag not in _NEUTRAL_TAGS and not (self.blind and tag in ("article", "main")):
            yield f"tag {tag}"
        if attr_words:
            yield from (f"named {word}" for word in sorted(attr_words))
            yield from self._kinds_of_name(element)
        if element in self.wrappers:
            yield "wraps the article"
        if element in self._bulk:
            yield "most of the prose"
        if element in self.headers:
            yield "article's own header"
        if element in self._threads:
            yield "signed boxes"
        if (
            element.links >= _MENU_LINKS
            and tag in _LIST_TAGS
            and not element.has_headline
        ):
            if element.linked_words >= _MENU_SHARE * element.words:
                yield "mostly links"

    def is_byline(self, element: Element) -> bool:
        """Return whether the element's text is a short, non-heading line in the article header."""
        is_short_header_line = (
            element in self._in_header and element.block not in self.paragraphs
        )
        return (
            is_short_header_line
            and not element.in_headline
            and element.block.name not in HEADING_TAGS
        )

    def signed_boxes(self, element: Element) -> int:
        """Count comment-like children, which have paragraphs plus a short line such as an author.

        Return 0 unless every child that contains paragraphs has a tag in ``_BOX_TAGS``.
        """
        text_children = [child for child in element.children if self._prose[child]]
        num_comment_like = sum(
            child.words > self._unsigned[child] for child in text_children
        )
        return num_comment_like * all(
            child.name in _BOX_TAGS for child in text_children
        )

    def _claims(self, element: Element) -> bool:
        has_content_name = (
            element.name in ("div", "section", "td")
            and self.names[element] & _CONTENT_WORDS
        )
        return element.words > 0 and (
            element.name in ("article", "main") or bool(has_content_name)
        )

    def _kinds_of_name(self, element: Element) -> Iterator[str]:
        attr_words = self.names[element]
        if any(map(_COMMENT_PATTERN.match, attr_words)):
            yield "comment name"
        elif attr_words & _BOILERPLATE_WORDS:
            yield "furniture name"
        elif attr_words & _LAYOUT_WORDS:
            yield "layout name"
        if attr_words & _CONTENT_WORDS:
            yield "content name"
        # A section's id is often a slug of its heading, which gives no signal about its purpose.
        is_heading_or_section = (
            element.name in HEADING_TAGS
            or element.name == "section"
            and self._prose[element]
        )
        if (
            is_heading_or_section
            and len(attr_words) > 1
            and not extract_attribute_words(element, "class", "role")
        ):
            if element in self._in_claim or not self.claims:
                yield "anchored section"

    def _is_own_header(self, element: Element) -> bool:
        is_header = element.name == "header" or "header" in self.names[element]
        has_heading = element.has_headline or any(
            child.name in HEADING_TAGS for child in element.children
        )
        return is_header and has_heading and element.parent in self.claims

    def _find_threads(self, elements: list[Element]) -> Iterator[Element]:
        """Yield likely comment threads: lists of comment-like items that follow other paragraphs."""
        paragraphs_before = 0
        for element in elements:
            if (
                paragraphs_before > 1
                and element.name in _LIST_TAGS
                and not element.has_headline
            ):
                if self.signed_boxes(element) >= _THREAD_BOXES:
                    yield element
            paragraphs_before += element in self.paragraphs

    def _holders_of_most_prose(self, elements: list[Element]) -> set[Element]:
        """Return the elements that contain most of the page's paragraph text.

        Comments are excluded, and elements with the same class are counted together.
        """
        named_comments = {
            e for e in elements if any(map(_COMMENT_PATTERN.match, self.names[e]))
        }
        comments = with_descendants(
            elements, (named_comments | self._threads) - self.wrappers
        )
        paragraphs = {
            block: n for block, n in self.paragraphs.items() if block not in comments
        }
        word_counts = subtree_sums(elements, paragraphs)
        paragraph_counts = subtree_sums(elements, dict.fromkeys(paragraphs, 1))
        words_by_class = Counter()
        paragraphs_by_class = Counter()
        for element in word_counts:
            words_by_class[element.attributes.get("class", element)] += word_counts[
                element
            ]
            paragraphs_by_class[
                element.attributes.get("class", element)
            ] += paragraph_counts[element]
        return {
            element
            for element in word_counts
            for class_key in [element.attributes.get("class", element)]
            if words_by_class[class_key] > _MOST * word_counts[elements[0]]
            and (paragraphs_by_class[class_key] > 1 or element.has_headline)
            and (element in self._near_claim or not self.claims)
        }


def subtree_sums(elements: list[Element], values: Mapping[Element, int]) -> Counter:
    """Sum ``values`` over each element's subtree, omitting subtrees that have no values."""
    sums = Counter(values)
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    """Return the selected elements and all their descendants."""
    result = set(selected)
    for element in elements if selected else ():
        if element.parent in result:
            result.add(element)
    return result


def with_ancestors(selected: list[Element] | set[Element]) -> set[Element]:
    """Return the selected elements and all their ancestors."""
    result = set()
    for element in selected:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
