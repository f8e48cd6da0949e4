"""Tokenize a page into the sequence of tags and words scanned by main content extraction."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from panelspark.llm.markup import Element, parse_html
from panelspark.llm.page_features import (
    BASE_LOG_ODDS,
    BYLINE,
    PageFeatures,
    subtree_sums,
    with_descendants,
)

BOILERPLATE = "furniture"
# Token zones: inside the element marked as the article, outside it, or on a page where no such
# element was found.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Penalty for crossing a boundary of the headline's container: per word it contains, and the cap.
_TOLL_PER_WORD, _MAX_TOLL = 2, 150


class Token(NamedTuple):
    """A tag, the start of likely boilerplate, or a run of ``count`` words.

    ``trust`` is the probability that the token is not boilerplate, taken as the minimum over its
    enclosing elements. ``bias`` is a position-based adjustment to its score, on a scale where one
    word scores at most 1.
    """

    kind: str
    zone: str
    count: int
    text: str | None
    element: Element
    trust: float
    bias: int


class Block(NamedTuple):
    """A text block, with the indices of its ``first`` and ``last`` tokens that contain words.

    ``text`` is the full whitespace-normalized text; ``trusted_text`` excludes likely boilerplate.
    """

    first: int
    last: int
    text: str
    trusted_text: str


class Page:
    """A parsed page whose elements are scored with the given feature ``weights``."""

    def __init__(self, html: str, weights: Mapping[str, float], blind: bool = False):
        self.elements, events = parse_html(html)
        self.features = PageFeatures(self.elements, events, blind)
        self._weights = weights
        non_text = {
            e for e in self.elements if e.shows_no_text
        } - self.features.wrappers
        non_text = with_descendants(self.elements, non_text)
        self._events = [event for event in events if event.element not in non_text]
        self.trust = {None: 1.0}
        for element in self.elements:
            element_trust = self._trust(self.features.of(element))
            self.trust[element] = min(element_trust, self.trust[element.parent])

    def tokens(self) -> list[Token]:
        """Return all tag and word tokens, excluding those in hidden or non-text elements."""
        word_counts = Counter()
        for _, element, count, text in self._events:
            if text and not element.linked and self.trust[element] >= 0.5:
                word_counts[element] += count
        word_counts = subtree_sums(self.elements, word_counts)
        article = self._claimed_article(word_counts)
        article_subtree = with_descendants(self.elements, {article} - {None})
        penalties = (
            {}
            if article and article.name == "article"
            else self._headline_tolls(article, word_counts)
        )
        # A bonus on the headline offsets one penalty, so that text which outweighs the penalty does
        # not displace the headline.
        headline_bonus = max(penalties.values(), default=0)
        tokens = []
        for kind, element, count, text in self._events:
            trust = self.trust[element]
            bias = -penalties.pop(element, 0)
            is_article_tag = element is article and kind.lstrip("</") == element.name
            zone = (
                INSIDE
                if element in article_subtree and not is_article_tag
                else OUTSIDE if article else UNMARKED
            )
            if kind == f"<{element.name}" and trust < 0.5 <= self.trust[element.parent]:
                kind = BOILERPLATE
                trust = self.trust[element.parent]
            elif text and self.features.is_byline(element):
                trust = min(trust, self._trust([BYLINE]))
            elif (
                headline_bonus
                and text
                and count
                and element.in_headline
                and trust >= 0.5
            ):
                bias, headline_bonus = headline_bonus, 0
            tokens.append(Token(kind, zone, count, text, element, trust, bias))
        return tokens

    def _trust(self, features: Iterable[str]) -> float:
        log_odds = BASE_LOG_ODDS + sum(
            self._weights.get(feature, 0.0) for feature in features
        )
        return (1 - math.tanh(min(log_odds, 30) / 2)) / 2

    def _claimed_article(self, word_counts: Counter) -> Element | None:
        """Return the best ``article``, or failing that the content element enclosing all others.

        A candidate needs at least a third of the page's words, unless it is or contains a ``main``
        or an ``article`` with a headline.
        """
        content_elements = [
            e for e in self.elements if e in self.features.claims and word_counts[e]
        ]
        content_subtrees = with_descendants(self.elements, set(content_elements))
        outermost = [
            element
            for element in content_elements
            if element.parent not in content_subtrees
        ]
        candidates = [
            e for e in content_elements if e.name == "article"
        ] or outermost * (len(outermost) == 1)
        min_words = word_counts[self.elements[0]] / 3
        eligible = (
            e
            for e in candidates
            if e in self.features.wrappers or word_counts[e] >= min_words
        )
        return max(
            eligible, key=lambda e: (e.has_headline, word_counts[e]), default=None
        )

    def _headline_tolls(
        self, article: Element | None, word_counts: Counter
    ) -> dict[Element, int]:
        """Return score penalties for the opening tags at the article's likely start and end.

        A headline container is an ancestor of the page's only headline that lies within
        ``article``, has at least two paragraphs, and has no sibling with the same tag and class.
        Text before the innermost container may be a sidebar, and comment-like items after a
        container may be comments, so both must outweigh a penalty. Other text after a container is
        not penalized, because the container may hold only the lead. The penalty on comment-like
        items is capped at their word count.
        """
        headlines = [e for e in self.elements if e.name == "h1" and e.words]
        headlines = [element for element in headlines if self.trust[element] >= 0.5]
        ancestors = [headlines[0].parent] if len(headlines) == 1 else [None]
        while ancestors[-1] not in (article, None):
            ancestors.append(ancestors[-1].parent)
        if ancestors.pop() is not article:
            return {}

        trusted_paragraphs = (
            block for block in self.features.paragraphs if self.trust[block] >= 0.5
        )
        paragraph_counts = subtree_sums(
            self.elements, dict.fromkeys(trusted_paragraphs, 1)
        )
        penalties = {}

        def get_text_children(element: Element | None) -> list[Element]:
            children = element.children if element else self.elements[:1]
            return [child for child in children if paragraph_counts[child]]

        for element in (
            ancestor for ancestor in ancestors if paragraph_counts[ancestor] > 1
        ):
            siblings = get_text_children(element.parent)
            signatures = [
                (sibling.name, sibling.attributes.get("class")) for sibling in siblings
            ]
            if signatures.count(signatures[position := siblings.index(element)]) == 1:
                penalty = min(_TOLL_PER_WORD * word_counts[element], _MAX_TOLL)
                penalties = penalties or {element: penalty}
                for next_sibling in siblings[position + 1 : position + 2]:
                    innermost = next_sibling
                    while len(text_children := get_text_children(innermost)) == 1:
                        innermost = text_children[0]
                    if self.features.signed_boxes(innermost):
                        return penalties | {
                            next_sibling: min(penalty, next_sibling.words)
                        }
        return penalties


def blocks(tokens: list[Token]) -> list[Block]:
    """Split tokens at block-level tags and return the blocks that contain text."""
    result, start = [], 0
    for stop in [
        *(i for i, token in enumerate(tokens) if token.text is None),
        len(tokens),
    ]:
        block_tokens = tokens[start:stop]
        if word_idx := [
            i
            for i, token in enumerate(block_tokens, start)
            if token.text and token.count
        ]:
            text = trusted_text = _join_token_text(block_tokens)
            if any(token.trust < 0.5 for token in block_tokens):
                trusted_text = _join_token_text(
                    token for token in block_tokens if token.trust >= 0.5
                )
            result.append(Block(word_idx[0], word_idx[-1], text, trusted_text))
        start = stop + 1
    return result


def _join_token_text(tokens: Iterable[Token]) -> str:
    return " ".join("".join(token.text for token in tokens).split())
