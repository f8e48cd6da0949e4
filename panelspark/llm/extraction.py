"""Main-text extraction from web pages by maximum subsequence (Pasternack and Roth, 2009).

Labelled pages give the rate p at which each token kind occurs in the main text. A word scores +p
and a tag log(p), so words always raise the score and tags always lower it. A linear scan then finds
the contiguous token span with the highest sum. On a page without an ``article`` element, the
headline's container adds a bounded bias, which long prose next to it can outweigh.

The same pages train a per-element trust score based on names, tag, links and structure. Trust
scales the scores of the element's tokens. A menu or an advert therefore contributes almost nothing
and costs one tag, so the span can extend across it. Low-trust words within the span are dropped.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8

from panelspark.llm.frames import sample_by_key
from panelspark.llm.markup import CONTAINER_TAGS, LINK_WORD
from panelspark.llm.page_features import BASE_LOG_ODDS, PRIOR_WEIGHTS, with_ancestors
from panelspark.llm.page_tokens import (
    BOILERPLATE,
    INSIDE,
    OUTSIDE,
    UNMARKED,
    Page,
    Token,
    blocks,
)
from panelspark.llm.texts import TextBatch, apply_text_udf

MAX_LABELLED_PAGES, MAX_PATTERNS = 2_000, 500_000
# Smoothing pseudo-count: a prior rate has the weight of this many observed tokens.
_PRIOR_TOKENS = 20
# Prior rates by token kind; all other kinds use _DEFAULT_RATE.
_PRIOR_RATES = dict.fromkeys(CONTAINER_TAGS, 0.005) | {BOILERPLATE: 0.1, LINK_WORD: 0.2}
_PRIOR_RATES |= {"a": 0.5, "li": 0.7}
_DEFAULT_RATE = 0.9
# Explicit article markup is assumed to be correct unless the labels contradict it.
_ZONE_RATES = {INSIDE: 0.95, OUTSIDE: 0.01}
# L2 regularization strength towards the prior weights, and the number of training iterations.
_PULL_TO_PRIOR, _REVISIONS = 0.1, 100


@dataclass(frozen=True)
class ExtractionWeights:
    """Main-text rates by zone and token kind, and weights for element features.

    Unmarked pages use ``rates`` pooled across all zones.
    """

    rates: Mapping[tuple[str, str], float] = field(default_factory=dict)
    features: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)

    def rate(self, zone: str, kind: str) -> float:
        """Return the learned rate, falling back to the prior."""
        prior = _ZONE_RATES.get(zone) or _PRIOR_RATES.get(
            kind.lstrip("</"), _DEFAULT_RATE
        )
        return self.rates.get((zone, kind), prior)

    def score(self, token: Token) -> float:
        """Score a token: positive for words and negative otherwise, plus the token's bias."""
        rate = self.rate(token.zone, token.kind)
        return token.bias + token.trust * (
            token.count * rate if token.text else math.log(rate)
        )

    def main_text(self, html: str) -> str:
        """Return the trusted words of the highest-scoring token span, one block per line."""
        tokens = Page(html, self.features).tokens()
        start, stop = find_max_subarray(map(self.score, tokens))
        lines = (
            b.trusted_text for b in blocks(tokens) if b.first < stop and b.last >= start
        )
        return "\n".join(filter(None, lines))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the first half-open range with the largest positive sum, or an empty range if none."""
    best_range = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_range, best_total = (start, index + 1), total
    return best_range


def extract_text(pages: DataFrame, weights: ExtractionWeights) -> DataFrame:
    """Extract the main ``text`` from each row's ``html`` in a single scan, without truncation.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Blocks are never split, and ties go to the first span. Null or
    empty html, or a page with only boilerplate, gives an empty string. Rows are processed
    independently, including duplicates. An existing ``text`` column is overwritten, and all other
    columns pass through.
    """
    return pages.withColumn("text", _apply_per_page(weights.main_text))


def fit_weights(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = MAX_LABELLED_PAGES,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> ExtractionWeights:
    """Fit extraction weights on at most ``max_pages`` rows with a ``page_id`` and ``html``.

    ``label_col`` holds each page's ground-truth main text, one block per line. If it is omitted,
    labels are derived from ``article`` or ``main`` elements, and that markup is hidden during
    training. Pages without an id or a label are ignored, and pages are deduplicated by id. With no
    usable pages, the priors are returned. More than ``max_patterns`` distinct token and element
    patterns raise a ``ValueError``; patterns are never dropped.
    """
    label = col(label_col) if label_col else lit(None).cast("string")
    valid_df = pages.select("page_id", "html", label.alias("truth")).dropna(
        subset="html"
    )
    sample = sample_by_key(
        valid_df.dropna() if label_col else valid_df, "page_id", max_pages, seed
    )
    counts = sample.select(
        *(make_valid_utf8(name) for name in ("html", "truth"))
    ).mapInArrow(
        _count_patterns, "of_token boolean, pattern array<string>, seen long, main long"
    )
    totals = counts.groupBy("of_token", "pattern").agg(F.sum("seen"), F.sum("main"))
    patterns = sorted(totals.take(max_patterns + 1))
    if len(patterns) > max_patterns:
        raise ValueError(
            f"the pages have more than {max_patterns} patterns; raise max_patterns"
        )
    rates = _fit_rates(row for row in patterns if row.of_token)
    return ExtractionWeights(
        rates,
        PRIOR_WEIGHTS | _fit_feature_weights([r for r in patterns if not r.of_token]),
    )


def _fit_rates(patterns: Iterable[Row]) -> dict[tuple[str, str], float]:
    totals, main_counts = Counter(), Counter()
    for _, (zone, kind), count, main_count in patterns:
        for key in {(zone, kind), (UNMARKED, kind)}:
            totals[key] += count
            main_counts[key] += main_count
    priors = {key: _PRIOR_TOKENS * ExtractionWeights().rate(*key) for key in totals}
    return {
        key: (main_counts[key] + priors[key]) / (totals[key] + _PRIOR_TOKENS)
        for key in totals
    }


def _fit_feature_weights(patterns: list[Row]) -> dict[str, float]:
    """Fit a logistic regression regularized towards the prior weights.

    The diagonal Hessian is scaled by each pattern's feature count, so its features share one step.
    """
    if not patterns:
        return {}
    _, features, totals, main_counts = zip(*patterns)
    sizes = np.array(list(map(len, features)))
    totals = np.array(totals)
    main_counts = np.array(main_counts)
    names, columns = np.unique(
        np.array([*chain(*features)], object), return_inverse=True
    )
    rows = np.repeat(np.arange(len(patterns)), sizes)
    prior = np.array([PRIOR_WEIGHTS.get(name, 0.0) for name in names])
    weights = prior.copy()
    for _ in range(_REVISIONS):
        p_boilerplate = (
            1 + np.tanh((BASE_LOG_ODDS + np.bincount(rows, weights[columns])) / 2)
        ) / 2
        gradient = np.bincount(
            columns, (totals - main_counts - totals * p_boilerplate)[rows]
        )
        hessian = np.bincount(
            columns, (sizes * totals * p_boilerplate * (1 - p_boilerplate))[rows]
        )
        step = (gradient - _PULL_TO_PRIOR * (weights - prior)) / (
            hessian + _PULL_TO_PRIOR
        )
        weights += np.clip(step, -0.5, 0.5)
    return dict(zip(names, weights.tolist()))


def _apply_per_page(func: Callable[[str], str]) -> Column:
    def process_batch(pages: TextBatch) -> pa.Array:
        decoded = (
            page.decode("utf-8-sig", "replace") for page in pages.to_arrow().to_pylist()
        )
        return pa.array(map(func, decoded), pa.string())

    return apply_text_udf(process_batch, "string", col("html"))


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, main_counts = Counter(), Counter()
    for batch in batches:
        for html, label in zip(*(column.to_pylist() for column in batch.columns)):
            for key, count, is_main in _generate_training_examples(html, label):
                totals[key] += count
                main_counts[key] += count * is_main
    if totals:
        columns = [
            *map(list, zip(*totals)),
            list(totals.values()),
            [main_counts[key] for key in totals],
        ]
        yield pa.record_batch(columns, ["of_token", "pattern", "seen", "main"])


def _generate_training_examples(
    html: str, label: str | None
) -> Iterator[tuple[tuple, int, bool]]:
    """Yield ``(pattern, count, is_main)`` for the tokens and elements of a page.

    Among elements without main text, only the outermost are used as negative examples.
    """
    page = Page(html, PRIOR_WEIGHTS)
    tokens = page.tokens()
    if label is None:
        label = "\n".join(
            b.trusted_text for b in blocks(tokens) if tokens[b.first].zone == INSIDE
        )
        page = Page(html, PRIOR_WEIGHTS, blind=True)
        tokens = page.tokens()
    label_lines = {" ".join(line.split()) for line in label.split("\n")} - {""}
    page_blocks = blocks(tokens)
    matches = [
        block.text in label_lines or block.trusted_text in label_lines
        for block in page_blocks
    ]
    # Find the span of blocks that best matches the label; boilerplate does not interrupt it.
    scores = (
        len(b.text) if is_match else -len(b.trusted_text) / 10
        for b, is_match in zip(page_blocks, matches)
    )
    start, stop = find_max_subarray(scores)
    if not stop:
        return
    main_span = range(page_blocks[start].first, page_blocks[stop - 1].last + 1)
    for index, token in enumerate(tokens):
        if token.trust >= 0.5:
            yield (True, (token.zone, token.kind)), token.count, index in main_span

    main_elements = with_ancestors(
        [
            token.element
            for block, is_match in zip(page_blocks[start:stop], matches[start:stop])
            for token in tokens[block.first : block.last + 1]
            if is_match
            and token.text
            and (token.trust >= 0.5 or block.text in label_lines)
        ]
    )
    for element in page.elements:
        if (
            element.words
            and element.parent in main_elements
            and not element.shows_no_text
        ):
            if features := tuple(page.features.of(element)):
                yield (False, features), 1, element in main_elements
