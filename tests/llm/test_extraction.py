"""Tests for main-text extraction. All HTML pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelspark.llm.extraction import (
    ExtractionWeights,
    find_max_subarray,
    extract_text,
    fit_weights,
)
from panelspark.llm.page_tokens import Page
from panelspark.llm.queries import page_texts
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.builders import generate_text

FIRST = generate_text(40, 1)
SECOND = generate_text(30, 2)
OTHER = generate_text(60, 3)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}?a>b">link {n}</a></li>' for n in range(6))
LAYOUTS = [
    f"<header>{OTHER}</header><main>{BODY}</main><aside>{OTHER}</aside><footer>{OTHER}",
    f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights reserved.</div>",
    f"<div class=cookie-bar>{OTHER}</div><div>{BODY}</div><div id=readerComments><p>{OTHER}</div>",
    f'<article><p>{FIRST}<p class="ad">{OTHER}<p>{SECOND}<form><label>{OTHER}</form></article>',
    f'<article>{BODY}</article><section class="comments"><article>{OTHER * 3}</article></section>',
    f"<title>{OTHER}</title><script>'<p>{OTHER}'</script><!-- <p>{OTHER} -->{BODY}<style>a{{}}",
    f'<body class="sidebar"><form><div class="has-menu"><main>{BODY}</main></div></form></body>',
    f"<TABLE><TR><TD><UL>{LINKS}</UL><TD>{FIRST}<BR>{SECOND}</TABLE><p hidden>{OTHER}</p>",
    f"<div>{OTHER}</div><article><header><h1>{FIRST}</h1>By me</header>{SECOND}</article>{OTHER}",
    f"<div class=box>{OTHER}</div><div id=story>{BODY}</div><div class=box><p>{OTHER}</div>",
    f"<div class=content>{FIRST}</div><div class=ad>{OTHER}</div><div class=content>{SECOND}</div>",
    f"<article><p>{FIRST}</p><div><h4>Read on</h4><ul>{LINKS}</ul></div><p>{SECOND}</article>",
    f"<div><p>{FIRST}</p><ul>{LINKS}</ul><p>{SECOND}</p></div>",
]
TITLE = generate_text(8, 4)
HEADLINE = f"<h1>{TITLE}</h1>"
UNLABELED_COMMENTS = f"<div class=k2><div><b>Someone</b><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div>"
HEADLINE_LAYOUTS = [
    f"<div class=k1>{HEADLINE}{BODY}</div>{UNLABELED_COMMENTS}",
    f"{UNLABELED_COMMENTS}<div class=k1>{HEADLINE}<div>{BODY}</div></div>",
    f"<main><div class=k1>{HEADLINE}{BODY}</div>{UNLABELED_COMMENTS}</main>",
    f"<table><tr><td class=k3>{OTHER}<td>{HEADLINE}{BODY}</table>",
    f"<div><section>{HEADLINE}<p>{FIRST}</section><section><p>{SECOND}</section></div>{UNLABELED_COMMENTS}",
    f"<div class=post><div class=post-header>{HEADLINE}By someone</div>{BODY}</div>{UNLABELED_COMMENTS}",
]
LEAD_LINES = [TITLE, generate_text(10, 5), generate_text(10, 6)]
LEAD = f"<div class=hero>{HEADLINE}<p>{LEAD_LINES[1]}</p><p>{LEAD_LINES[2]}</p></div>"
BODY_PARAGRAPHS = [generate_text(35, 20 + n) for n in range(6)]
LONG_BODY = "".join(f"<p>{line}</p>" for line in BODY_PARAGRAPHS)
FIVE, LAST = LONG_BODY.rsplit("<p>", 1)
COMMENTS = [generate_text(40, 30 + n) for n in range(8)]
COMMENT_LIST_ITEMS = "".join(f"<li><p>{comment}</p></li>" for comment in COMMENTS)
COMMENTS_WITH_AUTHORS = "".join(
    f"<div><b>A reader</b><p>{comment}</p></div>" for comment in COMMENTS
)
WIDGETS = "".join(
    f"<div class=text-widget><p>{line}</p></div>" for line in BODY_PARAGRAPHS
)
MISLEADING_LAYOUTS = [
    f'<article>{HEADLINE}<div class="entry-content ad-free">{LONG_BODY}</div></article>',
    f'<article>{HEADLINE}<div class="article-body share-enabled">{LONG_BODY}</div></article>',
    f'<article>{HEADLINE}<div class="story-body social-highlight">{LONG_BODY}</div></article>',
    f'<main>{HEADLINE}<div class="elementor-widget-container">{LONG_BODY}</div></main>',
    f"<main>{HEADLINE}{WIDGETS}</main>",
    f'<div class="content-sidebar-wrap"><article><h2>{TITLE}</h2>{LONG_BODY}</article></div>',
    f'<article class="post comments-open"><h2>{TITLE}</h2>{LONG_BODY}</article>',
    f"<form><h2>{TITLE}</h2>{LONG_BODY}</form>",
    f'<article>{HEADLINE}{FIVE}<section id="related-work"><p>{LAST}</section></article>',
    f'<article>{HEADLINE}{FIVE}<section id="social-history"><p>{LAST}</section></article>',
    f"<article><header>{HEADLINE}<p>By me</p>{LONG_BODY.replace('</p>', '</p></header>', 1)}</article>",
    f'<div>{HEADLINE}{LONG_BODY}</div><ol class="commentlist">{COMMENT_LIST_ITEMS}</ol>',
    f'<article>{HEADLINE}{LONG_BODY}<div id="kommentare"><ul>{COMMENT_LIST_ITEMS}</ul></div></article>',
    f"<div>{HEADLINE}{LONG_BODY}</div><div>{COMMENTS_WITH_AUTHORS}</div>",
    f"<main>{HEADLINE}{LONG_BODY}<div><h3>Eight voices</h3>{COMMENTS_WITH_AUTHORS}</div></main>",
]


@pytest.fixture(scope="module")
def learned(spark, sample_dir) -> ExtractionWeights:
    return fit_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@examples(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:stop]) == max(sums)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(learned, layout):
    for weights in (learned, ExtractionWeights()):
        assert weights.main_text(LAYOUTS[layout]) == f"{FIRST}\n{SECOND}"
        tokens = Page(LAYOUTS[layout], weights.features).tokens()
        counted_tokens = [token for token in tokens if token.count]
        assert all(
            (weights.score(token) > 0) == bool(token.text) for token in counted_tokens
        )


@pytest.mark.parametrize("layout", range(len(HEADLINE_LAYOUTS)))
def test_headline_distinguishes_article_from_unlabeled_text(learned, layout):
    for weights in (learned, ExtractionWeights()):
        assert (
            weights.main_text(HEADLINE_LAYOUTS[layout]) == f"{TITLE}\n{FIRST}\n{SECOND}"
        )


@pytest.mark.parametrize("layout", range(len(MISLEADING_LAYOUTS)))
def test_element_content_outweighs_misleading_names(learned, layout):
    prefix = f"<nav><ul>{LINKS}</ul></nav><div class=cookie-notice><p>{FIRST}</p></div>"
    suffix = f"<div class=sidebar><p>{SECOND}</p></div><footer><p>{OTHER}</p></footer>"
    for page in (
        MISLEADING_LAYOUTS[layout],
        prefix + MISLEADING_LAYOUTS[layout] + suffix,
    ):
        for weights in (learned, ExtractionWeights()):
            assert weights.main_text(page).split("\n") == [TITLE, *BODY_PARAGRAPHS]


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -5, 1, 1, -5, 2]) == (0, 1)


@pytest.mark.parametrize(
    "page", ["{}", "<main>{}</main>", "<div class=k1>{}</div>" + UNLABELED_COMMENTS]
)
@pytest.mark.parametrize(
    "block", ["<p>{}</p>", "<div><p>{}</p></div>", "<section>{}</section>"]
)
@pytest.mark.parametrize("count", [2, 30])
def test_extracts_lead_and_body_with_different_css_classes(learned, page, block, count):
    lines = [generate_text(40, 10 + n) for n in range(count)]
    layout = page.format(
        f"{LEAD}<div class=copy>{''.join(map(block.format, lines))}</div>"
    )
    for weights in (learned, ExtractionWeights()):
        assert weights.main_text(layout).split("\n") == LEAD_LINES + lines


def test_long_lead_does_not_exclude_short_ending_or_long_body(learned):
    lines = [generate_text(50, 10 + n) for n in range(6)]
    nested_body = (
        f"<div class=k2>{''.join(f'<div><p>{line}</div>' for line in lines)}</div>"
    )
    body_with_headings = nested_body.replace("<p>", "<h2>Next</h2><p>")
    lead = f"<div class=k1>{HEADLINE}{BODY * 10}</div>"
    lead_lines = [TITLE, *[FIRST, SECOND] * 10]
    expected_by_page = {
        f"{lead}<div class=k2><p>{SECOND}</div>": [*lead_lines, SECOND],
        lead + nested_body: lead_lines + lines,
        lead
        + body_with_headings: lead_lines
        + [text for line in lines for text in ("Next", line)],
        nested_body + lead: lines + lead_lines,
    }
    for weights in (learned, ExtractionWeights()):
        for page, expected in expected_by_page.items():
            assert weights.main_text(page).split("\n") == expected
            assert weights.main_text(f"<main>{page}</main>").split("\n") == expected


def test_main_element_labels_both_lead_and_body(spark):
    page = f"<main>{LEAD}<div class=copy>{BODY}</div></main><div><p>{OTHER}</p></div>"
    pages_df = make_df(
        spark, [(n, page) for n in range(20)], "page_id long, html string"
    )
    texts_df = extract_text(pages_df, fit_weights(pages_df)).select("text").distinct()
    assert_rows_equal(texts_df, [("\n".join([*LEAD_LINES, FIRST, SECOND]),)])


def test_keeps_similar_sections_and_inline_links(learned):
    inline_links = " and ".join(f'<a href="/{n}">link {n}</a>' for n in range(3))
    page = f"<section id=a>{HEADLINE}{BODY}</section><section id=b><p>{inline_links}<p>{OTHER}</section>"
    expected = [TITLE, FIRST, SECOND, "link 0 and link 1 and link 2", OTHER]
    for layout in (page, f"<main>{page}</main>"):
        assert learned.main_text(layout).split("\n") == expected


def test_decodes_entities_and_normalizes_whitespace(learned):
    page = "<article><h1> A&amp;B </h1><p>un<b>broken</b>\n &lt;p&gt;&#233; 1 < 2"
    page += "<ul><li>x</ul></article>"
    assert learned.main_text(page) == "A&B\nunbroken <p>é 1 < 2\nx"


def test_supervised_fit_overrides_incorrect_priors(spark):
    def make_labeled_page(n: int) -> tuple[int, str, str]:
        lines = [generate_text(4, 10 * n + line) for line in range(6)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            n,
            f"<h6>{generate_text(5, n)}</h6>{body}<h6>{generate_text(5, -n)}</h6>",
            "\n".join(lines),
        )

    train_df = make_df(
        spark,
        list(map(make_labeled_page, range(60))),
        "page_id long, html string, main string",
    )
    weights = fit_weights(train_df, "main", max_pages=50)
    holdout = list(map(make_labeled_page, range(60, 80)))
    assert all(weights.main_text(markup) == expected for _, markup, expected in holdout)
    assert all(
        ExtractionWeights().main_text(markup) != expected
        for _, markup, expected in holdout
    )


def test_supervised_fit_learns_class_and_id_names_across_layouts(spark):
    layouts = [
        "<article><p>{0}</p><div class=reklame><p>{3}</p></div><p>{1}</p><p>{2}</p></article>",
        "<div><p>{0}</p><div class=notice><p>{1}</p></div><p>{2}</p></div><div id=rand>{3}</div>",
        "<td class=rand>{3}<td><p>{0}</p><p>{1}</p><p class=reklame>{3}</p><p>{2}</p>",
    ]

    def make_labeled_page(n: int) -> tuple[int, str, str]:
        lines = [generate_text(30, 10 * n + line) for line in range(4)]
        return n, layouts[n % 3].format(*lines), "\n".join(lines[:3])

    train_df = make_df(
        spark,
        list(map(make_labeled_page, range(90))),
        "page_id long, html string, main string",
    )
    weights = fit_weights(train_df, "main")
    holdout = list(map(make_labeled_page, range(90, 99)))
    assert [weights.main_text(markup) for _, markup, _ in holdout] == [
        expected for *_, expected in holdout
    ]
    assert all(
        ExtractionWeights().main_text(markup) != expected
        for _, markup, expected in holdout
    )
    with pytest.raises(ValueError, match="raise max_patterns"):
        fit_weights(train_df, "main", max_patterns=5)


def test_self_supervised_fit_excludes_labeling_tag_from_features(learned):
    assert {zone for zone, _ in learned.rates} == {"unmarked"}
    assert "tag article" not in learned.features and "named ad" in learned.features


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(50, n) for n in range(3000)]
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain": "plain",
        "<p>cut <a href=": "cut",
    }
    cases |= {
        "<div>" * 5000 + "deep": "deep",
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    cases |= {f"&#{'9' * 5000};": "\ufffd"}
    rows = [(page_id, page, 7) for page in cases for page_id in (1, 1, None)]
    pages_df = make_df(spark, rows, "page_id long, html string, truth int").withColumn(
        "text", lit(0)
    )
    expected = [(*row, cases[row[1]]) for row in rows]
    assert_rows_equal(extract_text(pages_df, fit_weights(pages_df)), expected)
    assert extract_text(pages_df.limit(0), fit_weights(pages_df.limit(0))).count() == 0


def test_page_texts_query_returns_each_sample_article(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)
