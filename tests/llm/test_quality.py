import os

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from panelspark.llm.quality import filter_by_quality, score_documents, parse_url_site
from panelspark.llm.queries import (
    document_quality,
    get_site_columns,
    get_fault_conditions,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.builders import generate_text

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately low-quality text: all uppercase with excessive punctuation."""
    return generate_text(60, seed).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_correctly(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 2 = 0")
    scores = score_documents(
        docs,
        train_labels,
        get_fault_conditions(),
        get_site_columns(),
        max_labelled=1500,
    )
    held_out_df = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates_df = held_out_df.groupBy("quality", "toxic").agg(
        avg(col("keep").cast("int"))
    )
    rates = {
        (quality, toxic): rate for quality, toxic, rate in collect_rows(keep_rates_df)
    }
    assert rates[1, 0] > 0.99
    assert max(rates[0, 0], rates[0, 1], rates[1, 1]) < 0.05


def test_site_prior_ranks_ambiguous_text_and_shrinks_small_sites(spark):
    ambiguous_text = "Plain words, THEN SOME!! odd $$ ones " + generate_text(30, 0)
    rows = [(n, generate_text(60, n), "good", "x") for n in range(100)]
    rows += [(n, generate_low_quality_text(n), "bad", "x") for n in range(100, 200)]
    rows += [(n, generate_text(60, n), "split", "blog") for n in range(200, 250)]
    rows += [
        (n, generate_low_quality_text(n), "split", "shop") for n in range(250, 300)
    ]
    rows += [(300, generate_low_quality_text(300), "tiny", "x")]
    sites = [
        ("good", "x"),
        ("split", "blog"),
        ("new", "x"),
        ("tiny", "x"),
        ("split", "shop"),
    ]
    rows += [
        (400 + n, ambiguous_text, *site)
        for n, site in enumerate([*sites, ("bad", "fresh")])
    ]
    labels = make_df(
        spark, [(n, int(n < 100), 0) for n in range(0, 200, 4)], LABELS_SCHEMA
    )
    scores = score_documents(
        make_df(spark, rows, DOCS_SCHEMA),
        labels,
        get_fault_conditions(),
        get_site_columns(),
    )
    good, blog, new, tiny, shop, fresh = (
        scores.filter("doc_id >= 400").orderBy("doc_id").collect()
    )
    assert len({row.text_junk for row in (good, blog, new, tiny, shop, fresh)}) == 1
    assert good.p_junk < blog.p_junk < new.p_junk < tiny.p_junk < shop.p_junk
    assert new.site_junk == pytest.approx(0.5, abs=0.02)
    assert tiny.site_junk < 0.7 < 0.9 < fresh.site_junk


def test_document_quality_matches_reference_posteriors(spark, tmp_path):
    rng = np.random.default_rng(0)
    hosts = rng.geometric(0.25, 400)
    paths = rng.geometric(0.5, 400)
    is_junk = rng.random(400) < (hosts % 3 + paths % 2) / 5 + 0.05
    texts = [
        generate_low_quality_text(n) if bad else generate_text(60, n)
        for n, bad in enumerate(is_junk)
    ]
    rows = list(zip(range(400), texts, map(str, hosts), map(str, paths)))
    make_df(spark, rows, DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(not is_junk[n]), 0) for n in range(100)]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    actual = document_quality(spark, str(tmp_path)).toPandas()

    def estimate_prior_strength(parents, level):
        excess = scale = 0.0
        for parent in parents:
            mean = parent.text_junk.mean()
            for _, group in parent.groupby(level).text_junk:
                sampling_variance = mean * (1 - mean) * (1 - len(group) / len(parent))
                excess += len(group) * (group.mean() - mean) ** 2 - sampling_variance
                scale += sampling_variance * (len(group) - 1)
        return scale / excess - 1

    def odds(rate):
        return rate / (1 - rate)

    host_strength = estimate_prior_strength([actual], "host")
    path_strength = estimate_prior_strength(
        [group for _, group in actual.groupby("host")], "path"
    )
    assert (
        2 < min(host_strength, path_strength) < max(host_strength, path_strength) < 100
    )
    for row in actual.itertuples():
        others = actual.drop(row.Index)
        same_host = others[others.host == row.host]
        same_path, other_paths = (
            same_host.text_junk[(same_host.path == row.path) == same] for same in (1, 0)
        )
        corpus_rate = (others.text_junk.sum() + 0.5) / len(actual)
        host_rate = (other_paths.sum() + host_strength * corpus_rate) / (
            len(other_paths) + host_strength
        )
        prior_weight = max(
            1 / (1 / (len(other_paths) + host_strength) + 1 / path_strength), 2
        )
        site_rate = (same_path.sum() + prior_weight * host_rate) / (
            len(same_path) + prior_weight
        )
        posterior_odds = (
            odds(row.text_junk) / odds(is_junk[:100].mean()) * odds(site_rate)
        )
        assert (row.site_junk, odds(row.p_junk)) == pytest.approx(
            (site_rate, posterior_odds), rel=1e-5
        )
        assert row.keep == (posterior_odds <= 1) == (not is_junk[row.doc_id])


def test_threshold_is_inclusive_and_exceeding_max_cues_raises(spark):
    docs = make_df(spark, [(1, "some words", "a", "x")], DOCS_SCHEMA)
    scoring_args = (
        make_df(spark, [], LABELS_SCHEMA),
        get_fault_conditions(),
        get_site_columns(),
    )
    posterior = score_documents(docs, *scoring_args).first().p_junk
    assert score_documents(docs, *scoring_args, threshold=posterior).first().keep

    docs = make_df(
        spark,
        [(n, f"{n} {'buy now' * (n % 2)}", "a", "x") for n in range(80)],
        DOCS_SCHEMA,
    )
    labels = make_df(spark, [(n, 1 - n % 2, 0) for n in range(80)], LABELS_SCHEMA)
    with pytest.raises(ValueError, match="raise max_cues"):
        score_documents(docs, labels, *scoring_args[1:], max_cues=1)


def test_filter_handles_nulls_duplicates_and_column_name_collisions(spark):
    good = [(n, generate_text(60, n), "a", "x") for n in range(20)]
    good += [
        good[0],
        (None, generate_text(60, 50), None, None),
        (51, generate_text(100_000, 51), None, "x"),
    ]
    good += [(52, "Hi", "b", None), (53, generate_text(60, 53), "a", "x")]
    bad = [(n, generate_low_quality_text(n), "a", "x") for n in range(20, 30)]
    bad += [(53, generate_low_quality_text(53), "a", "x")]
    bad += [(60, None, "a", "x"), (61, "", "c", "x"), (62, " \n", "a", "x")]
    label_rows = [(n, int(n < 20), None) for n in range(30)]
    label_rows += [
        (0, 1, 0),
        (25, 1, 0),
        (None, 0, 1),
        (51, None, None),
        (60, 1, 0),
        (999, 0, 1),
    ]
    colliding_cols = {
        name: lit(7) for name in ("host", "keep", "row_key", "rows", "quality", "junk")
    }
    docs = make_df(spark, good + bad, DOCS_SCHEMA).withColumns(colliding_cols)
    filtered_df = filter_by_quality(
        docs,
        make_df(spark, label_rows, LABELS_SCHEMA),
        get_fault_conditions(),
        get_site_columns(),
    )
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, [(*row, *[7] * len(colliding_cols)) for row in good])


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words", "a", "x"), (2, "MORE!!", "a", "x")]]
)
def test_filter_keeps_all_rows_without_labels(spark, rows):
    docs = make_df(spark, rows, DOCS_SCHEMA)
    labels = make_df(spark, [], LABELS_SCHEMA)
    assert_rows_equal(
        filter_by_quality(docs, labels, get_fault_conditions(), get_site_columns()),
        rows,
    )


def test_parse_url_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org/blog/1?x=/y/",
        "http://example.org/page",
        "no url",
        None,
    ]
    sites = make_df(spark, [(url,) for url in urls], "url string").select(
        *parse_url_site(col("url"))
    )
    expected = [
        ("www.example.org", "blog"),
        ("example.org", None),
        (None, None),
        (None, None),
    ]
    assert collect_rows(sites) == expected
