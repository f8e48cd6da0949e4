"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text. Its probabilities are aggregated by host and by path within the host
to form a site-level prior. Paths with few documents are shrunk towards their host, and small hosts
towards the corpus, with prior strengths estimated from the variance between sites. The site-level
prior then replaces the classifier's own prior.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from panelspark.llm.evidence import MAX_CUES, fit_classifier
from panelspark.llm.frames import sample_by_key, filter_by_keys, join_skewed_groups
from panelspark.sources.workspace import materialize

MAX_LABELLED = 20_000
# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)
# Clamp site priors away from 0 and 1 so that a document's own evidence can outweigh them.
_MIN_RATE = 1e-3


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return the host and first path directory of a URL, each null if missing."""
    directory = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]+)/", 1)
    return lower(try_parse_url(url, lit("HOST"))), nullif(directory, lit(""))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    faults: Mapping[str, Column],
    site: tuple[Column, Column],
    max_labelled: int = MAX_LABELLED,
    threshold: float = 0.5,
    seed: int = 0,
    max_cues: int = MAX_CUES,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``), given its host and path in ``site``.

    ``faults`` maps each rejection reason to a condition on ``labels``. The classifier is fitted on
    at most ``max_labelled`` labelled documents; site aggregates use every row. The result has
    ``doc_id``, ``row_key``, ``host``, ``path`` and, for each fault, the classifier probability
    ``text_<fault>``, the leave-one-out site prior ``site_<fault>`` and the posterior ``p_<fault>``.
    ``keep`` is true if no posterior exceeds ``threshold``.

    Null or blank texts are rejected, get null probabilities and are excluded from site aggregates.
    A null host or path forms its own group. Duplicate rows are each counted and get identical
    results. Null labels are ignored, conflicting labels count as faulty, and rows with a null id
    are scored but not used for training. A fault without both positive and negative examples
    rejects nothing. Empty input gives empty output, and other columns are ignored. Long texts are
    not truncated and need about 20x their size in memory. An error is raised if a fault has more
    than ``max_cues`` predictive words.
    """
    has_text = coalesce(col("text").rlike(r"(?U)\S"), lit(False))
    examples = _sample_training_examples(
        docs.filter(has_text), docs, labels, faults, max_labelled, seed
    )
    classifier = fit_classifier(examples, list(faults), max_cues)
    scored_df = docs.select(
        "doc_id",
        _row_key(site).alias("row_key"),
        site[0].alias("host"),
        site[1].alias("path"),
        when(has_text, classifier.log_odds(col("text"))).alias("log_odds"),
    )
    text_probs = {fault: _sigmoid(col("log_odds")[i]) for i, fault in enumerate(faults)}
    scored_df = materialize(scored_df, "evidence")
    site_stats, site_priors = _compute_site_priors(scored_df, text_probs)

    score_columns = []
    keep = col("log_odds").isNotNull()
    for i, fault in enumerate(faults):
        log_likelihood_ratio = col("log_odds")[i] - float(classifier.prior_log_odds[i])
        posterior = _sigmoid(
            log_likelihood_ratio + log(site_priors[fault] / (1 - site_priors[fault]))
        )
        keep &= posterior <= threshold
        score_columns += [
            text_probs[fault].alias(f"text_{fault}"),
            site_priors[fault].alias(f"site_{fault}"),
            posterior.alias(f"p_{fault}"),
        ]
    joined_df = join_skewed_groups(scored_df, site_stats, ["host", "path"], "left")
    return joined_df.select(
        "doc_id", keep.alias("keep"), *score_columns, "host", "path", "row_key"
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    faults: Mapping[str, Column],
    site: tuple[Column, Column],
    **score_kwargs: float,
) -> DataFrame:
    """Return the rows that ``score_documents`` keeps, with all columns unchanged."""
    rejected_df = score_documents(docs, labels, faults, site, **score_kwargs).filter(
        ~col("keep")
    )
    join_keys = {"doc_id": col("doc_id"), "row_key": _row_key(site)}
    return filter_by_keys(docs, rejected_df, join_keys, "left_anti")


def _sample_training_examples(
    non_blank_docs: DataFrame,
    docs: DataFrame,
    labels: DataFrame,
    faults: Mapping[str, Column],
    limit: int,
    seed: int,
) -> DataFrame:
    """Materialize a sample with a boolean column per fault, shuffling only the sampled texts."""
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.max(condition).alias(f) for f, condition in faults.items())
    )
    valid_labels = doc_labels.dropna(how="all", subset=list(faults))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sample_by_key(
        materialize(matched_labels, "labels"), "doc_id", limit, seed
    )
    labelled_texts = non_blank_docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate by text: duplicates would make its rare words look predictive of its faults.
    distinct_texts = labelled_texts.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"),
        *(F.max(fault).alias(fault) for fault in faults),
    )
    one_per_id = distinct_texts.groupBy("doc_id").agg(
        F.min(struct("text", *faults)).alias("example")
    )
    return materialize(one_per_id.select("example.*"), "examples")


def _compute_site_priors(
    scored_df: DataFrame, text_probs: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return path and host aggregates, and each fault's leave-one-out prior expressed over them."""
    total_cols = [f"total_{fault}" for fault in text_probs]
    by_path = scored_df.dropna(subset="log_odds").groupBy("host", "path")
    path_aggs = (
        F.sum(prob).alias(total_col)
        for total_col, prob in zip(total_cols, text_probs.values())
    )
    path_stats = materialize(by_path.agg(count("*").alias("rows"), *path_aggs), "paths")
    rollup_aggs = [F.sum(name).alias(name) for name in ("rows", *total_cols)]
    host_stats = materialize(path_stats.groupBy("host").agg(*rollup_aggs), "hosts")
    corpus_stats = {
        name: value or 0
        for name, value in host_stats.agg(*rollup_aggs).first().asDict().items()
    }

    parent_stats = host_stats.select(
        "host", "rows", struct("rows", *total_cols).alias("parent")
    )
    site_stats = join_skewed_groups(
        path_stats.withColumnRenamed("rows", "own"), parent_stats, ["host"]
    )
    site_stats = materialize(
        site_stats.withColumn("rows", col("own")).drop("own"), "sites"
    )
    corpus_struct = struct(
        *(lit(value).alias(name) for name, value in corpus_stats.items())
    )
    host_strengths = _estimate_prior_strengths(
        host_stats.withColumn("parent", corpus_struct), total_cols
    )
    path_strengths = _estimate_prior_strengths(site_stats, total_cols)

    site_priors = {}
    for total_col, (fault, doc_prob) in zip(total_cols, text_probs.items()):
        corpus_rate = (corpus_stats[total_col] - doc_prob + 0.5) / max(
            corpus_stats["rows"], 1
        )
        # Estimate the host rate from its other paths so that no document is counted twice.
        host_weight = col("parent.rows") - col("rows") + host_strengths[total_col]
        host_rate = (
            col(f"parent.{total_col}")
            - col(total_col)
            + host_strengths[total_col] * corpus_rate
        ) / host_weight
        strength = greatest(
            1 / (1 / host_weight + 1 / path_strengths[total_col]),
            lit(_PRIOR_STRENGTH_BOUNDS[0]),
        )
        path_rate = (col(total_col) - doc_prob + strength * host_rate) / (
            col("rows") - 1 + strength
        )
        clamped_rate = least(greatest(path_rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
        site_priors[fault] = when(doc_prob.isNotNull(), clamped_rate)
    return site_stats, site_priors


def _estimate_prior_strengths(
    group_stats: DataFrame, total_cols: Sequence[str]
) -> dict[str, float]:
    """Estimate beta-binomial prior strengths, in documents, by the method of moments.

    With intra-class correlation rho, a group with n of its parent's N rows adds about
    (1 - n/N) * (1 + (n - 1) * rho) times the parent's binomial variance to the sum of squares.
    """
    rows = col("rows")
    parent_rows = col("parent.rows")
    correlations = []
    for total_col in total_cols:
        mean = try_divide(f"parent.{total_col}", parent_rows)
        sampling_variance = mean * (1 - mean) * (1 - rows / parent_rows)
        excess_variance = rows * (col(total_col) / rows - mean) ** 2 - sampling_variance
        correlations.append(
            try_divide(F.sum(excess_variance), F.sum(sampling_variance * (rows - 1)))
        )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return {
        total_col: max(1 / max(rho or 0.0, 1 / max_strength) - 1, min_strength)
        for total_col, rho in zip(total_cols, group_stats.agg(*correlations).first())
    }


def _row_key(site: tuple[Column, Column]) -> Column:
    """Hash the text, host and path, which together with ``doc_id`` determine a row's score."""
    return xxhash64(*(xxhash64(column) for column in (col("text"), *site)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
