"""Predict quality faults from text using logistic regression on style features and cue words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from panelspark.llm.arrays import (
    HashSet,
    make_list_array,
    mix64,
    find_run_starts,
    segment_sums,
    hash_windows,
)
from panelspark.llm.texts import TextBatch, WordBatch, apply_text_udf
from panelspark.sources.workspace import materialize

MAX_CUES = 1_000_000
# Minimum likelihood-ratio (G-test) statistic; one word in twenty million reaches it by chance.
_MIN_CUE_SIGNIFICANCE = 30
# Cues are graded by precision: the fraction of texts containing the cue that have the fault.
_CUE_GRADE_RANGES = ((0.9, 1.0), (0.5, 0.9))
# Word prefixes of these lengths also count as terms, so a cue generalizes to other word endings.
_STEM_BYTES = (5, 7)
# Smooth ratios as if each text had this much extra plain prose, to damp extremes in short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 200, 30
_CAPITALS, _DIGITS, _SYMBOLS = 1, 2, 3
_BYTE_KINDS = bytes(
    _CAPITALS * (65 <= byte <= 90)
    + _DIGITS * (48 <= byte <= 57)
    + _SYMBOLS * (byte in b"!#$%&*+<=>?@[\\]^_`{|}~")
    for byte in range(256)
)
_N_FEATURES = 5 + 2 * len(_CUE_GRADE_RANGES)
_RIDGE_PENALTY = 0.05
# Fallback log-odds for a fault that lacks either positive or negative training examples.
_DEFAULT_LOG_ODDS = -10.0


@dataclass(frozen=True)
class Classifier:
    """Per-fault ``cues`` by grade, ``weights`` (intercept first) and label prior as log-odds."""

    cues: list[list[HashSet]]
    weights: np.ndarray
    prior_log_odds: np.ndarray

    def log_odds(self, text: Column) -> Column:
        """Return an array column with the log-odds of each fault, computed from the full text."""

        def score_batch(texts: TextBatch) -> pa.Array:
            weighted_sums = (
                _extract_features(texts, self.cues) * self.weights[:, 1:]
            ).sum(axis=2)
            return _rows(weighted_sums + self.weights[:, 0])

        return apply_text_udf(score_batch, "array<double>", text)


def fit_classifier(
    examples_df: DataFrame, faults: Sequence[str], max_cues: int = MAX_CUES
) -> Classifier:
    """Fit on a materialized, bounded sample with ``text`` and a nullable boolean label per fault.

    Cues are serialized with every task, so exceeding ``max_cues`` for a fault raises ``ValueError``.
    """
    examples_df = examples_df.select(
        "text", *(col(fault).cast("int") for fault in faults)
    )
    cues = _select_cues(examples_df, faults, max_cues)
    features = apply_text_udf(
        lambda texts: _rows(_extract_features(texts, cues)),
        "array<double>",
        col("text"),
    )
    sample = examples_df.select(
        xxhash64("text").alias("order"), features.alias("x"), *faults
    )
    sample = sample.toArrow().sort_by("order")
    x = (
        sample["x"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(faults), _N_FEATURES)
    )

    weights = np.zeros((len(faults), 1 + _N_FEATURES))
    weights[:, 0] = _DEFAULT_LOG_ODDS
    priors = np.zeros(len(faults))
    for i, fault in enumerate(faults):
        labels = sample[fault].fill_null(-1).to_numpy()
        n_negative = np.count_nonzero(labels == 0)
        n_positive = np.count_nonzero(labels == 1)
        if n_negative and n_positive:
            weights[i] = _fit_logistic_regression(
                x[labels >= 0, i], labels[labels >= 0]
            )
            priors[i] = np.log(n_positive / n_negative)
    return Classifier(cues, weights, priors)


def _select_cues(
    examples_df: DataFrame, faults: Sequence[str], max_cues: int
) -> list[list[HashSet]]:
    """Select the words and stems significantly associated with each fault, grouped by grade."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = [batch[fault].fill_null(-1).to_numpy() for fault in faults]
            for rows, texts in TextBatch.of(batch["text"]).slices():
                words = WordBatch.of(texts)
                terms, text_indices = _extract_terms(words, words.hashes())
                order = np.argsort(terms, kind="stable")
                order = order[find_run_starts(terms[order], text_indices[order])]
                terms, text_indices = terms[order], text_indices[order]
                term_offsets = np.append(find_run_starts(terms), len(terms))
                counts = [
                    segment_sums(
                        fault_labels[rows][text_indices] == value, term_offsets
                    )
                    for fault_labels in labels
                    for value in (0, 1)
                ]
                yield pa.record_batch(
                    [terms[term_offsets[:-1]].view(np.int64), *counts],
                    ["term", *count_cols],
                )

    count_cols = [
        f"{label}_{fault}" for fault in faults for label in ("sound", "faulty")
    ]
    partial_counts_df = examples_df.mapInArrow(
        count_terms, ", ".join(f"{n} long" for n in ["term", *count_cols])
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    significance_cols = []
    for fault, base_rate in zip(faults, examples_df.agg(*map(avg, faults)).first()):
        n_positive, n_negative = col(f"faulty_{fault}"), col(f"sound_{fault}")
        n_texts = n_positive + n_negative
        base_rate = base_rate or 0.0
        g_statistic = 2 * (
            _log_likelihood_term(n_positive, n_texts * base_rate)
            + _log_likelihood_term(n_negative, n_texts * (1 - base_rate))
        )
        is_cue = (g_statistic >= _MIN_CUE_SIGNIFICANCE) & (
            n_positive > base_rate * n_texts
        )
        significance_cols.append(when(is_cue, g_statistic).alias(fault))
    cues_df = materialize(
        term_counts_df.select("*", *significance_cols).dropna("all", subset=faults),
        "cues",
    )

    def collect_cues_by_grade(fault: str) -> list[HashSet]:
        fault_cues_df = cues_df.dropna(subset=fault).limit(max_cues + 1)
        columns = (
            fault_cues_df.select("term", f"faulty_{fault}", f"sound_{fault}")
            .toArrow()
            .columns
        )
        terms, n_positive, n_negative = (column.to_numpy() for column in columns)
        if len(terms) > max_cues:
            raise ValueError(f"{fault} has more than {max_cues} cues; raise max_cues")
        precision = n_positive / (n_positive + n_negative)
        terms_by_grade = (
            terms[(low < precision) & (precision <= high)]
            for low, high in _CUE_GRADE_RANGES
        )
        return [
            HashSet(np.sort(grade_terms.view(np.uint64)))
            for grade_terms in terms_by_grade
        ]

    return [collect_cues_by_grade(fault) for fault in faults]


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))


def _extract_terms(
    words: WordBatch, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the index of the text each belongs to."""
    terms = [hashes]
    text_indices = [words.text_numbers()]
    for stem_bytes in _STEM_BYTES:
        long_word_indices = np.flatnonzero(words.ends - words.starts > stem_bytes)
        terms.append(mix64(~words.beginnings(stem_bytes)[long_word_indices]))
        text_indices.append(text_indices[0][long_word_indices])
    return np.concatenate(terms), np.concatenate(text_indices)


def _extract_features(texts: TextBatch, cues: list[list[HashSet]]) -> np.ndarray:
    """Return a (texts, faults, features) array of five style ratios plus cue ratios and counts."""
    words = WordBatch.of(texts)
    hashes = words.hashes()
    text_indices = words.text_numbers()
    remaining = words.remaining()
    n_bytes = np.diff(texts.offsets) + _EXTRA_BYTES
    n_words = np.diff(words.offsets) + _EXTRA_WORDS
    byte_kinds = np.frombuffer(texts.data.tobytes().translate(_BYTE_KINDS), np.uint8)
    style_ratios = [
        np.diff(np.searchsorted(np.flatnonzero(byte_kinds == kind), texts.offsets))
        / n_bytes
        for kind in (_CAPITALS, _DIGITS, _SYMBOLS)
    ]

    repeated_word_indices = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (remaining[:-1] > 1)
    )
    trigram_starts = np.flatnonzero(remaining >= 3)
    trigram_keys = np.sort(
        text_indices[trigram_starts] << 40
        | (hash_windows(hashes, 3)[trigram_starts] >> 24).view(np.int64)
    )
    repeated_trigram_text_indices = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40
    )
    for repeat_text_indices in (
        text_indices[repeated_word_indices],
        repeated_trigram_text_indices,
    ):
        style_ratios.append(
            np.bincount(repeat_text_indices, minlength=len(texts)) / n_words
        )

    terms, term_text_indices = _extract_terms(words, hashes)
    features_by_fault = []
    for fault_cues in cues:
        cue_counts = [
            np.bincount(term_text_indices[cue_set.find(terms)[0]], minlength=len(texts))
            for cue_set in fault_cues
        ]
        features_by_fault.append(
            [
                *np.sqrt(style_ratios),
                *np.sqrt(cue_counts / n_words),
                *np.log1p(cue_counts),
            ]
        )
    return np.array(features_by_fault).transpose(2, 0, 1)


def _fit_logistic_regression(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with a ridge (L2) penalty on the standardised features."""
    mean = x.mean(axis=0)
    scale = np.maximum(x.std(axis=0), 0.02)
    design = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    coefficients = weights[1:] / scale
    return np.concatenate([[weights[0] - coefficients @ mean], coefficients])


def _rows(values: np.ndarray) -> pa.Array:
    return make_list_array(values.ravel(), np.arange(len(values) + 1) * values[0].size)
