"""Toxicity scoring based on the clauses that the abuse grammar matches in a text.

Labelled texts are used to learn which words and stems are insults, in any language, and to
calibrate clause weights into a probability. Without labels, the model falls back to a short English
word list and conservative default coefficients. Scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
)

from panelspark.llm.abuse_grammar import (
    ENGLISH_LEXICON,
    MAX_STRENGTH,
    Grammar,
    TokenKind,
    normalize_texts,
    hash_words_and_stems,
    hash_whole_words,
)
from panelspark.llm.arrays import (
    HashSet,
    make_list_array,
    find_run_starts,
    make_struct_array,
    hash_windows,
)
from panelspark.llm.frames import sample_by_key
from panelspark.llm.texts import TextBatch, WordBatch, remove_spans, apply_text_udf
from panelspark.operators.balance import ensure_min_partitions
from panelspark.sources.workspace import materialize, scratch_space

MAX_LABELLED, MAX_TERMS = 20_000, 1_000_000
# Common English insults. Each starts with a few toxic pseudo-counts and no clean ones.
INSULTS = """
    asshole bastard bitch creep cretin degenerate dimwit dumb dumbass fool freak halfwit idiot
    idiotic idiots imbecile jerk loser losers lowlife moron moronic morons parasite pathetic scum
    scumbag stupid ugly vermin worthless
""".split()
_PRIOR_SIGHTINGS, _PRIOR_TOXIC_SHARE = 4, 0.1
# Minimum likelihood-ratio statistic and odds ratio (against all words) for a new insult.
_SIGNIFICANCE, _LEAST_ODDS_RATIO = 24, 16
# Intercept, then coefficients for the maximum clause weight, total weight and weight density.
_PRIOR_COEFFICIENTS = (-4.0, 0.7, 0.0, 0.0)
_PRIOR_PENALTY = 0.5
_MATCHES_SCHEMA = """struct<n_words: long, clauses: array<struct<
    start: long, end: long, weight: double, threat: boolean, aimed: boolean, reported: boolean
>>>"""
# Maps a batch of words to selected term hashes and one value per term.
_TermExtractor = Callable[[WordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """Insult strengths by term hash (``insults``) and log-odds coefficients (``curve``).

    ``words`` lists the targets, negations and other grammar tokens, in the same format as
    ``ENGLISH_LEXICON``.
    """

    insults: Mapping[int, int]
    curve: Sequence[float] = _PRIOR_COEFFICIENTS
    words: Mapping[TokenKind, str] = field(default_factory=ENGLISH_LEXICON.copy)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the matched ``clauses`` and a toxicity ``score`` from 0 to 1 for each ``text``.

        Each clause has a half-open byte range, a ``weight``, and flags for whether it is a
        ``threat``, is ``aimed`` at someone, or is only ``reported`` speech. The score depends only
        on the text, so identical texts score the same, and duplicate rows and null ids have no
        effect. A null or empty text has no clauses and scores like any other text without matches.
        Long texts are not truncated and need about 30 times their size in memory. Existing
        ``clauses`` and ``score`` columns are replaced. Empty input produces empty output.
        """
        matched_df = docs.withColumn("clauses", self._matches())
        terms = zip(self.curve, _build_features(col("clauses")))
        log_odds = sum(weight * feature for weight, feature in terms)
        output_columns = {
            "clauses": col("clauses")["clauses"],
            "score": 1 / (1 + exp(-log_odds)),
        }
        return matched_df.withColumns(output_columns)

    def cut_abuse(self, docs: DataFrame, min_weight: float = 5.0) -> DataFrame:
        """Remove clauses with a weight of at least ``min_weight`` from ``text``, keeping all rows.

        Intended for long texts that are usable apart from a few abusive remarks. Clause-ending
        punctuation is preserved. Null texts stay null, and all other columns are unchanged,
        regardless of their names.
        """
        df = docs.select(struct("*").alias("row"), self._matches().alias("found"))
        abusive_clauses = F.filter(
            "found.clauses", lambda clause: clause["weight"] >= min_weight
        )
        df = df.withColumn(
            "rest", remove_spans(col("row.text"), abusive_clauses).cast("string")
        )
        row = col("row").withField(
            "text", when(col("row.text").isNotNull(), col("rest"))
        )
        return df.select(row.alias("row")).select("row.*")

    def _matches(self) -> Column:
        grammar = Grammar.of(self.insults, self.words)

        def match_clauses(texts: TextBatch) -> pa.Array:
            matches, n_words = grammar.match(texts)
            fields = matches._asdict()
            offsets = np.searchsorted(fields.pop("text"), np.arange(len(texts) + 1))
            clauses = make_list_array(make_struct_array(**fields), offsets)
            return make_struct_array(n_words=n_words, clauses=clauses)

        return apply_text_udf(match_clauses, _MATCHES_SCHEMA, col("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_insults: Sequence[str] = INSULTS,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
    words: Mapping[TokenKind, str] = ENGLISH_LEXICON,
) -> ToxicityModel:
    """Fit a model on the texts of at most ``max_labelled`` ids whose ``toxic`` label is 0 or 1.

    Other labels, null ids and ids without a text are ignored. Duplicate ids and identical texts
    count once. If either class is missing, the model uses only ``known_insults``. More than
    ``max_terms`` candidate words and stems raise an error; they are never truncated. Insults are
    learned in any language, but negations and targets are detected only through ``words``.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = broadcast(
        sample_by_key(valid_labels, "doc_id", max_labelled, seed=0)
    )
    with scratch_space():
        examples = (
            docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
        )
        examples = ensure_min_partitions(materialize(examples, "toxicity_examples"))
        insults = _learn_insult_strengths(
            examples, hash_whole_words(known_insults), max_terms
        )
        model = ToxicityModel(insults, words=words)
        matched_df = examples.select(
            "toxic", xxhash64("text"), model._matches().alias("found")
        )
        features_df = matched_df.withColumn(
            "found", array(*_build_features(col("found")))
        )
        rows = sorted(features_df.distinct().collect())
    if len({row.toxic for row in rows}) < 2:
        return model
    toxic_labels, _, features = map(np.array, zip(*rows))
    return replace(model, curve=_fit_calibration_curve(features, toxic_labels))


def _build_features(matches: Column) -> list[Column]:
    weights = matches["clauses"]["weight"]
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    max_weight = least(coalesce(array_max(weights), lit(0.0)), lit(12.0))
    return [
        lit(1.0),
        max_weight,
        log1p(total),
        log1p(100 * total / (matches["n_words"] + 100)),
    ]


def _learn_insult_strengths(
    examples: DataFrame, known_terms: Sequence[int], max_terms: int
) -> dict[int, int]:
    """Estimate the strength of each insult in two passes.

    The first pass finds candidate terms that are frequent in toxic texts. The second assigns each
    word to its highest-precision candidate, so a short stem gets no credit for a longer one's
    occurrences. It counts distinct context windows, so duplicates of one toxic text do not inflate
    the counts of all its words.
    """
    counts = materialize(
        _term_counts_by_label(_extract_terms_per_slice(examples, _count_terms, "n")),
        "term_counts",
    )
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    base_rate, candidates = _PRIOR_TOXIC_SHARE, {}
    if n_toxic and n_clean:
        base_rate = n_toxic / (n_toxic + n_clean)
        candidates_df = counts.filter(
            _is_toxic_term(base_rate, _LEAST_ODDS_RATIO / 4)
            | col("term").isin(known_terms)
        )
        precision = col("toxic") / (col("toxic") + col("clean") + 3)
        candidates = dict(candidates_df.select("term", precision).take(max_terms + 1))
    if len(candidates) > max_terms:
        raise ValueError(
            f"more than {max_terms} terms go with toxic texts; raise max_terms"
        )

    counts_by_term = dict.fromkeys(known_terms, (0, 0))
    if candidates:
        contexts = _extract_terms_per_slice(
            examples, _build_context_matcher(candidates), "context"
        ).distinct()
        counts = _term_counts_by_label(contexts.withColumn("n", lit(1)))
        insults_df = counts.filter(
            _is_toxic_term(base_rate, _LEAST_ODDS_RATIO) | col("term").isin(known_terms)
        )
        counts_by_term |= {
            term: (n_toxic, n_clean) for term, n_toxic, n_clean in insults_df.collect()
        }
    strengths = {}
    for term, (n_toxic, n_clean) in counts_by_term.items():
        odds = (n_toxic + _PRIOR_SIGHTINGS * (term in known_terms)) / (n_clean + 0.5)
        strengths[term] = min(
            round(math.log(odds * (1 - base_rate) / base_rate)), MAX_STRENGTH
        )
    return {term: strength for term, strength in strengths.items() if strength > 1}


def _extract_terms_per_slice(
    examples: DataFrame, extractor: _TermExtractor, value_col: str
) -> DataFrame:
    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                class_texts = batch["text"].filter(batch["toxic"].to_numpy() == label)
                for _, texts in TextBatch.of(class_texts).slices():
                    terms, values = (
                        arr.view(np.int64)
                        for arr in extractor(WordBatch.of(normalize_texts(texts)))
                    )
                    columns = [terms, np.full(len(terms), label), values]
                    yield pa.record_batch(columns, ["term", "label", value_col])

    return examples.mapInArrow(
        extract_terms, f"term long, label long, {value_col} long"
    )


def _count_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each term and its word count, counting a word at most once per text."""
    terms, word_indices = hash_words_and_stems(words)
    hashes = terms[: len(words.starts)]
    is_first = np.zeros(len(words.starts), bool)
    is_first[
        np.unique(hashes + words.text_numbers().view(np.uint64), return_index=True)[1]
    ] = True
    return np.unique(terms[is_first[word_indices]], return_counts=True)


def _build_context_matcher(precision_by_term: Mapping[int, float]) -> _TermExtractor:
    candidates = HashSet(
        np.sort(np.array(list(precision_by_term), np.int64).view(np.uint64))
    )
    precision = np.array(
        [precision_by_term[term] for term in candidates.hashes.view(np.int64).tolist()]
    )

    def extract_contexts(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        terms, word_indices = hash_words_and_stems(words)
        matches, entries = candidates.find(terms)
        matches = matches[
            np.lexsort((entries, -precision[entries], word_indices[matches]))
        ]
        matches = matches[find_run_starts(word_indices[matches])]
        # Pad with a zero before each text and after the last, so windows never span two texts.
        padded = np.insert(terms[: len(words.starts)], words.offsets, 0)
        window_starts = (
            word_indices[matches] + words.text_numbers()[word_indices[matches]]
        )
        return terms[matches], hash_windows(padded, 3)[window_starts]

    return extract_contexts


def _term_counts_by_label(counts_df: DataFrame) -> DataFrame:
    n_toxic = col("n") * col("label")
    n_clean = col("n") * (1 - col("label"))
    return counts_df.groupBy("term").agg(
        F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean")
    )


def _is_toxic_term(base_rate: float, min_odds_ratio: float) -> Column:
    """Test whether a term's toxic rate is significantly above the ``base_rate`` (G-test)."""
    n_toxic, n_clean = col("toxic"), col("clean")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / ((n_toxic + n_clean) * expected_rate)
        )

    is_significant = (
        2 * (g_test_term(n_toxic, base_rate) + g_test_term(n_clean, 1 - base_rate))
        >= _SIGNIFICANCE
    )
    return is_significant & (
        n_toxic * (1 - base_rate) >= min_odds_ratio * base_rate * n_clean
    )


def _fit_calibration_curve(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression, L2-regularized towards the prior, with damped Newton steps."""
    coefs = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        proba = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (labels - proba) - _PRIOR_PENALTY * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * (proba * (1 - proba))) @ features
        step = np.linalg.solve(hessian + _PRIOR_PENALTY * np.eye(len(coefs)), gradient)
        coefs += step / max(np.abs(features @ step).max() / 2, 1)
        if np.abs(step).max() < 1e-9:
            break
    return coefs.tolist()
