"""Tests for clause-level abuse grammar matching and toxicity scoring on held-out labels.

All abusive sentences in this module are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelspark.llm.abuse_grammar import (
    TRANSDUCER_CASCADE,
    Grammar,
    TokenKind,
    Token,
    hash_whole_words,
)
from panelspark.llm.queries import toxicity_scores
from panelspark.llm.texts import TextBatch
from panelspark.llm.toxicity import ToxicityModel, fit_toxicity
from tests.helpers import make_df, pairwise_auc
from tests.llm.builders import (
    make_documents_df,
    replace_random_words,
    generate_text,
    words,
)

GRAMMAR = Grammar.of(dict(zip(hash_whole_words(["idiot", "crétin"]), [4, 6])))
TOKENS = {
    "idiot": Token(TokenKind.INSULT, 4),
    "CRÉTIN": Token(TokenKind.INSULT, 6),
    **{
        word: Token(kind)
        for word, kind in zip(
            ["so", "you", "not", "said", "will", *"“,.\n", "kill"], TokenKind
        )
    },
}


def clauses(*texts):
    return GRAMMAR.match(TextBatch.of(pa.array(texts, pa.string())))[0]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("An idiot mistake.", [4]),
        ("You are an idiot!", [8]),
        ("What an idiot you are", [8]),
        ("You came late. An idiot mistake.", [4]),
        ("You idiot, you crétin", [12.5]),
        ("You are not an idiot.", []),
        ("You aren’t an idiot", []),
        ("No, you idiot", [8]),
        ("You are not clever but you are an idiot", [8]),
        ("She said that you are an idiot.", [1.6]),
        ("It read “Go away. You idiot”. You crétin!", [1.6, 10]),
        ('A stray " mark\nYou idiot', [8]),
        ("I will kill you", [10]),
        ("You should be shot", [10]),
        ("Kill them all", [5]),
        ("I won't kill you", []),
        ("This will kill the process", []),
        ("The letter said: I will kill you", [2]),
    ],
)
def test_clause_weight_depends_on_pattern(text, weights):
    assert clauses(text).weight.tolist() == pytest.approx(weights)


@given(
    st.lists(
        st.lists(st.sampled_from(sorted(TOKENS)), max_size=25), min_size=1, max_size=4
    )
)
@settings(max_examples=300, deadline=None)
def test_composed_transducer_matches_sequential_cascade(texts):
    expected = []
    for text_index, text in enumerate(texts):
        tokens = [TOKENS[word] for word in [*text, "\n"]]
        weights = np.zeros(len(tokens))
        for state, transition in TRANSDUCER_CASCADE:
            for position, token in enumerate(tokens):
                state, tokens[position], weight = transition(state, token)
                weights[position] += weight
        clause_ends = [
            position + 1 for position, token in enumerate(tokens) if token.ends_clause
        ]
        expected += [
            (text_index, part.sum())
            for part in np.split(weights, clause_ends)
            if part.any()
        ]
    actual = clauses(*map(" ".join, texts))
    assert actual.text.tolist() == [text_index for text_index, _ in expected]
    assert actual.weight.tolist() == pytest.approx([weight for _, weight in expected])


def test_untrained_model_flags_only_direct_abuse_and_scores_edge_cases(spark):
    toxic = [
        "You are a moron.",
        "You are a moron.",
        f"{generate_text(300_000, 1)}. I will hurt you",
    ]
    harmless = [
        None,
        "",
        "A stupid typo.",
        "You are no fool.",
        'He wrote "you are a moron".',
    ]
    docs = make_documents_df(
        spark, [(n or None, text) for n, text in enumerate(toxic + harmless)]
    )
    model = fit_toxicity(
        docs, labels(spark, [(None, 1), (1, None), (99, 1), (3, 0), (3, 0)])
    )
    docs_with_collisions = docs.withColumns(
        dict.fromkeys(["score", "clauses", "toxic"], lit(-1))
    )
    rows = model.score(docs_with_collisions).collect()
    assert len(rows) == 8 and all(0 < row.score < 1 and row.toxic == -1 for row in rows)
    assert sorted(row.text for row in rows if row.score >= 0.7) == sorted(toxic)
    ((threat,),) = (row.clauses for row in rows if row.doc_id == 2)
    assert toxic[2].encode()[threat.start : threat.end] == b"I will hurt you"
    assert (threat.threat, threat.aimed, threat.reported) == (True, True, False)
    assert fit_toxicity(docs.limit(0), labels(spark, [])).score(docs.limit(0)).isEmpty()


def test_learns_unknown_insults_and_stems_without_bias_from_near_duplicates(spark):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        doc_words = words(60 + doc_id % 200, doc_id)
        for _ in range(2 * (doc_id % 8 == 0)):
            insult = rng.choice(["Grumpf", f"ÖXWYRM{rng.randrange(10**6)}"])
            doc_words.insert(rng.randrange(len(doc_words)), insult)
        return " ".join(word + rng.choice([""] * 9 + ["."]) for word in doc_words)

    near_duplicates = [
        (10_000 + 8 * n, replace_random_words(make_text(160), 1, n)) for n in range(400)
    ]
    docs = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1200)] + near_duplicates
    )
    ground_truth = docs.select(
        "doc_id", (col("doc_id") % 8 == 0).cast("int").alias("toxic")
    )
    train_labels = ground_truth.filter("doc_id NOT BETWEEN 600 AND 1199")
    scored = (
        fit_toxicity(docs, train_labels)
        .score(docs.filter("doc_id BETWEEN 600 AND 1199"))
        .toPandas()
    )
    assert ((scored.score >= 0.7) == (scored.doc_id % 8 == 0)).all()
    with pytest.raises(ValueError, match="raise max_terms"):
        fit_toxicity(docs, train_labels, max_terms=2)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    ground_truth = spark.read.parquet(f"{data_dir}/labels.parquet").toPandas()
    scores = (
        toxicity_scores(spark, data_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    held_out = scores[scores.held_out].merge(ground_truth)
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.95

    ground_truth["toxic"] ^= ground_truth.doc_id.isin(held_out.doc_id)
    ground_truth.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rerun_scores = toxicity_scores(spark, str(tmp_path)).toPandas()
    assert rerun_scores.sort_values("doc_id", ignore_index=True).equals(scores)


def test_grammar_supports_other_languages_with_custom_lexicon(spark):
    portuguese_lexicon = {
        TokenKind.TARGET: "você te",
        TokenKind.NEGATION: "não",
        TokenKind.REPORT: "disse",
        TokenKind.INTENT: "vou",
        TokenKind.VIOLENCE: "matar",
    }
    toxic = ["Você é um idiota.", "Vou te matar"]
    harmless = [
        "Você NÃO é um idiota.",
        "Ela disse que você é um idiota.",
        "Vou matar a sede",
    ]
    docs = make_documents_df(spark, list(enumerate(toxic + harmless)))
    model = fit_toxicity(docs, labels(spark, []), ["idiota"], words=portuguese_lexicon)
    assert (
        sorted(row.text for row in model.score(docs).collect() if row.score >= 0.7)
        == toxic
    )


def test_cut_abuse_removes_only_high_weight_clauses_and_preserves_other_columns(spark):
    long_text = generate_text(100_000, 2)
    cases = {
        "Ça va. You idiot! An idiot mistake. I will kill you": "Ça va. ! An idiot mistake. ",
        f"{long_text}\nYou crétin\n{long_text}": f"{long_text}\n\n{long_text}",
        **{text: text for text in (None, "", "She said that you are an idiot.")},
    }
    docs = make_documents_df(spark, [(None, text) for text in [*cases, *cases]])
    docs_with_collisions = docs.withColumns(
        dict.fromkeys(["row", "found", "rest"], col("text"))
    )
    model = ToxicityModel(dict.fromkeys(hash_whole_words(["idiot", "crétin"]), 4))
    rows = model.cut_abuse(docs_with_collisions).collect()
    assert len(rows) == 10 and {row.rest: row.text for row in rows} == cases
    assert model.cut_abuse(docs.limit(0)).isEmpty()
