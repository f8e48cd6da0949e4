import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from panelspark.llm.queries import PIECE_VOCABULARY, piece_counts
from panelspark.llm.texts import TextBatch
from panelspark.llm.token_counts import WordPieceAutomaton, Vocabulary, count_tokens
from panelspark.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.builders import make_documents_df

VOCABULARY_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=4), max_size=20)


def count_tokens_greedy(word: str, vocabulary: Vocabulary) -> int:
    count = 0
    while word:
        match_lengths = [
            len(piece) for piece in vocabulary[count > 0] if word.startswith(piece)
        ]
        if not match_lengths:
            return -1
        word, count = word[max(match_lengths) :], count + 1
    return count


@examples(deadline=None, database=None, max_examples=200)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.booleans(),
    st.lists(st.text("abé", max_size=14), max_size=40),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, include_alphabet, words
):
    letters = set("abé" if include_alphabet else "")
    vocabulary = Vocabulary(initial_pieces | letters, continuation_pieces | letters)
    counts = WordPieceAutomaton.of(vocabulary).count(
        TextBatch.of(pa.array(words, pa.string()))
    )
    assert counts.tolist() == [count_tokens_greedy(word, vocabulary) for word in words]


def test_piece_counts_matches_wordpiece_tokenizer(spark, sample_dir):
    vocabulary = Vocabulary.load(resolve_tokenizer_path(PIECE_VOCABULARY))
    pieces = dict.fromkeys(
        ["[UNK]", *vocabulary.first, *(f"##{p}" for p in vocabulary.later)]
    )
    token_ids = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(WordPiece(token_ids, max_input_chars_per_word=9999))
    tokenizer.pre_tokenizer = BertPreTokenizer()
    expected = []
    for doc_id, text, *_ in collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ):
        encoded = tokenizer.encode(text)
        expected.append(
            (doc_id, len(set(encoded.word_ids)), len(encoded), encoded.ids.count(0))
        )
    assert_rows_equal(piece_counts(spark, sample_dir), expected)


def test_count_tokens_handles_edge_cases(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nab\n##a\n##b\n##ab\n,\n", "utf-8")
    vocabulary = Vocabulary.load(str(tmp_path / "vocab.txt"))
    cases = {None: (0, 0, 0), "": (0, 0, 0), " \n": (0, 0, 0), "aba,ab b«": (5, 6, 2)}
    cases |= {"ab" * 200_000: (1, 200_000, 0), "ab" * 1000 + "z": (1, 1, 1)}
    docs = make_documents_df(spark, [(None, text) for text in cases] * 2)
    counts_df = count_tokens(
        docs.withColumns({"row": lit(7), "n_words": lit(7)}), vocabulary
    )
    assert_rows_equal(
        counts_df, [(None, text, 7, *counts) for text, counts in cases.items()] * 2
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).count() == 0
