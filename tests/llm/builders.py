"""Synthetic text builders for the corpus operator tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta ve zé ñu".split()


def words(num_words: int, seed: int) -> list[str]:
    """Generate random pseudo-words. Outputs for different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def reference_tokenize(text: str | None) -> list[bytes]:
    """Split text into words with a regex, as a reference implementation of the tokenizer."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows spread across several partitions."""
    return make_df(spark, rows, "doc_id long, text string").repartition(3)
