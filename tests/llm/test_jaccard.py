import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelspark.llm import jaccard, minhash
from panelspark.llm.definitions import NEAR_DUPLICATE_CLASSES_SQL
from panelspark.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from panelspark.llm.queries import near_duplicate_classes
from panelspark.llm.texts import TextBatch
from tests.helpers import assert_rows_equal, assert_table_equal, collect_rows, run_sql
from tests.llm.builders import (
    make_documents_df,
    replace_random_words,
    generate_text,
    words,
)


def compute_minhash_bands(texts: list[str]) -> np.ndarray:
    return np.array(
        minhash.compute_sketches(TextBatch.of(pa.array(texts)), 5)
        .field("bands")
        .to_pylist()
    )


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate a near-threshold cluster, a transitive chain, duplicates, a shared passage and edge cases."""
    texts = [replace_random_words(generate_text(100, 0), n % 4, n) for n in range(90)]
    texts += [" ".join(words(300, 1)[n : n + 104]) for n in range(0, 120, 10)]
    texts += [f"{generate_text(40, 2)} {generate_text(12, n)}" for n in range(100, 170)]
    texts += [
        generate_text(104, 3),
        generate_text(84, 3),
        generate_text(104, 4),
        generate_text(83, 4),
    ]
    texts += [
        generate_text(3000, 5),
        replace_random_words(generate_text(3000, 5), 20, 0),
    ]
    texts += ["a b", "A, b!", "b a", "?!", "?!", "!?"]
    return texts + [None, None, "", "", "a " * 9, "a " * 20]


@pytest.mark.parametrize("block_texts", [7, 400])
def test_clusters_and_links_match_all_pairs_comparison(spark, tmp_path, block_texts):
    texts = generate_near_duplicate_texts()
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    docs_df = make_documents_df(spark, list(zip(ids, texts)))
    config = SimilarityConfig(block_texts=block_texts)
    expected = run_sql(
        NEAR_DUPLICATE_CLASSES_SQL, tmp_path, documents=docs_df.toArrow()
    )
    assert_table_equal(cluster_near_duplicates(docs_df, config), expected)
    representative_ids = {(class_id,) for _, class_id, _ in collect_rows(expected)}
    assert_rows_equal(
        drop_near_duplicates(docs_df, config).select("doc_id"), representative_ids
    )


def test_dense_cluster_deduplication_uses_linear_number_of_tiles(spark, monkeypatch):
    original_prune, tile_counts = jaccard._prune, []

    def count_and_prune(pairs, similarity):
        tile_counts.append(pairs.count())
        assert pairs.filter("left_texts.id <> sort_array(left_texts.id)").isEmpty()
        return original_prune(pairs, similarity)

    monkeypatch.setattr(jaccard, "_prune", count_and_prune)
    docs_df = make_documents_df(
        spark,
        [(n, replace_random_words(generate_text(300, 0), 1, n)) for n in range(400)],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df, SimilarityConfig(block_texts=10)).select(
            "doc_id"
        ),
        [(0,)],
    )
    assert sum(tile_counts) < 3 * 40


def test_similarity_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    assert minhash.similarity_posterior(24, 32, 0.8) == pytest.approx(
        density[80_000:].sum() / density.sum()
    )


def test_pruning_drops_dissimilar_candidates_and_keeps_those_at_threshold():
    min_matches = minhash.compute_min_matches(0.8, SimilarityConfig().tolerance)
    full_bands = compute_minhash_bands([generate_text(104, n) for n in range(300)])
    near_bands, far_bands = (
        compute_minhash_bands([generate_text(size, n) for n in range(300)])
        for size in (84, 49)
    )
    assert np.mean(
        full_bands.view(np.uint16) == near_bands.view(np.uint16)
    ) == pytest.approx(0.8, abs=0.01)
    assert (
        len(minhash.find_candidate_pairs(full_bands, near_bands, False, min_matches)[0])
        == 300
    )
    assert (full_bands == far_bands).any(axis=1).sum() > 150
    assert (
        len(minhash.find_candidate_pairs(full_bands, far_bands, False, min_matches)[0])
        < 3
    )


def test_keeps_one_row_per_cluster_despite_column_name_collisions(spark):
    text = generate_text(100, 0)
    long_text = generate_text(200_000, 1)
    retained_rows = [
        (1, text),
        (None, text),
        (3, None),
        (4, None),
        (5, long_text),
        (7, generate_text(50, 2)),
    ]
    duplicate_rows = [
        (1, text),
        (2, replace_random_words(text, 1, 0)),
        (6, long_text + " end"),
        (8, generate_text(50, 2)),
    ]
    colliding_columns = {name: lit(0) for name in ("id", "key", "class_id", "rows")}
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, retained_rows + duplicate_rows).withColumns(
            colliding_columns
        )
    )
    assert_rows_equal(deduped_df, [(*row, 0, 0, 0, 0) for row in retained_rows])


def test_rows_with_same_id_are_treated_as_one_document(spark):
    docs_df = make_documents_df(
        spark, [(1, "one text"), (1, "another text"), (None, "one text")]
    )
    assert_rows_equal(cluster_near_duplicates(docs_df), [(1, 1, 0)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_classes_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(NEAR_DUPLICATE_CLASSES_SQL, sample_dir)
    assert any(expected["n_links"].to_pylist())
    assert_table_equal(near_duplicate_classes(spark, sample_dir), expected)
