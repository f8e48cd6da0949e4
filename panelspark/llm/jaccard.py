"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one text.
2. Texts that share a MinHash band are candidates. They are grouped into bounded blocks. A tile is a
   pair of blocks with a band in common; most groups of near-duplicates fit in a single tile.
3. Within a tile, MinHash values are compared incrementally, and a pair is pruned once the posterior
   probability of reaching the threshold falls below a tolerance (BayesLSH-Lite; Satuluri and
   Parthasarathy, 2012).
4. Only texts with a surviving pair have their shingles shuffled to the tile for exact verification.

Pairs are never materialized as rows. For each of its texts, a tile returns a link count and one
edge that keeps its component connected. Counting the links in a large group of near-duplicates
requires all of its tiles. When only the clusters are needed, a large group is first compared with
one of its blocks, and texts connected by that pass are not compared with each other again.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelspark.llm import minhash
from panelspark.llm.arrays import list_parts
from panelspark.llm.components import find_connected_components
from panelspark.llm.frames import filter_by_keys, join_skewed_groups, text_key
from panelspark.llm.texts import TextBatch, apply_text_udf
from panelspark.operators.columns import union_all
from panelspark.sources.workspace import materialize

_FINGERPRINT_COLUMNS = ["high", "low"]
# Buckets with more texts than this take priority when choosing anchors, so they span few blocks.
_LARGE_GROUP_THRESHOLD = 64
# For groups of up to this many blocks, one full comparison is faster than two passes.
_SMALL_BLOCK_COUNT = 8


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. A block holds about ``block_texts`` texts or ``block_shingles``
    shingles, whichever limit is reached first; these two affect the plan but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    block_texts: int = 400
    block_shingles: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by their full ``text``, returning ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that a document is linked to, including exact duplicates,
    and ``class_id`` is the smallest id in its connected component. The threshold is inclusive.
    Every link is verified on 64-bit shingle hashes; with the default settings, fewer than one link
    in a million is missed.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A text shorter
    than a shingle counts as one shingle. Null or empty texts have no links. Rows that share an id
    count as one document, whose text is chosen deterministically, and rows with a null id are
    dropped. Empty input gives an empty result, and other columns are ignored.
    """
    return _compute_clusters(docs, similarity, every_link=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``cluster_near_duplicates`` cluster: the one with the smallest id.

    Rows with a null id belong to no cluster and are kept.
    """
    clusters = materialize(
        _compute_clusters(docs, similarity, every_link=False), "classes"
    )
    is_canonical = col("doc_id") == col("class_id")
    has_duplicate_id = col("repeats") > 1
    join_keys = {"doc_id": col("doc_id")}
    unique_id_df = filter_by_keys(
        docs, clusters.filter(~is_canonical | has_duplicate_id), join_keys, "left_anti"
    )
    duplicate_id_df = filter_by_keys(
        docs,
        clusters.filter(is_canonical & has_duplicate_id),
        join_keys | {"key": text_key()},
    )
    return unique_id_df.union(duplicate_id_df.dropDuplicates(["doc_id"]))


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    if not 0.7 <= similarity.threshold <= 1:
        raise ValueError(
            "the bands find links reliably only for thresholds from 0.7 to 1"
        )
    valid_docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sketches = _compute_sketches(valid_docs, similarity)
    canonical = F.min(struct(col("doc_id").alias("id"), "key", "size", "bands")).alias(
        "first"
    )
    by_fingerprint = sketches.filter("size > 0").groupBy(*_FINGERPRINT_COLUMNS)
    texts = by_fingerprint.agg(canonical, count("*").alias("copies"))
    texts = materialize(
        texts.select(*_FINGERPRINT_COLUMNS, "first.*", "copies"), "texts"
    )

    def compare_blocks(assignments: DataFrame, pairs: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            _prune(_build_tiles(assignments, pairs), similarity), valid_docs, similarity
        )

    candidates = _find_candidates(texts)
    first_pass_links = []
    assignments = _assign_blocks(
        candidates.withColumn("core", lit(None).cast("long")), similarity
    )
    large_groups = assignments.filter(col("blocks") > _SMALL_BLOCK_COUNT)
    if not every_link and not large_groups.isEmpty():
        first_pass_links.append(
            compare_blocks(
                large_groups, large_groups.select("first_block", "block").distinct()
            )
        )
        cores = _find_component_roots(first_pass_links[0]).toDF("id", "core")
        assignments = _assign_blocks(
            materialize(candidates.join(cores, "id", "left"), "cores"), similarity
        )
    links = union_all(
        [*first_pass_links, compare_blocks(assignments, _find_block_pairs(assignments))]
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = (
        texts.join(link_counts, "id", "left")
        .join(_find_component_roots(links), "id", "left")
        .select(
            *_FINGERPRINT_COLUMNS,
            col("copies").alias("rows"),
            coalesce("root", "id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    clusters = materialize(clusters.filter("n_links > 0"), "outcomes")
    return join_skewed_groups(sketches, clusters, _FINGERPRINT_COLUMNS, "left").select(
        "doc_id",
        "key",
        "repeats",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one sketch per id; ``key`` identifies the text chosen to represent that id."""
    sketch = apply_text_udf(
        lambda texts: minhash.compute_sketches(texts, similarity.shingle_words),
        minhash.SKETCH_SCHEMA,
        col("text"),
    )
    sketches = docs.select("doc_id", text_key().alias("key"), sketch.alias("sketch"))
    deduplicated = sketches.groupBy("doc_id").agg(
        F.min(struct("key", "sketch")).alias("text"), count("*").alias("repeats")
    )
    return materialize(
        deduplicated.select("doc_id", "repeats", "text.key", "text.sketch.*"),
        "sketches",
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(links.filter("root < id").select("id", "root"))


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return the texts that share a band, each with its shared ``buckets`` and an ``anchor``.

    The anchor is the smallest id in a text's shared buckets, preferring large buckets, so similar
    texts usually have the same anchor.
    """
    entries = texts.select("id", posexplode("bands"))
    entries = entries.select("id", xxhash64("pos", "col").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("least"), count("*").alias("rows")
    )
    collisions = join_skewed_groups(
        entries, materialize(buckets.filter("rows > 1"), "buckets"), ["bucket"]
    )
    large_bucket_min_id = F.min(
        when(col("rows") > _LARGE_GROUP_THRESHOLD, col("least"))
    )
    with_anchors = collisions.groupBy("id").agg(
        coalesce(large_bucket_min_id, F.min("least")).alias("anchor"),
        collect_list("bucket").alias("buckets"),
    )
    return materialize(
        with_anchors.join(texts.drop(*_FINGERPRINT_COLUMNS), "id"), "candidates"
    )


def _assign_blocks(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Salt each group into ``blocks`` blocks.

    Texts are grouped by ``core`` (a component known to be connected) if set, otherwise by anchor.
    """
    group_key = xxhash64(coalesce("core", "anchor"), isnull("core"))
    grouped = candidates.withColumn("group", group_key)
    block_fraction = greatest(
        lit(1 / similarity.block_texts), col("size") / similarity.block_shingles
    )
    group_sizes = grouped.groupBy("group").agg(
        count("*").alias("rows"), ceil(F.sum(block_fraction)).alias("blocks")
    )
    large_groups = materialize(group_sizes.filter("blocks > 1"), "large_groups")
    salt = pmod(xxhash64("id"), coalesce("blocks", lit(1))).cast("int")
    return join_skewed_groups(grouped, large_groups, ["group"], "left").withColumns(
        {"block": xxhash64("group", salt), "first_block": xxhash64("group", lit(0))}
    )


def _find_block_pairs(assignments: DataFrame) -> DataFrame:
    """Return the distinct pairs of blocks that share a bucket, except pairs within one core."""
    bucket_blocks = assignments.select(
        explode("buckets").alias("bucket"), "core", "block"
    ).distinct()
    right_blocks = bucket_blocks.select(
        struct("bucket", "core").alias("side"), col("block").alias("other")
    )
    right_keys = right_blocks.select("side.bucket", "side").distinct()
    return (
        bucket_blocks.join(right_keys, "bucket")
        .filter(coalesce(col("core") != col("side.core"), lit(True)))
        .join(right_blocks, "side")
        .filter(col("block") <= col("other"))
        .select("block", "other")
        .distinct()
    )


def _build_tiles(assignments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair of blocks to its sketches, sorted in the same order on both sides."""
    members = sort_array(collect_list(struct("id", "key", "copies", "bands")))
    blocks = assignments.groupBy("block").agg(members)
    return (
        pairs.toDF("left", "right")
        .join(blocks.toDF("left", "left_texts"), "left")
        .join(blocks.toDF("right", "right_texts"), "right")
    )


def _prune(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts in each tile that have at least one pair left after pruning.

    ``partners`` is an adjacency bitmap over those texts, ordered by id.
    """
    min_matches = minhash.compute_min_matches(
        similarity.threshold, similarity.tolerance
    )

    def prune_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        (left_texts, left_offsets), (right_texts, right_offsets) = map(
            list_parts, batch.select(text_cols).columns
        )
        texts, right_offsets = pa.concat_arrays(
            [left_texts, right_texts]
        ), right_offsets + len(left_texts)
        ids = texts.field("id").to_numpy()
        bands = texts.field("bands").flatten().to_numpy().reshape(-1, minhash.BANDS)
        tile_indices, text_indices, partners = [], [], []
        for tile, same_block in enumerate(
            batch["left"].to_numpy() == batch["right"].to_numpy()
        ):
            left, right = (
                np.arange(*offsets[tile : tile + 2])
                for offsets in (left_offsets, right_offsets)
            )
            left_idx, right_idx = minhash.find_candidate_pairs(
                bands[left], bands[right], same_block, min_matches
            )
            endpoints = np.concatenate([left[left_idx], right[right_idx]])
            _, unique_idx, inverse = np.unique(
                ids[endpoints], return_index=True, return_inverse=True
            )
            adjacency = np.zeros((len(unique_idx), len(unique_idx)), bool)
            adjacency[tuple(inverse.reshape(2, -1))] = True
            tile_indices += [tile] * len(unique_idx)
            text_indices += endpoints[unique_idx].tolist()
            partners += map(bytes, np.packbits(adjacency, axis=1))
        tile_keys = (
            batch.select(["left", "right"])
            .take(pa.array(tile_indices, pa.int64()))
            .columns
        )
        text_fields = texts.take(pa.array(text_indices, pa.int64())).flatten()[:3]
        return pa.record_batch(
            [*tile_keys, *text_fields, pa.array(partners, pa.binary())], output_cols
        )

    text_cols = ["left_texts", "right_texts"]
    output_cols = ["left", "right", "id", "key", "copies", "partners"]
    schema = "left long, right long, id long, key long, copies long, partners binary"
    return materialize(
        tiles.mapInArrow(lambda batches: map(prune_batch, batches), schema), "survivors"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns one row per tile and linked ``id``, with its ``links`` count and its ``root``, the
    smallest id in its component within the tile.
    """
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, offsets = list_parts(batch["texts"])
            ids = texts.field("id").to_numpy()
            copies = texts.field("copies").to_numpy()
            partners = TextBatch.of(texts.field("partners"))
            shingle_sets = TextBatch.of(texts.field("shingles"))
            link_counts = np.zeros(len(ids), np.int64)
            roots = ids.copy()
            for tile in map(slice, offsets[:-1], offsets[1:]):
                size = tile.stop - tile.start
                adjacency = np.unpackbits(partners[tile].data.reshape(size, -1), axis=1)
                pairs = np.array(np.nonzero(adjacency))
                pairs = pairs[
                    :,
                    minhash.meets_jaccard_threshold(
                        shingle_sets[tile], *pairs, threshold
                    ),
                ]
                src, dst = pairs.ravel(), pairs[::-1].ravel()
                np.add.at(link_counts[tile], src, copies[tile][dst])
                roots[tile] = ids[tile][_find_local_roots(size, src, dst)]
            yield pa.record_batch(
                {"id": ids, "links": link_counts, "root": roots}
            ).filter(link_counts > 0)

    join_keys = {"id": col("doc_id"), "key": text_key()}
    candidate_docs = filter_by_keys(
        docs, candidates.select(*join_keys).distinct(), join_keys
    )
    shingles = apply_text_udf(
        lambda texts: minhash.build_shingle_sets(texts, similarity.shingle_words),
        "binary",
        col("text"),
    )
    shingles_df = candidate_docs.dropDuplicates(["doc_id"]).select(
        col("doc_id").alias("id"), shingles.alias("shingles")
    )
    members = sort_array(collect_list(struct("id", "copies", "partners", "shingles")))
    tiles = (
        candidates.join(shingles_df, "id")
        .groupBy("left", "right")
        .agg(members.alias("texts"))
    )
    return materialize(
        tiles.mapInArrow(verify_partition, "id long, links long, root long"), "linked"
    )


def _find_local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component; edges must be given in both directions."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
