"""Tests that large near-duplicate clusters are resolved exactly without all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nadirkit.llm.embedding_dedup import StableHashes, cluster_embeddings
from nadirkit.llm.jaccard_join import SimilarityConfig, cluster_by_jaccard
from nadirkit.llm.swarms import plan_search
from tests.llm.corpus import DOCUMENT_SCHEMA, VECTOR_SCHEMA, brute_force_components
from tests.support.compare import assert_same_rows, collect_tuples


def generate_near_duplicate_texts(seed: int, n_copies: int) -> list[str]:
    """Generate synthetic 200-word texts, most differing from a base text by one or two words."""
    rng, texts = random.Random(seed), []
    for _ in range(n_copies):
        words = [f"w{seed}x{position}" for position in range(200)]
        for position in rng.sample(range(200), rng.choice([1, 1, 1, 2, 2, 3, 4, 6])):
            words[position] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    return texts


def generate_near_duplicate_vectors(seed: int, n_copies: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0.03, 0.07, 0.1, 0.17], (n_copies, 1))
    vectors = rng.choice([-1, 1], 32) + noise_scale * rng.normal(size=(n_copies, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def ngrams(text: str) -> set[int]:
    words = text.split()
    return {hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)}


def are_similar(a: set, b: set) -> bool:
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size) >= 0.8


@pytest.mark.parametrize("n_drawn", [1, 2, 32])
def test_core_members_are_pairwise_similar(n_drawn):
    texts = generate_near_duplicate_texts(1, 300)
    vectors = generate_near_duplicate_vectors(1, 300)
    core_mask = SimilarityConfig().in_core(pa.record_batch({"text": texts}), n_drawn)
    core_ngrams = [ngrams(text) for text, is_core in zip(texts, core_mask) if is_core]
    assert all(are_similar(a, b) for a, b in combinations(core_ngrams, 2))
    batch = pa.record_batch({"vector": vectors.tolist()})
    core_vectors = vectors[
        StableHashes.sized_for(300, 0.98, 1e-5).in_core(batch, n_drawn)
    ]
    assert (core_vectors @ core_vectors.T >= 0.98).all()
    assert n_drawn < 32 or min(len(core_ngrams), len(core_vectors)) > 150


def test_text_clustering_with_two_cores_matches_brute_force(spark):
    texts = generate_near_duplicate_texts(2, 300) + generate_near_duplicate_texts(
        3, 150
    )
    texts += texts[::7]
    ids = random.Random(4).sample(range(10_000), len(texts))
    clusters_df = cluster_by_jaccard(
        spark.createDataFrame(zip(ids, texts), DOCUMENT_SCHEMA), block_rows=64
    )
    assert_same_rows(
        clusters_df, brute_force_components(ids, [*map(ngrams, texts)], are_similar)
    )


def test_vector_clustering_with_two_cores_matches_brute_force(spark):
    vectors = np.tile(generate_near_duplicate_vectors(5, 200), (3, 1))[:450]
    rows = [
        (450 - k, vector, k // 200 % 2) for k, vector in enumerate(vectors.tolist())
    ]
    clusters_df = cluster_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA), within="label", block_rows=32
    )
    expected = brute_force_components(
        [row[0] for row in rows],
        [(row[2], vector) for row, vector in zip(rows, vectors)],
        lambda a, b: a[0] == b[0] and a[1] @ b[1] >= 0.98,
    )
    assert_same_rows(clusters_df.select("vec_id", "component_id", "n_links"), expected)


def test_core_rows_are_assigned_one_tile_per_non_core_block(spark):
    n_core, n_non_core, block_rows = 20_000, 10, 100
    items_df = spark.range(n_core + n_non_core).selectExpr(
        "id AS node", "id AS first_id", "2L AS copies", "1 AS load"
    )
    tiles_df, resolved_df = plan_search(
        items_df,
        F.array(F.lit(0)),
        lambda nodes: nodes,
        lambda batch, _: batch["node"].to_numpy() >= n_non_core,
        block_rows,
    )
    assert tiles_df.count() == n_core + n_non_core * (1 + n_core // block_rows)
    group_counts = collect_tuples(resolved_df.groupBy("n_links", "root").count())
    assert group_counts == [(2 * (n_core - 1), n_non_core, n_core)]
