"""Test embedding search and near-duplicate detection against brute-force implementations."""

import math
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from nadirkit.llm import queries
from nadirkit.llm.embedding_dedup import (
    StableHashes,
    collision_probability,
    cluster_embeddings,
)
from nadirkit.llm.top_k import SortedLists, find_top_k_indices, top_k
from tests.llm.corpus import VECTOR_SCHEMA, brute_force_components, stored
from tests.support.compare import assert_same_rows, collect_tuples

INVALID_VECTORS = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]


def is_finite(vector) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def expected_hits(rows: list[tuple], is_query, k: int) -> list[tuple]:
    valid_rows = (row for row in rows if row[0] is not None and is_finite(row[1]))
    quantized = {
        row[0]: [math.floor(256 * Fraction(x)) for x in row[1]] for row in valid_rows
    }
    hits = []
    for query_id in filter(is_query, quantized):
        candidate_ids = (vec_id for vec_id in quantized if vec_id != query_id)
        ranking = sorted(
            (-sum(map(int.__mul__, quantized[query_id], quantized[c])), c)
            for c in candidate_ids
        )
        hits += [
            (
                query_id,
                rank,
                candidate_id,
                -neg_score if abs(neg_score) < 2**63 else None,
            )
            for rank, (neg_score, candidate_id) in enumerate(ranking[:k], 1)
        ]
    return hits


def expected_components(rows: list[tuple]) -> list[tuple]:
    def normalise(vector):
        return (
            np.array(vector) / math.hypot(*vector)
            if is_finite(vector) and any(vector)
            else ()
        )

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        comparable = a[1] == b[1] is not None and len(a[0]) == len(b[0]) > 0
        return comparable and a[0] @ b[0] >= 0.98

    components = brute_force_components(
        [r[0] for r in rows], [(normalise(r[1]), r[2]) for r in rows], is_near_duplicate
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, min_id, n_links in components
    ]


def test_nearest_embeddings_query_matches_reference_sql(spark, data):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{data}/embeddings.parquet'")
    expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    result_df = queries.nearest_embeddings(spark, data)
    assert expected and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_components", [64 * 70, 2**19])
def test_top_k_breaks_ties_across_blocks(spark, block_components):
    rng = np.random.default_rng(1)
    quantized = rng.integers(-2, 3, (250, 6)) / 256
    duplicates = [[0.5] * 6] * 150
    vectors = np.vstack([quantized, rng.normal(size=(50, 6)), duplicates])
    rows = list(zip(rng.permutation(450).tolist(), vectors.tolist(), [0] * 450))
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_k(
        df.filter("vec_id % 3 = 0"), df, 7, block_components=block_components
    )
    assert_same_rows(result_df, expected_hits(rows, lambda vec_id: vec_id % 3 == 0, 7))


@pytest.mark.parametrize("k", [2, 50])
def test_top_k_handles_edge_cases(spark, k):
    large_vectors = [[9e6, 1.0], [9e6, 1.01], [3e38, 1e300]]
    vectors = [*INVALID_VECTORS, [], [0.0], [-1e-30], [1.0, 2.0, 3.0], *large_vectors]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    rows += [rows[7], (None, [5.0], 1)]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 score", "2 id", "3 rank"
    )
    assert_same_rows(top_k(df, df, k), expected_hits(rows, lambda _: True, k))


def test_top_k_is_empty_without_queries_or_other_candidates(spark):
    df = spark.createDataFrame([(0, [1.0], 0)], VECTOR_SCHEMA)
    for queries_df, candidates_df in ((df, df), (df.limit(0), df), (df, df.limit(0))):
        assert collect_tuples(top_k(queries_df, candidates_df, 5)) == []


def test_scan_stops_early_when_no_unseen_candidate_can_reach_top_k():
    vectors = np.random.default_rng(2).integers(-3, 4, (1000, 8)).astype(float)
    vectors[[5, 700]] = 200
    sorted_lists = SortedLists(vectors)
    _, indices = find_top_k_indices(
        np.ones((1, 8)), sorted_lists, np.ones((1, 1000), bool), 2
    )
    assert (indices.tolist(), sorted_lists.depth) == ([5, 700], 500)


def test_clustering_matches_brute_force_near_similarity_threshold(spark):
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=32) + rng.normal(size=(200, 32)) * 0.15
    chain = [[math.cos(k / 6), math.sin(k / 6), *[0] * 30] for k in range(30)]
    vectors = np.vstack(
        [dense_cluster * rng.uniform(1, 9, (200, 1)), chain, rng.normal(size=(100, 32))]
    )
    vectors = np.vstack([vectors, [vectors[0]] * 170])
    labels = [int(k % 7 == 0 and k < 200) for k in range(500)]
    rows = list(zip(rng.permutation(500).tolist(), vectors.tolist(), labels))
    result_df = cluster_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA), within="label", block_rows=16
    )
    expected = expected_components(rows)
    assert len({row[1] for row in expected[:200]}) > 50
    assert_same_rows(result_df, expected)


def test_clustering_handles_edge_cases(spark):
    vectors = [
        *INVALID_VECTORS,
        [],
        [0.0, 0.0],
        [1.0],
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, -0.0],
    ]
    labelled_vectors = [
        (vector, label) for label in (1, 1, None, None) for vector in vectors
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled_vectors)]
    rows += [rows[7], (None, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 kept", "2 id", "3 AS group"
    )
    assert_same_rows(cluster_embeddings(df, within="label"), expected_components(rows))
    assert collect_tuples(cluster_embeddings(df.limit(0))) == []


def test_duplicate_embeddings_query_matches_brute_force(spark, data):
    expected = expected_components(
        stored(data, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(queries.duplicate_embeddings(spark, data), expected)


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**10])
def test_lsh_false_negative_rate_stays_bounded_as_table_grows(n_vectors):
    hashes = StableHashes.sized_for(n_vectors, 0.98, 1e-5)
    p_near, p_far = (
        collision_probability(distance, hashes.width) ** hashes.projections
        for distance in (0.2, 2**0.5)
    )
    assert (1 - p_near) ** hashes.tables <= 1e-5 and p_far * n_vectors <= 1
