import random

import numpy as np
import pyarrow as pa
import pytest

from nadirkit.llm import jaccard_join, queries
from nadirkit.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from nadirkit.llm.tiles import (
    ALONE,
    FIRST,
    SECOND,
    explode_bucket_tiles,
    find_shared_buckets,
    iter_tile_pairs,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, brute_force_components, stored, words
from tests.support.compare import assert_same_rows, collect_tuples


def expected_components(
    rows: list[tuple], threshold: float = 0.8, n: int = 5
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> set:
        tokens = (text or "").lower().split()
        return {
            hash(tuple(tokens[k : k + n]))
            for k in range(max(len(tokens) - n + 1, bool(tokens)))
        }

    def is_match(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return (
            intersection_size > 0
            and intersection_size / (len(a) + len(b) - intersection_size) >= threshold
        )

    return brute_force_components(
        [row[0] for row in rows], [hash_ngrams(row[1]) for row in rows], is_match
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{k}" for k in range(start, stop))


@pytest.fixture(scope="module")
def crowded() -> list[tuple]:
    """Borderline near-duplicates, a long match chain, a shared passage and many exact duplicates."""
    rng = random.Random(5)
    base_words = words(rng, 150)
    passage = " ".join(words(rng, 60))
    texts = []
    for _ in range(150):
        edit_positions = rng.sample(range(150), rng.randint(1, 3))
        texts.append(
            " ".join(
                str(rng.random()) if k in edit_positions else w
                for k, w in enumerate(base_words)
            )
        )
    texts += [make_numbered_words(8 * k, 8 * k + 100) for k in range(60)]
    texts += [
        f"{passage} {' '.join(words(rng, rng.randint(2, 40)))}" for _ in range(80)
    ]
    texts += [texts[0]] * 150
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "n", "block_rows"), [(0.8, 5, 32), (0.6, 3, 2048)]
)
def test_components_and_degrees_match_brute_force(
    spark, crowded, threshold, n, block_rows
):
    docs = spark.createDataFrame(crowded, DOCUMENT_SCHEMA)
    clusters_df = cluster_by_jaccard(
        docs, SimilarityConfig(threshold, n), block_rows=block_rows
    )
    assert_same_rows(clusters_df, expected_components(crowded, threshold, n))


def test_similar_documents_query_matches_brute_force(spark, data):
    expected = expected_components(stored(data, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.similar_documents(spark, data), [(*r, r[0] == r[1]) for r in expected]
    )


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (None, "two words"),
        (None, "two words"),
    ],
    *[(4, "Two WORDS"), (5, "two words"), (6, "words two"), (7, "two")],
    *[
        (8, make_numbered_words(0, 12)),
        (9, make_numbered_words(0, 14)),
        (10, make_numbered_words(3, 15)),
    ],
    *[
        (11, make_numbered_words(100, 90_000)),
        (12, make_numbered_words(900, 91_000)),
        (13, "a a a a a"),
        (14, "a " * 99),
    ],
    *[
        (15, "this row is repeated"),
        (15, "this row is repeated"),
        (16, "two"),
        (16, "other"),
    ],
    *[(17, "one id"), (17, "but unrelated texts")],
]


def test_clusters_edge_cases_and_pair_at_exact_threshold(spark):
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS id", "'x' AS class_id"
    )
    expected = expected_components(EDGE_CASE_ROWS)
    assert {(9, 8, 1), (10, 10, 0), (12, 11, 1)} < set(expected)
    assert_same_rows(cluster_by_jaccard(docs), expected)


@pytest.mark.parametrize("broadcast_rows", [-1, 100])
def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS `a.id`"
    )
    expected = [row for row in EDGE_CASE_ROWS if row[0] not in (5, 9, 12, 14)]
    expected.remove((15, "this row is repeated"))
    expected.remove((16, "two"))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df, [(*row, 1, 2) for row in expected])


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_clustering_does_not_broadcast_large_columns(
    spark, tmp_path, moved, block_rows
):
    rows = [(k, f"{make_numbered_words(0, 200)} end{k}") for k in range(60)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        path := str(tmp_path / "docs")
    )
    clusters_df = cluster_by_jaccard(spark.read.parquet(path), block_rows=block_rows)
    assert_same_rows(clusters_df, [(k, 0, 59) for k in range(60)])
    broadcast_columns = set().union(*moved["BroadcastExchange"])
    assert broadcast_columns and not broadcast_columns & {
        "band",
        "buckets",
        "signature",
        "text",
    }


def test_clustering_handles_empty_input(spark):
    assert (
        collect_tuples(cluster_by_jaccard(spark.createDataFrame([], DOCUMENT_SCHEMA)))
        == []
    )


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)

    def measure_pass_rate(jaccard: float) -> float:
        base, noise = rng.integers(
            256, size=(2, 20_000, config.n_values), dtype=np.uint8
        )
        signatures = np.vstack(
            [base, np.where(rng.random(base.shape) < jaccard, base, noise)]
        )
        return (
            len(config.survivors(signatures, *np.arange(40_000).reshape(2, -1))[0])
            / 20_000
        )

    assert (measure_pass_rate(0.8), measure_pass_rate(0.5)) == (1, 0)
    assert config.least_matches[0] > 0.4 * jaccard_join.STEP_VALUES


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    items_df = spark.range(1000).selectExpr(
        "id AS node", "id AS first_id", "array(1, 1) AS keys"
    )
    shared_buckets_df = find_shared_buckets(
        items_df.selectExpr("*", "node AS load"), items_df["keys"]
    )
    bucketed_df = shared_buckets_df.selectExpr(
        "node", "false AS inside", "0 AS n_core", "inline(buckets)"
    )
    tiles_df = explode_bucket_tiles(bucketed_df, block_rows=100)
    sizes = [size for _, size in collect_tuples(tiles_df.groupBy("tile").count())]
    assert len(sizes) == 55 and max(sizes) < 260


def test_pairs_rows_within_one_block_or_across_two():
    sides = [ALONE, ALONE, ALONE, FIRST, FIRST, SECOND, FIRST, SECOND, SECOND]
    tiles = pa.record_batch(
        {"tile": [1, 1, 1, 2, 2, 2, 3, 4, 4], "side": sides, "core": range(9)}
    )
    pairs = [pair for a, b in iter_tile_pairs(tiles) for pair in zip(a, b)]
    assert pairs == [(0, 1), (0, 2), (1, 2), (3, 5), (4, 5)]
