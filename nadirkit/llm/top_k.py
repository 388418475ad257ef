"""Exact inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Each block of candidates keeps one list per dimension, sorted by descending magnitude. The lists are
scanned in lockstep. An unread component lies within plus or minus its list's next magnitude, which
gives every candidate a lower and an upper bound on its score. The scan stops for a query once no
candidate outside its top ``k`` can outrank them, and only their scores are then computed in full.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.llm.batches import prepare_session
from nadirkit.llm.vectors import as_matrix, is_finite
from nadirkit.session import get_parallelism

# Vector components per block of queries or candidates; each vector counts as at least 64.
BLOCK_COMPONENTS = 2**19

# Number of queries whose bounds are updated together.
QUERIES_PER_BATCH = 32

_HITS_SCHEMA = "query_id long, id long, score long, magnitude double"


class _PendingQueries(NamedTuple):
    """A batch of unresolved queries and the candidates not yet pruned for each."""

    queries: np.ndarray
    candidates: np.ndarray
    open: np.ndarray


class SortedLists:
    """Per-dimension sorted lists for a block of candidates, with the current scan state."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._known = np.zeros_like(vectors)
        self._unread = np.ones(vectors.shape, bool)
        self.depth, self.length = 0, len(vectors)

    def read_on(self) -> None:
        """Scan half of the remaining entries in every list."""
        scan_range = slice(self.depth, (self.depth + self.length + 1) // 2)
        np.put_along_axis(
            self._known, self._rows[scan_range], self._values[scan_range], axis=0
        )
        np.put_along_axis(self._unread, self._rows[scan_range], False, axis=0)
        self.depth = scan_range.stop

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, scaled so that ties go to the earlier row."""
        frontier = np.abs(self._values[min(self.depth, self.length - 1)])
        partial_scores = (queries * self.length) @ self._known[rows].T - rows
        max_error = (np.abs(queries) * self.length) @ (self._unread[rows] * frontier).T
        return partial_scores - max_error, partial_scores + max_error


def find_top_k_indices(
    queries: np.ndarray, lists: SortedLists, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate row indices for each query's top ``k`` ``eligible`` candidates."""
    batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / QUERIES_PER_BATCH)
    )
    all_candidates = np.arange(lists.length)
    results = []
    pending = [
        _PendingQueries(batch, all_candidates, eligible[batch]) for batch in batches
    ]
    while pending:
        lists.read_on()
        current, pending = pending, []
        for query_rows, candidate_rows, active in current:
            lower, upper = lists.bounds(queries[query_rows], candidate_rows)
            if len(candidate_rows) > k:
                threshold = np.partition(np.where(active, lower, -np.inf), -k, axis=1)[
                    :, [-k]
                ]
                active = active & (upper >= threshold)
            resolved = active.sum(axis=1) <= k
            query_pos, candidate_pos = np.nonzero(active[resolved])
            results.append(
                (query_rows[resolved][query_pos], candidate_rows[candidate_pos])
            )
            if not resolved.all():
                remaining = active[~resolved].any(axis=0)
                pending.append(
                    _PendingQueries(
                        query_rows[~resolved],
                        candidate_rows[remaining],
                        active[~resolved][:, remaining],
                    )
                )
    return tuple(map(np.concatenate, zip(*results)))


def _quantise_vectors(scale: int, *sides: pa.ChunkedArray) -> list[np.ndarray]:
    """Quantise queries and candidates, as doubles if scores stay exact, else as Python integers."""

    def quantise(x: float) -> int:
        return int(x) * scale if abs(x) > 2**53 else math.floor(x * scale)

    width = max(1, *(pc.max(pc.list_value_length(side)).as_py() for side in sides))
    matrices = [as_matrix(side.combine_chunks(), width) for side in sides]
    max_product = math.prod(
        quantise(float(np.abs(matrix).max())) + 1 for matrix in matrices
    )
    if max_product * width * len(sides[1]) < 2**52:
        return [np.floor(matrix * scale) for matrix in matrices]
    return [np.frompyfunc(quantise, 1, 1)(matrix) for matrix in matrices]


def _search_block(
    query_block: pa.Table, candidate_block: pa.Table, k: int, scale: int
) -> pa.Table:
    query_ids = ids = scores = np.zeros(0, np.int64)
    if len(query_block) and len(candidate_block):
        candidate_block = candidate_block.sort_by("id")
        query_ids = query_block["id"].to_numpy()
        ids = candidate_block["id"].to_numpy()
        queries, vectors = _quantise_vectors(
            scale, query_block["vector"], candidate_block["vector"]
        )
        query_rows, candidate_rows = find_top_k_indices(
            queries, SortedLists(vectors), query_ids[:, None] != ids, k
        )
        query_ids = query_ids[query_rows]
        ids = ids[candidate_rows]
        scores = (queries[query_rows] * vectors[candidate_rows]).sum(axis=1)
    fits_int64 = (scores >= -(2**63)) & (scores < 2**63)
    exact_scores = pa.array(
        np.where(fits_int64, scores, 0).astype(np.int64), mask=~fits_int64
    )
    magnitude = np.clip(scores, -1e308, 1e308).astype(np.float64)
    return pa.table(
        {
            "query_id": query_ids,
            "id": ids,
            "score": exact_scores,
            "magnitude": magnitude,
        }
    )


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), vector).toDF("id", "vector")
    return df.filter(F.col("id").isNotNull() & is_finite("vector"))


def _block_count(df: DataFrame, block_components: int) -> int:
    (n_components,) = df.selectExpr("sum(greatest(size(vector), 64))").first()
    return math.ceil((n_components or 1) / block_components)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, id and ``score`` for up to ``k`` top candidates per query.

    Each component *x* is quantised to ``floor(scale * x)``, and the score is the integer inner
    product, or null on 64-bit overflow. Ties go to the smaller id, and a candidate with the query's
    own id is excluded.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Duplicate ids keep their minimum vector. Other columns are ignored.
    Each query block is compared with each candidate block in a task of bounded size, which emits
    up to ``k`` rows per query.
    """
    if k < 1 or scale < 1:
        raise ValueError("Expected k >= 1 and scale >= 1.")
    prepare_session(queries.sparkSession)
    sides = [
        _filter_valid_vectors(side, id_column, vector) for side in (queries, candidates)
    ]
    n_query_blocks, n_candidate_blocks = (
        _block_count(side, block_components) for side in sides
    )
    tile_exprs = (
        f"transform(sequence(0, {n_candidate_blocks - 1}), b -> b * {n_query_blocks}L + pmod(xxhash64(id), {n_query_blocks}))",
        f"transform(sequence(0, {n_query_blocks - 1}), b -> pmod(xxhash64(id), {n_candidate_blocks}) * {n_query_blocks} + b)",
    )
    query_blocks, candidate_blocks = (
        side.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .selectExpr("*", f"explode({tile_expr}) AS tile")
        .repartition(get_parallelism(side), "tile")
        .groupBy("tile")
        for side, tile_expr in zip(sides, tile_exprs)
    )
    hits = query_blocks.cogroup(candidate_blocks).applyInArrow(
        lambda left, right: _search_block(left, right, k, scale), _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("magnitude"), F.desc("score"), "id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
