"""Find near-duplicate embeddings with p-stable LSH (Datar et al., 2004) and cosine similarity.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table quantises
several Gaussian projections into cells, and vectors that share all cells in at least one table are
compared exactly. In a large bucket, exact similarity to a common centre establishes most links
(see ``swarms``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_arrow_udf,
    offsets_to_segment_ids,
)
from nadirkit.llm.classes import (
    LINK_REPORT_FIELDS,
    deduplicate_by_fingerprint,
    build_link_report,
    assign_duplicate_classes,
)
from nadirkit.llm.swarms import plan_search
from nadirkit.llm.text import mix_hashes
from nadirkit.llm.tiles import BLOCK_ROWS, Pairs, iter_unique_candidate_pairs, map_tiles
from nadirkit.llm.vectors import as_matrix, is_finite
from nadirkit.schemas import to_ddl
from nadirkit.session import materialize

# Cell width as a multiple of the search radius.
CELL_RADII = 5

_COMPONENTS_PER_BATCH = 2**20

# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart share a cell in one projection."""
    ratio = width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) + boundary_term


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale vectors by powers of two so squares cannot overflow; return them and their norms."""
    matrix = as_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _earlier_bucket_keys(earlier_buckets: pa.ListArray, n_tables: int) -> np.ndarray:
    """Return each row's earlier shared bucket key per table, defaulting to a row-unique key."""
    keys = np.repeat(np.arange(len(earlier_buckets))[:, None], n_tables, axis=1)
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(earlier_buckets.value_lengths().to_numpy())
    )
    buckets = earlier_buckets.flatten()
    keys[row_indices, buckets.field("band").to_numpy()] = buckets.field(
        "members"
    ).to_numpy()
    return keys


@dataclass(frozen=True)
class StableHashes:
    """A family of p-stable LSH tables for one cosine similarity threshold."""

    threshold: float
    width: float
    projections: int
    tables: int

    @classmethod
    def sized_for(cls, n_vectors: int, threshold: float, miss: float) -> "StableHashes":
        """Choose enough projections that unrelated vectors rarely share a bucket, then enough
        tables that a pair at the threshold is missed with probability at most ``miss``.
        """
        radius = math.sqrt(2 - 2 * threshold)
        p_near, p_far = (
            collision_probability(distance, CELL_RADII * radius)
            for distance in (radius, math.sqrt(2))
        )
        n_projections = math.ceil(math.log(max(n_vectors, 2)) / -math.log(p_far))
        n_tables = math.ceil(math.log(miss) / math.log1p(-(p_near**n_projections)))
        return cls(threshold, CELL_RADII * radius, n_projections, n_tables)

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key in every hash table."""
        matrix, norms = _rescale_vectors(vectors)
        n_hashes = self.tables * self.projections
        rng = np.random.default_rng(0)
        shifts = rng.random(n_hashes)
        directions = rng.standard_normal((matrix.shape[1], n_hashes))
        weights = mix_hashes(np.arange(1, self.projections + 1)).view(np.int64)
        keys = []
        n_batches = 1 + len(matrix) * n_hashes // _COMPONENTS_PER_BATCH
        for unit_vectors in np.array_split(matrix / norms[:, None], n_batches):
            cells = np.floor(unit_vectors @ directions / self.width + shifts).astype(
                np.int64
            )
            keys.append(cells.reshape(-1, self.projections) @ weights)
        return to_list_array(
            np.arange(len(matrix) + 1) * self.tables, np.concatenate(keys)
        )

    def in_core(self, batch: pa.RecordBatch, sample_size: int) -> np.ndarray:
        """Flag vectors within half the threshold angle of the first ``sample_size`` rows' median."""
        matrix, norms = _rescale_vectors(batch["vector"])
        unit_vectors = matrix / norms[:, None]
        centre = np.median(unit_vectors[:sample_size], axis=0)
        min_similarity = math.sqrt((1 + self.threshold) / 2) + _MARGIN
        return unit_vectors @ centre > min_similarity * np.linalg.norm(centre)

    def verify(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Build the link report for candidate pairs whose cosine similarity meets the threshold."""
        matrix, norms = _rescale_vectors(tiles["vector"])
        keys = _earlier_bucket_keys(tiles["earlier"], self.tables)

        def iter_links() -> Iterator[Pairs]:
            for pairs in map(np.array, iter_unique_candidate_pairs(tiles, keys)):
                n_batches = 1 + pairs.size * matrix.shape[1] // _COMPONENTS_PER_BATCH
                for a, b in np.array_split(pairs, n_batches, axis=1):
                    similarities = np.vecdot(matrix[a], matrix[b]) / (
                        norms[a] * norms[b]
                    )
                    yield a[similarities >= self.threshold], b[
                        similarities >= self.threshold
                    ]

        return build_link_report(tiles, iter_links())


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    miss: float = 1e-5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns one row per input row, with its integer id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives, and each link is missed with probability at most ``miss``, regardless of
    the row count. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true for the row with that id.

    Only vectors of the same dimension are compared. If ``within`` is set, rows must also have the
    same non-null value in that column. A row is never linked if its id is null, or if its vector is
    null, empty, all zeros or has a null or non-finite element. Duplicate rows link to each other.
    Other columns are ignored. ``block_rows`` only affects load balancing.
    """
    if not (0.75 <= threshold < 1 and 0 < miss < 1):
        raise ValueError("Expected 0.75 <= threshold < 1 and 0 < miss < 1.")
    group_key = F.col(within) if within else F.lit(0)
    df = df.select(F.col(id_column).cast("long"), vector_column, group_key).toDF(
        "id", "vector", "group"
    )
    is_valid = is_finite("vector") & F.expr(
        "id IS NOT NULL AND group IS NOT NULL AND exists(vector, x -> x <> 0)"
    )
    hash_parts = (
        F.xxhash64(F.lit(part), "group", "vector").alias(part)
        for part in ("high", "low")
    )
    members = materialize(
        df.withColumn("fingerprint", F.when(is_valid, F.struct(*hash_parts))), "rows"
    )
    distinct_df = deduplicate_by_fingerprint(members)

    lsh = StableHashes.sized_for(distinct_df.count(), threshold, miss)
    hashed_df = distinct_df.withColumn(
        "keys", apply_arrow_udf(distinct_df, "vector", "array<long>", lsh.keys)
    )
    bucket_keys = F.expr("transform(keys, key -> xxhash64(key, group, size(vector)))")
    items = materialize(hashed_df, "hashed").withColumn("load", F.lit(1))

    def with_vector(nodes: DataFrame) -> DataFrame:
        return nodes.join(distinct_df.select("node", "vector"), "node")

    tiles, core_reports = plan_search(
        items, bucket_keys, with_vector, lsh.in_core, block_rows
    )
    # The full key list would be larger than the vector, and only earlier shared buckets are needed
    # to deduplicate candidate pairs.
    tiles = tiles.withColumn(
        "earlier", F.expr("filter(buckets, bucket -> bucket.band < band)")
    )
    tiles = tiles.select(
        *"tile side band node core first_id copies earlier vector".split()
    )
    verified_reports = map_tiles(tiles, lsh.verify, to_ddl(LINK_REPORT_FIELDS))
    classes = assign_duplicate_classes(
        members, distinct_df, verified_reports.union(core_reports)
    )
    return classes.selectExpr(
        f"id AS `{id_column}`",
        "n_links",
        "class_id AS component_id",
        "id <=> class_id AS kept",
    )
