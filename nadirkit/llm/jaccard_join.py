"""Self-join of documents on the Jaccard similarity of their word n-grams.

1. Compute a MinHash signature for each text in one scan, and deduplicate identical n-gram sets.
2. Generate candidate pairs by LSH banding: texts that match on an entire signature band.
3. Compare candidate signatures incrementally, and prune a pair as soon as the posterior
   probability that it meets the threshold falls below a tolerance (Satuluri and
   Parthasarathy, *Bayesian Locality Sensitive Hashing for Fast Similarity Search*, 2012).
4. Fetch only the texts in the remaining pairs, and verify their exact similarity.

In groups of thousands of near-duplicates, exact overlaps with a common centroid prove most links
up front (see ``swarms``).

There are no false positives. At a threshold of 0.8, the false negative probability is about 1e-5
for a pair exactly at the threshold, and under 1e-8 for a pair with a similarity of 0.85.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    offsets_to_segment_ids,
    segment_sums,
)
from nadirkit.llm.classes import (
    LINK_REPORT_FIELDS,
    deduplicate_by_fingerprint,
    build_link_report,
    assign_duplicate_classes,
)
from nadirkit.llm.swarms import plan_search
from nadirkit.llm.text import (
    CodePointBatch,
    combine_hashes,
    apply_text_udf,
    iter_code_point_batches,
    mix_hashes,
)
from nadirkit.llm.tiles import (
    BLOCK_ROWS,
    Pairs,
    iter_unique_candidate_pairs,
    map_tiles,
    iter_tile_pairs,
    with_tile,
)
from nadirkit.schemas import to_ddl
from nadirkit.session import materialize

# Number of one-byte MinHash values per LSH band and per step of the Bayesian comparison.
BAND_VALUES, STEP_VALUES = 6, 48

# When sizing blocks, a text counts as one row per this many n-grams, with a minimum of two rows.
NGRAMS_PER_ROW = 512

# Maximum number of narrow key rows to broadcast. Broadcasting avoids shuffling the texts.
BROADCAST_ROWS = 500_000

_NGRAMS_PER_BATCH = 1024
_SKETCH_SCHEMA = "struct<fingerprint: binary, n_ngrams: long, signature: binary>"


def _build_intersection_counter(offsets: np.ndarray, ngrams: np.ndarray):
    """Return a function that computes the exact intersection size for pairs of n-gram sets.

    N-grams that occur more than once are encoded as bitsets, built in batches to bound memory.
    """
    codes, _ = pd.factorize(ngrams)
    is_shared = np.bincount(codes) > 1
    indices = np.flatnonzero(is_shared[codes])
    indices = indices[np.argsort(codes[indices])]
    rows = offsets_to_segment_ids(offsets)[indices]
    columns = lengths_to_offsets(is_shared)[codes[indices]]
    batch_offsets = np.searchsorted(
        columns, np.arange(0, is_shared.sum() + _NGRAMS_PER_BATCH, _NGRAMS_PER_BATCH)
    )
    word_indices = columns % _NGRAMS_PER_BATCH // 64
    bit_masks = 1 << (columns % 64).astype(np.uint64)

    def count_intersections(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(a), np.int64)
        for batch in map(slice, batch_offsets, batch_offsets[1:]):
            bitsets = np.zeros((_NGRAMS_PER_BATCH // 64, len(offsets) - 1), np.uint64)
            np.add.at(bitsets, (word_indices[batch], rows[batch]), bit_masks[batch])
            non_empty = bitsets.any(axis=0)
            active = np.flatnonzero(non_empty[a] & non_empty[b])
            intersection = bitsets.take(a[active], axis=1) & bitsets.take(
                b[active], axis=1
            )
            counts[active] += np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)
        return counts

    return count_intersections


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, n-gram size and false negative tolerance for the join.

    Texts are lowercased and split on whitespace. A text with fewer than ``n`` words has a single
    n-gram containing all of them. Candidates whose posterior falls below ``tolerance`` are pruned;
    LSH banding misses a pair at the threshold with probability at most ``10 * tolerance``.
    """

    threshold: float = 0.8
    n: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (0.4 <= self.threshold < 1 and self.n >= 1 and 0 < self.tolerance < 0.1):
            raise ValueError(
                "Expected 0.4 <= threshold < 1, n >= 1 and 0 < tolerance < 0.1."
            )

    @cached_property
    def n_values(self) -> int:
        """Number of MinHash values in a signature."""
        n_bands = math.log(10 * self.tolerance) / math.log1p(
            -(self.threshold**BAND_VALUES)
        )
        return math.ceil(n_bands * BAND_VALUES / STEP_VALUES) * STEP_VALUES

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative matches at each step for the posterior to meet the tolerance.

        Assumes a uniform prior on similarity and accounts for collisions between one-byte values.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        p_match = similarity + (1 - similarity) / 256
        meets_threshold = similarity + 0.5 / 2000 > self.threshold
        min_matches = []
        for n_compared in range(STEP_VALUES, self.n_values + 1, STEP_VALUES):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(p_match) + (
                n_compared - matches
            ) * np.log1p(-p_match)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(int(np.argmax(posterior >= self.tolerance)))
        return min_matches

    def ngram_sets(self, texts: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram count, and the 64-bit hashes sorted per text."""
        words = texts.words()
        word_counts = np.diff(words.bounds)
        text_indices = offsets_to_segment_ids(words.bounds)
        positions = np.arange(len(text_indices))
        padded_positions = positions + self.n * text_indices
        padded = np.zeros(len(positions) + self.n * len(texts), np.uint64)
        padded[padded_positions] = texts.hashes(words.starts, words.ends)
        ngrams = padded
        for shift in range(1, self.n):
            ngrams = combine_hashes(ngrams[:-1], padded[shift:])
        counts = np.maximum(word_counts - self.n + 1, word_counts > 0)
        ngrams = mix_hashes(
            ngrams[
                padded_positions[positions < (words.bounds[:-1] + counts)[text_indices]]
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            ngrams[start:end].sort()
        is_first_occurrence = ngrams != np.roll(ngrams, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return segment_sums(is_first_occurrence, offsets), ngrams[is_first_occurrence]

    def sketches(self, docs: DataFrame, text: str) -> Column:
        """Return each text's ``fingerprint``, ``n_ngrams`` and ``signature``; null if no words."""
        return apply_text_udf(docs, text, _SKETCH_SCHEMA, self._sketch)

    def bands(self, signature: str) -> Column:
        """Split a signature column into an array of LSH bands."""
        starts = range(1, self.n_values, BAND_VALUES)
        return F.array(
            *(F.substring(signature, start, BAND_VALUES) for start in starts)
        )

    def _sketch(self, texts: CodePointBatch) -> pa.Array:
        sizes, ngrams = self.ngram_sets(texts)
        offsets = lengths_to_offsets(sizes)
        starts = offsets[:-1][sizes > 0]
        hashes32 = ngrams.astype(np.uint32) | 1
        multipliers = mix_hashes(np.arange(1, self.n_values + 1)).astype(np.uint32) | 1
        min_hashes = np.array(
            [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers]
        )
        signatures = np.zeros((len(texts), self.n_values), np.uint8)
        signatures[sizes > 0] = mix_hashes(min_hashes.T) >> 56
        spans = pairwise(offsets.tolist())
        fields = {
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(ngrams[a:b]) for a, b in spans]
            ),
            "n_ngrams": pa.array(sizes),
            "signature": to_binary_array(
                np.arange(len(texts) + 1) * self.n_values, signatures
            ),
        }
        return pa.StructArray.from_arrays(
            fields.values(), fields, mask=pa.array(sizes == 0)
        )

    def survivors(self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray) -> Pairs:
        """Return the pairs that may still meet the threshold after comparing full signatures."""
        matches = np.zeros(len(a), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            values = signatures[:, step * STEP_VALUES :][:, :STEP_VALUES]
            is_match = values.take(a, axis=0) == values.take(b, axis=0)
            matches += sum(np.bitwise_count(is_match.view(np.uint64)).T)
            remaining = np.flatnonzero(matches >= min_matches)
            a = a[remaining]
            b = b[remaining]
            matches = matches[remaining]
        return a, b

    def prune(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Pair each ``node`` and ``block`` with every ``other`` block with an unpruned match."""
        signatures = unpack_binary_array(tiles["signature"])[1].reshape(len(tiles), -1)
        band_keys = signatures.reshape(len(tiles), -1, BAND_VALUES) @ 256 ** np.arange(
            BAND_VALUES
        )
        block_codes, blocks = pd.factorize(tiles["block"].to_numpy())
        row_block_keys = [np.zeros(0, np.int64)]
        for candidates in iter_unique_candidate_pairs(tiles, band_keys):
            a, b = self.survivors(signatures, *candidates)
            row_block_keys += [
                pd.unique(x * len(blocks) + block_codes[y]) for x, y in ((a, b), (b, a))
            ]
        rows, other_codes = np.divmod(
            pd.unique(np.concatenate(row_block_keys)), len(blocks)
        )
        nodes_to_verify = tiles.select(["node", "core", "block"]).take(rows)
        return nodes_to_verify.append_column("other", blocks[other_codes])

    def _sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return tuple(
            map(
                np.concatenate,
                zip(*map(self.ngram_sets, iter_code_point_batches(texts))),
            )
        )

    def in_core(self, rows: pa.RecordBatch, sample_size: int) -> np.ndarray:
        """Flag texts close enough to the centroid that any two of them must meet the threshold.

        The centroid is the set of n-grams found in a majority of the first ``sample_size`` texts.
        The bound assumes the worst case: two texts' missing and extra n-grams are all different.
        """
        sizes, ngrams = self._sets_of(rows["text"])
        sample_ngrams, counts = np.unique(
            ngrams[: sizes[:sample_size].sum()], return_counts=True
        )
        centroid = pd.Index(sample_ngrams[2 * counts > sample_size])
        overlap = segment_sums(
            centroid.get_indexer(ngrams) >= 0, lengths_to_offsets(sizes)
        )
        return (2 * overlap - len(centroid)) / (
            len(centroid) + 2 * (sizes - overlap)
        ) >= self.threshold

    def verify(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Build the link report for unpruned pairs whose exact similarity meets the threshold."""
        signatures = unpack_binary_array(tiles["signature"])[1].reshape(len(tiles), -1)
        sizes, ngrams = self._sets_of(tiles["text"])
        count_intersections = _build_intersection_counter(
            lengths_to_offsets(sizes), ngrams
        )

        def iter_verified_pairs() -> Iterator[Pairs]:
            for pairs in iter_tile_pairs(tiles):
                a, b = self.survivors(signatures, *pairs)
                intersection = count_intersections(a, b) if len(a) else 0
                is_similar = (
                    intersection / (sizes[a] + sizes[b] - intersection)
                    >= self.threshold
                )
                yield a[is_similar], b[is_similar]

        return build_link_report(tiles, iter_verified_pairs())


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _with_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` column by joining on ``first_id`` and ``text_hash``."""
    join_keys = ["first_id", "text_hash"]
    lookup_keys = _broadcast_if_small(rows.select(join_keys))
    matched_texts = texts.withColumnRenamed("id", "first_id").join(
        lookup_keys, join_keys, "left_semi"
    )
    # Force a sort-merge join: near-duplicates compress so well that Spark would otherwise
    # broadcast their texts or signatures.
    matched_texts = matched_texts.dropDuplicates(join_keys).hint("merge")
    return rows.join(matched_texts, join_keys).withColumn(
        "text", F.make_valid_utf8("text")
    )


def _assign_verification_tiles(
    candidates: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Prune the candidate tiles and assign each remaining ``node`` to its verification tiles.

    Texts are blocked by anchor, so a small group is verified in a single tile, and a text is
    shuffled at most once per unpruned pair it belongs to. Each pair lands in exactly one tile.
    """
    block_expr = (
        f"xxhash64(anchor, pmod(xxhash64(fingerprint), ceil(crowding / {block_rows})))"
    )
    tiles = candidates.withColumn("block", F.expr(block_expr))
    tiles = tiles.select("tile", "side", "band", "node", "core", "block", "signature")
    nodes_to_verify = map_tiles(
        tiles, similarity.prune, "node long, core long, block long, other long"
    )
    return with_tile(nodes_to_verify.distinct(), "block", "other").select(
        "node", "core", "tile", "side"
    )


def _cluster_texts(
    texts: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Cluster (integer id, text) rows and return the output of ``assign_duplicate_classes``."""
    texts = texts.toDF("id", "text").selectExpr(
        "bigint(id) AS id", "string(text) AS text"
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = texts.withColumn(
        "sketch", similarity.sketches(texts, "text")
    ).selectExpr(
        "id",
        "if(id IS NULL, NULL, sketch.fingerprint) AS fingerprint",
        "text_hash",
        "sketch.n_ngrams",
        "sketch.signature",
    )
    sketches = materialize(sketches, "sketches")
    unique_sketches = deduplicate_by_fingerprint(sketches)

    def with_text(nodes: DataFrame) -> DataFrame:
        return _with_text(
            nodes.join(unique_sketches.select("node", "text_hash"), "node"), texts
        )

    weighted_nodes = unique_sketches.selectExpr(
        "*", f"greatest(n_ngrams div {NGRAMS_PER_ROW}, 2) AS load"
    )
    bands = similarity.bands("signature")
    candidates, core_links = plan_search(
        weighted_nodes, bands, with_text, similarity.in_core, block_rows
    )
    tiles = _assign_verification_tiles(candidates, similarity, block_rows).join(
        unique_sketches.hint("merge"), "node"
    )
    tiles = materialize(tiles.drop("fingerprint", "n_ngrams"), "meetings")
    verified_links = map_tiles(
        _with_text(tiles, texts), similarity.verify, to_ddl(LINK_REPORT_FIELDS)
    )
    return assign_duplicate_classes(
        sketches, unique_sketches, verified_links.union(core_links)
    )


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster similar documents, returning each row's integer id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows at or above the threshold, including identical texts and
    duplicate rows. ``class_id`` is the minimum id in the row's connected component. A row with a
    null id, a null text or no words has no links. Other columns are ignored. ``docs`` is read up
    to three times, so pass a materialized DataFrame. ``block_rows`` only affects load balancing.
    """
    classes = _cluster_texts(docs.select(id_column, text), similarity, block_rows)
    return classes.select(F.col("id").alias(id_column), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_by_jaccard`` class, with all its columns.

    If several rows in the class share that id, one of them is kept. Rows with no links are always
    kept. The documents are not shuffled unless many rows are dropped.
    """
    classes = _cluster_texts(docs.select(id_column, text), similarity, BLOCK_ROWS)
    text_stats = classes.where("id IS NOT NULL").groupBy("id", "fingerprint")
    agg_exprs = (
        "min(class_id) = id AS stays",
        "count(*) AS n",
        "max(n_links) < count(*) AS lone",
    )
    text_stats = text_stats.agg(*map(F.expr, agg_exprs))
    id_stats = text_stats.groupBy("id").agg(
        F.expr("sum(n) > 1 repeated"), F.expr("min(stays) ok")
    )
    flagged_ids = materialize(id_stats.where("repeated OR NOT ok"), "special-ids")

    rows = docs.select(F.struct("*").alias("row"), docs[id_column], docs[text])
    rows = rows.toDF("row", "id", "text")
    result = rows.join(
        _broadcast_if_small(flagged_ids.select("id")), "id", "left_anti"
    ).select("row")
    duplicate_ids = flagged_ids.where("repeated")
    if not duplicate_ids.isEmpty():
        rows = rows.join(duplicate_ids, "id", "left_semi")
        rows = rows.withColumn(
            "fingerprint", similarity.sketches(rows, "text").fingerprint
        )
        dedup_keys = ["id", "fingerprint"]
        deduped = rows.dropDuplicates(dedup_keys).join(
            text_stats.where("stays"), dedup_keys
        )
        deduped = deduped.withColumn(
            "fingerprint", F.expr("if(lone, fingerprint, NULL)")
        )
        blank_rows = rows.where("fingerprint IS NULL")
        result = result.union(deduped.dropDuplicates(dedup_keys).select("row")).union(
            blank_rows.select("row")
        )
    return result.select("row.*")
