"""Compare the members of hash buckets in tiles of bounded size.

A hot bucket is split into blocks, and each pair of blocks is a *tile* processed by a single task.
Candidate pairs are generated within that task in bounded batches and never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.batches import lengths_to_offsets, prepare_session, slice_by_weight
from nadirkit.session import get_parallelism

# Bucket members per block.
BLOCK_ROWS = 2048

PAIRS_PER_BATCH = 2**16

# Small tiles are batched together for NumPy, up to about this size.
TILE_BYTES = 2**20

# A row's side in its tile: the only block, or the first or second of two.
ALONE, FIRST, SECOND = range(3)

Pairs = tuple[np.ndarray, np.ndarray]


def find_shared_buckets(items: DataFrame, keys: Column) -> DataFrame:
    """Find the nodes that share a bucket with another; ``keys`` lists one bucket per hash table.

    Items need a unique ``node``, a ``first_id`` and a ``load``. Each node is returned with its
    shared ``buckets``, their minimum ``first_id`` as ``anchor``, and their maximum total load as
    ``crowding``. Buckets with identical members are deduplicated, keeping the earliest table's.

    Buckets are counted with partial aggregation, then joined back so that Spark can split skewed
    keys. Only numeric columns are shuffled. ``items`` should already be materialized.
    """
    bucket_rows = items.select("node", "first_id", "load", F.posexplode(keys))
    bucket_rows = bucket_rows.selectExpr(
        "node", "first_id", "load", "pos AS band", "xxhash64(pos, col) AS key"
    )
    buckets = bucket_rows.groupBy("key").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.min("first_id").alias("anchor"),
        F.sum("load").alias("crowding"),
    )
    # Changing the join key forces a separate shuffle of the counts, which skew handling requires.
    # A numeric key supports radix sort, unlike a struct.
    buckets = buckets.filter("size > 1").selectExpr(
        "~key AS complement", "* EXCEPT (key)"
    )
    bucket_rows = bucket_rows.selectExpr("node", "band", "~key AS complement")
    # Force a sort-merge join: Spark estimates one exploded row per item and would broadcast them.
    shared_buckets = bucket_rows.join(buckets.hint("merge"), "complement")
    per_item = shared_buckets.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(members, band, size))) AS buckets"),
        F.min("anchor").alias("anchor"),
        F.max("crowding").alias("crowding"),
    )
    distinct_buckets = "filter(buckets, (bucket, i) -> NOT bucket.members <=> get(buckets, i - 1).members)"
    return per_item.withColumn("buckets", F.expr(distinct_buckets))


def with_tile(
    df: DataFrame, block_column: str, other_block_column: str, *key_columns: str
) -> DataFrame:
    """Add the ``tile`` id for each row's pair of blocks, and the row's ``side`` in that tile."""
    block = F.col(block_column)
    other_block = F.col(other_block_column)
    tile = F.xxhash64(
        *key_columns, F.least(block, other_block), F.greatest(block, other_block)
    )
    side = (
        F.when(block < other_block, FIRST)
        .when(block > other_block, SECOND)
        .otherwise(ALONE)
    )
    return df.withColumns({"tile": tile, "side": side})


def explode_bucket_tiles(bucket_rows: DataFrame, block_rows: int) -> DataFrame:
    """Explode each (``node``, bucket) row into one row per tile; see ``find_shared_buckets``.

    The ``n_core`` members that are ``inside`` a core go into separate blocks, which are paired only
    with non-core blocks.
    """
    in_core = "inside AND n_core > 0"
    own_block = f"if({in_core}, loose + pmod(xxhash64(node), tight), pmod(xxhash64(node), loose))"
    exploded = (
        bucket_rows.selectExpr(
            "*",
            f"ceil((size - n_core) / {block_rows}) AS loose",
            f"ceil(n_core / {block_rows}) AS tight",
        )
        .filter("loose > 0")
        .selectExpr(
            "*",
            f"{own_block} AS part",
            f"explode(sequence(0, loose + if({in_core}, 0, tight) - 1)) AS other_part",
        )
    )
    return with_tile(exploded, "part", "other_part", "members")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        starts = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
        is_split = (
            np.diff(starts * batch.nbytes // len(batch) // TILE_BYTES, prepend=-1) > 0
        )
        offset = 0
        for start in starts[is_split].tolist():
            yield pa.concat_batches([*pending, batch[offset:start]])
            pending, offset = [], start
        pending.append(batch[offset:])
    if pending:
        yield pa.concat_batches(pending)


def map_tiles(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to batches of whole tiles, which are sorted by ``tile`` and ``side``."""
    prepare_session(df.sparkSession)
    partitioned = df.repartition(get_parallelism(df), "tile").sortWithinPartitions(
        "tile", "side"
    )
    return partitioned.mapInArrow(
        lambda batches: map(function, _rebatch_by_tile(batches)), schema
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the row indices of each tile's candidate pairs in bounded batches.

    Pairs of rows with the same ``core`` are skipped.
    """
    tile, side, core = (tiles[name].to_numpy() for name in ("tile", "side", "core"))
    rows = np.arange(len(tile))
    end = np.searchsorted(tile, tile, side="right")
    next_side = np.searchsorted(end * 3 + side, end * 3 + side, side="right")
    start = np.where(side == ALONE, rows + 1, next_side)
    for batch_slice in slice_by_weight(end - start, PAIRS_PER_BATCH):
        counts = end[batch_slice] - start[batch_slice]
        shift = np.repeat(start[batch_slice] - lengths_to_offsets(counts)[:-1], counts)
        left = np.repeat(rows[batch_slice], counts)
        right = shift + np.arange(len(shift))
        different_core = core[left] != core[right]
        yield left[different_core], right[different_core]


def iter_unique_candidate_pairs(
    tiles: pa.RecordBatch, keys: np.ndarray
) -> Iterator[Pairs]:
    """Deduplicate ``iter_tile_pairs`` by yielding each pair only in its first matching ``band``.

    ``keys`` has a row per item and a column per hash table.
    """
    band = tiles["band"].to_numpy()
    keys = np.ascontiguousarray(keys.T)
    for left, right in iter_tile_pairs(tiles):
        unique_pairs = []
        for table, key in enumerate(keys):
            in_band = band[left] == table
            unique_pairs.append((left[in_band], right[in_band]))
            remaining = np.flatnonzero(~in_band & (key[left] != key[right]))
            left, right = left[remaining], right[remaining]
            if not len(left):
                break
        yield tuple(map(np.concatenate, zip(*unique_pairs)))
