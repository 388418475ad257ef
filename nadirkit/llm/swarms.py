"""Resolve links within large groups of near-duplicates without pairwise comparison.

The members of overlapping hot buckets form a group, identified by ``swarm``. A small sample defines
the group's centre, and the members close enough to it that any two are guaranteed to link form its
*core*. Links within a core are only counted; pairs with a member outside it are compared in tiles.
A dense group therefore takes linear time. A poor centre slows the search but never drops a link.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.classes import LINK_REPORT_FIELDS
from nadirkit.llm.tiles import (
    FIRST,
    SECOND,
    explode_bucket_tiles,
    map_tiles,
    find_shared_buckets,
)
from nadirkit.operators.components import find_connected_components, with_root
from nadirkit.operators.joins import lookup_join
from nadirkit.session import materialize, create_empty_df

# Approximate sample size for a centre, reduced if the sample's total load would exceed one block.
CENTRE_ROWS = 32

# Given a batch and a count n, returns a mask of the rows in the core centred on the first n rows.
CorePredicate = Callable[[pa.RecordBatch, int], np.ndarray]

_CORE_MEMBERSHIP_SCHEMA = (
    "node long, first_id long, copies long, load long, swarm long, inside boolean"
)


class SearchPlan(NamedTuple):
    """The tiles left to compare (see ``explode_bucket_tiles``) and a report of resolved links."""

    tiles: DataFrame
    settled: DataFrame


def _group_hot_buckets(hot_nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``swarm`` id that is shared by all members of a ``crowded`` bucket."""
    hot_nodes = hot_nodes.withColumn("least", F.array_min("crowded"))
    roots = find_connected_components(hot_nodes.select("least", F.explode("crowded")))
    return with_root(hot_nodes, roots, "least", "swarm").select("node", "swarm")


def _build_centre_tiles(
    members: DataFrame, contents: DataFrame, block_rows: int
) -> DataFrame:
    """Split each group into blocks and prepend the same sample of members to every block."""
    size_exprs = ("count(*) AS n_members", f"ceil(sum(load) / {block_rows}) AS blocks")
    group_sizes = members.groupBy("swarm").agg(*map(F.expr, size_exprs))
    is_sampled = f"pmod(xxhash64(swarm, node), greatest(n_members div {CENTRE_ROWS}, blocks)) = 0"
    all_blocks = (
        f"transform(sequence(0, blocks - 1), k -> struct(k AS part, {FIRST} AS side))"
    )
    own_block = f"struct(pmod(xxhash64(node), blocks) AS part, {SECOND} AS side)"
    assignments = (
        f"inline(array_append(if({is_sampled}, {all_blocks}, array()), {own_block}))"
    )
    assigned = lookup_join(contents, group_sizes, ["swarm"]).selectExpr(
        "*", assignments
    )
    return assigned.withColumn("tile", F.xxhash64("swarm", "part"))


def _flag_core_members(tiles: pa.RecordBatch, in_core: CorePredicate) -> pa.RecordBatch:
    is_sampled = tiles["side"].to_numpy() == FIRST
    is_core = np.zeros(len(tiles), bool)
    starts = np.flatnonzero(np.diff(tiles["tile"].to_numpy())) + 1
    for start, end in pairwise([0, *starts.tolist(), len(tiles)]):
        if n_sampled := int(is_sampled[start:end].sum()):
            is_core[start:end] = in_core(tiles[start:end], n_sampled)
    members = tiles.select(["node", "first_id", "copies", "load", "swarm"])
    return members.append_column("inside", pa.array(is_core)).filter(~is_sampled)


def _with_totals(members: DataFrame) -> DataFrame:
    """Add group totals to each member, aggregating core and non-core members separately."""
    totals = members.groupBy("swarm", "inside").agg(
        F.min("node").alias("least_node"),
        F.min("first_id").alias("root"),
        F.sum("copies").alias("all_copies"),
        F.sum("load").alias("all_load"),
    )
    return lookup_join(members, totals, ["swarm", "inside"])


def _buckets_with_core_counts(
    items: DataFrame, shared_buckets: DataFrame, membership: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per item and bucket, with ``n_core`` set for buckets over ``block_rows``."""
    flagged = shared_buckets.join(membership.hint("merge"), "node", "left").selectExpr(
        "node",
        "buckets",
        "coalesce(root, anchor) AS anchor",
        "coalesce(all_load, crowding) AS crowding",
        "coalesce(inside, false) AS inside",
        "if(inside, least_node, node) AS core",
    )
    core_rows = (
        flagged.filter("inside")
        .selectExpr("inline(buckets)")
        .filter(F.col("size") > block_rows)
    )
    counts = materialize(
        core_rows.groupBy("members").agg(F.count("*").alias("n_core")), "cores"
    )
    bucket_rows = items.join(flagged.hint("merge"), "node").selectExpr(
        "*", "inline(buckets)"
    )
    return lookup_join(bucket_rows, counts, ["members"], "left").fillna({"n_core": 0})


def plan_search(
    items: DataFrame,
    keys: Column,
    with_content: Callable[[DataFrame], DataFrame],
    in_core: CorePredicate,
    block_rows: int,
) -> SearchPlan:
    """Split the pairs that share a bucket into those inside a core and those left to compare.

    ``items`` and ``keys`` are as for ``find_shared_buckets``; items also need a ``copies`` column.
    ``with_content`` adds the columns that ``in_core`` needs to a materialized set of nodes. In the
    tiles, two rows have the same ``core`` if and only if their link is already resolved.

    Items and their buckets are never broadcast: near-duplicates are small on disk, not in memory.
    """
    shared_buckets = materialize(find_shared_buckets(items, keys), "buckets")
    hot_buckets = (
        f"filter(buckets, bucket -> bucket.size > {block_rows}).members AS crowded"
    )
    hot_nodes = shared_buckets.selectExpr("node", hot_buckets).filter(
        "size(crowded) > 0"
    )
    if hot_nodes.isEmpty():
        defaults = ("node AS core", "false AS inside", "0 AS n_core")
        bucket_rows = items.join(shared_buckets.hint("merge"), "node").selectExpr(
            "*", *defaults, "inline(buckets)"
        )
        return SearchPlan(
            explode_bucket_tiles(bucket_rows, block_rows),
            create_empty_df(items.sparkSession, LINK_REPORT_FIELDS),
        )

    item_loads = items.selectExpr("node", "first_id", "copies", "bigint(load) AS load")
    members = materialize(
        item_loads.join(_group_hot_buckets(hot_nodes), "node"), "swarms"
    )
    tiles = _build_centre_tiles(members, with_content(members), block_rows)
    flagged = map_tiles(
        tiles, lambda batch: _flag_core_members(batch, in_core), _CORE_MEMBERSHIP_SCHEMA
    )
    membership = _with_totals(materialize(flagged, "judged"))
    resolved = membership.filter("inside").withColumn(
        "n_links", F.expr("all_copies - copies")
    )
    bucket_rows = _buckets_with_core_counts(
        items, shared_buckets, membership, block_rows
    )
    return SearchPlan(
        explode_bucket_tiles(bucket_rows, block_rows),
        resolved.select(*LINK_REPORT_FIELDS),
    )
