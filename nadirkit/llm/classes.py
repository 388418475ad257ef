"""Compute duplicate classes and link counts without materializing every linked pair."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.tiles import Pairs
from nadirkit.operators.components import find_connected_components, with_root
from nadirkit.operators.joins import KeySalter
from nadirkit.session import materialize

LINK_REPORT_FIELDS = dict.fromkeys(["node", "first_id", "n_links", "root"], "BIGINT")


def deduplicate_by_fingerprint(members: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``id`` per ``fingerprint`` and materialize the result.

    Renames ``id`` to ``first_id`` and adds the row count ``copies`` and a unique ``node`` id.
    Duplicates are partially aggregated before the shuffle.
    """
    payload_columns = [
        name for name in members.columns if name not in ("id", "fingerprint")
    ]
    first_row = F.min(F.struct(F.col("id").alias("first_id"), *payload_columns)).alias(
        "first"
    )
    distinct_df = (
        members.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(first_row, F.count("*").alias("copies"))
        .selectExpr(
            "fingerprint", "first.*", "copies", "monotonically_increasing_id() AS node"
        )
    )
    return materialize(distinct_df, "distinct")


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets. On entry and exit, ``roots`` maps elements to their set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def build_link_report(tiles: pa.RecordBatch, links: Iterable[Pairs]) -> pa.RecordBatch:
    """Aggregate the links into a link count and a spanning edge for each linked row."""
    copies = tiles["copies"].to_numpy()
    ids, id_ranks = np.unique(tiles["first_id"].to_numpy(), return_inverse=True)
    n_links = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(ids))
    for a, b in links:
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        _union_pairs(roots, id_ranks[a], id_ranks[b])
    columns = [
        tiles["node"],
        tiles["first_id"],
        pa.array(n_links),
        pa.array(ids[roots[id_ranks]]),
    ]
    return pa.record_batch(columns, list(LINK_REPORT_FIELDS)).filter(n_links > 0)


def assign_duplicate_classes(
    members: DataFrame, distinct_df: DataFrame, link_reports: DataFrame
) -> DataFrame:
    """Return each member's ``id`` and ``fingerprint`` with its ``n_links`` and ``class_id``.

    Exact duplicates link to each other and share all other links. A member with a null fingerprint
    forms a singleton class. The join back to the members is salted to handle skew from large
    duplicate groups.
    """
    link_reports = materialize(link_reports, "links")
    link_counts = link_reports.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = (
        distinct_df.join(link_counts, "node", "left")
        .selectExpr(
            "fingerprint", "first_id", "copies - 1 + coalesce(n_links, 0) AS n_links"
        )
        .filter("n_links > 0")
    )
    roots = find_connected_components(link_reports.select("first_id", "root"))
    class_lookup = with_root(linked_df, roots, "first_id", "class_id")
    members = members.select("id", "fingerprint")
    return (
        KeySalter(members, "fingerprint")
        .join(members, class_lookup, how="left")
        .selectExpr(
            "id",
            "fingerprint",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )
    )
