"""Connected components over explicit edge lists and spatial proximity graphs."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.geometry import distance
from nadirkit.operators.joins import lookup_join
from nadirkit.operators.spatial import Axis, spatial_self_join, drop_isolated_boxes
from nadirkit.session import delete_materialized, materialize

SPATIAL_AXES = ("x", "y", "z")

# Maximum pairwise point comparisons for a pair of cells. Larger pairs are subdivided instead.
MAX_COMPARISONS = 100_000


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf AND n > 1").isEmpty()


def find_connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes get no row of their own. Alternates the large-star and small-star steps of Kiveris et
    al., *Connected Components in MapReduce and Beyond* (2014), which shorten paths exponentially.
    Each step is a ``min`` aggregation and a join, so adjacency lists are never collected.
    """
    edges = id_pairs.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        large_star = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
        large_star = large_star.selectExpr("high", "coalesce(lowest, low) AS low")
        small_star = lookup_join(
            large_star, _min_neighbours(large_star, "high"), ["high"]
        )
        small_star = small_star.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        previous_edges = edges
        edges = materialize(small_star.distinct(), "edges")
        delete_materialized(previous_edges)
    return edges.toDF("node", "root")


def with_root(
    rows: DataFrame, roots: DataFrame, node: str, root_column: str
) -> DataFrame:
    """Set ``root_column`` to the component root of ``node``, defaulting to the node itself."""
    root_lookup = roots.toDF("known_node", "known_root")
    joined = rows.join(root_lookup, F.expr(f"{node} = known_node"), "left")
    return joined.withColumn(root_column, F.coalesce("known_root", node)).drop(
        "known_node", "known_root"
    )


def _is_linked(a: str, b: str, w_limit: float, radius: float) -> Column:
    return F.expr(f"abs({a}w - {b}w) < {w_limit}D") & (
        distance(a, b, SPATIAL_AXES) < radius
    )


def _may_be_linked(a: str, b: str, w_limit: float, radius: float) -> Column:
    """Check whether two bounding boxes (``low``, ``high``) are close enough to contain a link."""
    gap = {
        axis: f"greatest({a}low.{axis} - {b}high.{axis}, {b}low.{axis} - {a}high.{axis}, 0)"
        for axis in ("w", *SPATIAL_AXES)
    }
    squared_distance = " + ".join(f"{gap[axis]} * {gap[axis]}" for axis in SPATIAL_AXES)
    return F.expr(f"{gap['w']} < {w_limit}D AND sqrt({squared_distance}) < {radius}D")


def _cell_assignment_sql(w_limit: float, radius: float, depth: int = 0) -> list[str]:
    """Build SQL for a ``point``'s grid cell and its offset from the cell centre.

    Cells are sized so that any two points in the same cell are linked.
    """
    cell_sizes = {"w": 0.999 * w_limit} | dict.fromkeys(
        SPATIAL_AXES, 0.999 * radius / math.sqrt(3)
    )
    scaled = {
        axis: f"point.{axis} / {size / 2**depth}D" for axis, size in cell_sizes.items()
    }
    cell_index = ", ".join(
        f"rint({value}) + 0D AS {axis}" for axis, value in scaled.items()
    )
    centre_offset = " + ".join(
        f"abs({value} - rint({value}))" for value in scaled.values()
    )
    parent_hash = "xxhash64(parent)" if depth else "0L"
    return [
        f"struct({cell_index}, {parent_hash} AS within) AS home",
        f"{centre_offset} AS off_centre",
    ]


def _assign_grid_cells(points: DataFrame, w_limit: float, radius: float) -> DataFrame:
    finite_points = points.filter("abs(w) + abs(x) + abs(y) + abs(z) < double('inf')")
    return finite_points.selectExpr(
        "id", "struct(w, x, y, z) AS point", *_cell_assignment_sql(w_limit, radius)
    )


def _summarise_cells(cell_points: DataFrame, *labels: str) -> DataFrame:
    def bounding_corner(agg_name: str) -> Column:
        return F.expr(
            f"struct({', '.join(f'{agg_name}(point.{a}) AS {a}' for a in ('w', *SPATIAL_AXES))})"
        )

    return cell_points.groupBy("home", *labels).agg(
        F.count("*").alias("n"),
        F.min("id").alias("anchor"),
        F.expr("min(id) < max(id) AS shared"),
        F.min_by("point", "off_centre").alias("middle"),
        bounding_corner("min").alias("low"),
        bounding_corner("max").alias("high"),
    )


def _confirmed(
    ambiguous_pairs: DataFrame, cell_points: DataFrame, w_limit: float, radius: float
) -> DataFrame:
    """Return the ids of ambiguous cell pairs that contain a linked pair of points.

    The semi join stops at each point's first match.
    """
    left_points = cell_points.selectExpr(
        "home AS home_a", "struct(point AS low, point AS high) AS own"
    )
    candidates = ambiguous_pairs.join(left_points, "home_a").filter(
        _may_be_linked("own.", "", w_limit, radius)
    )
    join_condition = F.expr("home = home_b") & _is_linked(
        "own.low.", "point.", w_limit, radius
    )
    return candidates.join(cell_points, join_condition, "left_semi").select(
        "id_a", "id_b"
    )


def _describe_cell_pairs(
    pairs: DataFrame, w_limit: float, radius: float, *ids: str
) -> DataFrame:
    """Summarise cell pairs ``a``, ``b``, setting ``certain`` if their most central points are linked."""
    pair_exprs = (
        "a.home AS home_a",
        "b.home AS home_b",
        "b.low",
        "b.high",
        "a.n * double(b.n) AS cost",
    )
    is_certain = _is_linked("a.middle.", "b.middle.", w_limit, radius).alias("certain")
    return pairs.select(*map(F.expr, (*ids, *pair_exprs)), is_certain)


def _resolve_ambiguous_pairs(
    ambiguous_pairs: DataFrame, cell_points: DataFrame, w_limit: float, radius: float
) -> DataFrame:
    """Resolve ambiguous cell pairs into edges between components.

    Dense pairs are repeatedly bisected along every axis until their bounding boxes rule out a link,
    their central points confirm one, or they are cheap to compare point by point. This keeps the
    cost of comparing two dense clusters linear in their number of points.
    """
    ids = ["id_a", "id_b"]
    edges = ambiguous_pairs.select(ids).limit(0)
    for depth in count(1):
        is_cheap = F.col("cost") <= MAX_COMPARISONS
        edges = edges.union(
            _confirmed(ambiguous_pairs.filter(is_cheap), cell_points, w_limit, radius)
        )
        dense_pairs = ambiguous_pairs.filter(~is_cheap).select(*ids, "home_a", "home_b")
        if dense_pairs.isEmpty():
            return edges
        cell_points = cell_points.join(
            dense_pairs.selectExpr("stack(2, home_a, home_b) AS home"), "home", "semi"
        )
        cell_points = cell_points.selectExpr("id", "point", "home AS parent")
        cell_points = materialize(
            cell_points.selectExpr("*", *_cell_assignment_sql(w_limit, radius, depth)),
            "points",
        )
        cells = materialize(_summarise_cells(cell_points, "parent"), "cells")
        for side in "ab":
            child_cells = cells.selectExpr(
                f"parent AS home_{side}", f"struct(*) AS {side}"
            )
            dense_pairs = dense_pairs.join(child_cells, f"home_{side}")
        candidates = dense_pairs.filter(_may_be_linked("a.", "b.", w_limit, radius))
        pairs = materialize(
            _describe_cell_pairs(candidates, w_limit, radius, *ids),
            "neighbouring-cells",
        )
        confirmed_edges = pairs.filter("certain").select(ids).distinct()
        edges = edges.union(confirmed_edges)
        ambiguous_pairs = pairs.join(confirmed_edges, ids, "left_anti")


def find_proximity_components(
    points: DataFrame, w_limit: float, radius: float
) -> DataFrame:
    """Run ``find_connected_components`` on ids linked by nearby points ``w, x, y, z``.

    Two points are linked if ``w`` differs by less than ``w_limit`` and their spatial distance is
    less than ``radius``. The number of links is quadratic in a dense cluster, so they are never
    enumerated. Instead:

    1. Points in the same grid cell are always linked, so each gets an edge to the cell's minimum id.
    2. Two neighbouring cells are linked if their most central points are.
    3. Only neighbouring cells still in different components are compared in more detail.

    ``points`` is scanned more than once, so pass a materialized DataFrame.
    """
    limits = {"w": w_limit} | dict.fromkeys(SPATIAL_AXES, radius)
    points = drop_isolated_boxes(
        points, [Axis.within(*limit) for limit in limits.items()], "id"
    )
    cell_points = materialize(_assign_grid_cells(points, w_limit, radius), "points")
    cells = materialize(_summarise_cells(cell_points), "cells")
    axes = [
        Axis(f"low.{a}", f"high.{a} + {limit}D", 4 * limit)
        for a, limit in limits.items()
    ]
    join_condition = F.expr("a.anchor < b.anchor") & _may_be_linked(
        "a.", "b.", w_limit, radius
    )
    id_exprs = ("a.anchor AS id_a", "b.anchor AS id_b")
    neighbours = _describe_cell_pairs(
        spatial_self_join(cells, axes, join_condition), w_limit, radius, *id_exprs
    )
    neighbours = materialize(neighbours, "neighbouring-cells")

    intra_cell_edges = cell_points.join(cells.filter("shared"), "home").select(
        "id", "anchor"
    )
    roots = find_connected_components(
        intra_cell_edges.union(neighbours.filter("certain").select("id_a", "id_b"))
    )

    ambiguous_pairs = neighbours.filter("NOT certain")
    for id_column in ("id_a", "id_b"):
        ambiguous_pairs = with_root(ambiguous_pairs, roots, id_column, id_column)
    ambiguous_pairs = materialize(
        ambiguous_pairs.filter("id_a <> id_b"), "doubtful-cells"
    )
    if ambiguous_pairs.isEmpty():
        return roots
    return find_connected_components(
        roots.union(
            _resolve_ambiguous_pairs(ambiguous_pairs, cell_points, w_limit, radius)
        )
    )


def group_members(roots: DataFrame, id_column: str) -> DataFrame:
    """Return every linked id, including roots, with its ``group_id`` and ``group_size``."""
    sizes = roots.groupBy("root").agg(F.expr("count(*) + 1 AS group_size"))
    members = lookup_join(roots, sizes, ["root"]).union(
        sizes.selectExpr("root AS node", "*")
    )
    return members.toDF(id_column, "group_id", "group_size")
