"""A grid-based spatial self-join of bounding boxes, for proximity searches."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.session import materialize

# Skew threshold: cells with more boxes are split into tiles of about this many rows per join side.
TILE_ROWS = 2000

# Fraction of boxes sampled to detect hot cells. Affects load balancing only, never results.
SAMPLE_FRACTION = 0.02


class Axis(NamedTuple):
    """SQL expressions for a box's lower and upper bounds on one axis, plus the grid spacing."""

    low: str
    high: str
    spacing: float

    @classmethod
    def within(cls, coordinate: str, max_distance: float) -> "Axis":
        """Create an axis on which points overlap if they are at most ``max_distance`` apart."""
        return cls(coordinate, f"{coordinate} + {max_distance}D", 8 * max_distance)

    @classmethod
    def equal(cls, integer_expr: str) -> "Axis":
        """Create an axis on which only equal values overlap."""
        return cls(integer_expr, integer_expr, 1)


def _explode_to_cells(boxes: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Explode each box into one row per grid ``cell`` it intersects.

    ``spill`` is a bitmask of the axes on which the cell lies past the box's first cell.
    """
    exploded = boxes
    index_exprs = []
    spill_terms = ["0"]
    for k, axis in enumerate(axes):
        first, last = (
            f"floor(({bound}) / {axis.spacing}D)" for bound in (axis.low, axis.high)
        )
        if first == last:
            index_exprs.append(first)
            continue
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS index{k}"
        )
        index_exprs.append(f"index{k}")
        spill_terms.append(f"if(index{k} > {first}, {1 << k}, 0)")
    return exploded.selectExpr(
        *boxes.columns,
        f"xxhash64({', '.join(index_exprs)}) AS cell",
        f"{' + '.join(spill_terms)} AS spill",
    )


def _find_hot_cells(sample: DataFrame, axes: Sequence[Axis], owner: str) -> DataFrame:
    """Return the skewed cells with their salt bucket count (``stripes``) and ``busiest`` owner.

    If that owner's boxes alone exceed one bucket, all buckets after the first ``open_stripes``
    are reserved for it.
    """
    sampled_bucket_size = f"{SAMPLE_FRACTION * TILE_ROWS}D"
    owner_counts = (
        _explode_to_cells(sample, axes)
        .groupBy("cell", F.expr(f"{owner} AS owner"))
        .count()
    )
    is_hot_owner = f"owner IS NOT NULL AND count > {sampled_bucket_size}"
    cell_counts = owner_counts.groupBy("cell").agg(
        F.sum("count").alias("n"),
        F.expr(f"max(if({is_hot_owner}, struct(count, owner), NULL)) AS top"),
    )
    return cell_counts.filter(f"n > {sampled_bucket_size}").selectExpr(
        "cell",
        "top.owner AS busiest",
        f"greatest(ceil((n - coalesce(top.count, 0)) / {sampled_bucket_size}), 1) AS open_stripes",
        f"open_stripes + ceil(coalesce(top.count, 0) / {sampled_bucket_size}) AS stripes",
    )


def _replicate_to_tiles(
    exploded: DataFrame, owner: str, own: str, other: str
) -> DataFrame:
    """Salt the join key: hash each box to a bucket and replicate it across the other side's buckets.

    Buckets reserved for a cell's busiest owner are never joined with each other.
    """
    is_busiest = f"{owner} = busiest"
    return exploded.selectExpr(
        "*",
        f"""if({is_busiest}, open_stripes + pmod(xxhash64(*), stripes - open_stripes),
               pmod(xxhash64(*), open_stripes)) AS {own}""",
        f"explode(sequence(0L, if({is_busiest}, open_stripes, stripes) - 1)) AS {other}",
    ).withColumn("cell", F.xxhash64("cell", "tile_row", "tile_column"))


def drop_isolated_boxes(
    boxes: DataFrame, axes: Sequence[Axis], owner: str
) -> DataFrame:
    """Return the distinct boxes that share a grid cell with a box of a different ``owner``.

    The rest cannot overlap another owner's boxes. The grid is sparse, so shared cells are
    identified by shuffling cell IDs rather than full rows.
    """
    exploded = _explode_to_cells(boxes, axes)
    cell_flags = exploded.groupBy("cell").agg(
        F.expr(f"min({owner}) < max({owner}) AS mixed")
    )
    shared_cells = materialize(cell_flags.filter("mixed").select("cell"), "mixed-cells")
    return (
        exploded.join(shared_cells, "cell", "left_semi")
        .select(*boxes.columns)
        .distinct()
    )


def spatial_self_join(
    boxes: DataFrame,
    axes: Sequence[Axis],
    condition: Column,
    owner: str | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Self-join ``boxes``, aliased ``a`` and ``b``, on a ``condition`` that must imply overlap.

    The join key is the grid cell, so there are no boundary cases at the poles, the date line or
    midnight. Two boxes may share several cells, but their ``spill`` bitmasks are disjoint in only
    one. Keeping just that match deduplicates pairs without a ``distinct``.

    Boxes with the same value in the ID column ``owner`` are not paired, and an owner that dominates
    a hot cell skips self-comparison entirely. ``boxes`` is read more than once, so materialize it.

    If given, ``expand`` maps each input row to its boxes, such as an orbit to its positions. The
    expanded rows feed directly into the join and are materialized only if tiling is needed.
    """
    if owner:
        condition = F.expr(f"a.{owner} <> b.{owner}") & condition
    owner = owner or "bigint(NULL)"
    sample = boxes.sample(SAMPLE_FRACTION, seed=0)
    if expand:
        boxes, sample = expand(boxes), expand(sample)
    hot_cells = _find_hot_cells(sample, axes, owner)
    if hot_cells.isEmpty():
        exploded = _explode_to_cells(boxes, axes)
        # Force a sort-merge join: Spark uses the pre-expansion size estimate and would broadcast.
        a = b = exploded.hint("merge") if expand else exploded
    else:
        # The salted sides cannot reuse a shuffle, so materialize to avoid expanding twice.
        materialized = materialize(boxes, "boxes") if expand else boxes
        hot_cells = materialize(hot_cells, "crowded-cells")
        exploded = _explode_to_cells(materialized, axes).join(hot_cells, "cell", "left")
        exploded = exploded.fillna(1, ["open_stripes", "stripes"])
        a = _replicate_to_tiles(exploded, owner, own="tile_row", other="tile_column")
        b = _replicate_to_tiles(exploded, owner, own="tile_column", other="tile_row")
    cell_condition = F.expr("a.cell = b.cell AND a.spill & b.spill = 0")
    return a.alias("a").join(b.alias("b"), cell_condition & condition)
