"""All-pairs conjunction screening of a catalog for upcoming close approaches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.geometry import XYZ, distance
from nadirkit.operators.propagation import (
    TimeGrid,
    propagate_on_grid,
    filter_successful_states,
)
from nadirkit.operators.spatial import TILE_ROWS, Axis, spatial_self_join
from nadirkit.schemas import ELEMENTS
from nadirkit.session import materialize

SCREENING_KM = 10.0

# An orbit is paired with itself only if it is shared, to represent the pairs of objects on it.
ORBIT_PAIR_CONDITION = (
    "(a.orbit_id < b.orbit_id OR (a.orbit_id = b.orbit_id AND a.shared AND b.shared))"
)


def screen_by_orbit(
    elements: DataFrame, screen_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``screen_fn`` on deduplicated element sets, then expand orbit pairs to object pairs.

    Docked objects have identical elements, so without deduplication every pair of them would match
    at every instant. ``screen_fn`` returns ``orbit_a``, ``orbit_b`` and any metrics for the pair.
    """
    orbit_keys = ["epoch", *ELEMENTS]
    objects = materialize(elements.select("norad_cat_id", *orbit_keys), "objects")
    orbits = objects.groupBy(*orbit_keys).agg(
        F.min("norad_cat_id").alias("orbit_id"),
        F.expr("count(*) > 1 AS shared"),
        F.expr(f"ceil(count(*) / {TILE_ROWS}) AS stripes"),
    )
    orbits = materialize(orbits, "orbits")
    orbit_pairs = screen_fn(orbits.drop("stripes"))

    # Salt orbits shared by many objects, so that no single task emits all of their pairs.
    shared_orbits = orbits.filter("shared")
    members = objects.join(shared_orbits, orbit_keys)
    left_members = members.selectExpr("orbit_id AS orbit_a", "norad_cat_id AS first")
    right_members = members.selectExpr(
        "orbit_id AS orbit_b",
        "pmod(xxhash64(norad_cat_id), stripes) AS stripe",
        "norad_cat_id AS second",
    )
    object_pairs = (
        orbit_pairs.join(
            shared_orbits.selectExpr("orbit_id AS orbit_b", "stripes"),
            "orbit_b",
            "left",
        )
        .join(left_members, "orbit_a", "left")
        .selectExpr("*", "explode(sequence(0L, coalesce(stripes, 1) - 1)) AS stripe")
        .join(right_members, ["orbit_b", "stripe"], "left")
        .filter("orbit_a <> orbit_b OR first < second")
    )
    ids_sql = "coalesce(first, orbit_a), coalesce(second, orbit_b)"
    metric_columns = orbit_pairs.drop("orbit_a", "orbit_b").columns
    return object_pairs.selectExpr(
        f"least({ids_sql}) AS id_a", f"greatest({ids_sql}) AS id_b", *metric_columns
    )


def screen_at_instants(
    elements: DataFrame, grid: TimeGrid, within_km: float = SCREENING_KM
) -> DataFrame:
    """Find object pairs that are less than ``within_km`` apart at any instant of the grid."""

    def propagate_positions(orbits: DataFrame) -> DataFrame:
        states = filter_successful_states(propagate_on_grid(orbits, "orbit_id", grid))
        return states.select("orbit_id", "shared", "timestamp", *XYZ)

    def screen_orbits(orbits: DataFrame) -> DataFrame:
        axes = [
            Axis.equal("unix_micros(timestamp)"),
            *(Axis.within(c, within_km) for c in XYZ),
        ]
        join_condition = F.expr(
            f"{ORBIT_PAIR_CONDITION} AND unix_micros(a.timestamp) - unix_micros(b.timestamp) = 0"
        )
        join_condition &= distance("a.", "b.") < within_km
        pairs = spatial_self_join(
            orbits, axes, join_condition, expand=propagate_positions
        )
        return pairs.groupBy(
            F.expr("a.orbit_id AS orbit_a"), F.expr("b.orbit_id AS orbit_b")
        ).agg(
            F.count("*").alias("n_instants"),
            F.min("a.timestamp").alias("first_at"),
            F.min(distance("a.", "b.")).alias("min_distance_km"),
        )

    return screen_by_orbit(elements, screen_orbits)
