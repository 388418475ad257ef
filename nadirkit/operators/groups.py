"""Clustering of objects by shared name, spatial proximity or orbit plane."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.elements import node_drift_per_day, semi_major_km
from nadirkit.functions.geometry import spherical_to_cartesian
from nadirkit.functions.times import days_between, micros
from nadirkit.operators.components import (
    find_connected_components,
    group_members,
    find_proximity_components,
    with_root,
)
from nadirkit.operators.encounters import ENCOUNTER_KM, ENCOUNTER_TIME
from nadirkit.operators.joins import lookup_join
from nadirkit.operators.tracks import fixes
from nadirkit.session import materialize


def identity_components(positions: DataFrame) -> DataFrame:
    """Group catalog numbers transitively linked by shared names, which the dashboard conflates."""
    positions_with_id = positions.filter("norad_id IS NOT NULL")
    id_name_pairs = positions_with_id.selectExpr(
        "norad_id", "nullif(name, '') AS name"
    ).distinct()
    id_name_pairs = materialize(id_name_pairs, "names")
    named_ids = id_name_pairs.filter("name IS NOT NULL")
    min_id_by_name = named_ids.groupBy("name").agg(F.min("norad_id").alias("owner"))
    roots = find_connected_components(
        lookup_join(named_ids, min_id_by_name, ["name"]).select("norad_id", "owner")
    )

    ids = with_root(
        id_name_pairs.select("norad_id").distinct(), roots, "norad_id", "component_id"
    )
    names = with_root(min_id_by_name, roots, "owner", "component_id")
    component_sizes = (
        ids.unionByName(names, allowMissingColumns=True)
        .groupBy("component_id")
        .agg(F.count("norad_id").alias("n_ids"), F.count("name").alias("n_names"))
    )
    return lookup_join(ids, component_sizes, ["component_id"])


def proximity_groups(
    positions: DataFrame, within_km: float = ENCOUNTER_KM
) -> DataFrame:
    """Group objects transitively linked by encounters, such as docked modules and satellite trains."""
    points = materialize(fixes(positions), "fixes").withColumns(
        spherical_to_cartesian()
    )
    points = points.selectExpr(
        "norad_id AS id",
        "double(unix_micros(timestamp)) AS w",
        *(f"{c}_km AS {c}" for c in "xyz"),
    )
    # Timestamps are whole microseconds, so adding 0.5 makes the limit inclusive.
    roots = find_proximity_components(points, micros(ENCOUNTER_TIME) + 0.5, within_km)
    return group_members(roots, "norad_id")


def group_by_orbit_plane(
    elements: DataFrame,
    as_of: datetime,
    axis_tolerance_km: float = 10.0,
    angle_tolerance_deg: float = 0.5,
) -> DataFrame:
    """Group objects transitively linked by similar semi-major axis and plane, including singletons.

    Orbit planes precess, so each is first propagated from its epoch to ``as_of``. The angle between
    two planes is then measured by the chord distance between their unit normals.
    """
    node_drift = node_drift_per_day() * days_between("epoch", F.lit(as_of))
    ascending_node = F.radians(F.col("ra_of_asc_node") + node_drift)
    normals = elements.withColumns(
        {"w": semi_major_km(), "node": ascending_node}
    ).selectExpr(
        "norad_cat_id AS id",
        "w",
        "sin(radians(inclination)) * sin(node) AS x",
        "-sin(radians(inclination)) * cos(node) AS y",
        "cos(radians(inclination)) AS z",
    )
    normals = materialize(normals, "orbit-normals")
    roots = find_proximity_components(
        normals, axis_tolerance_km, 2 * math.sin(math.radians(angle_tolerance_deg) / 2)
    )
    return normals.join(group_members(roots, "id"), "id", "left").selectExpr(
        "id AS norad_cat_id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
