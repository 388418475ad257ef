"""Detection of close approaches between objects from their reported positions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.geometry import XYZ, distance, spherical_to_cartesian
from nadirkit.functions.times import micros, micros_between
from nadirkit.operators.spatial import Axis, spatial_self_join
from nadirkit.operators.tracks import COORDINATES, fixes
from nadirkit.session import materialize

ENCOUNTER_KM = 10.0

# Objects rarely report at the same instant; reports within this tolerance count as simultaneous.
ENCOUNTER_TIME = timedelta(seconds=1)


def find_encounters(
    reports: DataFrame, within_km: float, pair_condition: str
) -> DataFrame:
    """Find pairs ``a``, ``b`` of nearby, simultaneous reports from different objects.

    Pairs must also satisfy the SQL predicate ``pair_condition``. ``reports`` is scanned more than
    once, so pass a materialized or cached DataFrame.
    """
    points = reports.withColumns(spherical_to_cartesian()).drop(*COORDINATES)
    tolerance_micros = micros(ENCOUNTER_TIME)
    axes = [Axis.within("unix_micros(timestamp)", tolerance_micros)]
    axes += [Axis.within(coordinate, within_km) for coordinate in XYZ]
    is_simultaneous = (
        F.abs(micros_between("a.timestamp", "b.timestamp")) <= tolerance_micros
    )
    join_condition = (
        F.expr(pair_condition) & is_simultaneous & (distance("a.", "b.") < within_km)
    )
    pairs = spatial_self_join(points, axes, join_condition, owner="norad_id")
    return pairs.withColumn("distance_km", distance("a.", "b."))


def summarise_close_approaches(
    positions: DataFrame, within_km: float = ENCOUNTER_KM
) -> DataFrame:
    """Aggregate encounters per object pair: count, first and last timestamps, minimum distance."""
    pairs = find_encounters(
        materialize(fixes(positions), "fixes"), within_km, "a.norad_id < b.norad_id"
    )
    return pairs.groupBy(
        F.expr("a.norad_id AS id_a"), F.expr("b.norad_id AS id_b")
    ).agg(
        F.count("*").alias("n_encounters"),
        F.min("a.timestamp").alias("first_at"),
        F.max("a.timestamp").alias("last_at"),
        F.min("distance_km").alias("min_distance_km"),
    )
