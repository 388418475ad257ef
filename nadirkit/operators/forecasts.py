"""Orbit model predictions and their residuals against reported positions."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.functions.earth import RADIUS_KM, SPHERE_RADIUS_KM
from nadirkit.functions.elements import is_near_earth
from nadirkit.functions.geometry import XYZ, distance
from nadirkit.functions.times import micros
from nadirkit.operators import sgp4
from nadirkit.operators.catalog import newest_rows, parse_epoch, filter_valid_elements
from nadirkit.operators.frames import earth_fixed, position_records, with_geodetic_point
from nadirkit.operators.joins import join_catalog_as_of, lookup_join
from nadirkit.operators.percentiles import exact_percentiles
from nadirkit.operators.propagation import (
    TimeGrid,
    to_feed_objects,
    propagate_on_grid,
    filter_successful_states,
)
from nadirkit.operators.tracks import located, missed_instants, tracking_gaps

# Latitude and longitude of thirty observers spread over the globe.
WORLD_OBSERVERS = tuple(
    (lat, lon) for lat in range(-60, 61, 30) for lon in range(-180, 180, 60)
)


def _observer_struct_sql(latitude: float, longitude: float) -> str:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return f"""struct({latitude} AS observer_lat, {longitude} AS observer_lon,
                      {math.cos(lat) * math.cos(lon)}D AS up_x,
                      {math.cos(lat) * math.sin(lon)}D AS up_y, {math.sin(lat)}D AS up_z)"""


def predict_passes(
    elements: DataFrame,
    grid: TimeGrid,
    observers: Sequence[tuple[float, float]] = WORLD_OBSERVERS,
    min_elevation: float = 10.0,
) -> DataFrame:
    """Predict passes per object and observer: consecutive instants at or above ``min_elevation``."""
    earth_fixed_states = earth_fixed(
        filter_successful_states(propagate_on_grid(elements, "norad_cat_id", grid))
    )
    observer_structs = ", ".join(
        _observer_struct_sql(*observer) for observer in observers
    )
    height = f"x_km * up_x + y_km * up_y + z_km * up_z - {SPHERE_RADIUS_KM}D"
    slant_range_squared = " + ".join(
        f"pow({c}_km - {SPHERE_RADIUS_KM}D * up_{c}, 2)" for c in "xyz"
    )
    sin_elevation = f"try_divide({height}, sqrt({slant_range_squared}))"
    visible = (
        earth_fixed_states.selectExpr(
            "norad_cat_id", "timestamp", *XYZ, f"inline(array({observer_structs}))"
        )
        .filter(f"{height} > 0")
        .selectExpr("*", f"degrees(asin(least({sin_elevation}, 1))) AS elevation")
        .filter(F.col("elevation") >= min_elevation)
    )
    partition_keys = ("norad_cat_id", "observer_lat", "observer_lon")
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*partition_keys).orderBy("timestamp"))
        .cast("bigint")
    )
    runs = visible.withColumn(
        "run", F.unix_micros("timestamp") - row_number * micros(grid.step)
    )
    return (
        runs.groupBy(*partition_keys, "run")
        .agg(
            F.min("timestamp").alias("rise_at"),
            F.max("timestamp").alias("set_at"),
            F.max("elevation").alias("max_elevation"),
        )
        .drop("run")
    )


def predict_reentries(
    elements: DataFrame, grid: TimeGrid, min_altitude_km: float = 120.0
) -> DataFrame:
    """Find the first instant, if any, an object fails to propagate or is below ``min_altitude_km``."""
    is_too_low = f"sqrt(x_km * x_km + y_km * y_km + z_km * z_km) < {RADIUS_KM + min_altitude_km}D"
    reentry_states = propagate_on_grid(elements, "norad_cat_id", grid).filter(
        f"status <> 'ok' OR {is_too_low}"
    )
    return reentry_states.groupBy("norad_cat_id", "object_name", "object_type").agg(
        F.min("timestamp").alias("down_at")
    )


def prediction_residuals(
    positions: DataFrame, catalog: DataFrame, outlier_km: float = 50.0
) -> DataFrame:
    """Summarise each object's position errors, predicting from the catalog as of each report."""
    versions = parse_epoch(
        newest_rows(
            filter_valid_elements(catalog).filter(is_near_earth()), "fetched_at"
        )
    )
    joined = join_catalog_as_of(
        located(positions), sgp4.with_orbit_terms(versions), "inner"
    )
    predictions = with_geodetic_point(
        earth_fixed(filter_successful_states(sgp4.propagate(joined))), "seen_"
    )
    residuals = predictions.select("norad_id", distance("", "seen_").alias("km"))
    extra_aggs = [
        F.count("*").alias("n_compared"),
        F.max("km").alias("max_km"),
        F.count_if(F.col("km") > outlier_km).alias("n_far"),
    ]
    return exact_percentiles(residuals, "norad_id", "km", [50], extra_aggs).selectExpr(
        "norad_id",
        "n_compared",
        "(p50 + above_p50) / 2 AS median_km",
        "max_km",
        "n_far",
    )


def impute_gap_positions(
    positions: DataFrame,
    elements: DataFrame,
    max_gap: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Impute position records, with ``status``, for missing timestamps in gaps up to ``max_gap``."""
    gaps = tracking_gaps(positions).filter(
        F.col("gap_seconds") <= max_gap.total_seconds()
    )
    gaps_with_elements = lookup_join(
        gaps, sgp4.with_orbit_terms(to_feed_objects(elements)), ["norad_id"]
    )
    return position_records(sgp4.propagate(missed_instants(gaps_with_elements)))
