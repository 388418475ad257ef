"""Queries for two-line element sets (TLEs), orbit propagation and forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nadirkit.jobs.catalog import (
    check_element_sets,
    export_element_sets,
    merge_element_sets,
)
from nadirkit.jobs.tracks import store_ground_tracks
from nadirkit.operators import forecasts, frames, propagation
from nadirkit.operators.catalog import (
    get_current_elements,
    get_near_earth_elements,
    newest_rows,
    parse_epoch,
)
from nadirkit.operators.identification import identify_positions
from nadirkit.operators.orbit_fit import fit_orbits
from nadirkit.operators.propagation import TimeGrid, filter_successful_states
from nadirkit.operators.tle import decode_sets
from nadirkit.plans.common import START, catalog, create_warehouse, positions
from nadirkit.sources.inputs import read_input


def tle_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feed's raw TLEs with their object names."""
    return read_input(spark, sf_dir, "tle_sets")


def tle_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each decodable TLE into typed orbital elements."""
    return decode_sets(tle_source(spark, sf_dir))


def tle_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each TLE can be decoded, with any failure reason, and store invalid TLEs."""
    validated_df = check_element_sets(
        create_warehouse(spark), tle_source(spark, sf_dir)
    )
    return validated_df.select("set_id", "status", "line1_check_ok", "line2_check_ok")


def tle_catalog_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge TLEs into the current catalog wherever their elements are newer."""
    tle_df = tle_source(spark, sf_dir)
    return merge_element_sets(create_warehouse(spark), catalog(spark, sf_dir), tle_df)


def object_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross join decodable TLEs with feed ticks to list the pairs the feed must propagate."""
    objects_df = tle_decode(spark, sf_dir).select("set_id", "name", "norad_id")
    return propagation.cross_join_ticks(
        objects_df, read_input(spark, sf_dir, "feed_ticks")
    )


def propagate_inertial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate each near-Earth TLE to inertial positions every five minutes for two hours."""
    grid = TimeGrid(START, timedelta(minutes=5), 24)
    states_df = propagation.propagate_on_grid(tle_decode(spark, sf_dir), "set_id", grid)
    return filter_successful_states(states_df).select(
        "set_id", "timestamp", "x_km", "y_km", "z_km"
    )


def earth_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the positions from ``propagate_inertial`` to the Earth-fixed frame."""
    earth_fixed_df = frames.earth_fixed(propagate_inertial(spark, sf_dir))
    return earth_fixed_df.select(
        "set_id", "timestamp", "sidereal_deg", "x_km", "y_km", "z_km"
    )


def earth_fixed_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the unrounded subsatellite point to each Earth-fixed position."""
    return frames.with_subpoint(earth_fixed(spark, sf_dir))


def position_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute, in one batch, the positions the feed would publish across all ticks."""
    ticks_df = read_input(spark, sf_dir, "feed_ticks")
    states_df = propagation.propagate_at_ticks(tle_decode(spark, sf_dir), ticks_df)
    return filter_successful_states(frames.position_records(states_df))


def deep_space_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ground tracks at the feed's ticks for TLEs with a period of 225 minutes or more."""
    ticks_df = read_input(spark, sf_dir, "feed_ticks")
    states_df = propagation.propagate_deep_space_at_ticks(
        tle_decode(spark, sf_dir), ticks_df
    )
    return filter_successful_states(frames.position_records(states_df, "set_id"))


def catalog_ground_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return one hour of ground tracks for the whole catalog at the feed's interval."""
    end = START + timedelta(hours=1)
    return store_ground_tracks(
        create_warehouse(spark), catalog(spark, sf_dir), START, end
    )


def propagation_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count propagated and skipped feed ticks per catalog object, with failure reasons."""
    objects_df = parse_epoch(newest_rows(catalog(spark, sf_dir)))
    states_df = propagation.propagate_at_ticks(
        objects_df, read_input(spark, sf_dir, "feed_ticks")
    )
    return propagation.build_status_report(states_df, "norad_cat_id")


def prediction_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute residuals between each object's stored and catalog-predicted positions."""
    return forecasts.prediction_residuals(
        positions(spark, sf_dir), catalog(spark, sf_dir)
    )


def pass_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each near-Earth object's passes over 30 observers in the next two hours."""
    grid = TimeGrid(START, timedelta(seconds=30), 240)
    return forecasts.predict_passes(
        get_near_earth_elements(catalog(spark, sf_dir)), grid
    )


def reentry_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict which objects will reenter within a week, at hourly resolution."""
    grid = TimeGrid(START, timedelta(hours=1), 7 * 24)
    return forecasts.predict_reentries(
        get_near_earth_elements(catalog(spark, sf_dir)), grid
    )


def orbit_fit_from_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit elements to each object's positions to allow propagation without a fresh catalog row."""
    return fit_orbits(
        positions(spark, sf_dir), get_current_elements(catalog(spark, sf_dir))
    )


def position_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each unidentified position to the catalog objects predicted within 50 km of it."""
    return identify_positions(positions(spark, sf_dir), catalog(spark, sf_dir))


def catalog_tle_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the current catalog as TLEs for the feed and return each TLE or its failure reason."""
    return export_element_sets(create_warehouse(spark), catalog(spark, sf_dir))
