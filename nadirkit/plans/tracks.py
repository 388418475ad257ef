"""Queries for satellite tracks, close approaches and object grouping."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nadirkit.jobs.tracks import store_polylines
from nadirkit.operators import conjunctions, encounters, groups, tracks
from nadirkit.operators.catalog import get_current_elements, get_near_earth_elements
from nadirkit.operators.closest_approach import find_closest_approaches
from nadirkit.operators.propagation import TimeGrid
from nadirkit.plans.common import START, catalog, create_warehouse, positions

SCREENING_END = START + timedelta(hours=1)


def tracking_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps longer than 30 seconds in each object's position history."""
    return tracks.tracking_gaps(positions(spark, sf_dir))


def position_jump_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find consecutive positions whose implied speed is too high for an orbiting object."""
    return tracks.jumps(positions(spark, sf_dir))


def equator_crossings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time and location of each object's equator crossings."""
    return tracks.equator_crossings(positions(spark, sf_dir))


def track_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample all tracks by interpolating positions to whole minutes."""
    return tracks.resample_to_minutes(positions(spark, sf_dir))


def track_polylines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each object's track as map polylines and return a summary of each polyline."""
    return store_polylines(create_warehouse(spark), positions(spark, sf_dir))


def close_approaches_observed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find object pairs whose reported positions were less than 10 km apart."""
    return encounters.summarise_close_approaches(positions(spark, sf_dir))


def conjunction_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find catalog object pairs predicted to be under 10 km apart at a tick in the next hour."""
    elements_df = get_near_earth_elements(catalog(spark, sf_dir))
    return conjunctions.screen_at_instants(
        elements_df, TimeGrid.between(START, SCREENING_END)
    )


def closest_approach_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs predicted to pass under 10 km apart in the next hour, including between ticks."""
    elements_df = get_near_earth_elements(catalog(spark, sf_dir))
    return find_closest_approaches(elements_df, START, SCREENING_END)


def proximity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group objects that are connected by close approaches."""
    return groups.proximity_groups(positions(spark, sf_dir))


def identity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of catalog numbers linked by shared names."""
    return groups.identity_components(positions(spark, sf_dir))


def orbit_plane_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group objects by orbital plane and altitude."""
    return groups.group_by_orbit_plane(
        get_current_elements(catalog(spark, sf_dir)), START
    )
