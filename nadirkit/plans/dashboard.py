"""Dashboard panel and chart queries over the position table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.functions import numbers, times
from nadirkit.jobs.dashboard import refresh_dashboard
from nadirkit.jobs.rollups import estimate_distinct_objects
from nadirkit.operators import charts, dashboard, sketches
from nadirkit.operators.propagation import TimeGrid
from nadirkit.operators.tracks import COORDINATES
from nadirkit.plans.common import START, catalog, create_warehouse, positions


def position_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the headline KPIs: object count, position count, mean altitude and last update."""
    return dashboard.position_kpis(positions(spark, sf_dir))


def kpi_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct object names, scanning only the name column."""
    return positions(spark, sf_dir).agg(F.count_distinct("name").alias("total_sats"))


def kpi_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored positions without scanning any columns."""
    return positions(spark, sf_dir).agg(F.count("*").alias("total_pos"))


def kpi_mean_altitude(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean altitude of all positions, rounded to one decimal place."""
    partial_aggs_df = positions(spark, sf_dir).agg(
        *numbers.partial_mean_aggs("altitude_km")
    )
    return partial_aggs_df.select(numbers.rounded_mean("altitude_km").alias("avg_alt"))


def kpi_last_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest position timestamp."""
    return positions(spark, sf_dir).agg(F.max("timestamp").alias("last_update"))


def update_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the last update time per object name for display on the dashboard."""
    label = times.format_update_time(F.max("timestamp")).alias("last_update_label")
    return positions(spark, sf_dir).groupBy("name").agg(label)


def round_to(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round position coordinates to the dashboard's display precision of one decimal place."""
    return positions(spark, sf_dir).withColumns(
        {c: numbers.round_to(c, 1) for c in COORDINATES}
    )


def latest_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest positions per object name for the globe view."""
    return dashboard.latest_positions(positions(spark, sf_dir))


def display_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a decorative 60-point track for each latest position in the globe view."""
    return dashboard.display_tracks(latest_positions(spark, sf_dir))


def latitude_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each position's name and latitude for a chart that does its own binning."""
    return dashboard.select_latitudes(positions(spark, sf_dir))


def latitude_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latitude series per object name, with sequence numbers, in time order."""
    return dashboard.latitude_series(positions(spark, sf_dir))


def latitude_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count positions per object name and six-degree latitude bin."""
    return dashboard.latitude_histogram(positions(spark, sf_dir))


def object_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rounded altitude and latitude statistics per object name."""
    return dashboard.object_stats(positions(spark, sf_dir))


def altitude_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the per-name statistics by descending mean altitude, as on the dashboard."""
    return dashboard.sort_by_altitude_desc(object_stats(spark, sf_dir))


def object_stats_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank and sort the per-name statistics by descending mean altitude."""
    return dashboard.sort_by_altitude_desc(
        dashboard.with_altitude_rank(object_stats(spark, sf_dir))
    )


def position_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute unrounded altitude statistics per object name and NORAD ID."""
    return dashboard.position_rollup(positions(spark, sf_dir))


def position_rollup_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-object SQL view, registered before the last day's positions are appended."""
    positions_df = positions(spark, sf_dir)
    warehouse = create_warehouse(spark)
    is_early = F.coalesce(F.col("timestamp") < START - timedelta(days=1), F.lit(False))
    warehouse.positions.append(positions_df.filter(is_early))
    warehouse.open_for_sql()
    warehouse.positions.append(positions_df.filter(~is_early))
    return warehouse.view("analytics_positions")


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all dashboard panels and return the headline KPIs with each panel's row count."""
    panels = refresh_dashboard(
        create_warehouse(spark), positions(spark, sf_dir), catalog(spark, sf_dir)
    )
    column_to_panel = {
        "n_latest": "latest_positions",
        "n_track_points": "display_tracks",
        "n_series": "latitude_series",
        "n_histogram_cells": "latitude_histogram",
        "n_stats": "object_stats",
        "n_types": "type_shares",
    }
    row_counts = {
        name: panels[panel].agg(F.count("*")).scalar()
        for name, panel in column_to_panel.items()
    }
    return panels["headline"].drop("last_update_label").withColumns(row_counts)


def latitude_series_downsample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample latitudes to first, last, min and max per object name and five-minute bucket."""
    return charts.downsample_latitudes(positions(spark, sf_dir))


def ground_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute position density per six-degree grid cell."""
    return charts.density_grid(positions(spark, sf_dir))


def globe_replay_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the globe view's latest positions as of each of the last 24 whole hours."""
    frame_grid = TimeGrid(START - timedelta(hours=23), timedelta(hours=1), 24)
    return charts.replay_frames(positions(spark, sf_dir), frame_grid)


def lowest_objects_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten lowest-altitude objects per day."""
    return charts.lowest_objects(positions(spark, sf_dir))


def chart_position_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of up to 100 positions per object name."""
    return charts.sample_per_name(positions(spark, sf_dir))


def approx_distinct_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct objects per day and latitude band, with totals, from stored sketches."""
    return estimate_distinct_objects(create_warehouse(spark), positions(spark, sf_dir))


def approx_altitude_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate outlier-robust low, median and high altitude quantiles per object name."""
    return sketches.estimate_altitude_quantiles(positions(spark, sf_dir))
