"""Streaming queries that return their final results once all input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from nadirkit.operators.messages import select_valid_positions, decode_messages
from nadirkit.plans.common import catalog, read_message_stream, create_warehouse
from nadirkit.sources.inputs import stream_input
from nadirkit.streaming import activity, alerts, live


def _stream_stored_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_input(spark, sf_dir, "satellite_positions")


def _stream_received_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return select_valid_positions(decode_messages(read_message_stream(spark, sf_dir)))


def live_dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the headline KPIs directly from the message stream."""
    return live.live_headline(
        create_warehouse(spark), _stream_received_positions(spark, sf_dir)
    ).final()


def live_latest_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest positions per object name from the position stream."""
    return live.live_latest_positions(
        create_warehouse(spark), _stream_stored_positions(spark, sf_dir)
    ).final()


def live_object_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute statistics per object name from the position stream."""
    return live.live_object_stats(
        create_warehouse(spark), _stream_stored_positions(spark, sf_dir)
    ).final()


def live_latitude_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latitude histogram from the position stream."""
    return live.live_latitude_histogram(
        create_warehouse(spark), _stream_stored_positions(spark, sf_dir)
    ).final()


def stream_silent_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find objects that have not reported for over ten minutes."""
    return live.live_silent_objects(
        create_warehouse(spark), _stream_stored_positions(spark, sf_dir)
    ).final()


def stream_sliding_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute topic volume, object count and mean altitude over ten-minute sliding windows."""
    return activity.live_sliding_activity(
        create_warehouse(spark), _stream_received_positions(spark, sf_dir)
    ).final()


def stream_type_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate topic activity by hour and object type."""
    positions_df = _stream_received_positions(spark, sf_dir)
    catalog_df = catalog(spark, sf_dir)
    return activity.live_type_activity(
        create_warehouse(spark), positions_df, catalog_df
    ).final()


def stream_tracking_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each object's positions into continuous tracking sessions."""
    return activity.live_tracking_sessions(
        create_warehouse(spark), _stream_stored_positions(spark, sf_dir)
    ).final()


def stream_low_altitude_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert each time an object drops below 200 km."""
    return alerts.live_low_altitude_alerts(
        create_warehouse(spark), _stream_stored_positions(spark, sf_dir)
    ).final()


def stream_station_proximity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a warning each time an object is reported within 50 km of a space station."""
    positions_df = _stream_received_positions(spark, sf_dir)
    catalog_df = catalog(spark, sf_dir)
    return alerts.live_station_proximity(
        create_warehouse(spark), positions_df, catalog_df
    ).final()
