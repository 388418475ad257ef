"""Reference timestamps and scratch storage shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from nadirkit.session import scratch_folder
from nadirkit.sources.inputs import read_input, stream_input
from nadirkit.warehouse import Warehouse

# Scheduled run time, used to compute retention cutoffs.
AS_OF = datetime(2025, 3, 14, 22, tzinfo=UTC)

# Start time of the feed and all forecasts.
START = datetime(2025, 3, 15, tzinfo=UTC)


def positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the input positions table."""
    return read_input(spark, sf_dir, "satellite_positions")


def catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the input catalog table, including all snapshots."""
    return read_input(spark, sf_dir, "raw_satellites")


def read_message_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the input messages as a streaming DataFrame."""
    return stream_input(spark, sf_dir, "position_messages", spread=True)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_warehouse_with_positions(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse seeded with the input positions."""
    warehouse = create_warehouse(spark)
    warehouse.positions.append(positions(spark, sf_dir))
    return warehouse
