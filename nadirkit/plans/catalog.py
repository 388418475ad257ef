"""Queries for catalog ingestion and snapshot analysis."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.functions.times import parse_iso
from nadirkit.jobs.catalog import apply_loads
from nadirkit.operators import catalog as snapshots
from nadirkit.operators import catalog_history as history
from nadirkit.operators import quality
from nadirkit.operators.joins import join_catalog_as_of
from nadirkit.plans.common import START, catalog, create_warehouse, positions
from nadirkit.sources.inputs import read_input, stream_input
from nadirkit.streaming.ingest import start_catalog_upsert
from nadirkit.warehouse import Warehouse

SNAPSHOT_DAY = date(2025, 3, 9)


def catalog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse element records into typed rows, dropping malformed records."""
    decoded = snapshots.decode_records(
        read_input(spark, sf_dir, "element_records", spread=True)
    )
    return decoded.filter("reason IS NULL").drop("body", "reason")


def load_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return well-formed element records as catalog rows with their load timestamp."""
    loaded = catalog_load(spark, sf_dir).join(
        read_input(spark, sf_dir, "catalog_loads"), "load_id"
    )
    return snapshots.stamp(loaded, F.col("loaded_at"))


def _apply_pending_loads(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    loads = read_input(warehouse.spark, sf_dir, "catalog_loads")
    records = read_input(warehouse.spark, sf_dir, "element_records", spread=True)
    return apply_loads(warehouse, loads, records)


def catalog_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply pending loads, each overwriting its day's snapshot, and return the catalog table."""
    warehouse = create_warehouse(spark)
    warehouse.catalog.append(catalog(spark, sf_dir))
    _apply_pending_loads(warehouse, sf_dir)
    return warehouse.catalog.read()


def catalog_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the status of each pending load: loaded, superseded on the same day, or refused."""
    return _apply_pending_loads(create_warehouse(spark), sf_dir)


def catalog_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed element records into a keyed table and return the latest row per object."""
    records = stream_input(spark, sf_dir, "element_records", spread=True)
    loads = read_input(spark, sf_dir, "catalog_loads")
    upsert = start_catalog_upsert(
        create_warehouse(spark), records, loads, catalog(spark, sf_dir)
    )
    return upsert.final()


def catalog_snapshot_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog snapshot loaded on ``SNAPSHOT_DAY``."""
    return snapshots.get_snapshot_for_day(catalog(spark, sf_dir), SNAPSHOT_DAY)


def load_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the snapshot date of each catalog row."""
    return catalog(spark, sf_dir).select(
        "norad_cat_id", "fetched_at", snapshots.load_date()
    )


def iso_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each catalog row's epoch string and its parsed timestamp (null if invalid)."""
    parsed_epoch = parse_iso("epoch").alias("epoch_at")
    return catalog(spark, sf_dir).select("norad_cat_id", "epoch", parsed_epoch)


def catalog_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row counts and mean orbital elements per object type and load date."""
    return snapshots.catalog_rollup(catalog(spark, sf_dir))


def catalog_rollup_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the per-type, per-day SQL view, registered before the last day's load is appended."""
    catalog_df = catalog(spark, sf_dir)
    warehouse = create_warehouse(spark)
    is_before_cutoff = F.col("fetched_at") < START - timedelta(days=1)
    warehouse.catalog.append(catalog_df.filter(is_before_cutoff))
    warehouse.open_for_sql()
    warehouse.catalog.append(catalog_df.filter(~is_before_cutoff))
    return warehouse.view("analytics_satellites")


def type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count catalog rows per object type across all snapshots."""
    return snapshots.type_counts(catalog(spark, sf_dir))


def type_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count catalog rows per object type, with each type's share of the total."""
    return snapshots.type_shares(catalog(spark, sf_dir))


def catalog_daily_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect objects added, removed or changed between consecutive snapshots."""
    return history.detect_daily_changes(catalog(spark, sf_dir))


def catalog_identity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each object's name and type."""
    return history.identity_history(catalog(spark, sf_dir))


def catalog_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality metrics for each daily load."""
    return quality.catalog_quality(catalog(spark, sf_dir))


def orbit_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each object's current period, semi-major axis, perigee, apogee and epoch age."""
    return snapshots.orbit_geometry(
        snapshots.get_current_elements(catalog(spark, sf_dir)), START
    )


def altitude_shell_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count objects by type in each 50 km altitude shell below 2,000 km."""
    return snapshots.altitude_shell_census(
        snapshots.get_current_elements(catalog(spark, sf_dir))
    )


def orbit_raise_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect orbit-raising manoeuvres between consecutive epochs in the catalog history."""
    return history.detect_orbit_raises(history.element_history(catalog(spark, sf_dir)))


def decay_trend_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each object's altitude decay rate."""
    return history.fit_decay_trends(history.element_history(catalog(spark, sf_dir)))


def tracking_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify objects as tracked, silent or uncatalogued for each day."""
    return quality.tracking_coverage(positions(spark, sf_dir), catalog(spark, sf_dir))


def positions_with_catalog_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each position to the catalog version in effect at its timestamp."""
    versions = snapshots.newest_rows(catalog(spark, sf_dir), "fetched_at").select(
        "norad_cat_id", "object_name", "object_type", "inclination", "fetched_at"
    )
    return join_catalog_as_of(positions(spark, sf_dir), versions)
