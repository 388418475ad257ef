"""Position rollup tables, which are retained after the raw rows expire."""

from pyspark.sql import DataFrame

from nadirkit.operators import sketches, summaries
from nadirkit.sources.tables import Batch, Table
from nadirkit.warehouse import Warehouse

HOURLY_KEYS = {"name": "STRING", "hour_start": "TIMESTAMP"}


def _hourly_table(warehouse: Warehouse) -> Table:
    fields = HOURLY_KEYS | summaries.FIELDS
    return warehouse.table("hourly_altitudes", fields, daily_by="hour_start")


def upsert_hourly_rollup(
    warehouse: Warehouse, positions: DataFrame, batch_id: str
) -> None:
    """Upsert the hourly aggregates of a batch of positions, leaving other batches untouched.

    Reprocessing the same ``batch_id`` overwrites that batch's earlier aggregates.
    """
    timestamped = positions.filter("timestamp IS NOT NULL")
    rollup = summaries.summarise(timestamped, ["name", summaries.hour_start()])
    _hourly_table(warehouse).append(rollup, Batch(batch_id))


def hourly_altitudes(warehouse: Warehouse) -> DataFrame:
    """Return altitude statistics per name and hour, merged across all stored batches."""
    return summaries.merge_summaries(
        _hourly_table(warehouse).read(), list(HOURLY_KEYS)
    ).select(
        *HOURLY_KEYS,
        "n_positions",
        summaries.mean_altitude(),
        "min_altitude_km",
        "max_altitude_km",
        "last_seen",
    )


def estimate_distinct_objects(warehouse: Warehouse, positions: DataFrame) -> DataFrame:
    """Overwrite ``object_sketches`` and estimate distinct counts from the stored sketches only."""
    stored_sketches = warehouse.table("object_sketches").replace(
        sketches.object_sketches(positions)
    )
    return sketches.distinct_object_totals(stored_sketches)
