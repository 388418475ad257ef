"""Dashboard panels updated incrementally from a stream of positions.

None of these queries uses a watermark: late rows are always included, as in the batch panels.
State grows with the number of objects, not with the number of rows or with time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.times import micros, micros_between
from nadirkit.operators import dashboard
from nadirkit.session import cached, create_empty_df
from nadirkit.sources.tables import Batch, Transform
from nadirkit.streaming.runner import Interval, LiveResult, start
from nadirkit.warehouse import Warehouse

SILENCE_THRESHOLD = timedelta(minutes=10)


def _start_live_table(
    warehouse: Warehouse,
    name: str,
    agg_df: DataFrame,
    every: Interval,
    transform: Transform = lambda df: df,
) -> LiveResult:
    """Overwrite ``live/<name>`` with ``transform`` of the running aggregates after each batch."""
    table = warehouse.table(f"live/{name}")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            table.replace(transform(batch_df))

    def read() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else transform(create_empty_df(table.spark, dict(agg_df.dtypes)))
        )

    return LiveResult(
        start(agg_df, warehouse.checkpoint(name), write_batch, every, "complete"), read
    )


def live_headline(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Maintain the headline metrics. The exact object count comes from per-name aggregates."""
    totals_df = dashboard.name_totals(positions)
    return _start_live_table(
        warehouse, "headline", totals_df, every, dashboard.headline_figures
    )


def live_object_stats(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Maintain the statistics for each object name."""
    return _start_live_table(
        warehouse, "object_stats", dashboard.object_stats(positions), every
    )


def live_latitude_histogram(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Maintain the latitude histogram."""
    histogram_df = dashboard.latitude_histogram(positions)
    return _start_live_table(warehouse, "latitude_histogram", histogram_df, every)


def _find_silent_objects(last_seen_df: DataFrame) -> DataFrame:
    max_event_time = last_seen_df.agg(F.max("last_seen")).scalar()
    silence_df = last_seen_df.withColumn(
        "silence", micros_between("last_seen", max_event_time)
    )
    return silence_df.filter(F.col("silence") > micros(SILENCE_THRESHOLD)).selectExpr(
        "norad_id", "last_seen", "silence / 1e6 AS silent_seconds"
    )


def live_silent_objects(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Maintain the list of objects that have stopped reporting, based on event time.

    Silence is measured against the latest timestamp, so a stalled feed does not flag every object.
    """
    valid_df = positions.filter("norad_id IS NOT NULL AND timestamp IS NOT NULL")
    last_seen_df = valid_df.groupBy("norad_id").agg(
        F.max("timestamp").alias("last_seen")
    )
    return _start_live_table(
        warehouse, "silent_objects", last_seen_df, every, _find_silent_objects
    )


def live_latest_positions(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Maintain the latest positions for each object name, including ties across batches.

    Any number of rows can tie, so the state is the output table itself, not one value per name.
    """
    globe_df = positions.select(*dashboard.GLOBE_COLUMNS)
    table = warehouse.table("live/latest_positions", dict(globe_df.dtypes))

    def get_latest_positions(df: DataFrame) -> DataFrame:
        return dashboard.positions_at_last_seen(df, dashboard.last_seen(df))

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(batch_df, get_latest_positions, batch)

    query = start(
        globe_df, warehouse.checkpoint("latest_positions"), merge_batch, every
    )
    return LiveResult(query, table.read)
