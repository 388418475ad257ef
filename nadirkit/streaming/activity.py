"""Streaming aggregations of position feed activity over time.

Arbitrarily late rows must still be counted, so windows are never finalized and a state store would
grow without bound. Instead, each micro-batch appends partial aggregates to a table partitioned by
day, and these are merged on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.operators import episodes, summaries
from nadirkit.operators.catalog import newest_rows
from nadirkit.session import materialize
from nadirkit.sources.tables import Batch
from nadirkit.streaming.runner import Interval, LiveResult, append_and_compact, start
from nadirkit.warehouse import Warehouse


def live_sliding_activity(
    warehouse: Warehouse,
    positions: DataFrame,
    every: Interval = None,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> LiveResult:
    """Maintain position count, exact distinct object count and mean altitude per sliding window.

    Partial aggregates are stored per window and object to avoid collecting IDs into a single row.
    """
    keys = {"window_start": "TIMESTAMP", "norad_id": "BIGINT"}
    fields = keys | summaries.FIELDS
    table = warehouse.table("live/sliding_activity", fields, daily_by="window_start")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        windowed = batch_df.withColumn(
            "window_start", F.window("timestamp", length, slide)["start"]
        )
        partial_aggs = summaries.summarise(windowed, list(keys))
        append_and_compact(
            table,
            partial_aggs,
            batch,
            lambda df: summaries.merge_summaries(df, list(keys)),
        )

    def read_result() -> DataFrame:
        n_objects = F.count("norad_id").alias("n_objects")
        per_object = summaries.merge_summaries(table.read(), list(keys))
        totals = summaries.merge_summaries(per_object, ["window_start"], n_objects)
        return totals.select(
            "window_start", "n_positions", "n_objects", summaries.mean_altitude()
        )

    query = start(
        positions, warehouse.checkpoint("sliding_activity"), process_batch, every
    )
    return LiveResult(query, read_result)


def live_type_activity(
    warehouse: Warehouse,
    positions: DataFrame,
    catalog: DataFrame,
    every: Interval = None,
) -> LiveResult:
    """Maintain hourly position count and mean altitude per object type.

    Object types come from the catalog as of query start. Each micro-batch is pre-aggregated per
    object before the catalog join, so high-volume objects do not skew the join.
    """
    keys = {"hour_start": "TIMESTAMP", "in_catalog": "BOOLEAN", "object_type": "STRING"}
    table = warehouse.table(
        "live/type_activity", keys | summaries.FIELDS, daily_by="hour_start"
    )
    object_types = materialize(
        newest_rows(catalog).select("norad_cat_id", "object_type"), "object-types"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        per_object = summaries.summarise(batch_df, [summaries.hour_start(), "norad_id"])
        enriched = per_object.join(
            object_types, F.expr("norad_id = norad_cat_id"), "left"
        )
        enriched = enriched.withColumn("in_catalog", F.isnotnull("norad_cat_id"))
        partial_aggs = summaries.merge_summaries(enriched, list(keys))
        append_and_compact(
            table,
            partial_aggs,
            batch,
            lambda df: summaries.merge_summaries(df, list(keys)),
        )

    def read_result() -> DataFrame:
        totals = summaries.merge_summaries(table.read(), list(keys))
        return totals.select(*keys, "n_positions", summaries.mean_altitude())

    return LiveResult(
        start(positions, warehouse.checkpoint("type_activity"), process_batch, every),
        read_result,
    )


def live_tracking_sessions(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Maintain each object's continuous tracking sessions. A late row can merge two sessions.

    Sessions are split at midnight for storage and merged across days on read.
    """
    fields = dict(episodes.build_partial_sessions(positions).dtypes)
    table = warehouse.table("live/tracking_sessions", fields, daily_by="start_at")

    def merge_within_days(partial_sessions: DataFrame) -> DataFrame:
        return episodes.merge_partial_sessions(partial_sessions, across_days=False)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_and_compact(
            table,
            merge_within_days(episodes.build_partial_sessions(batch_df)),
            batch,
            merge_within_days,
        )

    query = start(
        positions, warehouse.checkpoint("tracking_sessions"), process_batch, every
    )
    return LiveResult(query, lambda: episodes.merge_partial_sessions(table.read()))
