"""Sessionization of each object's history into tracking sessions and low-altitude alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from nadirkit.functions.times import time_bucket_start, micros, micros_between
from nadirkit.operators.sequences import BLOCK

SESSION_GAP = timedelta(seconds=60)

# Hysteresis to prevent flapping: an alert opens below the first altitude and closes at the second.
ALERT_BELOW_KM = 200.0
CLEAR_FROM_KM = 220.0


def _aggregate_spans(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("start_at").alias("start_at"),
        F.max("end_at").alias("end_at"),
        F.sum("n_positions").alias("n_positions"),
        F.min("min_altitude_km").alias("min_altitude_km"),
        F.max("max_altitude_km").alias("max_altitude_km"),
    ).drop("span")


def build_partial_sessions(positions: DataFrame) -> DataFrame:
    """Pre-aggregate positions into one partial session per object and time bucket.

    Buckets are ``SESSION_GAP`` long, so a session boundary cannot fall inside one.
    """
    reports = positions.filter(
        "norad_id IS NOT NULL AND timestamp IS NOT NULL"
    ).selectExpr(
        "norad_id",
        "timestamp AS start_at",
        "timestamp AS end_at",
        "1L AS n_positions",
        "altitude_km AS min_altitude_km",
        "altitude_km AS max_altitude_km",
    )
    return _aggregate_spans(
        reports.groupBy(
            "norad_id", time_bucket_start("start_at", SESSION_GAP).alias("span")
        )
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, across_days: bool = True
) -> DataFrame:
    """Merge each object's partial sessions that overlap or are at most ``SESSION_GAP`` apart.

    The input is pre-aggregated by time, so the size of an object's window partition is bounded by
    the time range, regardless of how often it reports.
    """
    partition_keys = ["norad_id"] if across_days else ["norad_id", "day"]
    window = Window.partitionBy(*partition_keys).orderBy("start_at")
    previous_max_end = F.max("end_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(previous_max_end, "start_at") > micros(SESSION_GAP)
    flagged = partial_sessions.withColumn("day", F.to_date("start_at")).withColumn(
        "breaks", is_new_session
    )
    sessions = flagged.withColumn("span", F.count_if("breaks").over(window))
    return _aggregate_spans(sessions.groupBy(*partition_keys, "span")).drop("day")


def altitude_readings(positions: DataFrame) -> DataFrame:
    """Return the minimum positive altitude per object and timestamp."""
    valid_positions = positions.filter(
        "norad_id IS NOT NULL AND timestamp IS NOT NULL AND altitude_km > 0"
    )
    return valid_positions.groupBy("norad_id", "timestamp").agg(
        F.min("altitude_km").alias("altitude_km")
    )


def low_altitude_alerts(readings: DataFrame) -> DataFrame:
    """Return each alert in ``altitude_readings`` with its open and close times and minimum altitude.

    Low readings that share the same next high reading form one alert. That high reading is first
    looked up within a time block. Only a block's boundary rows (its first high reading and any low
    readings after its last high one) then enter the window across the object's blocks.
    """
    is_low = f"altitude_km < {ALERT_BELOW_KM}"
    is_high = f"altitude_km >= {CLEAR_FROM_KM}"
    first_high = F.min(F.expr(f"if({is_high}, timestamp, NULL)"))
    block_window = Window.partitionBy("norad_id", "block")
    partial_alerts = (
        readings.withColumn("block", time_bucket_start("timestamp", BLOCK))
        .withColumn(
            "next_high", first_high.over(block_window.orderBy(F.desc("timestamp")))
        )
        .withColumn("first_high", first_high.over(block_window))
        .filter(f"{is_low} OR timestamp = first_high")
        .groupBy("norad_id", "block", "next_high", "first_high")
        .agg(
            F.expr(f"min(timestamp) FILTER (WHERE {is_low}) AS opened_at"),
            F.min("altitude_km").alias("min_altitude_km"),
            F.expr(f"max(timestamp) FILTER (WHERE {is_low}) AS last_low_at"),
        )
    )
    interior_block_key = F.expr("if(next_high > first_high, block, NULL)")
    boundary_window = Window.partitionBy("norad_id", interior_block_key)
    descending_window = boundary_window.orderBy(
        F.desc("block"), F.desc_nulls_first("next_high")
    )
    alerts = (
        partial_alerts.withColumn(
            "closed_at", F.min("next_high").over(descending_window)
        )
        .filter("opened_at IS NOT NULL")
        .groupBy("norad_id", "closed_at")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.min("min_altitude_km").alias("min_altitude_km"),
            F.max("last_low_at").alias("last_low_at"),
        )
    )
    return alerts.select(
        "norad_id", "opened_at", "closed_at", "min_altitude_km", "last_low_at"
    )
