"""Alerts computed from a stream of positions.

Late rows can change arbitrarily old alerts, so these streams persist their input history in a table
partitioned by day. Each micro-batch reads only the objects and time ranges it can affect, and its
writes are append-only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.times import time_bucket_start
from nadirkit.operators import episodes
from nadirkit.operators.encounters import ENCOUNTER_TIME, find_encounters
from nadirkit.operators.joins import KeySalter, lookup_join
from nadirkit.operators.tracks import COORDINATES, located
from nadirkit.session import cached, materialize
from nadirkit.sources.tables import Batch, Table
from nadirkit.streaming.runner import (
    Interval,
    LiveResult,
    append_and_compact,
    compact_recent_batches,
    start,
)
from nadirkit.warehouse import Warehouse

STATION_WARNING_KM = 50.0

# Readings are sorted by this hash bucket so that long history scans can skip most objects.
BUCKET_EXPR = "int(pmod(xxhash64(norad_id), 64)) AS bucket"

READING_FIELDS = {
    "norad_id": "BIGINT",
    "timestamp": "TIMESTAMP",
    "altitude_km": "DOUBLE",
    "bucket": "INT",
}
ALERT_FIELDS = {
    "norad_id": "BIGINT",
    "opened_at": "TIMESTAMP",
    "closed_at": "TIMESTAMP",
    "min_altitude_km": "DOUBLE",
    "last_low_at": "TIMESTAMP",
    "revision": "BIGINT",
}
REPORT_FIELDS = {
    "norad_id": "BIGINT",
    "timestamp": "TIMESTAMP",
    **dict.fromkeys(COORDINATES, "DOUBLE"),
}
WARNING_FIELDS = {
    "station_id": "BIGINT",
    "other_id": "BIGINT",
    "station_at": "TIMESTAMP",
    "distance_km": "DOUBLE",
}


def _get_replay_starts(new_readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the replay start time, ``since``, for each object whose alerts may change.

    Replay starts at the object's earliest new reading. If that falls within an alert's low readings
    and could split the alert, replay starts when the alert opened. Objects with no new low reading
    and no alert active at or after their earliest new reading are skipped.
    """
    batch_stats = new_readings.groupBy("norad_id").agg(
        F.min("timestamp").alias("first_new"), F.min("altitude_km").alias("lowest_new")
    )
    affected_alerts = lookup_join(alerts, batch_stats, ["norad_id"]).filter(
        "(closed_at < first_new) IS NOT TRUE"
    )
    below_threshold = batch_stats.filter(F.col("lowest_new") < episodes.ALERT_BELOW_KM)
    candidates = affected_alerts.unionByName(below_threshold, allowMissingColumns=True)
    since_expr = "min(if(last_low_at >= first_new, least(opened_at, first_new), first_new)) AS since"
    return candidates.groupBy("norad_id").agg(F.expr(since_expr))


def _recompute_alerts(
    alerts: DataFrame, replay_starts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Replay ``readings`` for the objects in ``replay_starts`` and return all of their alerts.

    If an alert is open at the replay start, synthetic readings derived from it are used in place of
    its earlier readings.
    """
    object_alerts = lookup_join(alerts, replay_starts, ["norad_id"])
    closed_before_replay = "closed_at < since"
    seed_readings = object_alerts.filter(
        f"({closed_before_replay}) IS NOT TRUE AND opened_at < since"
    )
    seed_readings = seed_readings.selectExpr(
        "norad_id", "stack(2, opened_at, last_low_at)", "min_altitude_km"
    )
    object_readings = KeySalter(readings, "norad_id").join(readings, replay_starts)
    replay_readings = object_readings.filter("timestamp >= since").drop("since")
    recomputed = episodes.low_altitude_alerts(
        episodes.altitude_readings(replay_readings.union(seed_readings))
    )
    return (
        object_alerts.filter(closed_before_replay).drop("since").unionByName(recomputed)
    )


def _get_latest_revisions(alerts: DataFrame) -> DataFrame:
    latest_revisions = alerts.groupBy("norad_id").agg(
        F.max("revision").alias("revision")
    )
    return lookup_join(alerts, latest_revisions, ["norad_id", "revision"])


def _read_history(readings_table: Table, replay_starts: DataFrame) -> DataFrame | None:
    """Read each bucket from its earliest replay start. Return ``None`` if nothing needs replay."""
    min_start_exprs = map(
        F.expr, ("date(min(since)) AS day", "unix_micros(min(since)) AS micros")
    )
    buckets = replay_starts.groupBy(F.expr(BUCKET_EXPR)).agg(*min_start_exprs).collect()
    if not buckets:
        return None
    first_day = min(bucket.day for bucket in buckets)
    predicates = (
        f"bucket = {b.bucket} AND timestamp >= timestamp_micros({b.micros})"
        for b in buckets
    )
    return (
        readings_table.read(lambda day: day >= first_day)
        .filter(" OR ".join(predicates))
        .drop("bucket")
    )


def live_low_altitude_alerts(
    warehouse: Warehouse, positions: DataFrame, every: Interval = None
) -> LiveResult:
    """Open an alert whenever an object drops below the altitude threshold; close it on recovery.

    Each micro-batch writes a new alert revision only for the objects it affects.
    """
    layout = {"daily_by": "timestamp", "sorted_by": ["bucket"]}
    readings_table = warehouse.table("live/altitude_readings", READING_FIELDS, **layout)
    alerts_table = warehouse.table("live/low_altitude_alerts", ALERT_FIELDS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if alerts_table.partitions_of(batch):
            return
        compact_recent_batches(alerts_table, batch, _get_latest_revisions)
        stored_alerts = alerts_table.read()
        current_alerts = _get_latest_revisions(stored_alerts).drop("revision")
        next_revision = stored_alerts.selectExpr(
            "coalesce(max(revision), 0) + 1"
        ).scalar()
        with cached(episodes.altitude_readings(batch_df)) as new_readings:
            append_and_compact(
                readings_table, new_readings.selectExpr("*", BUCKET_EXPR), batch
            )
            with cached(
                _get_replay_starts(new_readings, current_alerts)
            ) as replay_starts:
                if (
                    history := _read_history(readings_table, replay_starts)
                ) is not None:
                    updated_alerts = _recompute_alerts(
                        current_alerts, replay_starts, history
                    )
                    alerts_table.append(
                        updated_alerts.withColumn("revision", next_revision), batch
                    )

    def read_result() -> DataFrame:
        return _get_latest_revisions(alerts_table.read()).drop(
            "last_low_at", "revision"
        )

    query = start(
        positions, warehouse.checkpoint("low_altitude_alerts"), process_batch, every
    )
    return LiveResult(query, read_result)


def _deduplicate_warnings(warnings: DataFrame) -> DataFrame:
    return warnings.groupBy("station_id", "other_id", "station_at").agg(
        F.min("distance_km").alias("distance_km")
    )


def _union_adjacent_reports(new_reports: DataFrame, reports_table: Table) -> DataFrame:
    """Union new reports, flagged ``is_new``, with stored ones from the same or adjacent seconds."""
    bucket = time_bucket_start("timestamp", ENCOUNTER_TIME)
    adjacent_buckets = F.array(bucket - ENCOUNTER_TIME, bucket, bucket + ENCOUNTER_TIME)
    target_buckets = new_reports.select(
        F.explode(adjacent_buckets).alias("wanted")
    ).distinct()
    bucket_bounds = F.array("wanted", F.col("wanted") + ENCOUNTER_TIME)
    stored_reports = reports_table.read_around(
        target_buckets.select(F.explode(bucket_bounds).alias("timestamp"))
    )
    adjacent_reports = stored_reports.join(
        target_buckets, bucket == F.col("wanted"), "left_semi"
    ).distinct()
    return new_reports.selectExpr("*", "true AS is_new").union(
        adjacent_reports.selectExpr(*new_reports.columns, "false")
    )


def live_station_proximity(
    warehouse: Warehouse,
    positions: DataFrame,
    catalog: DataFrame,
    every: Interval = None,
) -> LiveResult:
    """Emit a warning whenever another object is reported near a station listed in the catalog."""
    stations = catalog.filter("object_type = 'stations'")
    stations = stations.selectExpr(
        "norad_cat_id AS norad_id", "true AS is_station"
    ).distinct()
    stations = materialize(stations, "stations")
    reports_table = warehouse.table(
        "live/located_reports", REPORT_FIELDS, daily_by="timestamp"
    )
    warnings_table = warehouse.table(
        "live/station_warnings", WARNING_FIELDS, daily_by="station_at"
    )

    def build_candidates(new_reports: DataFrame) -> DataFrame:
        return KeySalter(new_reports, "norad_id").join(
            _union_adjacent_reports(new_reports, reports_table), stations, how="left"
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduped = located(batch_df).select(*REPORT_FIELDS).distinct()
        with cached(deduped) as new_reports, cached(
            build_candidates(new_reports)
        ) as candidates:
            pairs = find_encounters(
                candidates,
                STATION_WARNING_KM,
                "a.is_station AND (a.is_new OR b.is_new)",
            )
            encounters = pairs.select(
                "a.norad_id", "b.norad_id", "a.timestamp", "distance_km"
            )
            append_and_compact(
                warnings_table,
                _deduplicate_warnings(encounters.toDF(*WARNING_FIELDS)),
                batch,
                _deduplicate_warnings,
            )
            append_and_compact(reports_table, new_reports, batch)

    query = start(
        positions, warehouse.checkpoint("station_proximity"), process_batch, every
    )
    return LiveResult(query, lambda: _deduplicate_warnings(warnings_table.read()))
