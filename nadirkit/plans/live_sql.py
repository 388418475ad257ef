"""DuckDB reference SQL for the ``live`` queries that have no batch equivalent."""

from nadirkit.plans.common_sql import (
    DISTANCE,
    HAS_VALID_POSITION,
    RECEIVED_POSITIONS,
    SIMULTANEOUS,
    newest,
    seconds,
    sphere_points,
)
from nadirkit.plans.dashboard_sql import build_headline_sql

_REPORTS = (
    "(FROM satellite_positions WHERE norad_id IS NOT NULL AND timestamp IS NOT NULL)"
)

MESSAGE_HEADLINE = build_headline_sql(RECEIVED_POSITIONS)

SILENT_OBJECTS = f"""
    SELECT *, {seconds("last_seen", "max(last_seen) OVER ()")} AS silent_seconds
    FROM (SELECT norad_id, max(timestamp) AS last_seen FROM {_REPORTS} GROUP BY ALL)
    QUALIFY silent_seconds > 600"""

SLIDING_ACTIVITY = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(back) AS window_start,
           count(*) AS n_positions, count(DISTINCT norad_id) AS n_objects,
           avg(altitude_km) AS avg_altitude_km
    FROM (SELECT *, unnest([0, 5]) AS back FROM {RECEIVED_POSITIONS}) GROUP BY ALL"""

TYPE_ACTIVITY = f"""
    SELECT date_trunc('hour', timestamp) AS hour_start, norad_cat_id IS NOT NULL AS in_catalog,
           object_type, count(*) AS n_positions, avg(altitude_km) AS avg_altitude_km
    FROM {RECEIVED_POSITIONS} LEFT JOIN {newest("raw_satellites")} ON norad_id = norad_cat_id
    GROUP BY ALL"""

TRACKING_SESSIONS = f"""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY norad_id ORDER BY timestamp)
                              + INTERVAL 60 SECOND AS starts
        FROM {_REPORTS})
    SELECT norad_id, min(timestamp) AS start_at, max(timestamp) AS end_at, count(*) AS n_positions,
           min(altitude_km) AS min_altitude_km, max(altitude_km) AS max_altitude_km
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY norad_id ORDER BY timestamp) AS run
          FROM marked)
    GROUP BY norad_id, run"""

LOW_ALTITUDE_ALERTS = f"""
    WITH readings AS (
        SELECT norad_id, timestamp, min(altitude_km) AS km FROM {_REPORTS}
        WHERE altitude_km > 0 GROUP BY ALL)
    SELECT low.norad_id, min(low.timestamp) AS opened_at, high.timestamp AS closed_at,
           min(low.km) AS min_altitude_km
    FROM (FROM readings WHERE km < 200) low ASOF LEFT JOIN (FROM readings WHERE km >= 220) high
        ON low.norad_id = high.norad_id AND low.timestamp < high.timestamp
    GROUP BY ALL"""

STATION_WARNINGS = f"""
    WITH points AS MATERIALIZED (FROM {sphere_points(RECEIVED_POSITIONS)} WHERE {HAS_VALID_POSITION})
    SELECT a.norad_id AS station_id, b.norad_id AS other_id, a.timestamp AS station_at,
           min({DISTANCE}) AS distance_km
    FROM (FROM points WHERE norad_id IN (SELECT norad_cat_id FROM raw_satellites
                                         WHERE object_type = 'stations')) a
    JOIN points b ON {SIMULTANEOUS}
    WHERE a.norad_id <> b.norad_id AND {DISTANCE} < 50 GROUP BY ALL"""
