"""DuckDB reference SQL for the ``tracks`` queries that do not require orbit propagation."""

from nadirkit.plans.common_sql import (
    CURRENT_ORBITS,
    DISTANCE,
    HAS_VALID_POSITION,
    SIMULTANEOUS,
    START,
    connected_components_cte,
    seconds,
    sphere_points,
)

_DEDUPLICATED_POSITIONS = f"""(
    SELECT * FROM satellite_positions WHERE {HAS_VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY norad_id, timestamp
                               ORDER BY latitude, longitude, altitude_km) = 1)"""

_FIXES = sphere_points(_DEDUPLICATED_POSITIONS)

# Pair each position fix (``b``) with the object's previous fix (``a``).
_STEPS = f"""(
    SELECT *, {seconds("a.timestamp", "b.timestamp")} AS elapsed
    FROM (SELECT norad_id, lag(fix) OVER (PARTITION BY norad_id ORDER BY timestamp) AS a, fix AS b
          FROM {_FIXES} fix))"""


def _wrap_longitude(degrees: str) -> str:
    return f"(fmod({degrees} + 180, 360) - 180)"


_LONGITUDE = _wrap_longitude(
    f"a.longitude + share * {_wrap_longitude('b.longitude - a.longitude')}"
)

TRACKING_GAPS = f"""
    SELECT *, {seconds("gap_start", "gap_end")} AS gap_seconds,
           floor(gap_seconds / 10)::BIGINT - 1 AS missed_ticks
    FROM (SELECT norad_id, lag(timestamp) OVER (PARTITION BY norad_id ORDER BY timestamp)
                     AS gap_start,
                 timestamp AS gap_end
          FROM satellite_positions WHERE norad_id IS NOT NULL)
    WHERE gap_seconds > 30"""

JUMPS = f"""
    SELECT norad_id, a.timestamp AS from_at, b.timestamp AS to_at, {DISTANCE} AS distance_km,
           distance_km / elapsed AS speed_km_s
    FROM {_STEPS} WHERE elapsed <= 60 AND speed_km_s > 12"""

EQUATOR_CROSSINGS = f"""
    SELECT norad_id, a.timestamp AS before_at, if(a.latitude < 0, 'north', 'south') AS direction,
           share * elapsed AS seconds_after, {_LONGITUDE} AS longitude,
           a.altitude_km + share * (b.altitude_km - a.altitude_km) AS altitude_km
    FROM (SELECT *, a.latitude / (a.latitude - b.latitude) AS share FROM {_STEPS})
    WHERE elapsed <= 60
      AND (a.latitude < 0 AND b.latitude >= 0 OR a.latitude >= 0 AND b.latitude < 0)"""

RESAMPLED_TRACKS = f"""
    SELECT norad_id, timestamp, latitude, {_wrap_longitude("longitude")} AS longitude, altitude_km
    FROM {_FIXES} WHERE timestamp = date_trunc('minute', timestamp)
    UNION ALL
    SELECT norad_id, mark, a.latitude + share * (b.latitude - a.latitude), {_LONGITUDE},
           a.altitude_km + share * (b.altitude_km - a.altitude_km)
    FROM (SELECT *, date_trunc('minute', a.timestamp) + INTERVAL 1 MINUTE AS mark,
                 {seconds("a.timestamp", "mark")} / elapsed AS share
          FROM {_STEPS})
    WHERE elapsed <= 60 AND mark < b.timestamp"""

TRACK_SEGMENTS = f"""
    WITH marked AS (
        SELECT *, (elapsed <= 60 AND abs(b.longitude - a.longitude) <= 180) IS NOT TRUE AS starts,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS haversine
        FROM {_STEPS})
    SELECT norad_id, segment_no, min(b.timestamp) AS start_at, max(b.timestamp) AS end_at,
           count(*) AS n_points,
           sum(if(starts, 0, 2 * 6371 * asin(sqrt(least(haversine, 1))))) AS ground_km
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY norad_id ORDER BY b.timestamp))::INT
                        AS segment_no
          FROM marked)
    GROUP BY norad_id, segment_no"""

_ENCOUNTERS = f"""(
    SELECT a.norad_id AS id_a, b.norad_id AS id_b, a.timestamp, {DISTANCE} AS km
    FROM (SELECT *, epoch_us(timestamp) // 1000000 + unnest([-1, 0, 1]) AS near FROM {_FIXES}) a
    JOIN {_FIXES} b ON near = epoch_us(b.timestamp) // 1000000
    WHERE {SIMULTANEOUS} AND km < 10 AND id_a <> id_b)"""

CLOSE_APPROACHES = f"""
    SELECT id_a, id_b, count(*) AS n_encounters, min(timestamp) AS first_at,
           max(timestamp) AS last_at, min(km) AS min_distance_km
    FROM {_ENCOUNTERS} WHERE id_a < id_b GROUP BY ALL"""

PROXIMITY_GROUPS = f"""
    {connected_components_cte("SELECT a AS id FROM links",
                f"SELECT DISTINCT id_a AS a, id_b AS b FROM {_ENCOUNTERS}")}
    SELECT id AS norad_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
    FROM components"""

_NAMED = """(SELECT DISTINCT norad_id AS id, name FROM satellite_positions
             WHERE norad_id IS NOT NULL AND name <> '')"""

IDENTITY_COMPONENTS = f"""
    {connected_components_cte("SELECT DISTINCT norad_id AS id FROM satellite_positions WHERE id IS NOT NULL",
                f"SELECT p.id AS a, q.id AS b FROM {_NAMED} p JOIN {_NAMED} q USING (name)")}
    SELECT DISTINCT id AS norad_id, root AS component_id,
           count(DISTINCT id) OVER (PARTITION BY root) AS n_ids,
           count(DISTINCT name) OVER (PARTITION BY root) AS n_names
    FROM components LEFT JOIN {_NAMED} USING (id)"""

_PLANES = f"""(
    SELECT norad_cat_id AS id, axis, radians(inclination) AS tilt,
           radians(ra_of_asc_node - 540 * 0.001082616 * mean_motion * cos(tilt)
                   * pow(6378.135 / (axis * (1 - eccentricity * eccentricity)), 2)
                   * {seconds("epoch_at", START)} / 86400) AS node
    FROM {CURRENT_ORBITS})"""

_PLANE_LINKS = f"""
    SELECT p.id AS a, q.id AS b
    FROM {_PLANES} p JOIN {_PLANES} q ON q.axis > p.axis - 10 AND q.axis < p.axis + 10
    WHERE cos(p.tilt) * cos(q.tilt) + sin(p.tilt) * sin(q.tilt) * cos(p.node - q.node)
          > cos(radians(0.5))"""

ORBIT_PLANE_GROUPS = f"""
    {connected_components_cte(f"SELECT id FROM {_PLANES}", _PLANE_LINKS)}
    SELECT id AS norad_cat_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
    FROM components"""
