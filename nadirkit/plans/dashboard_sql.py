"""DuckDB reference SQL for the ``dashboard`` queries."""

from nadirkit.plans.common_sql import START

LATITUDE_BIN = "least(floor((latitude + 90) / 6), 29)::INT"
UPDATE_LABEL = "coalesce(strftime(max(timestamp), '%Y-%m-%d %H:%M:%S'), 'N/A')"


def _round_to_tenths(expr: str) -> str:
    return f"round(({expr})::DECIMAL(24, 6), 1)::DOUBLE"


def _rounded_mean(column: str) -> str:
    scaled_sum = f"sum(({column} * 1e6)::HUGEINT)"
    abs_mean_twentieths = f"abs({scaled_sum}) // (count({column}) * 50000)"
    return f"(sign({scaled_sum}) * (({abs_mean_twentieths} + 1) // 2))::DOUBLE / 10"


def build_headline_sql(source: str) -> str:
    """Build a query for the headline KPIs over the positions in ``source``."""
    return f"""
        SELECT count(DISTINCT name) AS total_sats, count(*) AS total_pos,
               {_rounded_mean("altitude_km")} AS avg_alt, max(timestamp) AS last_update,
               {UPDATE_LABEL} AS last_update_label
        FROM {source}"""


def build_rollup_sql(source: str) -> str:
    """Build a query for altitude statistics per object name and NORAD ID in ``source``."""
    return f"""
        SELECT name, norad_id, avg(altitude_km) AS avg_altitude_km,
               min(altitude_km) AS min_altitude_km, max(altitude_km) AS max_altitude_km,
               count(*) AS total_records, max(timestamp) AS last_seen
        FROM {source} GROUP BY ALL"""


HEADLINE = build_headline_sql("satellite_positions")
OBJECT_COUNT = f"SELECT total_sats FROM ({HEADLINE})"
POSITION_COUNT = f"SELECT total_pos FROM ({HEADLINE})"
MEAN_ALTITUDE = f"SELECT avg_alt FROM ({HEADLINE})"
LAST_UPDATE = f"SELECT last_update FROM ({HEADLINE})"

POSITION_ROLLUP = build_rollup_sql("satellite_positions")

UPDATE_LABELS = f"""
    SELECT name, {UPDATE_LABEL} AS last_update_label FROM satellite_positions GROUP BY name"""

ROUNDED_POSITIONS = f"""
    SELECT name, norad_id, {_round_to_tenths("latitude")} AS latitude, {_round_to_tenths("longitude")} AS longitude,
           {_round_to_tenths("altitude_km")} AS altitude_km, timestamp
    FROM satellite_positions"""

LATEST_POSITIONS = """
    SELECT * EXCLUDE (norad_id) FROM satellite_positions WHERE name IS NOT NULL
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY name)"""

DISPLAY_TRACKS = f"""
    SELECT name, k::INT AS k, fmod(longitude + 1.5 * degrees(t), 360) - 180 AS longitude,
           (abs(latitude) + 10) * sin(t + radians(latitude)) AS latitude
    FROM (SELECT *, -pi() + 2 * pi() * k / 59 AS t
          FROM (SELECT *, unnest(range(60)) AS k FROM ({LATEST_POSITIONS})))"""

LATITUDES = "SELECT name, latitude FROM satellite_positions"

LATITUDE_SERIES = """
    SELECT name,
           row_number() OVER (PARTITION BY name ORDER BY timestamp NULLS LAST, latitude NULLS LAST)
               AS seq,
           latitude, timestamp
    FROM satellite_positions"""

LATITUDE_HISTOGRAM = f"""
    SELECT name, bin, bin * 6e0 - 90 AS bin_lo, bin * 6e0 - 84 AS bin_hi, count(*) AS n
    FROM (SELECT name, {LATITUDE_BIN} AS bin FROM satellite_positions WHERE abs(latitude) <= 90)
    GROUP BY name, bin"""

OBJECT_STATS = f"""
    SELECT name, {_rounded_mean("altitude_km")} AS avg_altitude_km,
           {_round_to_tenths("min(altitude_km)")} AS min_altitude_km,
           {_round_to_tenths("max(altitude_km)")} AS max_altitude_km,
           {_rounded_mean("latitude")} AS avg_latitude, count(*) AS n_positions
    FROM satellite_positions GROUP BY name"""

RANKED_OBJECT_STATS = f"""
    SELECT *, rank() OVER (ORDER BY avg_altitude_km DESC NULLS LAST) AS altitude_rank
    FROM ({OBJECT_STATS})"""

PANEL_SIZES = f"""
    SELECT * EXCLUDE (last_update_label),
           (SELECT count(*) FROM ({LATEST_POSITIONS})) AS n_latest,
           (SELECT count(*) FROM ({DISPLAY_TRACKS})) AS n_track_points,
           total_pos AS n_series,
           (SELECT count(*) FROM ({LATITUDE_HISTOGRAM})) AS n_histogram_cells,
           (SELECT count(*) FROM ({OBJECT_STATS})) AS n_stats,
           (SELECT count(*) FROM (SELECT DISTINCT object_type FROM raw_satellites)) AS n_types
    FROM ({HEADLINE})"""

DOWNSAMPLED_LATITUDES = """
    SELECT name, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start,
           first(latitude ORDER BY timestamp, latitude) AS first_latitude,
           last(latitude ORDER BY timestamp, latitude) AS last_latitude,
           min(latitude) AS min_latitude, max(latitude) AS max_latitude, count(*) AS n_points
    FROM satellite_positions WHERE latitude IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""

DENSITY_GRID = f"""
    SELECT lat_lo, lon_lo, count(*) AS n_positions, count(DISTINCT norad_id) AS n_objects,
           count(*) * 1e6 / (6371 * 6371 * radians(6)
                             * (sin(radians(lat_lo + 6)) - sin(radians(lat_lo)))) AS per_million_km2
    FROM (SELECT norad_id, {LATITUDE_BIN} * 6 - 90 AS lat_lo,
                 if(longitude = 180, 0, floor((longitude + 180) / 6))::INT * 6 - 180 AS lon_lo
          FROM satellite_positions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    GROUP BY lat_lo, lon_lo"""

REPLAY_FRAMES = f"""
    SELECT frame_at, name, latitude, longitude, altitude_km, timestamp
    FROM (SELECT {START} - to_hours(k) AS frame_at FROM range(24) AS hours(k))
    JOIN satellite_positions ON timestamp <= frame_at
    WHERE name IS NOT NULL
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY frame_at, name)"""

LOWEST_OBJECTS = """
    SELECT event_date, norad_id,
           (rank() OVER (PARTITION BY event_date ORDER BY min_altitude_km))::INT AS altitude_rank,
           min_altitude_km, lowest_at
    FROM (SELECT timestamp::DATE AS event_date, norad_id, min(altitude_km) AS min_altitude_km,
                 first(timestamp ORDER BY altitude_km, timestamp) AS lowest_at
          FROM satellite_positions
          WHERE norad_id IS NOT NULL AND timestamp IS NOT NULL AND altitude_km > 0 GROUP BY ALL)
    QUALIFY altitude_rank <= 10"""
