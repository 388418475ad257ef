"""DuckDB reference SQL for the ``upkeep`` queries."""

from nadirkit.plans.catalog_sql import CATALOG_AFTER_LOADS
from nadirkit.plans.common_sql import (
    CUTOFF,
    LOG_ENTRIES,
    POSITION_COLUMNS,
    RECEIVED_POSITIONS,
)

ALL_POSITIONS = "SELECT * FROM satellite_positions"

DISTINCT_POSITIONS = "SELECT DISTINCT * FROM satellite_positions"

RETAINED_POSITIONS = f"SELECT * FROM satellite_positions WHERE timestamp > {CUTOFF}"

TABLE_SIZES = """
    FROM (VALUES ('satellite_positions', (SELECT count(*) FROM satellite_positions)),
                 ('raw_satellites', (SELECT count(*) FROM raw_satellites))) t(table_name, n_rows)"""

RETENTION_AUDIT = f"""
    SELECT {CUTOFF} AS cutoff, count(*) AS n_before,
           count(*) FILTER (timestamp <= {CUTOFF}) AS n_removed,
           count(*) FILTER (timestamp > {CUTOFF}) AS n_kept,
           count(*) - count(timestamp) AS n_undated
    FROM satellite_positions"""

POSITION_QUALITY = f"""
    SELECT timestamp::DATE AS event_date, count(*) AS n_rows,
           count(*) - count(DISTINCT ({POSITION_COLUMNS})) AS n_repeats,
           count(*) FILTER (name IS NULL OR norad_id IS NULL) AS n_null_identity,
           count(*) FILTER (latitude + longitude + altitude_km IS NULL) AS n_null_coordinate,
           count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180 OR altitude_km <= 0)
               AS n_out_of_range,
           count(DISTINCT (norad_id, timestamp)) FILTER (variants > 1) AS n_conflicts
    FROM satellite_positions
    LEFT JOIN (SELECT norad_id, timestamp, count(*) AS variants
               FROM ({DISTINCT_POSITIONS}) GROUP BY ALL) USING (norad_id, timestamp)
    GROUP BY ALL"""

POSITIONS_ONLY_IN_LOGS = f"""
    SELECT {POSITION_COLUMNS}, log_id
    FROM {LOG_ENTRIES} ANTI JOIN satellite_positions USING (norad_id, timestamp)
    WHERE norad_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY norad_id, timestamp ORDER BY log_id, pos) = 1"""

HOURLY_ALTITUDES = f"""
    SELECT name, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_positions,
           avg(altitude_km) AS avg_altitude_km, min(altitude_km) AS min_altitude_km,
           max(altitude_km) AS max_altitude_km, max(timestamp) AS last_seen
    FROM (FROM satellite_positions UNION ALL FROM {RECEIVED_POSITIONS})
    WHERE timestamp IS NOT NULL GROUP BY ALL"""

VIEWS_BY_STAGE = f"""
    WITH stages(stage) AS (VALUES (0), (1), (2), (3)),
    catalog AS (
        SELECT false AS loaded, object_type, fetched_at::DATE AS day FROM raw_satellites
        UNION ALL SELECT true, object_type, fetched_at::DATE FROM ({CATALOG_AFTER_LOADS})),
    positions AS (
        SELECT 0 AS since, * FROM satellite_positions
        UNION ALL SELECT 2, * FROM {RECEIVED_POSITIONS})
    SELECT stage, 'analytics_satellites' AS view_name,
           count(DISTINCT (object_type, day)) FILTER (loaded IS NOT NULL) AS n_groups,
           count(loaded) AS n_rows, max(day) AS last_date
    FROM stages LEFT JOIN catalog ON loaded = (stage > 0) GROUP BY stage
    UNION ALL
    SELECT stage, 'analytics_positions',
           count(DISTINCT (name, norad_id)) FILTER (since IS NOT NULL),
           count(since), max(timestamp)::DATE
    FROM stages LEFT JOIN positions
        ON since <= stage AND (stage < 3 OR timestamp > TIMESTAMPTZ '2025-03-14 08:00:00+00')
    GROUP BY stage"""
