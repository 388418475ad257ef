"""DuckDB reference SQL for the queries in ``catalog``."""

from nadirkit.plans.common_sql import (
    AXIS_KM,
    CATALOG_COLUMNS,
    CURRENT_ORBITS,
    DECODED_RECORDS,
    HAS_VALID_ELEMENTS,
    START,
    instant,
    newest,
    seconds,
)
from nadirkit.schemas import ELEMENTS

TYPED_RECORDS = (
    f"SELECT * EXCLUDE (well_formed) FROM {DECODED_RECORDS} WHERE well_formed"
)

STAMPED_RECORDS = f"""
    SELECT * EXCLUDE (record_id, load_id, loaded_at), loaded_at AS fetched_at
    FROM ({TYPED_RECORDS}) JOIN catalog_loads USING (load_id)"""

LOAD_REPORT = f"""
    WITH checked AS (
        SELECT load_id, loaded_at, count(record_id) AS n_records,
               count(*) FILTER (NOT well_formed) AS n_malformed
        FROM catalog_loads LEFT JOIN {DECODED_RECORDS} USING (load_id) GROUP BY ALL)
    SELECT *, CASE WHEN n_malformed > 0 THEN 'refused'
                   WHEN EXISTS (FROM checked later
                                WHERE later.n_malformed = 0
                                  AND later.loaded_at::DATE = this.loaded_at::DATE
                                  AND (later.loaded_at, later.load_id)
                                      > (this.loaded_at, this.load_id)) THEN 'superseded'
                   ELSE 'loaded' END AS status
    FROM checked this"""

CATALOG_AFTER_LOADS = f"""
    WITH loaded AS (
        SELECT load_id, loaded_at AS fetched_at FROM ({LOAD_REPORT}) WHERE status = 'loaded')
    SELECT * FROM raw_satellites WHERE fetched_at::DATE NOT IN (SELECT fetched_at::DATE FROM loaded)
    UNION ALL SELECT {CATALOG_COLUMNS} FROM ({TYPED_RECORDS}) JOIN loaded USING (load_id)"""

CURRENT_CATALOG = f"""
    WITH every_row AS (SELECT * FROM raw_satellites UNION ALL {STAMPED_RECORDS})
    SELECT * FROM {newest("every_row")}"""

SNAPSHOT_OF_DAY = (
    "SELECT * FROM raw_satellites WHERE fetched_at::DATE = DATE '2025-03-09'"
)

LOAD_DATES = "SELECT norad_cat_id, fetched_at, fetched_at::DATE AS fetch_date FROM raw_satellites"

PARSED_EPOCHS = (
    f"SELECT norad_cat_id, epoch, {instant('epoch')} AS epoch_at FROM raw_satellites"
)

CATALOG_ROLLUP = """
    SELECT object_type, count(*) AS total_objects, avg(inclination) AS avg_inclination,
           avg(mean_motion) AS avg_mean_motion, fetched_at::DATE AS fetch_date
    FROM raw_satellites GROUP BY ALL"""

TYPE_COUNTS = "SELECT object_type, count(*) AS total FROM raw_satellites GROUP BY ALL"

TYPE_SHARES = f"SELECT *, total / sum(total) OVER () AS share FROM ({TYPE_COUNTS})"

_DAILY_ROWS = f"""(
    SELECT *, fetched_at::DATE AS day FROM {newest("raw_satellites", "fetched_at::DATE")})"""

DAILY_CHANGES = f"""
    WITH steps AS (
        SELECT day AS fetch_date, lag(day) OVER (ORDER BY day) AS previous_date
        FROM (SELECT DISTINCT fetched_at::DATE AS day FROM raw_satellites)
        QUALIFY previous_date IS NOT NULL),
    a AS (SELECT * FROM steps JOIN {_DAILY_ROWS} ON day = previous_date),
    b AS (SELECT * FROM steps JOIN {_DAILY_ROWS} ON day = fetch_date)
    SELECT fetch_date, norad_cat_id, previous_date,
           CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           if(change = 'changed', a.object_name IS DISTINCT FROM b.object_name, NULL)
               AS name_changed,
           if(change = 'changed', a.object_type IS DISTINCT FROM b.object_type, NULL)
               AS type_changed,
           if(change = 'changed',
              {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in ("epoch", *ELEMENTS))}, NULL)
               AS elements_changed
    FROM a FULL JOIN b USING (fetch_date, previous_date, norad_cat_id)
    WHERE change <> 'changed' OR name_changed OR type_changed OR elements_changed"""

IDENTITY_HISTORY = f"""
    SELECT norad_cat_id, min(day) AS valid_from,
           lead(min(day)) OVER (PARTITION BY norad_cat_id ORDER BY min(day)) AS valid_to,
           object_name, object_type, count(*) AS n_snapshots
    FROM (SELECT *, row_number() OVER (PARTITION BY norad_cat_id ORDER BY day)
                    - row_number() OVER (PARTITION BY norad_cat_id, object_name, object_type
                                         ORDER BY day) AS run
          FROM {_DAILY_ROWS})
    GROUP BY norad_cat_id, object_name, object_type, run"""

CATALOG_QUALITY = f"""
    SELECT fetched_at::DATE AS fetch_date, count(*) AS n_rows,
           count(DISTINCT norad_cat_id) AS n_objects,
           count(*) FILTER (norad_cat_id IS NULL) AS n_null_id,
           count(DISTINCT norad_cat_id) FILTER (copies > 1) AS n_repeated_ids,
           count(*) FILTER (NOT {HAS_VALID_ELEMENTS}) AS n_unsound,
           count(*) FILTER ({instant("epoch")} < fetched_at - INTERVAL 72 HOUR) AS n_stale,
           count(*) FILTER ((object_type IN ('stations', 'active', 'debris')) IS NOT TRUE)
               AS n_unknown_type
    FROM (SELECT *, count(*) OVER (PARTITION BY fetched_at::DATE, norad_cat_id) AS copies
          FROM raw_satellites)
    GROUP BY ALL"""

ORBIT_GEOMETRY = f"""
    SELECT norad_cat_id, object_name, object_type, 1440 / mean_motion AS period_min,
           axis AS semi_major_km, axis * (1 - eccentricity) - 6378.135 AS perigee_km,
           axis * (1 + eccentricity) - 6378.135 AS apogee_km,
           {seconds("epoch_at", START)} / 86400 AS epoch_age_days
    FROM {CURRENT_ORBITS}"""

SHELL_COUNTS = f"""
    SELECT shell_km::INT AS shell_km, object_type, count(*) AS n_crossing,
           count(*) FILTER (semi_major_km - 6378.135 >= shell_km
                            AND semi_major_km - 6378.135 < shell_km + 50) AS n_resident
    FROM range(0, 2000, 50) AS shells(shell_km)
    JOIN ({ORBIT_GEOMETRY}) ON apogee_km >= shell_km AND perigee_km < shell_km + 50
    GROUP BY ALL"""

_ELEMENT_HISTORY = f"""(
    SELECT * REPLACE ({instant("epoch")} AS epoch), {AXIS_KM} AS axis
    FROM {newest(f"(FROM raw_satellites WHERE {HAS_VALID_ELEMENTS})", instant("epoch"))})"""

MEAN_MOTION_STEPS = f"""
    SELECT norad_cat_id, epoch,
           lag(mean_motion) OVER (PARTITION BY norad_cat_id ORDER BY epoch) AS previous_mean_motion,
           mean_motion AS actual_mean_motion
    FROM {_ELEMENT_HISTORY} QUALIFY previous_mean_motion IS NOT NULL"""

ORBIT_RAISES = f"""
    SELECT norad_cat_id, epoch, lag(epoch) OVER w AS previous_epoch, object_name,
           axis - lag(axis) OVER w AS rise_km
    FROM {_ELEMENT_HISTORY} WINDOW w AS (PARTITION BY norad_cat_id ORDER BY epoch)
    QUALIFY rise_km > 0.5"""

DECAY_TRENDS = f"""
    SELECT norad_cat_id, count(*) AS n_epochs, max(epoch) AS last_epoch,
           regr_slope(axis - 6378.135, day) AS slope_km_per_day,
           regr_intercept(axis - 6378.135, day) AS fitted_altitude_km
    FROM (SELECT *, {seconds("max(epoch) OVER (PARTITION BY norad_cat_id)", "epoch")} / 86400 AS day
          FROM {_ELEMENT_HISTORY})
    GROUP BY norad_cat_id HAVING count(*) >= 3"""

TRACKING_COVERAGE = """
    WITH seen AS (
        SELECT timestamp::DATE AS event_date, norad_id, count(*) AS n, max(timestamp) AS last_seen
        FROM satellite_positions WHERE timestamp IS NOT NULL GROUP BY ALL),
    listed AS (
        SELECT DISTINCT fetched_at::DATE AS event_date, norad_cat_id AS norad_id, true AS in_load
        FROM raw_satellites)
    SELECT event_date, norad_id,
           CASE WHEN n IS NULL THEN 'silent' WHEN in_load THEN 'tracked'
                ELSE 'uncatalogued' END AS status,
           coalesce(n, 0) AS n_positions, last_seen
    FROM seen FULL JOIN listed USING (event_date, norad_id)
    WHERE norad_id IS NOT NULL AND event_date IN (SELECT event_date FROM seen)"""

POSITIONS_WITH_CATALOG = f"""
    SELECT p.*, object_name, object_type, inclination, fetched_at
    FROM satellite_positions p ASOF LEFT JOIN {newest("raw_satellites", "fetched_at")}
        ON norad_id = norad_cat_id AND timestamp >= fetched_at"""
