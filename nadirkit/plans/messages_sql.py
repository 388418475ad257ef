"""DuckDB reference SQL for the ``messages`` queries that do not need orbit propagation."""

from nadirkit.plans.common_sql import (
    DECODED_MESSAGES,
    POSITION_COLUMNS,
    RECEIVED_POSITIONS,
    START,
    iso_text,
    seconds,
)
from nadirkit.plans.dashboard_sql import build_rollup_sql

TIMESTAMP_TEXTS = f"""
    SELECT norad_id, timestamp, {iso_text("timestamp")} AS timestamp_text
    FROM satellite_positions"""

ACCEPTED_MESSAGES = f"""
    SELECT {POSITION_COLUMNS}, message_id FROM {DECODED_MESSAGES} WHERE reason IS NULL"""

REJECTED_MESSAGES = f"""
    SELECT message_id, received_at, reason FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL"""

INGEST_LAG = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
           count(reason) AS n_rejected, count(*) FILTER (lag_s > 60) AS n_late,
           count(*) FILTER (lag_s < 0) AS n_early,
           list(lag_s ORDER BY lag_s NULLS LAST)[(count(lag_s) + 1) // 2] AS median_lag_s,
           list(lag_s ORDER BY lag_s NULLS LAST)[(count(lag_s) * 99 + 99) // 100] AS p99_lag_s,
           max(lag_s) AS max_lag_s
    FROM (SELECT *, if(reason IS NULL, {seconds("timestamp", "received_at")}, NULL) AS lag_s
          FROM {DECODED_MESSAGES})
    GROUP BY hour_start"""

INGESTED_POSITIONS = f"SELECT * FROM {RECEIVED_POSITIONS}"

ROLLUP_AFTER_INGEST = build_rollup_sql(
    f"(FROM satellite_positions UNION ALL FROM {RECEIVED_POSITIONS})"
)

POSITIONS_SINCE_SUBSCRIPTION = f"""
    SELECT {POSITION_COLUMNS} FROM {DECODED_MESSAGES}
    WHERE reason IS NULL AND received_at >= {START} + INTERVAL 1 HOUR"""

DISTINCT_TIMELY_POSITIONS = f"""
    SELECT DISTINCT {POSITION_COLUMNS} FROM {DECODED_MESSAGES}
    WHERE reason IS NULL AND received_at <= timestamp + INTERVAL 1 HOUR"""

GROUP_LAG = f"""
    WITH messages AS (
        SELECT *, 1 + (received_at >= {START} + INTERVAL 2 HOUR)::INTEGER
                    + (received_at >= {START} + INTERVAL 4 HOUR)::INTEGER AS delivery
        FROM {DECODED_MESSAGES}),
    progress(phase, group_name, reached) AS (
        VALUES (1, 'live', 1), (2, 'live', 2), (3, 'live', 3),
               (1, 'archive', 1), (2, 'archive', 1), (3, 'archive', 3))
    SELECT phase, group_name,
           count(*) FILTER (delivery <= reached AND reason IS NULL) AS n_stored,
           count(reason) FILTER (delivery <= reached) AS n_skipped,
           count(*) FILTER (delivery > reached) AS n_unread,
           min(received_at) FILTER (delivery > reached) AS oldest_unread_at
    FROM progress LEFT JOIN messages ON delivery <= phase GROUP BY ALL"""
