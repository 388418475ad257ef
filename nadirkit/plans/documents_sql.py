"""DuckDB reference SQL for the ``documents`` queries."""

from nadirkit.plans.common_sql import (
    AS_OF,
    CUTOFF,
    LOG_ENTRIES,
    PARSED_LOGS,
    field,
    select_json_fields,
    instant,
    iso_text,
    parse_object_array,
    strict_json,
)
from nadirkit.schemas import STAGED_OBJECT_JSON

_DOCUMENTS = f"""(
    SELECT document_id, body, {field("doc", "fetched_at", "STRING")} AS stamp,
           {parse_object_array("json_extract(doc, '$.satellites')")} AS items
    FROM (SELECT *, {strict_json("body")} AS doc FROM staging_documents))"""

_OBJECTS = f"""(
    SELECT document_id, stamp, pos::INT AS pos, {select_json_fields("item", STAGED_OBJECT_JSON)}
    FROM (SELECT document_id, stamp, unnest(range(len(items))) AS pos, unnest(items) AS item
          FROM {_DOCUMENTS}))"""

STAGED_CATALOG = f"""
    SELECT {iso_text("r.fetched_at")} AS fetched_at,
           (row_number() OVER (PARTITION BY r.fetched_at
                               ORDER BY norad_cat_id NULLS LAST, object_name NULLS LAST,
                                        object_type NULLS LAST) - 1)::INT AS pos,
           norad_cat_id, object_name, object_type
    FROM raw_satellites r"""

STAGED_OBJECTS = f"""
    SELECT document_id, {instant("stamp")} AS fetched_at, * EXCLUDE (document_id, stamp)
    FROM {_OBJECTS}"""

STAGING_STATUS = f"""
    SELECT document_id,
           CASE WHEN body IS NULL THEN 'missing' WHEN items IS NULL THEN 'unreadable'
                WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
           len(items) AS n_objects
    FROM {_DOCUMENTS}"""

STAGING_SUMMARIES = f"""
    WITH objects AS (SELECT * FROM {_OBJECTS} WHERE stamp IS NOT NULL),
    types AS (
        SELECT document_id, string_agg(kind || '=' || n, ';' ORDER BY kind) AS by_type
        FROM (SELECT document_id, coalesce(object_type, 'null') AS kind, count(*) AS n
              FROM objects GROUP BY ALL)
        GROUP BY ALL)
    SELECT document_id, stamp AS generated_at, count(*) AS total_objects, by_type,
           string_agg(coalesce(object_name, 'null'), '|' ORDER BY pos) AS object_names
    FROM objects JOIN types USING (document_id) GROUP BY ALL"""

RUN_CUTOFFS = f"""
    SELECT document_id, {instant("stamp")} AS run_at, run_at - INTERVAL 24 HOUR AS cutoff
    FROM {_DOCUMENTS}"""

LOGGED_POSITIONS = f"SELECT * FROM {LOG_ENTRIES}"

LOG_CLEANUP = f"""
    WITH cleaned AS (
        SELECT log_id, count(pos) AS n_before, count(*) FILTER (timestamp <= {CUTOFF}) AS n_removed,
               count(*) FILTER (timestamp > {CUTOFF}) AS n_kept,
               min(timestamp) FILTER (timestamp > {CUTOFF}) AS oldest_kept
        FROM (SELECT log_id FROM {PARSED_LOGS} WHERE entries IS NOT NULL)
        LEFT JOIN {LOG_ENTRIES} USING (log_id)
        GROUP BY log_id HAVING count(pos) = count(timestamp))
    SELECT log_id,
           CASE WHEN body IS NULL THEN 'missing' WHEN n_before IS NULL THEN 'failed'
                ELSE 'cleaned' END AS status,
           n_before, n_removed, n_kept, oldest_kept
    FROM position_logs LEFT JOIN cleaned USING (log_id)"""

REFRESH_RUN = f"""
    WITH logs AS ({LOG_CLEANUP}),
    staged AS (FROM raw_satellites QUALIFY fetched_at::DATE = max(fetched_at::DATE) OVER ())
    SELECT coalesce(object_type, 'null') AS object_type, count(*) AS type_count,
           {AS_OF} AS generated_at, (SELECT count(*) FROM staged) AS total_objects,
           (SELECT coalesce(sum(n_removed), 0)::BIGINT FROM logs) AS n_removed,
           (SELECT coalesce(sum(n_kept), 0)::BIGINT FROM logs) AS n_kept
    FROM staged GROUP BY 1"""

OUTPUT_DOCUMENTS = f"""
    WITH runs(as_of) AS (VALUES ({AS_OF}), ({AS_OF} + INTERVAL 2 HOUR)),
    staged AS (FROM raw_satellites QUALIFY fetched_at::DATE = max(fetched_at::DATE) OVER ()),
    entries AS (FROM runs JOIN {LOG_ENTRIES} ON timestamp > as_of - INTERVAL 24 HOUR)
    SELECT as_of, kind, NULL::BIGINT AS log_id, 'documents/' || kind AS path,
           (SELECT count(*) FROM staged) AS n_entries, as_of AS oldest_at
    FROM runs, (VALUES ('staging'), ('summary')) AS kinds(kind)
    UNION ALL
    SELECT as_of, 'log', log_id, 'logs/log-' || log_id || '.json',
           if(status = 'cleaned', count(timestamp), NULL),
           if(status = 'cleaned', min(timestamp), NULL)
    FROM runs JOIN ({LOG_CLEANUP}) ON status <> 'missing' LEFT JOIN entries USING (as_of, log_id)
    GROUP BY as_of, log_id, status"""
