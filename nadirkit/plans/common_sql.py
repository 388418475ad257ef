"""SQL fragments shared by the DuckDB reference queries.

The queries expect the input tables to be registered as views of the same name, and a UTC time zone.
They favour readability over scalability, using unbucketed per-key windows and all-pairs joins.
"""

from nadirkit.schemas import (
    CATALOG_FIELDS,
    ELEMENT_RECORD_JSON,
    ELEMENTS,
    LOG_ENTRY_JSON,
    MESSAGE_JSON,
    POSITION_FIELDS,
    Fields,
)

START = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2025-03-14 22:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2025-03-13 22:00:00+00'"

POSITION_COLUMNS = ", ".join(POSITION_FIELDS)
CATALOG_COLUMNS = ", ".join(CATALOG_FIELDS)


def instant(text: str) -> str:
    """Build SQL that parses an ISO 8601 string to a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMPTZ), NULL)"


def iso_text(timestamp: str) -> str:
    """Build SQL that formats a timestamp as the ISO 8601 string used in JSON output."""
    return f"(replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00')"


def seconds(start: str, end: str) -> str:
    """Build SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def strict_json(text: str) -> str:
    """Build SQL that parses text as strict JSON, or null if invalid.

    DuckDB's own cast would accept NaN, infinities and trailing commas.
    """
    strings_blanked = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_blanked}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"if({is_nonstandard}, NULL, try_cast({text} AS JSON))"


def field(document: str, key: str, data_type: str) -> str:
    """Build SQL that extracts a JSON field, or null if it does not match ``data_type``."""
    integer_types = "'BIGINT', 'UBIGINT'"
    allowed_types = {"STRING": "'VARCHAR'", "DOUBLE": f"{integer_types}, 'DOUBLE'"}.get(
        data_type, integer_types
    )
    value = f"try_cast(json_extract_string({document}, '$.{key}') AS {data_type})"
    return f"if(json_type({document}, '$.{key}') IN ({allowed_types}), {value}, NULL)"


def select_json_fields(document: str, schema: Fields) -> str:
    """Build a select list of typed JSON fields, parsing ``timestamp`` from ISO 8601."""
    values = {
        key: field(document, key, "BIGINT" if t == "INT" else t)
        for key, t in schema.items()
    }
    return ", ".join(
        f"{instant(value) if key == 'timestamp' else value} AS {key}"
        for key, value in values.items()
    )


def has_missing_key(document: str, schema: Fields) -> str:
    """Build a predicate that is true if a JSON object is missing any key in ``schema``."""
    return " OR ".join(f"json_type({document}, '$.{key}') IS NULL" for key in schema)


def has_wrong_type(document: str, schema: Fields) -> str:
    """Build a predicate that is true if any non-null field does not match its ``schema`` type."""
    return " OR ".join(
        f"(json_type({document}, '$.{key}') <> 'NULL' AND {field(document, key, data_type)} IS NULL)"
        for key, data_type in schema.items()
    )


def parse_object_array(array: str) -> str:
    """Build SQL that converts a JSON array of objects to a list, or null for any other input."""
    items = f"json_extract({array}, '$[*]')"
    non_objects = (
        f"list_filter(json_type({array}, '$[*]'), lambda kind: kind <> 'OBJECT')"
    )
    return f"if(json_type({array}) = 'ARRAY' AND len({non_objects}) = 0, {items}, NULL)"


def newest(source: str, *partition_keys: str) -> str:
    """Build a subquery for the most recently fetched catalog row per ID and ``partition_keys``.

    Ties are broken by the remaining columns in descending order.
    """
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("fetched_at", *CATALOG_FIELDS)
    )
    return f"""(
        SELECT * FROM {source} WHERE norad_cat_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {", ".join(["norad_cat_id", *partition_keys])}
                                   ORDER BY {order_by}) = 1)"""


def connected_components_cte(nodes: str, edges: str) -> str:
    """Build a recursive CTE mapping each ``id`` to the minimum ID reachable via edges ``a, b``."""
    return f"""
        WITH RECURSIVE links AS MATERIALIZED ({edges}),
        reach(id, other) AS (
            SELECT id, id FROM ({nodes})
            UNION SELECT id, b FROM reach JOIN links ON other = a),
        components AS (SELECT id, min(other) AS root FROM reach GROUP BY id)"""


def sphere_points(source: str) -> str:
    """Build a subquery that adds Cartesian coordinates to positions, assuming a spherical Earth."""
    return f"""(
        SELECT *, (6371 + altitude_km) * cos(radians(latitude)) * cos(radians(longitude)) AS x,
               (6371 + altitude_km) * cos(radians(latitude)) * sin(radians(longitude)) AS y,
               (6371 + altitude_km) * sin(radians(latitude)) AS z
        FROM {source})"""


DISTANCE = "sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2))"
SIMULTANEOUS = """epoch_us(b.timestamp) BETWEEN epoch_us(a.timestamp) - 1000000
                                            AND epoch_us(a.timestamp) + 1000000"""

HAS_VALID_POSITION = """norad_id IS NOT NULL AND timestamp IS NOT NULL AND altitude_km IS NOT NULL
             AND abs(latitude) <= 90 AND abs(longitude) <= 180"""

HAS_VALID_ELEMENTS = f"""coalesce({instant("epoch")} IS NOT NULL
    AND {" AND ".join(f"isfinite({name})" for name in ELEMENTS)}
    AND mean_motion > 0 AND eccentricity >= 0 AND eccentricity < 1, false)"""

AXIS_KM = "pow(398600.8 / pow(mean_motion * 2 * pi() / 86400, 2), 1 / 3)"

CURRENT_ORBITS = f"""(
    SELECT *, {AXIS_KM} AS axis, {instant("epoch")} AS epoch_at
    FROM {newest("raw_satellites")} WHERE {HAS_VALID_ELEMENTS})"""

DECODED_MESSAGES = f"""(
    SELECT message_id, received_at, {select_json_fields("doc", MESSAGE_JSON)},
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {has_missing_key("doc", MESSAGE_JSON)} THEN 'missing_key'
                WHEN timestamp IS NULL THEN 'bad_timestamp'
                WHEN {has_wrong_type("doc", MESSAGE_JSON)} THEN 'bad_value' END AS reason
    FROM (SELECT *, try(decode(value)) AS body, {strict_json("body")} AS doc
          FROM position_messages))"""

RECEIVED_POSITIONS = (
    f"(SELECT {POSITION_COLUMNS} FROM {DECODED_MESSAGES} WHERE reason IS NULL)"
)

DECODED_RECORDS = f"""(
    SELECT record_id, load_id, {select_json_fields("doc", ELEMENT_RECORD_JSON)},
           NOT ({has_missing_key("doc", ELEMENT_RECORD_JSON)}
                OR {has_wrong_type("doc", ELEMENT_RECORD_JSON)}) AS well_formed
    FROM (SELECT *, {strict_json("body")} AS doc FROM element_records))"""

PARSED_LOGS = f"""(
    SELECT log_id, body, {parse_object_array("doc")} AS entries
    FROM (SELECT *, {strict_json("body")} AS doc FROM position_logs))"""

LOG_ENTRIES = f"""(
    SELECT log_id, pos::INT AS pos, {select_json_fields("entry", LOG_ENTRY_JSON)}
    FROM (SELECT log_id, unnest(range(len(entries))) AS pos, unnest(entries) AS entry
          FROM {PARSED_LOGS}))"""
