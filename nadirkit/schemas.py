"""Explicit schemas for the input tables and their JSON payloads. Schemas are never inferred."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# Mean orbital elements in TLE units: revolutions per day, degrees, and drag per Earth radius.
ELEMENTS = (
    "mean_motion",
    "eccentricity",
    "inclination",
    "ra_of_asc_node",
    "arg_of_pericenter",
    "mean_anomaly",
    "bstar",
)

OBJECT_TYPES = ("stations", "active", "debris")

POSITION_FIELDS = {
    "name": "STRING",
    "norad_id": "BIGINT",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "altitude_km": "DOUBLE",
    "timestamp": "TIMESTAMP",
}

CATALOG_FIELDS = {
    "norad_cat_id": "BIGINT",
    "object_name": "STRING",
    "epoch": "STRING",
    **dict.fromkeys(ELEMENTS, "DOUBLE"),
    "object_type": "STRING",
    "fetched_at": "TIMESTAMP",
}

MESSAGE_FIELDS = {"message_id": "BIGINT", "received_at": "TIMESTAMP", "value": "BINARY"}

INPUT_SCHEMAS = {
    "satellite_positions": POSITION_FIELDS,
    "position_messages": MESSAGE_FIELDS,
    "raw_satellites": CATALOG_FIELDS,
    "catalog_loads": {"load_id": "BIGINT", "loaded_at": "TIMESTAMP"},
    "element_records": {"record_id": "BIGINT", "load_id": "BIGINT", "body": "STRING"},
    "tle_sets": {
        "set_id": "BIGINT",
        "name": "STRING",
        "line1": "STRING",
        "line2": "STRING",
    },
    "feed_ticks": {"tick_id": "BIGINT", "tick_at": "TIMESTAMP"},
    "staging_documents": {"document_id": "BIGINT", "body": "STRING"},
    "position_logs": {"log_id": "BIGINT", "body": "STRING"},
}

# JSON payload schemas. Timestamps are serialized as ISO 8601 strings.
LOG_ENTRY_JSON = {**POSITION_FIELDS, "timestamp": "STRING"}
MESSAGE_JSON = {**LOG_ENTRY_JSON, "norad_id": "INT"}
ELEMENT_RECORD_JSON = {
    **{name: dtype for name, dtype in CATALOG_FIELDS.items() if name != "fetched_at"},
    "norad_cat_id": "INT",
}
STAGED_OBJECT_JSON = {
    "norad_cat_id": "BIGINT",
    "object_name": "STRING",
    "object_type": "STRING",
}


def to_ddl(fields: Fields) -> str:
    """Convert ``fields`` to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
