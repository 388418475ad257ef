"""Encoding and decoding of position messages: unkeyed UTF-8 JSON objects with six fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions import strict_json
from nadirkit.functions.times import format_iso, parse_iso
from nadirkit.operators.flat_json import with_json_fields
from nadirkit.operators.formulas import (
    with_derived_columns,
    select_with_pushdown_barrier,
)
from nadirkit.schemas import MESSAGE_FIELDS, MESSAGE_JSON, POSITION_FIELDS, Fields


def encode_messages(positions: DataFrame) -> DataFrame:
    """Serialize each position to a JSON ``value``, preserving nulls and microsecond precision."""
    fields = (
        format_iso(name).alias(name) if name == "timestamp" else name
        for name in POSITION_FIELDS
    )
    payload = F.to_json(F.struct(*fields), strict_json.KEEP_NULLS_OPTIONS)
    return positions.select(payload.cast("binary").alias("value"))


def decode_messages(messages: DataFrame, fields: Fields = MESSAGE_JSON) -> DataFrame:
    """Parse each ``value`` into position columns and add the first rejection ``reason``, if any.

    All fields except the timestamp are nullable. Extra keys are ignored and ranges are not
    validated. Malformed messages never fail the job. Supports both batch and streaming input.
    """
    text_df = with_derived_columns(messages, text="try_validate_utf8(string(value))")
    parsed_df = with_json_fields(text_df, "text", fields).withColumn(
        "timestamp", parse_iso("timestamp")
    )
    decoded_df = with_derived_columns(
        parsed_df,
        reason="""CASE WHEN fault IN ('malformed', 'missing_key') THEN fault
                       WHEN timestamp IS NULL THEN 'bad_timestamp' ELSE fault END""",
    )
    return select_with_pushdown_barrier(
        decoded_df, [*fields, "reason"], messages.columns
    )


def select_valid_positions(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the positions from valid messages, with any ``extra_columns``."""
    return decoded_df.filter("reason IS NULL").select(*POSITION_FIELDS, *extra_columns)


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return invalid messages with their original bytes and rejection reason."""
    return decoded_df.filter("reason IS NOT NULL").select(*MESSAGE_FIELDS, "reason")
