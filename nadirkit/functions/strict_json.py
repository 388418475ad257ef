"""SQL expression builders for strict JSON parsing on top of ``from_json``.

By default ``from_json`` coerces numbers into string fields, returns null for missing keys, explicit
nulls and type mismatches alike, and ignores trailing content after the first value. These helpers
parse each declared key as a variant to distinguish those cases, then cast it to its declared type.
"""

from nadirkit.schemas import Fields, to_ddl

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def variant_schema(fields: Fields) -> str:
    """Return a DDL schema that declares each of ``fields`` as ``VARIANT``."""
    return to_ddl(dict.fromkeys(fields, "VARIANT"))


def parse_object(column: str, schema: str) -> str:
    """Parse ``column`` into a ``schema`` struct, or null unless it is exactly one JSON object.

    The text is wrapped as ``[text, {"_seal": checksum of text}]`` to detect trailing content. The
    checksum is parsed as the second element only if the text is exactly one value.
    """
    checksum = f"crc32(binary({column}))"
    wrapped = f"""'[' || {column} || ',{{"_seal":' || {checksum} || '}}]'"""
    parsed = f"from_json({wrapped}, 'ARRAY<STRUCT<{schema}, _seal STRING>>', {STRICT_JSON_OPTIONS})"
    is_valid = f"get(pair, 1)._seal = string({checksum})"
    return f"transform(array({parsed}), pair -> if({is_valid}, get(pair, 0), NULL))[0]"


def parse_objects(column: str, schema: str) -> str:
    """Parse like ``parse_object``, but require exactly one JSON array of objects."""
    checksum = f"crc32(binary({column}))"
    wrapped = f"""'[' || {column} || ',[{{"_seal":' || {checksum} || '}}]]'"""
    parsed = f"from_json({wrapped}, 'ARRAY<ARRAY<STRUCT<{schema}, _seal STRING>>>', {STRICT_JSON_OPTIONS})"
    is_valid = f"get(get(pair, 1), 0)._seal = string({checksum}) AND {all_objects('get(pair, 0)')}"
    return f"transform(array({parsed}), pair -> if({is_valid}, get(pair, 0), NULL))[0]"


def all_objects(items: str) -> str:
    """Check that a parsed array contains only objects, since the parser accepts JSON nulls."""
    return f"forall({items}, item -> item IS NOT NULL)"


def try_cast_sql(value: str, data_type: str) -> str:
    """Cast to ``data_type``, or null on failure. ``INT`` is range-checked but yields ``BIGINT``."""
    cast_expr = f"try_cast({value} AS {data_type})"
    return f"bigint({cast_expr})" if data_type == "INT" else cast_expr


def cast_variant_strict(value: str, data_type: str) -> str:
    """Cast a variant to ``STRING``, ``INT``, ``BIGINT`` or ``DOUBLE``; null on a type mismatch.

    Values are not coerced: ``"7"`` is not a number and ``7.5`` is not an integer.
    """
    compatible_types = {"STRING": "'STRING'", "DOUBLE": "'BIGINT', 'DECIMAL', 'DOUBLE'"}
    allowed_types = compatible_types.get(data_type, "'BIGINT'")
    actual_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"if({actual_type} IN ({allowed_types}), {try_cast_sql(value, data_type)}, NULL)"


def extract_typed_fields(parsed: str, fields: Fields) -> dict[str, str]:
    """Cast each field of a parsed object, yielding null for missing, null or mistyped values."""
    return {
        name: cast_variant_strict(f"{parsed}.{name}", data_type)
        for name, data_type in fields.items()
    }
