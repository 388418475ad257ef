"""Parsing of one flat JSON object per row against a declared schema."""

from pyspark.sql import DataFrame

from nadirkit.functions import strict_json
from nadirkit.operators.formulas import with_derived_columns
from nadirkit.schemas import Fields

# Patterns for JSON values that need no further validation: strings without escapes, and integers
# too short to overflow. Strings keep their opening quote to distinguish an empty string from null.
PLAIN_VALUE_PATTERNS = {
    "STRING": r'("[^"\\\x00-\x1f]*+)"',
    "INT": r"(-?(?:0|[1-9]\d{0,8}+))",
    "BIGINT": r"(-?(?:0|[1-9]\d{0,17}+))",
    "DOUBLE": r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)",
}


def _regex_extract_sql(json_column: str, fields: Fields) -> str:
    """Build fast-path SQL for an array of ``{`` and each raw value, or empty strings if unmatched."""
    members_pattern = ", ?".join(
        f'"{key}": ?(?:{PLAIN_VALUE_PATTERNS[dtype]}|null)'
        for key, dtype in fields.items()
    )
    replacement = r"\t".join(f"${i + 1}" for i in range(len(fields) + 1))
    return rf"split(regexp_replace({json_column}, r'^(?:(\{{){members_pattern}\}}\z|(?s:.*))', '{replacement}'), '\t')"


def _parse_json_sql(json_column: str, fields: Fields) -> str:
    """Build SQL that parses arbitrary text into a struct of typed fields and a ``fault`` code."""
    field_exprs = strict_json.extract_typed_fields("found", fields)
    has_null_field = " OR ".join(f"found.{key} IS NULL" for key in fields)
    # A value that a variant cannot represent, such as an object with duplicate keys, is also null.
    missing_keys = f"array_except(array({', '.join(map(repr, fields))}), json_object_keys({json_column}))"
    has_type_mismatch = " OR ".join(
        f"{value} IS NULL AND NOT is_variant_null(found.{key})"
        for key, value in field_exprs.items()
    )
    result_sql = f"""struct({", ".join(f"{value} AS {key}" for key, value in field_exprs.items())},
                        CASE WHEN found IS NULL THEN 'malformed'
                             WHEN ({has_null_field}) AND size({missing_keys}) > 0 THEN 'missing_key'
                             WHEN {has_type_mismatch} THEN 'bad_value' END AS fault)"""
    parse_sql = strict_json.parse_object(
        json_column, strict_json.variant_schema(fields)
    )
    return f"transform(array({parse_sql}), found -> {result_sql})[0]"


def with_json_fields(df: DataFrame, json_column: str, fields: Fields) -> DataFrame:
    """Add the ``fields`` parsed from ``json_column``, and the first error found as ``fault``.

    The error codes are ``malformed``, ``missing_key`` and ``bad_value``. Null values are valid,
    and extra keys are ignored.

    Nearly every object has exactly the declared keys, in order, on one line. A single regex match
    extracts those several times faster than the JSON parser, which is the fallback for all others.
    """
    field_exprs = {}
    for i, (key, dtype) in enumerate(fields.items(), start=1):
        fast_path_sql = strict_json.try_cast_sql(
            f"substr(plain[{i}], {2 if dtype == 'STRING' else 1})", dtype
        )
        field_exprs[key] = f"if(plain[{i}] <> '', {fast_path_sql}, parsed.{key})"
    decoded = with_derived_columns(
        df,
        plain=_regex_extract_sql(json_column, fields),
        parsed=f"if(plain[0] <> '', NULL, {_parse_json_sql(json_column, fields)})",
        **field_exprs,
        fault="parsed.fault",
    )
    return decoded.drop("plain", "parsed")
