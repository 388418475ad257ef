"""Validate, decode and encode two-line element sets (TLEs), and merge them into the catalog."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.elements import is_sound
from nadirkit.operators.formulas import with_derived_columns, stage
from nadirkit.schemas import ELEMENTS

LINE_LENGTH = 69

# A TLE stores only the last five digits of the catalog number.
NUMBER_MODULUS = 100_000

# Resolution of a TLE epoch (1e-8 days), in microseconds.
EPOCH_UNIT = 864

ANGLES = ("inclination", "ra_of_asc_node", "arg_of_pericenter", "mean_anomaly")


class Field(NamedTuple):
    """A fixed-width field: line number, 1-based inclusive column range and regex pattern."""

    line: int
    first: int
    last: int
    form: str

    @property
    def text(self) -> str:
        """SQL expression that extracts the field's raw text."""
        return f"substr(line{self.line}, {self.first}, {self.last - self.first + 1})"


UNSIGNED = r" *(\d+\.?\d*|\.\d+)"

# The TLE fields required by the orbit model.
FIELDS = {
    "number1": Field(1, 3, 7, r" *\d+"),
    "year": Field(1, 19, 20, r"\d\d"),
    "day": Field(1, 21, 23, r" *\d+"),
    "day_fraction": Field(1, 24, 32, r"\.\d{8}"),
    "bstar": Field(1, 54, 61, r"([ +-])(\d{5})([+-]\d)"),
    "number2": Field(2, 3, 7, r" *\d+"),
    "inclination": Field(2, 9, 16, UNSIGNED),
    "ra_of_asc_node": Field(2, 18, 25, UNSIGNED),
    "eccentricity": Field(2, 27, 33, r"\d{7}"),
    "arg_of_pericenter": Field(2, 35, 42, UNSIGNED),
    "mean_anomaly": Field(2, 44, 51, UNSIGNED),
    "mean_motion": Field(2, 53, 63, UNSIGNED),
}


def _cast_field_sql(field: str, data_type: str = "BIGINT") -> str:
    return f"try_cast({FIELDS[field].text} AS {data_type})"


def _status_sql() -> str:
    well_formed = " AND ".join(
        rf"{f.text} RLIKE r'^{f.form}\z'" for f in FIELDS.values()
    )
    return f"""
        CASE WHEN line1 IS NULL OR line2 IS NULL THEN 'missing_line'
             WHEN least(length(line1), length(line2)) < {LINE_LENGTH} THEN 'short_line'
             WHEN NOT (startswith(line1, '1') AND startswith(line2, '2')) THEN 'wrong_line'
             WHEN NOT ({well_formed}) THEN 'bad_field'
             WHEN {_cast_field_sql("number1")} <> {_cast_field_sql("number2")} THEN 'number_mismatch'
             ELSE 'ok' END"""


def _check_digit_sql(line: str) -> str:
    """Build SQL for the check digit: the sum of preceding digits mod 10, counting ``-`` as 1."""
    body = f"replace(left({line}, {LINE_LENGTH - 1}), '-', '1')"
    digit_sum = " + ".join(
        f"{digit} * ({LINE_LENGTH - 1} - length(replace({body}, '{digit}')))"
        for digit in range(1, 10)
    )
    return f"string(({digit_sum}) % 10)"


def _check_digit_ok_sql(line: str) -> str:
    return f"nullif(substr({line}, {LINE_LENGTH}, 1), '') = {_check_digit_sql(line)}"


def validate_sets(tles: DataFrame) -> DataFrame:
    """Add ``status`` (the first validation error, or ``ok``) and a checksum flag for each line.

    Bad check digits are common in manually maintained TLEs, so they are flagged but not rejected.
    """
    return with_derived_columns(
        tles,
        status=_status_sql(),
        line1_check_ok=_check_digit_ok_sql("line1"),
        line2_check_ok=_check_digit_ok_sql("line2"),
    )


def decode_sets(tles: DataFrame) -> DataFrame:
    """Parse the lines into NORAD ID, epoch, elements and ``checksum_ok``, dropping invalid TLEs."""
    passthrough_cols = [name for name in tles.columns if name not in ("line1", "line2")]
    bstar = FIELDS["bstar"]
    year = _cast_field_sql("year", "INT")
    year_start = f"timestamp(make_date({year} + if({year} < 57, 2000, 1900), 1, 1))"
    day_offset = f"{_cast_field_sql('day', 'INT')} - 1 + {_cast_field_sql('day_fraction', 'DECIMAL(9, 8)')}"
    element_exprs = {name: _cast_field_sql(name, "DOUBLE") for name in ELEMENTS} | {
        "eccentricity": f"{_cast_field_sql('eccentricity')} / 1e7",
        "bstar": f"try_cast(regexp_replace({bstar.text}, r'{bstar.form}', '$1.$2e$3') AS DOUBLE)",
    }
    decoded = stage(
        tles.filter(f"{_status_sql()} = 'ok'"),
        tles.columns,
        " ".join(["norad_id", "epoch", *ELEMENTS]),
        norad_id=_cast_field_sql("number1"),
        epoch=f"timestamp_micros(unix_micros({year_start}) + bigint(({day_offset}) * 86400000000))",
        **element_exprs,
    )
    checksum_ok = f"{_check_digit_ok_sql('line1')} AND {_check_digit_ok_sql('line2')} AS checksum_ok"
    return decoded.selectExpr(
        *passthrough_cols, "norad_id", "epoch", *ELEMENTS, checksum_ok
    )


def encode_sets(catalog: DataFrame) -> DataFrame:
    """Encode each catalog row as a named TLE with a ``status``. ``epoch`` must be a timestamp.

    ``status`` is ``unsound`` for invalid elements, ``unwritable`` if the ID or an angle is negative
    or a rounded value does not fit its field, and ``ok`` otherwise. Lines are null unless ``ok``.
    """
    angle_exprs = {name: f"format_string('%8.4f', abs({name}))" for name in ANGLES}
    is_encodable = f"""norad_cat_id >= 0 AND least({", ".join(ANGLES)}) >= 0
               AND year(instant) BETWEEN 1957 AND 2056
               AND greatest(length(body1), length(body2)) < {LINE_LENGTH}"""
    line_bodies = stage(
        catalog.withColumn("is_sound", is_sound()),
        ["norad_cat_id", "object_name"],
        "status body1 body2",
        number=f"pmod(norad_cat_id, {NUMBER_MODULUS})",
        halfway=f"unix_micros(epoch) + {EPOCH_UNIT // 2}",
        instant=f"timestamp_micros(halfway - pmod(halfway, {EPOCH_UNIT}))",
        scientific="split(format_string('%.4e', abs(bstar)), 'e')",
        power="try_cast(get(scientific, 1) AS INT) + int(bstar <> 0)",
        digits="""if(power < -9, format_string('%05.0f', abs(bstar) * 1e14),
                     replace(scientific[0], '.'))""",
        body1=f"""format_string('1 %05dU          %02d%03d.%08d  .00000000  00000+0 %s%s%+d 0  999',
                      number, year(instant) % 100, dayofyear(instant),
                      pmod(unix_micros(instant), 86400000000) div {EPOCH_UNIT},
                      if(bstar < 0, '-', ' '), digits, greatest(power, -9))""",
        body2=f"""format_string('2 %05d %s %s %s %s %s %11.8f    0',
                      number, {angle_exprs["inclination"]}, {angle_exprs["ra_of_asc_node"]},
                      replace(format_string('%.7f', abs(eccentricity)), '0.'),
                      {angle_exprs["arg_of_pericenter"]}, {angle_exprs["mean_anomaly"]}, mean_motion)""",
        status=f"CASE WHEN NOT is_sound THEN 'unsound' WHEN {is_encodable} THEN 'ok' ELSE 'unwritable' END",
    )
    checksummed = {n: f"body{n} || {_check_digit_sql(f'body{n}')}" for n in (1, 2)}
    line_exprs = (
        f"if(status = 'ok', {line}, NULL) AS line{n}" for n, line in checksummed.items()
    )
    return line_bodies.selectExpr(
        "norad_cat_id", "object_name AS name", "status", *line_exprs
    )


def _with_tle_identity(catalog: DataFrame) -> DataFrame:
    return with_derived_columns(
        catalog, name="object_name", norad_id=f"pmod(norad_cat_id, {NUMBER_MODULUS})"
    )


def merge_newer_sets(catalog: DataFrame, decoded: DataFrame) -> DataFrame:
    """Update each catalog object's elements from its latest TLE, if that TLE is newer.

    ``catalog`` must have one row per object and a timestamp ``epoch``. Five-digit IDs are not
    unique, so the join key includes the name. ``set_id`` identifies the applied TLE, if any.
    """
    latest_tles = decoded.groupBy("name", "norad_id").agg(
        F.max(F.struct("epoch", "set_id", *ELEMENTS)).alias("newest")
    )
    joined = _with_tle_identity(catalog).join(latest_tles, ["name", "norad_id"], "left")
    is_newer = "newest IS NOT NULL AND (epoch IS NULL OR newest.epoch > epoch)"
    return joined.selectExpr(
        "norad_cat_id",
        "object_name",
        *(
            f"if({is_newer}, newest.{name}, {name}) AS {name}"
            for name in ("epoch", *ELEMENTS)
        ),
        "object_type",
        f"if({is_newer}, newest.set_id, NULL) AS set_id",
    )


def unused_sets(catalog: DataFrame, tles: DataFrame) -> DataFrame:
    """Return TLEs that cannot be merged, with the validation error or ``unmatched`` as ``status``."""
    validated = with_derived_columns(
        tles, status=_status_sql(), norad_id=_cast_field_sql("number1")
    )
    catalog_keys = _with_tle_identity(catalog).select("name", "norad_id")
    unmatched = validated.filter("status = 'ok'").join(
        catalog_keys, ["name", "norad_id"], "left_anti"
    )
    rejected = validated.filter("status <> 'ok'").unionByName(unmatched)
    return rejected.selectExpr(
        *tles.columns, "if(status = 'ok', 'unmatched', status) AS status"
    )
