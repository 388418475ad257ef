"""Record parsing, snapshot selection and aggregations for the orbital element catalog."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.earth import RADIUS_KM
from nadirkit.functions.elements import is_near_earth, is_sound, semi_major_km
from nadirkit.functions.times import days_between, is_on_day, parse_iso
from nadirkit.operators.flat_json import with_json_fields
from nadirkit.operators.formulas import select_with_pushdown_barrier
from nadirkit.schemas import CATALOG_FIELDS, ELEMENT_RECORD_JSON

CATALOG_ROLLUP = """
SELECT object_type, count(*) AS total_objects, avg(inclination) AS avg_inclination,
       avg(mean_motion) AS avg_mean_motion, to_date(fetched_at) AS fetch_date
FROM {catalog}
GROUP BY object_type, fetch_date
"""


def decode_records(records: DataFrame) -> DataFrame:
    """Parse each record's JSON ``body`` into typed columns, setting ``reason`` if it is invalid.

    Every key must be present and either null or of the expected type. Values are not range-checked.
    """
    decoded = with_json_fields(records, "body", ELEMENT_RECORD_JSON)
    decoded = decoded.withColumnRenamed("fault", "reason")
    return select_with_pushdown_barrier(
        decoded, [*ELEMENT_RECORD_JSON, "reason"], records.columns
    )


def stamp(records: DataFrame, loaded_at: Column) -> DataFrame:
    """Convert decoded records to catalog rows that share one load timestamp, ``fetched_at``."""
    return records.withColumn("fetched_at", loaded_at).select(*CATALOG_FIELDS)


def load_date() -> Column:
    """Return the UTC date that identifies a row's snapshot."""
    return F.to_date("fetched_at").alias("fetch_date")


def get_snapshot_for_day(catalog: DataFrame, day: date) -> DataFrame:
    """Return the rows loaded on ``day``, without filling gaps from other days."""
    return catalog.filter(is_on_day(F.col("fetched_at"), day))


def get_latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Return the rows of the latest load date, which is collected first to enable data skipping."""
    latest_date = catalog.agg(F.to_date(F.max("fetched_at"))).first()[0]
    return (
        catalog if latest_date is None else get_snapshot_for_day(catalog, latest_date)
    )


def newest_rows(catalog: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the most recently fetched row per catalog number and any ``extra_keys``.

    Ties are broken by the greatest remaining fields, so the result is independent of row order.
    """
    sort_key = F.struct(
        "fetched_at", *(name for name in CATALOG_FIELDS if name != "fetched_at")
    )
    rows_with_id = catalog.filter("norad_cat_id IS NOT NULL")
    latest_rows = rows_with_id.groupBy("norad_cat_id", *extra_keys).agg(
        F.max(sort_key).alias("winner")
    )
    return latest_rows.select(*(f"winner.{name}" for name in CATALOG_FIELDS))


def parse_epoch(catalog: DataFrame) -> DataFrame:
    """Parse the raw ``epoch`` string into a timestamp, or null if it is invalid."""
    return catalog.withColumn("epoch", parse_iso("epoch"))


def filter_valid_elements(catalog: DataFrame) -> DataFrame:
    """Keep rows with a parseable epoch and an elliptical orbit, leaving their values unchanged."""
    return catalog.filter(is_sound(parse_iso("epoch")))


def get_current_elements(catalog: DataFrame) -> DataFrame:
    """Return each object's latest row if it is valid, with no fallback to older snapshots."""
    return parse_epoch(newest_rows(catalog)).filter(is_sound())


def get_near_earth_elements(catalog: DataFrame) -> DataFrame:
    """Return the rows of ``get_current_elements`` that the near-Earth model can propagate."""
    return get_current_elements(catalog).filter(is_near_earth())


def catalog_rollup(catalog: DataFrame) -> DataFrame:
    """Compute row counts and average elements per object type and load date."""
    return catalog.sparkSession.sql(CATALOG_ROLLUP, catalog=catalog.select("*"))


def type_counts(catalog: DataFrame) -> DataFrame:
    """Count rows per object type. An object is counted once for each snapshot it appears in."""
    return catalog.groupBy("object_type").agg(F.count("*").alias("total"))


def type_shares(catalog: DataFrame) -> DataFrame:
    """Return ``type_counts`` with each type's share of all rows."""
    counts = type_counts(catalog)
    return counts.withColumn(
        "share", F.col("total") / counts.agg(F.sum("total")).scalar()
    )


def with_altitude_range(elements: DataFrame) -> DataFrame:
    """Add ``semi_major_km`` and the perigee and apogee altitudes above the equatorial radius."""
    return elements.withColumn("semi_major_km", semi_major_km()).selectExpr(
        "*",
        f"semi_major_km * (1 - eccentricity) - {RADIUS_KM} AS perigee_km",
        f"semi_major_km * (1 + eccentricity) - {RADIUS_KM} AS apogee_km",
    )


def orbit_geometry(elements: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each orbit's period, semi-major axis, altitude range and epoch age at ``as_of``."""
    return with_altitude_range(elements).select(
        "norad_cat_id",
        "object_name",
        "object_type",
        F.expr("1440 / mean_motion AS period_min"),
        "semi_major_km",
        "perigee_km",
        "apogee_km",
        days_between("epoch", F.lit(as_of)).alias("epoch_age_days"),
    )


def altitude_shell_census(
    elements: DataFrame, shell_km: int = 50, max_altitude_km: int = 2000
) -> DataFrame:
    """Count, by type, the objects crossing each shell and those whose mean altitude is in it."""
    in_range = with_altitude_range(elements).filter(
        f"perigee_km < {max_altitude_km} AND apogee_km >= 0"
    )
    min_shell = f"int(floor(greatest(perigee_km, 0) / {shell_km}))"
    max_shell = (
        f"int(floor(least(apogee_km, {max_altitude_km - shell_km}) / {shell_km}))"
    )
    crossings = in_range.selectExpr(
        "object_type",
        f"floor((semi_major_km - {RADIUS_KM}) / {shell_km}) AS home",
        f"explode(sequence({min_shell}, {max_shell})) AS shell",
    )
    return crossings.groupBy(
        F.expr(f"shell * {shell_km} AS shell_km"), "object_type"
    ).agg(
        F.count("*").alias("n_crossing"), F.expr("count_if(shell = home) AS n_resident")
    )
