"""Change detection and history for catalog objects across snapshots and epochs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.functions.earth import RADIUS_KM
from nadirkit.functions.elements import semi_major_km
from nadirkit.functions.times import parse_iso
from nadirkit.operators.catalog import (
    load_date,
    newest_rows,
    parse_epoch,
    filter_valid_elements,
)
from nadirkit.operators.sequences import with_lag
from nadirkit.schemas import ELEMENTS


def _deduplicate_daily(catalog: DataFrame) -> DataFrame:
    """Keep the latest row per object and load date, limiting object windows to one row per day."""
    return newest_rows(catalog, load_date()).select("*", load_date())


def detect_daily_changes(catalog: DataFrame) -> DataFrame:
    """Return the objects added, removed or changed between consecutive load dates."""
    date_window = Window.partitionBy("norad_cat_id").orderBy("fetch_date")
    state = F.struct(
        "object_name", "object_type", F.struct("epoch", *ELEMENTS).alias("elements")
    )
    load_dates = catalog.agg(F.sort_array(F.collect_set(load_date()))).scalar()
    history = _deduplicate_daily(catalog).select(
        "norad_cat_id",
        "fetch_date",
        state.alias("now"),
        F.lag(state).over(date_window).alias("before"),
        F.lag("fetch_date").over(date_window).alias("seen_before"),
        F.lead("fetch_date").over(date_window).alias("seen_next"),
    )
    with_adjacent_loads = history.withColumn("calendar", load_dates).selectExpr(
        "* EXCEPT (calendar)",
        "get(calendar, int(array_position(calendar, fetch_date)) - 2) AS load_before",
        "get(calendar, int(array_position(calendar, fetch_date))) AS load_next",
    )
    events = with_adjacent_loads.selectExpr(
        "norad_cat_id",
        "now",
        "before",
        """stack(2,
                 fetch_date, load_before,
                 CASE WHEN NOT seen_before <=> load_before THEN 'added'
                      WHEN before <> now THEN 'changed' END,
                 load_next, fetch_date,
                 CASE WHEN NOT seen_next <=> load_next THEN 'removed' END
           ) AS (fetch_date, previous_date, change)""",
    )
    flag_fields = {"name": "object_name", "type": "object_type", "elements": "elements"}
    return events.filter("change IS NOT NULL").selectExpr(
        "fetch_date",
        "norad_cat_id",
        "previous_date",
        "change",
        *(
            f"if(change = 'changed', NOT now.{field} <=> before.{field}, NULL) AS {flag}_changed"
            for flag, field in flag_fields.items()
        ),
    )


def identity_history(catalog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of object name and type. Missing days do not end an interval."""
    object_window = Window.partitionBy("norad_cat_id")
    date_window = object_window.orderBy("fetch_date")
    identity = F.struct("object_name", "object_type")
    daily_rows = _deduplicate_daily(catalog).withColumns(
        {
            "starts": ~identity.eqNullSafe(F.lag(identity).over(date_window)),
            "day_no": F.row_number().over(date_window),
            "n_days": F.count("*").over(object_window),
        }
    )
    next_start = F.coalesce(F.lead("day_no").over(date_window), F.col("n_days") + 1)
    return daily_rows.filter("starts").select(
        "norad_cat_id",
        F.col("fetch_date").alias("valid_from"),
        F.lead("fetch_date").over(date_window).alias("valid_to"),
        "object_name",
        "object_type",
        (next_start - F.col("day_no")).alias("n_snapshots"),
    )


def element_history(catalog: DataFrame) -> DataFrame:
    """Return one valid row per object and parsed epoch, deduplicated across snapshots."""
    return parse_epoch(newest_rows(filter_valid_elements(catalog), parse_iso("epoch")))


def detect_orbit_raises(history: DataFrame, min_rise_km: float = 0.5) -> DataFrame:
    """Find consecutive epochs where the semi-major axis grew by more than ``min_rise_km``.

    Drag only lowers an orbit, so these indicate manoeuvres.
    """
    axes = history.select(
        "norad_cat_id", "epoch", "object_name", semi_major_km().alias("axis_km")
    )
    deltas = with_lag(axes, "norad_cat_id", "epoch", ["axis_km"]).selectExpr(
        "norad_cat_id",
        "epoch",
        "previous_epoch",
        "object_name",
        "axis_km - previous_axis_km AS rise_km",
    )
    return deltas.filter(F.col("rise_km") > min_rise_km)


def fit_decay_trends(history: DataFrame, min_epochs: int = 3) -> DataFrame:
    """Fit a least-squares linear regression of mean altitude on time for each object."""
    points = history.select(
        "norad_cat_id",
        "epoch",
        F.expr("unix_micros(epoch) / 8.64e10 AS day"),
        (semi_major_km() - RADIUS_KM).alias("altitude"),
    )
    fits = points.groupBy("norad_cat_id").agg(
        F.count("*").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.regr_slope("altitude", "day").alias("slope_km_per_day"),
        F.expr(
            "avg(altitude) + regr_slope(altitude, day) * (max(day) - avg(day))"
        ).alias("fitted_altitude_km"),
    )
    return fits.filter(F.col("n_epochs") >= min_epochs)
