"""Models of how orbital elements change between epochs, fitted to the catalog history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.elements import node_drift_per_day
from nadirkit.functions.geometry import wrap_longitude
from nadirkit.functions.numbers import is_finite
from nadirkit.functions.times import days_between
from nadirkit.operators.catalog import load_date
from nadirkit.operators.joins import lookup_join
from nadirkit.operators.percentiles import exact_percentiles
from nadirkit.operators.sequences import with_row_index, with_lag
from nadirkit.session import materialize

# Air density changes by about half across 0.2 revolutions per day, or 60 km of altitude.
DRAG_BAND = "floor(least(previous_mean_motion, 20) / 0.2D)"

# The monitored elements and the minimum spread used to score each: its published precision or,
# for the two with relative residuals, the accuracy of the expected value.
RESOLUTION = {
    "mean_motion": 1e-8,
    "eccentricity": 1e-7,
    "inclination": 1e-4,
    "ra_of_asc_node": 1e-3,
    "bstar": 1e-2,
}

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def _pair_consecutive_epochs(history: DataFrame) -> DataFrame:
    """Add the previous epoch's elements to an ``element_history``, dropping each object's first epoch."""
    epochs = history.select(
        "norad_cat_id",
        "epoch",
        load_date(),
        *RESOLUTION,
        node_drift_per_day().alias("node_drift"),
    )
    epochs = materialize(epochs, "element-history")
    updates = with_lag(epochs, "norad_cat_id", "epoch", [*RESOLUTION, "node_drift"])
    updates = updates.filter("previous_epoch IS NOT NULL").withColumns(
        {"days": days_between("previous_epoch", "epoch"), "band": F.expr(DRAG_BAND)}
    )
    return materialize(updates, "element-updates")


def _with_drag_forecast(updates: DataFrame, training_updates: DataFrame) -> DataFrame:
    """Add ``predicted_mean_motion``: the previous value plus a fitted gain times ``bstar * days``.

    The gain is a proxy for air density, so it is fitted per altitude band. Using the median makes
    it robust to manoeuvres and bad rows. Bands with no training data predict no change.
    """
    gains = training_updates.selectExpr(
        "band",
        "try_divide(mean_motion - previous_mean_motion, previous_bstar * days) AS gain",
    )
    median_gains = exact_percentiles(gains, "band", "gain", [50]).selectExpr(
        "band", "p50 AS gain"
    )
    forecast = F.expr("previous_mean_motion + gain * previous_bstar * days")
    predicted = F.when(is_finite(forecast), forecast).otherwise(
        F.col("previous_mean_motion")
    )
    return lookup_join(
        updates, materialize(median_gains, "drag-gains"), ["band"], "left"
    ).withColumn("predicted_mean_motion", predicted)


def forecast_mean_motion(history: DataFrame, train_before: datetime) -> DataFrame:
    """Fit the drag model on epochs before ``train_before`` and forecast the remaining epochs."""
    updates = _pair_consecutive_epochs(history)
    is_training = F.col("epoch") < train_before
    return _with_drag_forecast(
        updates.filter(~is_training), updates.filter(is_training)
    ).selectExpr(
        "norad_cat_id",
        "epoch",
        "previous_mean_motion",
        "mean_motion AS actual_mean_motion",
        "predicted_mean_motion",
    )


def _element_residuals() -> dict[str, Column]:
    """Return each monitored element's residual; relative for ``ra_of_asc_node`` and ``bstar``."""
    deltas = {name: F.expr(f"{name} - previous_{name}") for name in RESOLUTION}
    expected_drift = F.expr("previous_node_drift * days")
    bstar_scale = F.expr("abs(bstar) + abs(previous_bstar)")
    return deltas | {
        "mean_motion": F.expr("mean_motion - predicted_mean_motion"),
        "ra_of_asc_node": wrap_longitude(deltas["ra_of_asc_node"] - expected_drift)
        / (1 + F.abs(expected_drift)),
        "bstar": F.zeroifnull(F.try_divide(deltas["bstar"], bstar_scale)),
    }


def score_updates(history: DataFrame) -> DataFrame:
    """Compute an anomaly score for each element update and rank it within its load date.

    The effects of drag and the Earth's oblateness are subtracted first. Each residual (``surprise``)
    is then standardised by its median and spread among orbits of similar altitude. ``score`` is the
    largest of these robust z-scores, and ``element`` names the element that produced it.
    ``review_rank`` 1 is the most anomalous update.
    """
    updates = _pair_consecutive_epochs(history)
    update_keys = ["fetch_date", "norad_cat_id", "epoch", "previous_epoch"]
    residuals = (
        _with_drag_forecast(updates, updates)
        .withColumns(_element_residuals())
        .unpivot([*update_keys, "band"], list(RESOLUTION), "element", "surprise")
        .withColumn("kind", F.expr("struct(element, band DIV 5 AS height)"))
    )
    quartiles = exact_percentiles(
        residuals.select("kind", "surprise"), "kind", "surprise", [25, 50, 75]
    )
    min_spread_cases = " ".join(
        f"WHEN '{name}' THEN {resolution}D" for name, resolution in RESOLUTION.items()
    )
    score = f"abs(surprise - p50) / greatest((p75 - p25) / {NORMAL_IQR}D, CASE element {min_spread_cases} END)"
    scored = (
        lookup_join(residuals, materialize(quartiles, "usual-changes"), ["kind"])
        .groupBy(*update_keys)
        .agg(F.expr(f"max(struct({score} AS score, element, surprise)) AS worst"))
        .select(*update_keys, "worst.*")
    )
    sort_order = [F.desc("score"), F.col("norad_cat_id"), F.col("epoch")]
    return with_row_index(scored, "fetch_date", sort_order, "index").selectExpr(
        *scored.columns, "index + 1 AS review_rank"
    )
