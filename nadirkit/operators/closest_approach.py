"""Detect close approaches in continuous time.

At 15 km/s, two objects can cross the whole screening distance within any practical time step.
Each trajectory is therefore split into short segments, segments whose bounding boxes overlap in
the same step are paired, and the miss distance of each pair is solved analytically.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nadirkit.functions.earth import MU_KM3_S2, RADIUS_KM
from nadirkit.functions.geometry import XYZ, distance
from nadirkit.functions.times import seconds_between
from nadirkit.operators import sgp4
from nadirkit.operators.conjunctions import (
    ORBIT_PAIR_CONDITION,
    SCREENING_KM,
    screen_by_orbit,
)
from nadirkit.operators.formulas import stage
from nadirkit.operators.propagation import TimeGrid, propagate_on_grid
from nadirkit.operators.spatial import Axis, spatial_self_join
from nadirkit.session import materialize

log = logging.getLogger(__name__)

# Over a step of this length, the relative motion of two nearby objects is linear to within 10 m.
MAX_STEP = timedelta(seconds=15)

# About four steps of travel in low Earth orbit, so most segments touch only one or two cells.
CELL_KM = 400.0

# Number of substeps for a step where propagation fails or deviates from free fall.
SUBSTEPS = 100
FREE_FALL_TOLERANCE_KM = 0.1

# Very stale elements can produce arbitrarily high speeds. Their segments are subdivided until the
# trajectory deviates from each chord by at most this much, or the segment lasts one microsecond.
MAX_CHORD_DEVIATION_KM = 0.015

# Beyond this radius the Sun's gravity dominates and objects cannot orbit the Earth.
HILL_RADIUS_KM = 1.5e6

SEGMENT_COLUMNS = (
    "orbit_id",
    "shared",
    "step",
    "t",
    "end_t",
    *XYZ,
    *(f"end_{c}" for c in XYZ),
)


def find_closest_approaches(
    elements: DataFrame,
    start: datetime,
    end: datetime,
    threshold_km: float = SCREENING_KM,
) -> DataFrame:
    """Find the time of closest approach and miss distance for pairs closer than ``threshold_km``.

    Distances are accurate to about 20 m. Where stale elements produce excessive speeds beyond
    ``HILL_RADIUS_KM``, they are compared at only 100 instants per step and a warning is logged.
    """
    n_steps = max(2, -((start - end) // MAX_STEP))
    grid = TimeGrid(start, (end - start) / n_steps, n_steps + 1)
    step_seconds = grid.step.total_seconds()
    chord_deviation_km = MU_KM3_S2 / RADIUS_KM**2 * step_seconds**2 / 8

    def screen_orbits(orbits: DataFrame) -> DataFrame:
        closest = (
            _compute_miss_distances(
                _find_candidate_pairs(
                    _build_segments(orbits, grid), threshold_km + 2 * chord_deviation_km
                )
            )
            .filter(F.col("miss_km") < threshold_km)
            .groupBy("orbit_a", "orbit_b")
            .agg(F.min(F.struct("miss_km", "at")).alias("best"))
        )
        closest_at = grid.instant(F.col("best.at") / step_seconds).alias("closest_at")
        return closest.select("orbit_a", "orbit_b", closest_at, "best.miss_km")

    return screen_by_orbit(elements, screen_orbits)


def _gravity_factor_sql(prefix: str = "") -> str:
    """Build SQL for gravitational acceleration divided by the distance from the Earth's centre."""
    return f"{MU_KM3_S2}D * pow({' + '.join(f'{prefix}{c} * {prefix}{c}' for c in XYZ)}, -1.5)"


def _radius() -> Column:
    return F.expr(f"sqrt({' + '.join(f'{c} * {c}' for c in XYZ)})")


def _with_end_state(
    states: DataFrame, start: datetime, window: WindowSpec
) -> DataFrame:
    """Add ``t`` (seconds since ``start``) and the next state's values as ``end_*`` columns."""
    with_elapsed = states.withColumn("t", seconds_between(F.lit(start), "timestamp"))
    return with_elapsed.withColumns(
        {f"end_{c}": F.lead(c).over(window) for c in ("t", "status", *XYZ)}
    )


def _build_step_segments(orbits: DataFrame, grid: TimeGrid) -> DataFrame:
    """Build a segment for each step with at least one valid endpoint.

    ``parts`` is 1 for free-fall segments with two valid endpoints, and ``SUBSTEPS`` otherwise.
    """
    step_seconds = grid.step.total_seconds()
    orbit_window = Window.partitionBy("orbit_id").orderBy("timestamp")
    gravity_term = F.expr(_gravity_factor_sql()) * step_seconds**2
    residuals = (
        F.lag(c).over(orbit_window) + F.col(f"end_{c}") + (gravity_term - 2) * F.col(c)
        for c in XYZ
    )
    steps = _with_end_state(
        propagate_on_grid(orbits, "orbit_id", grid), grid.start, orbit_window
    ).withColumns(
        {
            "step": F.expr(f"bigint(rint(t / {step_seconds}D))"),
            "stray_km": sum(map(F.abs, residuals)),
        }
    )
    is_free_fall = (
        F.greatest("stray_km", F.lead("stray_km").over(orbit_window))
        < FREE_FALL_TOLERANCE_KM
    )
    is_regular = F.coalesce(
        F.expr("status = 'ok' AND end_status = 'ok'") & is_free_fall, F.lit(False)
    )
    flagged_steps = steps.withColumn("regular", is_regular)
    valid_steps = flagged_steps.filter("end_t > t AND 'ok' IN (status, end_status)")
    return valid_steps.selectExpr(
        *SEGMENT_COLUMNS, f"if(regular, 1, {SUBSTEPS}) AS parts"
    )


def _subdivide_segments(
    segments: DataFrame, orbit_terms: DataFrame, start: datetime
) -> DataFrame:
    """Split each segment into ``parts`` subsegments and recompute ``parts`` for the valid ones."""
    offset_micros = F.expr("bigint(rint(1e6 * (t + (end_t - t) * part / parts)))")
    instants = (
        segments.selectExpr("*", "t AS parent", "explode(sequence(0, parts)) AS part")
        .withColumn(
            "timestamp", F.timestamp_micros(F.unix_micros(F.lit(start)) + offset_micros)
        )
        .select("orbit_id", "step", "parent", "timestamp")
        .join(orbit_terms, "orbit_id")
    )
    parent_window = Window.partitionBy("orbit_id", "parent").orderBy("timestamp")
    subsegments = _with_end_state(
        sgp4.propagate(instants), start, parent_window
    ).filter("status = 'ok'")
    end_cols = {
        f"end_{c}": F.expr(f"if(end_status = 'ok', end_{c}, {c})") for c in ("t", *XYZ)
    }
    max_chord_km = F.sqrt(8 * MAX_CHORD_DEVIATION_KM * _radius())
    required_parts = F.ceil(
        F.least(distance("", "end_") / max_chord_km, F.lit(SUBSTEPS))
    )
    max_parts = F.expr("bigint(rint(1e6 * (end_t - t)))")
    return subsegments.withColumns(end_cols).select(
        *SEGMENT_COLUMNS, F.least(required_parts, max_parts).alias("parts")
    )


def _build_segments(orbits: DataFrame, grid: TimeGrid) -> DataFrame:
    """Split each orbit's valid trajectory into materialized segments, each within one ``step``."""
    batch = materialize(_build_step_segments(orbits, grid), "segments")
    segments = batch.filter("parts <= 1")
    pending = batch.filter("parts > 1")
    while not pending.isEmpty():
        orbit_terms = sgp4.with_orbit_terms(orbits)
        batch = materialize(
            _subdivide_segments(pending, orbit_terms, grid.start), "short-segments"
        )
        needs_split = F.col("parts") > 1
        has_escaped = _radius() > HILL_RADIUS_KM
        if (
            n_escaped := batch.filter(needs_split & has_escaped)
            .select("orbit_id")
            .distinct()
            .count()
        ):
            log.warning(
                "%d orbits have left the Earth, and are compared at instants only",
                n_escaped,
            )
        segments = segments.union(batch.filter(~needs_split | has_escaped))
        pending = batch.filter(needs_split & ~has_escaped)
    end_cols = {f"end_{c}": F.expr(f"if(parts > 1, {c}, end_{c})") for c in ("t", *XYZ)}
    return segments.withColumns(end_cols).select(*SEGMENT_COLUMNS)


def _find_candidate_pairs(segments: DataFrame, margin_km: float) -> DataFrame:
    """Find segment pairs that overlap in time and whose bounding boxes are within ``margin_km``."""

    def lower_bound(c: str, prefix: str = "") -> str:
        return f"least({prefix}{c}, {prefix}end_{c})"

    def upper_bound(c: str, prefix: str = "") -> str:
        return f"greatest({prefix}{c}, {prefix}end_{c}) + {margin_km}D"

    axes = [
        Axis.equal("step"),
        *(Axis(lower_bound(c), upper_bound(c), CELL_KM) for c in XYZ),
    ]
    conditions = [ORBIT_PAIR_CONDITION]
    for left, right in (("a.", "b."), ("b.", "a.")):
        conditions += [
            f"{lower_bound(c, left)} <= {upper_bound(c, right)}" for c in XYZ
        ]
        conditions += [f"{left}t <= {right}end_t"]
    return spatial_self_join(segments, axes, F.expr(" AND ".join(conditions)))


def _compute_miss_distances(candidates: DataFrame) -> DataFrame:
    """Compute the minimum distance ``miss_km`` and its time ``at`` for segments ``a`` and ``b``.

    Positions at the start and end of the time overlap are interpolated along each segment's
    chord, with a correction for free-fall curvature.
    """

    def interpolate_sql(alias: str, c: str, t: str) -> str:
        fraction = (
            f"coalesce(try_divide({t} - {alias}.t, {alias}.end_t - {alias}.t), 0)"
        )
        arc_correction = (
            f"1 + pull_{alias} * ({t} - {alias}.t) * ({alias}.end_t - {t}) / 2"
        )
        return f"({alias}.{c} + {fraction} * ({alias}.end_{c} - {alias}.{c})) * ({arc_correction})"

    def dot_sql(u: str, v: str) -> str:
        return " + ".join(f"{u}_{c} * {v}_{c}" for c in XYZ)

    pairs = candidates.selectExpr(
        "a.orbit_id AS orbit_a",
        "b.orbit_id AS orbit_b",
        "struct(a.*) AS a",
        "struct(b.*) AS b",
    )
    return stage(
        pairs,
        ["orbit_a", "orbit_b"],
        "miss_km at",
        t0="greatest(a.t, b.t)",
        t1="least(a.end_t, b.end_t)",
        pull_a=_gravity_factor_sql("a."),
        pull_b=_gravity_factor_sql("b."),
        **{
            f"apart_{c}": f"{interpolate_sql('a', c, 't0')} - {interpolate_sql('b', c, 't0')}"
            for c in XYZ
        },
        **{
            f"move_{c}": f"{interpolate_sql('a', c, 't1')} - {interpolate_sql('b', c, 't1')} - apart_{c}"
            for c in XYZ
        },
        unbounded=f"try_divide(-({dot_sql('apart', 'move')}), {dot_sql('move', 'move')})",
        share="least(greatest(unbounded, 0), 1)",
        **{f"miss_{c}": f"apart_{c} + share * move_{c}" for c in XYZ},
        miss_km=f"sqrt({dot_sql('miss', 'miss')})",
        at="t0 + share * (t1 - t0)",
    )
