"""The SGP4 orbit model as Spark expressions.

The equations and symbols are those of Hoots and Roehrich, *Spacetrack Report No. 3* (1980), with
the corrections of Vallado et al., *Revisiting Spacetrack Report #3* (AIAA 2006-6753). Lengths are
in Earth radii, times in minutes and angles in radians until the last step.

Work is split at the row fan-out: ``with_orbit_terms`` runs once per element set, the caller joins
the result with timestamps, and ``propagate`` runs once per pair. Neither function shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.earth import J2, J3, J4, KE, RADIUS_KM
from nadirkit.functions.elements import is_near_earth, is_sound
from nadirkit.operators.formulas import stage

GRAVITY_TERMS = "unusable e0 incl sin_i cos_i node0 argp0 m0 n0 a0 m_dot argp_dot node_dot j3_longitude"
DRAG_TERMS = "c1 c4 c5 d2 d3 d4 l3 l4 l5 eta node_drag argp_drag m_drag swing0 sin_m0"
TERMS = f"{GRAVITY_TERMS} {DRAG_TERMS}".split()

# Long-period J3 coefficient, guarded against division by zero at an inclination of 180 degrees.
J3_LONGITUDE = (
    f"{-J3 / J2 / 4}D * sin_i * (3 + 5 * cos_i) / greatest(1 + cos_i, 1.5e-12)"
)

KEPLER_STEPS = 10


def with_orbit_terms(elements: DataFrame, deep_space: bool = False) -> DataFrame:
    """Add the model's time-independent ``TERMS`` to rows with an ``epoch`` timestamp and elements.

    Invalid rows are kept and never fail the job. ``unusable`` gives the reason a row cannot be
    propagated: ``bad_elements``, or ``deep_space`` for a long period unless in deep-space mode.
    """
    unusable_reason = F.when(~is_sound(), "bad_elements")
    if not deep_space:
        unusable_reason = unusable_reason.when(~is_near_earth(), "deep_space")
    rows = _with_gravity_terms(
        elements.withColumn("unusable", unusable_reason), elements.columns
    )
    return _with_drag_terms(rows, deep_space)


def _with_gravity_terms(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Recover Brouwer's mean motion from the published value and add the secular angular rates."""
    return stage(
        rows,
        keep_columns,
        GRAVITY_TERMS,
        e0="if(unusable IS NULL, eccentricity, NULL)",
        incl="radians(inclination)",
        sin_i="sin(radians(inclination))",
        cos_i="cos(radians(inclination))",
        node0="radians(ra_of_asc_node)",
        argp0="radians(arg_of_pericenter)",
        m0="radians(mean_anomaly)",
        n_published="mean_motion / (720 / pi())",
        theta2="cos_i * cos_i",
        beta2="1 - e0 * e0",
        a1=f"pow(try_divide({KE}D, n_published), 2 / 3)",
        bulge=f"{0.75 * J2}D * (3 * theta2 - 1) / (beta2 * sqrt(beta2))",
        delta1="try_divide(bulge, a1 * a1)",
        a2="a1 * (1 - delta1 * (1 / 3 + delta1 * (1 + 134 / 81 * delta1)))",
        n0="try_divide(n_published, 1 + try_divide(bulge, a2 * a2))",
        a0=f"pow(try_divide({KE}D, n0), 2 / 3)",
        k2=f"{1.5 * J2}D * n0 * pow(a0 * beta2, -2)",
        k22=f"{0.75 * J2 * J2}D * n0 * pow(a0 * beta2, -4)",
        k4=f"{-15 / 32 * J4}D * n0 * pow(a0 * beta2, -4)",
        m_dot="""n0 + sqrt(beta2) * (k2 / 2 * (3 * theta2 - 1)
                                     + k22 / 16 * (13 + theta2 * (137 * theta2 - 78)))""",
        argp_dot="""k2 / 2 * (5 * theta2 - 1) + k22 / 16 * (7 + theta2 * (395 * theta2 - 114))
                    + k4 * (3 + theta2 * (49 * theta2 - 36))""",
        node_dot="cos_i * (k22 / 2 * (4 - 19 * theta2) + 2 * k4 * (3 - 7 * theta2) - k2)",
        j3_longitude=J3_LONGITUDE,
    )


def _with_drag_terms(rows: DataFrame, deep_space: bool) -> DataFrame:
    """Add the drag coefficients, premultiplied by ``bstar``.

    The model omits the higher-order terms below a perigee of 220 km and in deep space. They are set
    to zero here, so the per-timestamp formulas need no branching.
    """
    perigee_km = f"(a0 * (1 - e0) - 1) * {RADIUS_KM}D"
    return stage(
        rows,
        rows.columns,
        DRAG_TERMS,
        higher="false" if deep_space else f"{perigee_km} >= 220",
        s=f"1 + least(greatest({perigee_km} - 78, 20), 78) / {RADIUS_KM}D",
        beta2="1 - e0 * e0",
        zonal="3 * cos_i * cos_i - 1",
        xi="try_divide(1, a0 - s)",
        eta="a0 * e0 * xi",
        eta2="eta * eta",
        e_eta="e0 * eta",
        psi2="nullifzero(abs(1 - eta * eta))",
        density=f"pow(({1 + 120 / RADIUS_KM}D - s) * xi, 4)",
        drag="bstar * density * pow(psi2, -3.5)",
        c1=f"""drag * n0 * (a0 * (1 + 1.5 * eta2 + e_eta * (4 + eta2))
                            + {0.375 * J2}D * xi / psi2 * zonal * (8 + 3 * eta2 * (8 + eta2)))""",
        c4=f"""2 * drag * n0 * beta2 * (
                   a0 * (eta * (2 + eta2 / 2) + e0 * (0.5 + 2 * eta2))
                   - {J2}D * xi / psi2 * (
                       0.75 * sin_i * sin_i * (2 * eta2 - e_eta * (1 + eta2)) * cos(2 * argp0)
                       - 3 * zonal * (1 - 2 * e_eta + eta2 * (3 - e_eta) / 2)))""",
        c5="if(higher, 2 * drag * a0 * beta2 * (1 + 2.75 * (eta2 + e_eta) + e_eta * eta2), 0)",
        d2="if(higher, 4 * a0 * xi * c1 * c1, 0)",
        d3="d2 * xi * c1 * (17 * a0 + s) / 3",
        d4="d2 * a0 * xi * xi * c1 * c1 * (221 * a0 + 31 * s) / 6",
        l3="if(higher, d2 + 2 * c1 * c1, 0)",
        l4="if(higher, (3 * d3 + c1 * (12 * d2 + 10 * c1 * c1)) / 4, 0)",
        l5="""if(higher,
                 (3 * d4 + 12 * c1 * d3 + 6 * d2 * d2) / 5 + 3 * c1 * c1 * (2 * d2 + c1 * c1),
                 0)""",
        node_drag=f"{-5.25 * J2}D * n0 * cos_i * c1 * pow(a0, -2) / beta2",
        argp_drag=f"""if(higher AND e0 > 1e-4,
                         {-2 * J3 / J2}D * bstar * density * xi * n0 * sin_i * cos(argp0) / e0,
                         0)""",
        m_drag="if(higher AND e0 > 1e-4, try_divide(-2 / 3 * bstar * density, e_eta), 0)",
        swing0="pow(1 + eta * cos(m0), 3)",
        sin_m0="sin(m0)",
    )


def propagate(rows: DataFrame) -> DataFrame:
    """Replace the orbit terms with the inertial (TEME) position at each row's ``timestamp``.

    ``status`` is ``ok``, the reason from ``with_orbit_terms``, ``diverged`` if drag has pushed
    the elements out of range, or ``decayed`` if the position is inside the Earth.
    """
    return with_orbit_position(
        rows,
        [name for name in rows.columns if name not in TERMS],
        t="(unix_micros(timestamp) - unix_micros(epoch)) / 6e7",
        swing="1 + eta * cos(m0 + m_dot * t)",
        shift="argp_drag * t + m_drag * (swing * swing * swing - swing0)",
        shrink="1 - t * (c1 + t * (d2 + t * (d3 + t * d4)))",
        a="a0 * shrink * shrink",
        e_mean="e0 - c4 * t - c5 * (sin(m0 + m_dot * t + shift) - sin_m0)",
        in_range="e_mean >= -1e-3 AND e_mean < 1",
        e="greatest(e_mean, 1e-6)",
        m="m0 + m_dot * t + shift + n0 * t * t * (1.5 * c1 + t * (l3 + t * (l4 + t * l5)))",
        argp="argp0 + argp_dot * t - shift",
        node="node0 + t * (node_dot + t * node_drag)",
    )


def with_orbit_position(
    rows: DataFrame, keep_columns: Sequence[str], /, **mean_elements: str
) -> DataFrame:
    """Convert the mean elements at a timestamp to ``x_km``, ``y_km``, ``z_km`` and ``status``.

    ``rows`` or ``mean_elements`` must supply ``a``, ``e``, ``m``, ``argp``, ``node``, ``in_range``,
    ``unusable``, ``incl``, ``sin_i``, ``cos_i`` and ``j3_longitude``.
    """
    passthrough_columns = [*keep_columns, "unusable", "incl", "sin_i", "cos_i"]
    long_period_df = stage(
        rows,
        passthrough_columns,
        "a node in_range ax ay u",
        **mean_elements,
        per_p="try_divide(1, a * (1 - e * e))",
        ax="e * cos(argp)",
        ay=f"e * sin(argp) + {-J3 / J2 / 2}D * sin_i * per_p",
        u="(m + argp + j3_longitude * ax * per_p) % (2 * pi())",
    )
    return _with_short_period_terms(_solve_kepler(long_period_df), keep_columns)


def _solve_kepler(rows: DataFrame) -> DataFrame:
    """Solve for the eccentric longitude with clamped Newton steps; converged rows stop updating."""
    iterations = {}
    previous, current = "u + 1", "u"
    for i in range(KEPLER_STEPS):
        residual = f"u - {current} + ax * sin({current}) - ay * cos({current})"
        derivative = f"1 - ax * cos({current}) - ay * sin({current})"
        step = f"least(greatest(try_divide({residual}, {derivative}), -0.95D), 0.95D)"
        iterations[f"w{i}"] = (
            f"if(abs({current} - ({previous})) < 1e-9, {current}, {current} + {step})"
        )
        previous, current = current, f"w{i}"
    return stage(
        rows,
        rows.columns,
        "sin_w cos_w",
        **iterations,
        sin_w=f"sin({current})",
        cos_w=f"cos({current})",
    )


def _with_short_period_terms(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Apply the short-period J2 corrections and compute the Cartesian position and status."""
    return stage(
        rows,
        keep_columns,
        "x_km y_km z_km status",
        r_over_a="1 - ax * cos_w - ay * sin_w",
        beta="sqrt(1 - ax * ax - ay * ay)",
        p="a * (1 - ax * ax - ay * ay)",
        bend="(ax * sin_w - ay * cos_w) / (1 + beta)",
        j2_p=f"try_divide({J2 / 2}D, p)",
        j2_p2="try_divide(j2_p, p)",
        sin_u="try_divide(sin_w - ay - ax * bend, r_over_a)",
        cos_u="try_divide(cos_w - ax + ay * bend, r_over_a)",
        sin_2u="2 * sin_u * cos_u",
        cos_2u="1 - 2 * sin_u * sin_u",
        r_km=f"""{RADIUS_KM}D * (a * r_over_a * (1 - 1.5 * j2_p2 * beta * (3 * cos_i * cos_i - 1))
                                 + j2_p / 2 * sin_i * sin_i * cos_2u)""",
        u_k="atan2(sin_u, cos_u) - j2_p2 / 4 * (7 * cos_i * cos_i - 1) * sin_2u",
        node_k="node + 1.5 * j2_p2 * cos_i * sin_2u",
        i_k="incl + 1.5 * j2_p2 * cos_i * sin_i * cos_2u",
        x_km="r_km * (cos(node_k) * cos(u_k) - sin(node_k) * cos(i_k) * sin(u_k))",
        y_km="r_km * (sin(node_k) * cos(u_k) + cos(node_k) * cos(i_k) * sin(u_k))",
        z_km="r_km * sin(i_k) * sin(u_k)",
        status=f"""CASE WHEN unusable IS NOT NULL THEN unusable
                        WHEN (in_range AND p >= 0 AND r_km < double('inf')) IS NOT TRUE
                            THEN 'diverged'
                        WHEN r_km < {RADIUS_KM}D THEN 'decayed'
                        ELSE 'ok' END""",
    )
