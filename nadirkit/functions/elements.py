"""Orbital properties derived from mean elements without propagation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nadirkit.functions.earth import J2, MU_KM3_S2, RADIUS_KM
from nadirkit.schemas import ELEMENTS

# Revolutions per day of a 225-minute orbit. Lunar and solar perturbations are significant for
# periods this long or longer.
DEEP_SPACE_MEAN_MOTION = 6.4


def is_sound(epoch: Column | str = "epoch") -> Column:
    """Return whether the elements are finite and elliptical and ``epoch`` is set. Never null."""
    all_finite = " AND ".join(f"abs({name}) < double('inf')" for name in ELEMENTS)
    is_elliptical = "mean_motion > 0 AND eccentricity >= 0 AND eccentricity < 1"
    return F.expr(f"coalesce({all_finite} AND {is_elliptical}, false)") & F.isnotnull(
        epoch
    )


def is_near_earth() -> Column:
    """Return whether the orbital period is under 225 minutes."""
    return F.col("mean_motion") > DEEP_SPACE_MEAN_MOTION


def is_deep_space() -> Column:
    """Return whether the elements are valid and the period is at least 225 minutes. Never null."""
    return is_sound() & ~is_near_earth()


def semi_major_km() -> Column:
    """Compute the semi-major axis using Kepler's third law."""
    angular_rate = "mean_motion * 2 * pi() / 86400"
    return F.expr(
        f"pow(nvl(try_divide({MU_KM3_S2}, pow({angular_rate}, 2)), double('inf')), 1 / 3)"
    )


def node_drift_per_day() -> Column:
    """Compute the nodal precession due to the Earth's oblateness (J2), in degrees per day."""
    semi_latus = semi_major_km() * F.expr("1 - eccentricity * eccentricity")
    j2_factor = F.expr(f"-540 * {J2} * mean_motion * cos(radians(inclination))")
    return j2_factor * F.pow(F.try_divide(F.lit(RADIUS_KM), semi_latus), 2)
