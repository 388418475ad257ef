"""NumPy reference implementation of near-Earth SGP4 and geodesy for a single element set.

Uses the equations as written in Spacetrack Report No. 3 (1980) rather than the library's rearranged
form, solves Kepler's equation by bisection, and is validated against published test vectors.
"""

from datetime import UTC, datetime, timedelta

import numpy as np

EARTH_RADIUS_KM = 6378.135
KE = 60 / np.sqrt(EARTH_RADIUS_KM**3 / 398600.8)
K2 = 0.001082616 / 2
A30 = 0.00000253881
K4 = 0.375 * 0.00000165597
ELLIPSOID_KM = 6378.1366
FLATTENING = 1 / 298.25642
E2 = FLATTENING * (2 - FLATTENING)
J2000 = datetime(2000, 1, 1, 12, tzinfo=UTC)


def minutes_since(origin: datetime, timestamps) -> np.ndarray:
    return np.array(
        [(timestamp - origin) / timedelta(minutes=1) for timestamp in timestamps]
    )


@np.errstate(all="ignore")
def inertial(elements: dict, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inertial position (km) and status for each ``t``, in minutes since the epoch."""
    e0 = np.float64(elements["eccentricity"])
    bstar = elements["bstar"]
    i0, node0, w0, m0 = np.radians(
        [
            elements["inclination"],
            elements["ra_of_asc_node"],
            elements["arg_of_pericenter"],
            elements["mean_anomaly"],
        ]
    )
    n_kozai = elements["mean_motion"] * 2 * np.pi / 1440
    th, b0 = np.cos(i0), np.sqrt(1 - e0**2)

    a1 = (KE / n_kozai) ** (2 / 3)
    d1 = 1.5 * K2 / a1**2 * (3 * th**2 - 1) / b0**3
    a_approx = a1 * (1 - d1 / 3 - d1**2 - 134 / 81 * d1**3)
    n0 = n_kozai / (1 + 1.5 * K2 / a_approx**2 * (3 * th**2 - 1) / b0**3)
    a0 = (KE / n0) ** (2 / 3)

    perigee = (a0 * (1 - e0) - 1) * EARTH_RADIUS_KM
    s_km = 20 if perigee < 98 else perigee - 78 if perigee < 156 else 78
    s = 1 + s_km / EARTH_RADIUS_KM
    q4 = ((120 - s_km) / EARTH_RADIUS_KM) ** 4
    xi = 1 / (a0 - s)
    eta = a0 * e0 * xi
    psi = abs(1 - eta**2)
    coef = q4 * xi**4 * psi**-3.5
    c1 = (
        bstar
        * coef
        * n0
        * (
            a0 * (1 + 1.5 * eta**2 + 4 * e0 * eta + e0 * eta**3)
            + 1.5 * K2 * xi / psi * (1.5 * th**2 - 0.5) * (8 + 24 * eta**2 + 3 * eta**4)
        )
    )
    c4 = (
        2
        * n0
        * coef
        * a0
        * b0**2
        * (
            2 * eta * (1 + e0 * eta)
            + e0 / 2
            + eta**3 / 2
            - 2
            * K2
            * xi
            / (a0 * psi)
            * (
                3
                * (1 - 3 * th**2)
                * (1 + 1.5 * eta**2 - 2 * e0 * eta - e0 * eta**3 / 2)
                + 0.75
                * (1 - th**2)
                * (2 * eta**2 - e0 * eta - e0 * eta**3)
                * np.cos(2 * w0)
            )
        )
    )

    p2 = (a0 * b0**2) ** 2
    m_df = m0 + n0 * t * (
        1
        + 1.5 * K2 * b0 * (3 * th**2 - 1) / p2
        + 3 / 16 * K2**2 * b0 * (13 - 78 * th**2 + 137 * th**4) / p2**2
    )
    w = w0 + n0 * t * (
        -1.5 * K2 * (1 - 5 * th**2) / p2
        + 3 / 16 * K2**2 * (7 - 114 * th**2 + 395 * th**4) / p2**2
        + 1.25 * K4 * (3 - 36 * th**2 + 49 * th**4) / p2**2
    )
    node = node0 + n0 * t * th * (
        -3 * K2 / p2
        + (1.5 * K2**2 * (4 - 19 * th**2) + 2.5 * K4 * (3 - 7 * th**2)) / p2**2
    )
    node = node - 10.5 * n0 * K2 * th / (a0 * b0) ** 2 * c1 * t**2

    m = m_df
    e = e0 - bstar * c4 * t
    a_drag = 1 - c1 * t
    l_drag = 1.5 * c1 * t**2
    if perigee >= 220:
        if e0 > 1e-4:
            c3 = q4 * xi**5 * A30 * n0 * np.sin(i0) / (K2 * e0)
            delta_m_term = (1 + eta * np.cos(m_df)) ** 3 - (1 + eta * np.cos(m0)) ** 3
            drag_correction = (
                bstar * c3 * np.cos(w0) * t
                - 2 / 3 * q4 * bstar * xi**4 / (e0 * eta) * delta_m_term
            )
            m, w = m + drag_correction, w - drag_correction
        c5 = 2 * coef * a0 * b0**2 * (1 + 2.75 * eta * (eta + e0) + e0 * eta**3)
        d2 = 4 * a0 * xi * c1**2
        d3 = 4 / 3 * a0 * xi**2 * (17 * a0 + s) * c1**3
        d4 = 2 / 3 * a0**2 * xi**3 * (221 * a0 + 31 * s) * c1**4
        e = e - bstar * c5 * (np.sin(m) - np.sin(m0))
        a_drag = a_drag - d2 * t**2 - d3 * t**3 - d4 * t**4
        l_drag = (
            l_drag
            + (d2 + 2 * c1**2) * t**3
            + (3 * d3 + 12 * c1 * d2 + 10 * c1**3) / 4 * t**4
            + (3 * d4 + 12 * c1 * d3 + 6 * d2**2 + 30 * c1**2 * d2 + 15 * c1**4)
            / 5
            * t**5
        )
    e_in_range = (e >= -0.001) & (e < 1)
    e, a = np.maximum(e, 1e-6), a0 * a_drag**2

    j3_term = A30 * np.sin(i0) / (4 * K2 * a * (1 - e**2))
    ax, ay = e * np.cos(w), e * np.sin(w) + j3_term
    u_mean = (
        m + n0 * l_drag + w + j3_term / 2 * ax * (3 + 5 * th) / max(1 + th, 1.5e-12)
    ) % (2 * np.pi)
    low, high = u_mean - 1, u_mean + 1
    for _ in range(54):
        ew = (low + high) / 2
        below_root = ew - ax * np.sin(ew) + ay * np.cos(ew) < u_mean
        low = np.where(below_root, ew, low)
        high = np.where(below_root, high, ew)

    e_sin = ax * np.sin(ew) - ay * np.cos(ew)
    el2 = ax**2 + ay**2
    pl = a * (1 - el2)
    r = a * (1 - ax * np.cos(ew) - ay * np.sin(ew))
    e_sin_scaled = e_sin / (1 + np.sqrt(1 - el2))
    u = np.arctan2(
        np.sin(ew) - ay - ax * e_sin_scaled, np.cos(ew) - ax + ay * e_sin_scaled
    )
    rk = r * (1 - 1.5 * K2 * np.sqrt(1 - el2) / pl**2 * (3 * th**2 - 1))
    rk = rk + K2 / (2 * pl) * (1 - th**2) * np.cos(2 * u)
    uk = u - K2 / (4 * pl**2) * (7 * th**2 - 1) * np.sin(2 * u)
    nk = node + 1.5 * K2 * th / pl**2 * np.sin(2 * u)
    ik = i0 + 1.5 * K2 * th / pl**2 * np.sin(i0) * np.cos(2 * u)
    transverse_axis = np.array(
        [-np.sin(nk) * np.cos(ik), np.cos(nk) * np.cos(ik), np.sin(ik)]
    )
    node_axis = np.array([np.cos(nk), np.sin(nk), 0 * nk])
    status = np.where(
        e_in_range & (pl >= 0), np.where(rk < 1, "decayed", "ok"), "diverged"
    )
    return (
        EARTH_RADIUS_KM * rk * (transverse_axis * np.sin(uk) + node_axis * np.cos(uk))
    ).T, status


def inertial_state_at(elements: dict, timestamps) -> tuple[np.ndarray, np.ndarray]:
    return inertial(elements, minutes_since(elements["epoch"], timestamps))


def sidereal_degrees(timestamps) -> np.ndarray:
    c = minutes_since(J2000, timestamps) / 1440 / 36525
    seconds = (
        67310.54841
        + (876600 * 3600 + 8640184.812866) * c
        + 0.093104 * c**2
        - 6.2e-6 * c**3
    )
    return seconds / 240 % 360


def earth_fixed(points: np.ndarray, timestamps) -> np.ndarray:
    angles = np.radians(sidereal_degrees(timestamps))
    rotated = (points[:, 0] + 1j * points[:, 1]) * np.exp(-1j * angles)
    return np.column_stack([rotated.real, rotated.imag, points[:, 2]])


@np.errstate(all="ignore")
def geodetic(points: np.ndarray) -> np.ndarray:
    """Convert Earth-fixed (ECEF) points to rows of latitude, longitude and altitude."""
    x, y, z = points.T
    p = np.hypot(x, y)
    lat = np.arctan2(z, p)
    for _ in range(12):
        w = np.sqrt(1 - E2 * np.sin(lat) ** 2)
        lat = np.arctan2(z + ELLIPSOID_KM / w * E2 * np.sin(lat), p)
    height = p * np.cos(lat) + z * np.sin(lat) - ELLIPSOID_KM * w
    return np.column_stack([np.degrees(lat), np.degrees(np.arctan2(y, x)), height])


def geodetic_to_ecef(latitude: float, longitude: float, altitude: float) -> np.ndarray:
    lat, lon = np.radians([latitude, longitude])
    prime_vertical_radius = ELLIPSOID_KM / np.sqrt(1 - E2 * np.sin(lat) ** 2)
    r_xy = (prime_vertical_radius + altitude) * np.cos(lat)
    z = (prime_vertical_radius * (1 - E2) + altitude) * np.sin(lat)
    return np.array([r_xy * np.cos(lon), r_xy * np.sin(lon), z])


def ground_track(elements: dict, timestamps) -> list[tuple]:
    """Return ``(latitude, longitude, altitude_km, timestamp)`` rows where propagation succeeds."""
    points, status = inertial_state_at(elements, timestamps)
    coordinates = geodetic(earth_fixed(points, timestamps)).tolist()
    return [
        (*coord, timestamp)
        for coord, timestamp, s in zip(coordinates, timestamps, status)
        if s == "ok"
    ]
