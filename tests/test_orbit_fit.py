from collections import Counter
from itertools import groupby

import numpy as np
from nadirkit.plans import common_sql, orbits
from tests.support import plain_orbits
from tests.support.brute_force import timestamp_range
from tests.support.compare import collect_dicts, run_sql, collect_tuples
from tests.support.rows import at, positions


def make_arc_with_stale_fix(spark, true_elements: dict):
    """Build a two-minute arc whose last position fix is about 100 m off, plus one week-old fix."""
    track = plain_orbits.ground_track(
        true_elements, [at(hours=-170), *timestamp_range(at(), 10, 12)]
    )
    rows = [
        (
            "A",
            1,
            round(lat, 4),
            round(lon + 0.001 * (i == 12), 4),
            round(altitude_km, 2),
            time,
        )
        for i, (lat, lon, altitude_km, time) in enumerate(track)
    ]
    return positions(spark, rows)


def test_fitted_orbits_reproduce_observed_positions(spark, data):
    fits = collect_dicts(orbits.orbit_fit_from_positions(spark, data))
    fitted_by_id = {fit["norad_id"]: fit for fit in fits if fit["status"] == "fitted"}
    observations = run_sql(
        data, f"FROM satellite_positions WHERE {common_sql.HAS_VALID_POSITION}"
    )
    observations = observations.sort_by("norad_id")
    distinct_fixes = set(collect_tuples(observations.select(["norad_id", "timestamp"])))
    assert {fit["norad_id"]: fit["n_fixes"] for fit in fits} == Counter(
        k for k, _ in distinct_fixes
    )
    assert len(fitted_by_id) > 0.9 * len(fits)
    assert "uncatalogued" in {fit["catalog_state"] for fit in fitted_by_id.values()}

    median_errors_km = []
    for norad_id, group in groupby(
        observations.to_pylist(), lambda row: row["norad_id"]
    ):
        if norad_id in fitted_by_id and fitted_by_id[norad_id]["mean_motion"] > 6.4:
            _, _, *geodetic, times = zip(*(row.values() for row in group))
            inertial, _ = plain_orbits.inertial_state_at(fitted_by_id[norad_id], times)
            predicted = plain_orbits.earth_fixed(inertial, times)
            residuals = predicted - plain_orbits.geodetic_to_ecef(*np.array(geodetic)).T
            median_errors_km.append(np.median(np.linalg.norm(residuals, axis=1)))
    assert np.median(median_errors_km) < 3 and np.quantile(median_errors_km, 0.95) < 50
