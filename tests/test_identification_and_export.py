"""Tests that position identification matches brute force and that exported TLEs round-trip."""

import numpy as np
import pytest

from nadirkit.functions.geometry import XYZ
from nadirkit.operators import propagation, tle
from nadirkit.operators.catalog import get_current_elements
from nadirkit.plans import common, common_sql, orbits
from nadirkit.schemas import ELEMENTS
from tests.support import plain_orbits
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.rows import (
    ELEMENT_ROW_SCHEMA,
    BASE_TIME,
    at,
    element_row,
    frame,
    positions,
)


def compute_ecef_positions(spark, catalog_df, times: list) -> dict[int, np.ndarray]:
    """Return each object's ECEF positions at `times`, which must be distinct and sorted."""
    elements_df = get_current_elements(catalog_df)
    inertial = {}
    for row in collect_dicts(elements_df.filter("mean_motion > 6.4")):
        points, status = plain_orbits.inertial_state_at(row, times)
        inertial[row["norad_cat_id"]] = np.where(
            (status == "ok")[:, None], points, np.nan
        )
    ticks_df = frame(spark, {"tick_at": "TIMESTAMP"}, [(time,) for time in times])
    deep_space_df = propagation.filter_successful_states(
        propagation.propagate_deep_space_at_ticks(elements_df, ticks_df)
    )
    index_by_time = {time: i for i, time in enumerate(times)}
    for norad_id, time, *point in collect_tuples(
        deep_space_df.select("norad_cat_id", "timestamp", *XYZ)
    ):
        if norad_id not in inertial:
            inertial[norad_id] = np.full((len(times), 3), np.nan)
        inertial[norad_id][index_by_time[time]] = point
    return {
        norad_id: plain_orbits.earth_fixed(points, times)
        for norad_id, points in inertial.items()
    }


def expected_matches(spark, catalog_df, points: list[tuple]) -> list[tuple]:
    times = sorted({point[1] for point in points})
    ecef_by_id = compute_ecef_positions(spark, catalog_df, times)
    expected = []
    ecef_by_time = dict(zip(times, np.stack(list(ecef_by_id.values()), axis=1)))
    for point in points:
        distances = np.linalg.norm(
            ecef_by_time[point[1]] - plain_orbits.geodetic_to_ecef(*point[2:]), axis=1
        )
        candidates = sorted(
            (float(km), norad_id)
            for km, norad_id in zip(distances, ecef_by_id)
            if km < 50
        )
        expected.append(
            (
                *point,
                len(candidates),
                *(candidates[0][::-1] if candidates else (None, None)),
            )
        )
    return expected


def test_position_identification_matches_brute_force(spark, data):
    unmatched_sql = """
        SELECT DISTINCT norad_id, timestamp, latitude, longitude, altitude_km
        FROM satellite_positions ANTI JOIN raw_satellites ON norad_id = norad_cat_id
        WHERE timestamp IS NOT NULL AND isfinite(altitude_km)
          AND abs(latitude) <= 90 AND abs(longitude) <= 180"""
    expected = expected_matches(
        spark, common.catalog(spark, data), collect_tuples(run_sql(data, unmatched_sql))
    )
    assert any(row[5] for row in expected)
    assert_same_rows(orbits.position_identification(spark, data), expected, 1e-5)


def test_tle_export_round_trips_within_field_precision(spark, data):
    exported_df = orbits.catalog_tle_export(spark, data)
    epoch_sql = common_sql.instant("epoch")
    latest = f"SELECT * REPLACE ({epoch_sql} AS epoch), {common_sql.HAS_VALID_ELEMENTS} AS sound"
    latest = run_sql(
        data, f"{latest} FROM {common_sql.newest('raw_satellites')}"
    ).to_pylist()
    latest_by_id = {row["norad_cat_id"]: row for row in latest}
    expected = [
        (norad_id, row["object_name"], row["sound"])
        for norad_id, row in latest_by_id.items()
    ]
    assert_same_rows(
        exported_df.selectExpr("norad_cat_id", "name", "status <> 'unsound'"), expected
    )

    decoded_rows = collect_dicts(tle.decode_sets(exported_df))
    assert (
        len(decoded_rows) == exported_df.filter("length(line1 || line2) = 138").count()
    )
    assert len(decoded_rows) > 0.95 * sum(row["sound"] for row in latest)
    for actual in decoded_rows:
        row = latest_by_id[actual["norad_cat_id"]]
        assert (
            actual["checksum_ok"]
            and actual["norad_id"] == row["norad_cat_id"] % 100_000
        )
        assert abs((actual["epoch"] - row["epoch"]).total_seconds()) <= 432e-6
        bstar_precision = 1e-4 * abs(row["bstar"]) + 1e-14
        precision = {
            "mean_motion": 1e-8,
            "eccentricity": 1e-7,
            "bstar": bstar_precision,
        }
        assert all(
            abs(actual[field] - row[field]) <= 0.5001 * precision.get(field, 1e-4)
            for field in ELEMENTS
        )


EDGE_CASES = [
    ({"norad_cat_id": -1}, "unwritable"),
    ({"mean_anomaly": -1e-9}, "unwritable"),
    ({"inclination": 999.99996}, "unwritable"),
    ({"eccentricity": 0.99999996}, "unwritable"),
    ({"mean_motion": 99.999999996}, "unwritable"),
    ({"bstar": 999_996_000.0}, "unwritable"),
    ({"epoch": BASE_TIME.replace(1956, 12, 31, 23, 59, 59)}, "unwritable"),
    ({"epoch": BASE_TIME.replace(2056, 12, 31, 23, 59, 59, 999_900)}, "unwritable"),
    ({"eccentricity": 1.0}, "unsound"),
    ({"epoch": None}, "unsound"),
    ({"norad_cat_id": 1_200_034}, "1 00034U"),
    ({"inclination": 999.99994, "ra_of_asc_node": -0.0}, " 999.9999   0.0000 0010000 "),
    ({"bstar": -0.000999996}, " -10000-2 "),
    ({"bstar": 1.26e-13}, "  00013-9 "),
    ({"bstar": 0.0}, "00000+0  00000+0 0"),
    (
        {"epoch": BASE_TIME.replace(1956, 12, 31, 23, 59, 59, 999_900)},
        " 57001.00000000 ",
    ),
    ({"epoch": BASE_TIME.replace(2024, 12, 31, 18)}, " 24366.75000000 "),
]


@pytest.fixture(scope="module")
def edge_sets(spark) -> list[dict]:
    rows = [element_row() | overrides for overrides, _ in EDGE_CASES]
    return collect_dicts(tle.encode_sets(frame(spark, ELEMENT_ROW_SCHEMA, rows)))


@pytest.mark.parametrize("case", range(len(EDGE_CASES)))
def test_tle_encoding_handles_boundary_values(edge_sets, case):
    actual = edge_sets[case]
    expected = EDGE_CASES[case][1]
    if expected.startswith("un"):
        assert (actual["status"], actual["line1"], actual["line2"]) == (
            expected,
            None,
            None,
        )
    else:
        assert (
            actual["status"] == "ok" and expected in actual["line1"] + actual["line2"]
        )
