"""Tests that the built-in propagation queries match the reference model on full tables."""

import json
from collections import defaultdict
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from nadirkit.plans import (
    common_sql,
    messages,
    orbits,
    orbits_sql,
    tracks,
    tracks_sql,
    upkeep,
)
from nadirkit.plans.common import START
from nadirkit.schemas import POSITION_FIELDS
from tests.support import brute_force, plain_orbits
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.brute_force import timestamp_range
from tests.support.compare import assert_same_rows, run_sql, collect_tuples

# Half a unit in the last published digit, plus a margin for numerical error between implementations.
POSITION_TOLERANCE = (0, 0, 5.1e-5, 5.1e-5, 5.1e-3, 0)

WITH_EPOCH_SQL = f"""
    SELECT * REPLACE ({common_sql.instant("epoch")} AS epoch), {common_sql.HAS_VALID_ELEMENTS} AS sound"""


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def data(request, data, tmp_path_factory):
    if request.param == "realistic":
        return data
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def result(spark, data, pool):
    """Return a result lookup by query. Queries run concurrently because planning dominates runtime."""
    queries = (
        orbits.propagate_inertial,
        orbits.earth_fixed_positions,
        orbits.position_record,
        messages.position_feed_publish,
        messages.position_feed_restart,
        messages.tracking_end_to_end,
        orbits.catalog_ground_tracks,
        upkeep.gap_backfill,
        orbits.propagation_rejects,
        orbits.reentry_forecast,
        orbits.pass_forecast,
        orbits.prediction_residuals,
        tracks.conjunction_screening,
        tracks.closest_approach_times,
        messages.message_encode,
    )
    futures = {
        q: pool.submit(lambda q: q(spark.newSession(), data).toArrow(), q)
        for q in queries
    }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def newest(data):
    return run_sql(
        data, f"{WITH_EPOCH_SQL} FROM {common_sql.newest('raw_satellites')}"
    ).to_pylist()


@pytest.fixture(scope="module")
def near_earth(newest):
    return [row for row in newest if row["sound"] and row["mean_motion"] > 6.4]


@pytest.fixture(scope="module")
def sets(data):
    return run_sql(
        data, f"FROM ({orbits_sql.DECODED_SETS}) WHERE mean_motion > 6.4"
    ).to_pylist()


@pytest.fixture(scope="module")
def ticks(data):
    return run_sql(data, "SELECT tick_at FROM feed_ticks ORDER BY 1")[
        "tick_at"
    ].to_pylist()


@pytest.fixture(scope="module")
def feed(sets, ticks):
    return [
        (row["name"], row["norad_id"], *position)
        for row in sets
        for position in plain_orbits.ground_track(row, ticks)
    ]


def test_inertial_and_earth_fixed_positions(result, sets):
    time_grid = timestamp_range(START, 300, 24)
    expected_inertial = []
    expected_ecef = []
    sidereal_angles = plain_orbits.sidereal_degrees(time_grid)
    for row in sets:
        points, status = plain_orbits.inertial_state_at(row, time_grid)
        ecef = plain_orbits.earth_fixed(points, time_grid)
        geodetic = plain_orbits.geodetic(ecef)
        for i in np.flatnonzero(status == "ok"):
            expected_inertial.append((row["set_id"], time_grid[i], *points[i]))
            expected_ecef.append(
                (
                    row["set_id"],
                    time_grid[i],
                    sidereal_angles[i],
                    *ecef[i],
                    *geodetic[i],
                )
            )
    assert_same_rows(result(orbits.propagate_inertial), expected_inertial, 1e-5)
    assert_same_rows(result(orbits.earth_fixed_positions), expected_ecef, 1e-5)


def test_feed_in_single_batch(result, feed):
    assert_same_rows(result(orbits.position_record), feed, POSITION_TOLERANCE)


def test_feed_publishes_every_position(result, feed):
    assert_same_rows(result(messages.position_feed_publish), feed, POSITION_TOLERANCE)


def test_restarted_feed_publishes_each_tick_once(result, feed):
    ids_by_tick = defaultdict(list)
    for _, norad_id, *_, tick in feed:
        ids_by_tick[tick].append(norad_id)
    expected = [
        (tick, len(norad_ids), len(set(norad_ids)))
        for tick, norad_ids in ids_by_tick.items()
    ]
    assert_same_rows(result(messages.position_feed_restart), expected)


def test_tracking_end_to_end(result, data, ticks):
    latest_day_filter = (
        "fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM raw_satellites)"
    )
    tracks_by_object = defaultdict(list)
    for row in run_sql(
        data, f"{WITH_EPOCH_SQL} FROM raw_satellites WHERE {latest_day_filter}"
    ).to_pylist():
        if row["sound"] and row["mean_motion"] > 6.4:
            tracks_by_object[
                row["object_name"], row["norad_cat_id"]
            ] += plain_orbits.ground_track(row, ticks)
    expected = []
    for key, track in tracks_by_object.items():
        if altitudes := [position[2] for position in track]:
            last_seen = max(position[3] for position in track)
            stats = (
                np.mean(altitudes),
                min(altitudes),
                max(altitudes),
                len(track),
                last_seen,
            )
            expected.append((*key, *stats))
    assert_same_rows(result(messages.tracking_end_to_end), expected, 5.1e-3)


def test_ground_tracks(result, near_earth):
    time_grid = timestamp_range(START, 10, 360)
    expected = [
        (row["object_name"], row["norad_cat_id"], *position)
        for row in near_earth
        for position in plain_orbits.ground_track(row, time_grid)
    ]
    assert_same_rows(result(orbits.catalog_ground_tracks), expected, POSITION_TOLERANCE)


def test_gap_backfill(result, data, near_earth):
    elements_by_id = {row["norad_cat_id"]: row for row in near_earth}
    expected = []
    for gap in run_sql(data, tracks_sql.TRACKING_GAPS).to_pylist():
        if (row := elements_by_id.get(gap["norad_id"])) and gap["gap_seconds"] <= 900:
            cutoff = gap["gap_end"] - timedelta(seconds=5)
            missing_ticks = [
                t for t in timestamp_range(gap["gap_start"], 10, 91)[1:] if t <= cutoff
            ]
            track = plain_orbits.ground_track(row, missing_ticks)
            expected += [
                (row["object_name"], gap["norad_id"], *position) for position in track
            ]
    assert expected
    assert_same_rows(result(upkeep.gap_backfill), expected, POSITION_TOLERANCE)


def test_propagation_rejects(result, newest, ticks):
    expected = []
    for row in newest:
        if not row["sound"] or row["mean_motion"] <= 6.4:
            statuses = ["deep_space" if row["sound"] else "bad_elements"] * len(ticks)
        else:
            statuses = plain_orbits.inertial_state_at(row, ticks)[1].tolist()
        expected += [
            (
                row["norad_cat_id"],
                status,
                statuses.count(status),
                ticks[statuses.index(status)],
            )
            for status in set(statuses)
        ]
    assert_same_rows(result(orbits.propagation_rejects), expected)


def test_reentry_forecast(result, near_earth):
    time_grid = timestamp_range(START, 3600, 168)
    expected = []
    for row in near_earth:
        points, status = plain_orbits.inertial_state_at(row, time_grid)
        has_reentered = (status != "ok") | (np.linalg.norm(points, axis=1) < 6498.135)
        if has_reentered.any():
            object_fields = (
                row["norad_cat_id"],
                row["object_name"],
                row["object_type"],
            )
            expected.append((*object_fields, time_grid[has_reentered.argmax()]))
    assert expected
    assert_same_rows(result(orbits.reentry_forecast), expected)


def test_pass_forecast(result, near_earth):
    time_grid = timestamp_range(START, 30, 240)
    expected = []
    for row in near_earth:
        points, status = plain_orbits.inertial_state_at(row, time_grid)
        points = plain_orbits.earth_fixed(points, time_grid)
        for site in (
            (lat, lon) for lat in range(-60, 61, 30) for lon in range(-180, 121, 60)
        ):
            lat, lon = np.radians(site)
            zenith = np.array(
                [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
            )
            line_of_sight = points - 6371 * zenith
            elevation = np.degrees(
                np.arcsin(
                    line_of_sight @ zenith / np.linalg.norm(line_of_sight, axis=1)
                )
            )
            visible = np.flatnonzero((status == "ok") & (elevation >= 10))
            for pass_indices in (
                np.split(visible, np.flatnonzero(np.diff(visible) > 1) + 1)
                if len(visible)
                else []
            ):
                pass_bounds = (time_grid[pass_indices[0]], time_grid[pass_indices[-1]])
                expected.append(
                    (
                        row["norad_cat_id"],
                        *site,
                        *pass_bounds,
                        elevation[pass_indices].max(),
                    )
                )
    assert_same_rows(result(orbits.pass_forecast), expected, 1e-6)


def test_prediction_residuals(result, data):
    near_earth_sql = f"(FROM raw_satellites WHERE {common_sql.HAS_VALID_ELEMENTS} AND mean_motion > 6.4)"
    asof_join_sql = f"""
        FROM (FROM satellite_positions WHERE {common_sql.HAS_VALID_POSITION})
        ASOF JOIN ({WITH_EPOCH_SQL} FROM {common_sql.newest(near_earth_sql, "fetched_at")})
            ON norad_id = norad_cat_id AND timestamp >= fetched_at
        ORDER BY norad_id, fetched_at"""
    residuals_by_id = defaultdict(list)
    rows_by_version = groupby(
        run_sql(data, asof_join_sql).to_pylist(), itemgetter("norad_id", "fetched_at")
    )
    for (norad_id, _), group in rows_by_version:
        rows = list(group)
        times = [row["timestamp"] for row in rows]
        points, status = plain_orbits.inertial_state_at(rows[0], times)
        observed = np.array(
            [[row["latitude"], row["longitude"], row["altitude_km"]] for row in rows]
        )
        errors = (
            plain_orbits.earth_fixed(points, times)
            - plain_orbits.geodetic_to_ecef(*observed.T).T
        )
        residuals_by_id[norad_id] += np.linalg.norm(errors, axis=1)[
            status == "ok"
        ].tolist()
    expected = [
        (
            norad_id,
            len(residuals),
            np.median(residuals),
            max(residuals),
            sum(value > 50 for value in residuals),
        )
        for norad_id, residuals in residuals_by_id.items()
        if residuals
    ]
    assert_same_rows(result(orbits.prediction_residuals), expected, 1e-5)


def test_conjunction_screening(result, near_earth):
    expected = brute_force.find_conjunctions(near_earth, START, 10, 360)
    assert expected
    assert_same_rows(result(tracks.conjunction_screening), expected, 1e-6)


def test_closest_approach_times(result, near_earth):
    actual = collect_tuples(result(tracks.closest_approach_times))
    assert actual
    brute_force.assert_closest_approaches(actual, near_earth, START, 3600)


def test_replayed_messages_match_stored_positions(result, data):
    replayed_rows = collect_tuples(result(messages.message_encode))
    iso_timestamp_sql = common_sql.iso_text("timestamp")
    expected_sql = (
        f"SELECT * REPLACE ({iso_timestamp_sql} AS timestamp) FROM satellite_positions"
    )
    assert_same_rows([row[1:] for row in replayed_rows], run_sql(data, expected_sql), 0)
    for message, *values in replayed_rows:
        assert list(json.loads(message).items()) == list(zip(POSITION_FIELDS, values))
