"""Check queries against hand-computed results for boundary values and ties."""

import json
import math
from datetime import date

import pytest

from nadirkit.plans import catalog, dashboard, messages, tracks, upkeep
from nadirkit.schemas import INPUT_SCHEMAS, POSITION_FIELDS
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import BASE_TIME, at, catalog_row, position, write_parquet

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", INPUT_SCHEMAS[name], rows)
        return collect_tuples(query(spark, str(tmp_path)))

    return run_query


def march_date(day: int) -> date:
    return date(2025, 3, day)


def catalog_row_from_apsides(
    norad_id: int, perigee_km: float, apogee_km: float, **overrides
) -> dict:
    semi_major_axis = 6378.135 + (perigee_km + apogee_km) / 2
    mean_motion = math.sqrt(398600.8 / semi_major_axis**3) * SECONDS_PER_DAY / math.tau
    eccentricity = (apogee_km - perigee_km) / 2 / semi_major_axis
    return catalog_row(
        norad_id, mean_motion=mean_motion, eccentricity=eccentricity, **overrides
    )


def test_display_track_spans_90_degrees_either_side_of_object(run):
    rows = [position(0), position(1, latitude=-30.0, longitude=10.0)]
    track_points = sorted(run(dashboard.display_tracks, satellite_positions=rows))
    assert len(track_points) == 60
    assert_same_rows(
        track_points[::59], [("A", 0, -80.0, 20.0), ("A", 59, 100.0, 20.0)]
    )


def test_type_shares_count_all_snapshots_and_are_case_sensitive(run):
    object_types = ["active", "active", "Active", None]
    rows = [
        catalog_row(object_type=object_type, fetched_at=at(days=i))
        for i, object_type in enumerate(object_types)
    ]
    expected = [("active", 2, 0.5), ("Active", 1, 0.25), (None, 1, 0.25)]
    assert_same_rows(run(catalog.type_shares, raw_satellites=rows), expected)


def test_resample_interpolates_across_antimeridian_and_skips_gaps_over_one_minute(run):
    rows = [
        position(15, longitude=178.0),
        position(75, latitude=4.0, longitude=-178.0, altitude=440.0),
        position(135.000001),
        position(300, longitude=180.0),
    ]
    expected = [(1, at(60), 3.0, -179.0, 430.0), (1, at(300), 0.0, -180.0, 400.0)]
    assert_same_rows(run(tracks.track_resample, satellite_positions=rows), expected)


def test_identity_history_spans_missing_days_and_adds_version_on_revert(run):
    names_by_day = {0: "X", 3: "X", 4: "X", 4.5: None, 5: "X"}
    rows = [
        catalog_row(object_name=name, fetched_at=at(days=day))
        for day, name in names_by_day.items()
    ]
    assert sorted(run(catalog.catalog_identity_history, raw_satellites=rows)) == [
        (1, march_date(15), march_date(19), "X", "active", 2),
        (1, march_date(19), march_date(20), None, "active", 1),
        (1, march_date(20), None, "X", "active", 1),
    ]


def test_replay_frame_includes_positions_at_frame_time_and_keeps_ties(run):
    rows = [
        position(-7200),
        position(-7200),
        position(-3599.999999),
        position(0.000001),
    ]
    frames = run(dashboard.globe_replay_frames, satellite_positions=rows)
    expected = [(at(-7200), at(-7200)), (at(-3600), at(-7200))] * 2 + [
        (BASE_TIME, at(-3599.999999))
    ]
    assert_same_rows([(row[0], row[-1]) for row in frames], expected)


def test_lowest_objects_keeps_ties_at_rank_ten(run):
    altitudes = [0, *range(1, 11), 10, 11]
    rows = [
        position(t, norad_id=i, altitude=km)
        for i, km in enumerate(altitudes)
        for t in (9, 5)
    ]
    expected = [
        (march_date(15), i, min(i, 10), min(i, 10), at(5)) for i in range(1, 12)
    ]
    assert_same_rows(
        run(dashboard.lowest_objects_per_day, satellite_positions=rows), expected
    )


def test_density_grid_clamps_pole_and_wraps_antimeridian(run):
    rows = [
        position(latitude=90.0, longitude=180.0),
        position(norad_id=None, latitude=84.0, longitude=-174.0001),
        position(latitude=90.0001),
    ]
    area = 6371**2 * math.radians(6) * (1 - math.sin(math.radians(84))) / 1e6
    actual = run(dashboard.ground_density_grid, satellite_positions=rows)
    assert_same_rows(actual, [(84, -180, 2, 1, 2 / area)])


def test_shell_census_counts_crossing_and_resident_objects(run):
    rows = [
        catalog_row_from_apsides(1, 449, 501),
        catalog_row_from_apsides(2, 451, 499),
        catalog_row_from_apsides(3, 1999, 2100),
        catalog_row_from_apsides(4, 2001, 2002),
    ]
    counts = [(400, 1, 0), (450, 2, 2), (500, 1, 0), (1950, 1, 0)]
    expected = [(shell, "active", *rest) for shell, *rest in counts]
    assert_same_rows(run(catalog.altitude_shell_census, raw_satellites=rows), expected)


def test_decay_trend_requires_three_distinct_epochs(run):
    history = [
        (1, 1, 500),
        (1, 2, 499),
        (1, 3, 495),
        (2, 1, 500),
        (2, 2, 499),
        (2, 2, 498),
    ]
    rows = [
        catalog_row_from_apsides(norad_id, km, km, epoch=f"2025-03-0{day}")
        for norad_id, day, km in history
    ]
    expected = [(1, 3, at(days=-12), -2.5, 495.5)]
    assert_same_rows(run(catalog.decay_trend_fit, raw_satellites=rows), expected)


def test_coverage_joins_positions_to_same_day_catalog_snapshot(run):
    catalog_rows = [*map(catalog_row, (1, 1, 2)), catalog_row(3, fetched_at=at(-1))]
    position_rows = [position(5), position(5), position(SECONDS_PER_DAY)]
    actual = run(
        catalog.tracking_coverage,
        satellite_positions=position_rows,
        raw_satellites=catalog_rows,
    )
    assert sorted(actual) == [
        (march_date(15), 1, "tracked", 2, at(5)),
        (march_date(15), 2, "silent", 0, None),
        (march_date(16), 1, "uncatalogued", 1, at(SECONDS_PER_DAY)),
    ]


def test_position_quality_report_counts_each_violation(run):
    rows = [
        *[position(0, latitude=90.0, longitude=-180.0)] * 3,
        position(1),
        position(1, name=None),
        position(2, altitude=0.0, latitude=None),
        position(None, norad_id=None, longitude=180.0001),
    ]
    expected = [(march_date(15), 6, 2, 1, 1, 1, 1), (None, 1, 0, 1, 0, 1, 0)]
    assert_same_rows(
        run(upkeep.position_quality_report, satellite_positions=rows), expected
    )


def test_catalog_quality_report_counts_each_violation(run):
    rows = [
        catalog_row(1, epoch="2025-03-12T00:00:00"),
        catalog_row(1, epoch="2025-03-11T23:59:59.999999", object_type="Debris"),
        catalog_row(2, eccentricity=1.0, object_type=None),
        catalog_row(None, eccentricity=0.0),
    ]
    actual = run(catalog.catalog_quality_report, raw_satellites=rows)
    assert actual == [(march_date(15), 4, 2, 1, 1, 1, 1, 2)]


def test_value_with_duplicate_keys_is_rejected_as_bad_value_not_missing_key(run):
    # These messages are corrupted on purpose.
    valid_json = json.dumps(dict(zip(POSITION_FIELDS, position())), default=str)
    duplicate_key_json = '{"a":1,"a":2}'
    invalid_payloads = [
        valid_json.replace('"A"', duplicate_key_json),
        valid_json.replace('"name": "A"', f'"other": {duplicate_key_json}'),
    ]
    rows = [
        (i, BASE_TIME, payload.encode())
        for i, payload in enumerate([*invalid_payloads, valid_json])
    ]
    expected = [(0, BASE_TIME, "bad_value"), (1, BASE_TIME, "missing_key")]
    assert_same_rows(run(messages.message_rejects, position_messages=rows), expected)
