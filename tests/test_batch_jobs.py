"""Tests for the output of the batch jobs, including reruns and interrupted runs."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nadirkit.jobs import backfill, rollups, staging
from nadirkit.jobs.catalog import check_element_sets, load_catalog, merge_element_sets
from nadirkit.jobs.dashboard import refresh_dashboard
from nadirkit.jobs.retention import (
    CompactionStats,
    ExpiryStats,
    clean_log_files,
    clean_logs,
    compact_positions,
    expire_positions,
    merge_small_files,
    store_logs,
)
from nadirkit.jobs.tracks import store_ground_tracks, store_polylines
from nadirkit.schemas import CATALOG_FIELDS, ELEMENT_RECORD_JSON, INPUT_SCHEMAS
from nadirkit.sources.tables import Batch, Table
from nadirkit.warehouse import Warehouse
from tests.support.awkward_tables import LINES
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.rows import BASE_TIME, at, catalog_row, frame, position, positions

BODY_SCHEMA = {"body": "STRING"}
SECONDS_PER_DAY = 86_400


def records(spark, *ids, extra=()):
    bodies = [
        json.dumps({key: catalog_row(k)[key] for key in ELEMENT_RECORD_JSON})
        for k in ids
    ]
    return frame(spark, BODY_SCHEMA, [(body,) for body in [*bodies, *extra]])


def read_document(warehouse, name: str):
    """Concatenate a document's part files and parse them as JSON, without Spark."""
    parts = sorted(Path(warehouse.root, name).glob("part-*"))
    return json.loads(b"".join(part.read_bytes() for part in parts))


def total_parquet_bytes(warehouse) -> int:
    return sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))


@pytest.fixture(params=["_write", "_empty"])
def interrupt(monkeypatch, warehouse, request):
    """Return a runner that fails a job after a write or partial delete on the positions table."""
    original_method = getattr(Table, request.param)

    def failing_method(table, arg, *args):
        if table.path != warehouse.positions.path:
            return original_method(table, arg, *args)
        original_method(table, arg[:1] if isinstance(arg, list) else arg, *args)
        raise InterruptedError

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, request.param, failing_method)
            job()

    return run


def test_catalog_load_overwrites_its_day_and_rejects_malformed_input(spark, warehouse):
    def read_stored():
        return sorted(
            collect_tuples(
                warehouse.view("raw_satellites").select("norad_cat_id", "fetched_at")
            )
        )

    load_catalog(warehouse, records(spark, 1, 2), at(-1))
    load_catalog(warehouse, records(spark, 1, 2), at(0))
    assert load_catalog(warehouse, records(spark, 3, 3), at(5)).n_records == 2
    assert read_stored() == [(1, at(-1)), (2, at(-1)), (3, at(5)), (3, at(5))]

    result = load_catalog(warehouse, records(spark, 4, extra=["{}"]), at(6))
    assert (result.status, result.n_malformed, len(read_stored())) == ("refused", 1, 4)

    assert load_catalog(warehouse, records(spark), at(7)).status == "loaded"
    assert read_stored() == [(1, at(-1)), (2, at(-1))]
    assert collect_tuples(
        warehouse.view("analytics_satellites").select("total_objects")
    ) == [(2,)]


def test_unusable_element_sets_are_stored_unchanged(spark, warehouse):
    rows = [
        (1, "OBJECT 1", *LINES),
        (2, "STRANGER", *LINES),
        (3, "OBJECT 1", LINES[1], LINES[0]),
    ]
    tle_df = frame(spark, INPUT_SCHEMAS["tle_sets"], rows)
    check_element_sets(warehouse, tle_df)
    merged_df = merge_element_sets(
        warehouse, frame(spark, CATALOG_FIELDS, [catalog_row(epoch="?")]), tle_df
    )
    assert collect_tuples(merged_df.select("set_id", "mean_motion")) == [
        (1, 15.17361991)
    ]
    assert collect_tuples(warehouse.table("undecodable_sets").read()) == [
        (*rows[2], "wrong_line")
    ]
    unused = [(*rows[1], "unmatched"), (*rows[2], "wrong_line")]
    assert_same_rows(warehouse.table("unused_sets").read(), unused)


def test_dashboard_starts_empty_and_refresh_overwrites_panels(spark, warehouse):
    assert collect_tuples(refresh_dashboard(warehouse)["headline"]) == [
        (0, 0, None, None, "N/A")
    ]
    rows = [
        ("A", 1, 10.0, 20.0, 400.0, at(0)),
        ("A", 1, -90.0, 30.0, 410.0, at(10)),
        ("A", 2, 90.0, -170.0, 426.75, at(10)),
        ("B", 3, 0.0, 0.0, 800.0, at(5)),
        ("B", 3, 6.0, 1.0, None, None),
        (None, 4, -6.0, 2.0, 500.25, at(20.9)),
    ]
    warehouse.positions.append(positions(spark, rows))
    refresh_dashboard(warehouse)

    def read_panel(name: str):
        return collect_tuples(warehouse.table(f"panels/{name}").read())

    assert read_panel("headline") == [(2, 6, 507.4, at(20.9), "2025-03-15 00:00:20")]
    assert_same_rows(
        read_panel("latest_positions"), [(row[0], *row[2:]) for row in rows[1:4]]
    )
    assert [row[2] for row in read_panel("latitude_series")] == [
        *map(at, (0, 5, 10, 10, 20.9)),
        None,
    ]
    assert sorted(row[1] for row in read_panel("latitude_histogram")) == [
        0,
        14,
        15,
        16,
        16,
        29,
    ]
    assert read_panel("object_stats") == [
        ("B", 800.0, 800.0, 800.0, 3.0, 2),
        (None, 500.3, 500.3, 500.3, -6.0, 1),
        ("A", 412.3, 400.0, 426.8, 3.3, 3),
    ]


def test_retention_has_strict_cutoff_and_is_idempotent_and_crash_safe(
    spark, warehouse, interrupt
):
    expired = [position(-SECONDS_PER_DAY), position(59.999999), position(60)]
    retained = [
        position(60.000001),
        position(3 * SECONDS_PER_DAY),
        position(3 * SECONDS_PER_DAY),
    ]
    table = warehouse.positions
    table.append(positions(spark, [*expired, *retained, position(None)]))
    later_partitions = table.partitions(
        lambda day: day is not None and day > BASE_TIME.date()
    )

    interrupt(lambda: expire_positions(warehouse, at(SECONDS_PER_DAY + 60)))
    assert set(retained) <= set(collect_tuples(table.read()))
    assert expire_positions(warehouse, at(SECONDS_PER_DAY + 60)).n_kept == 3
    assert expire_positions(warehouse, at(SECONDS_PER_DAY + 60)) == ExpiryStats(
        n_removed=0, n_kept=3, n_set_aside=0
    )
    assert_same_rows(table.read(), retained)
    assert set(later_partitions) < set(table.partitions())
    assert collect_tuples(warehouse.table("undated_positions").read()) == [
        position(None)
    ]

    expire_positions(warehouse, at(4 * SECONDS_PER_DAY), timedelta(hours=1))
    assert collect_tuples(table.read()) == []


def test_cleanup_of_reopened_warehouse_reports_counts_and_frees_space(spark, warehouse):
    rows = [
        position(None),
        *(position(k * 10, latitude=k / 7) for k in range(-3000, 9000)),
    ]
    for _ in range(2):
        warehouse.positions.append(positions(spark, rows))
    reopened = Warehouse(spark, warehouse.root)
    initial_bytes = total_parquet_bytes(warehouse)
    assert expire_positions(reopened, at(SECONDS_PER_DAY + 30_000)) == ExpiryStats(
        12_002, 11_998, n_set_aside=2
    )
    assert (retained_bytes := total_parquet_bytes(warehouse)) < 0.6 * initial_bytes
    compact_positions(reopened)
    assert total_parquet_bytes(warehouse) < 0.7 * retained_bytes


def test_retention_counts_without_scanning_rows(spark, warehouse, monkeypatch, capsys):
    df = positions(
        spark, map(position, (-SECONDS_PER_DAY, 0, 120, SECONDS_PER_DAY, None))
    )
    warehouse.positions.append(df)
    original_collect = type(df).collect

    def explain_and_collect(self):
        self.explain("formatted")
        return original_collect(self)

    monkeypatch.setattr(type(df), "collect", explain_and_collect)
    monkeypatch.setattr(
        type(df), "count", lambda self: self.groupBy().count().first()[0]
    )
    assert expire_positions(warehouse, at(SECONDS_PER_DAY + 60)) == ExpiryStats(
        2, 2, n_set_aside=1
    )
    plans = capsys.readouterr().out
    assert (
        plans.count("Location: ") == plans.count("PushedAggregation: [COUNT(*)]") == 2
    )


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([], ExpiryStats(0, 0, 0)),
        ([None], ExpiryStats(0, 0, 4)),
        ([-SECONDS_PER_DAY, SECONDS_PER_DAY], ExpiryStats(4, 4, 0)),
        ([0, 60], ExpiryStats(8, 0, 0)),
        ([None, -SECONDS_PER_DAY, 60, 61, SECONDS_PER_DAY], ExpiryStats(8, 8, 4)),
    ],
)
def test_retention_counts_handle_duplicates_nulls_and_empty_days(
    spark, warehouse, times, expected
):
    rows = [position(time, None, None, None, None, None) for time in times * 2]
    for _ in range(2):
        warehouse.positions.append(positions(spark, rows))
    assert expire_positions(warehouse, at(SECONDS_PER_DAY + 60)) == expected


def test_retention_counts_are_zero_for_missing_table_or_empty_partition(warehouse):
    assert expire_positions(warehouse, BASE_TIME) == ExpiryStats(0, 0, 0)
    Path(warehouse.root, "satellite_positions", "day=2025-03-15").mkdir()
    assert expire_positions(warehouse, BASE_TIME) == ExpiryStats(0, 0, 0)


def test_merge_small_files_skips_replayable_batch(spark, warehouse):
    table = warehouse.positions
    for batch_id in range(29, 33):
        table.append(positions(spark, [position()]), Batch("feed", batch_id))
    merge_small_files(table)
    table.append(positions(spark, [position()]), Batch("feed", 32))
    assert (len(table.partitions()), table.read().count()) == (2, 4)


def test_compaction_deduplicates_merges_files_and_is_crash_safe(
    spark, warehouse, interrupt
):
    distinct = [position(2), position(name="a"), position(1, altitude=None)]
    for _ in range(3):
        warehouse.positions.append(positions(spark, distinct))
    interrupt(lambda: compact_positions(warehouse))
    assert set(collect_tuples(warehouse.positions.read())) == set(distinct)
    assert compact_positions(warehouse).n_after == 3
    warehouse.positions.append(positions(spark, distinct * 2))
    assert compact_positions(warehouse) == CompactionStats(n_before=9, n_after=3)
    assert compact_positions(warehouse) == CompactionStats(n_before=3, n_after=3)
    assert collect_tuples(warehouse.positions.read()) == sorted(
        distinct, key=lambda row: row[-1]
    )
    assert len(warehouse.positions.read().inputFiles()) == 1


def test_log_cleanup_preserves_unexpired_entries_and_malformed_logs(spark, warehouse):
    expired = {"timestamp": "2025-03-01"}
    at_cutoff = {"timestamp": "2025-03-13T16:00:00-08:00"}
    retained = [
        {"z": {"é": [None]}, "timestamp": "2025-03-20", "a": 0.1},
        {"timestamp": "2025-03-15"},
    ]
    # The last two bodies are intentionally malformed.
    bodies = [
        *map(
            json.dumps,
            ([retained[0], expired, retained[1], at_cutoff], [expired], [expired, {}]),
        ),
        "[{",
    ]
    store_logs(
        warehouse,
        frame(spark, INPUT_SCHEMAS["position_logs"], enumerate([*bodies, None])),
    )

    assert (report := sorted(collect_tuples(clean_logs(warehouse, BASE_TIME)))) == [
        (0, "cleaned", 4, 2, 2, BASE_TIME),
        (1, "cleaned", 1, 1, 0, None),
        (2, "failed", None, None, None, None),
        (3, "failed", None, None, None, None),
        (4, "missing", None, None, None, None),
    ]
    stored = dict(collect_tuples(warehouse.position_logs.read()))
    assert [list(e.items()) for e in json.loads(stored[0])] == [
        list(e.items()) for e in retained
    ]
    assert stored == {0: stored[0], 1: "[]", 2: bodies[2], 3: bodies[3]}
    assert sorted(collect_tuples(clean_logs(warehouse, BASE_TIME))) == report
    assert warehouse.table("log_cleanup_reports").read().count() == len(report)
    assert not any(
        row["n_removed"] for row in collect_dicts(clean_logs(warehouse, at(1)))
    )
    assert dict(collect_tuples(warehouse.position_logs.read())) == stored


def test_log_files_are_cleaned_in_place(warehouse, tmp_path):
    expired = {"timestamp": "2025-03-01"}
    retained = {"timestamp": "2025-03-15", "é": [1]}
    # The last two files are intentionally malformed.
    contents = {
        "a b%.json": json.dumps([retained, expired, retained]),
        "fresh": json.dumps([retained]),
    }
    contents |= {"cut": "[{", "none": ""}
    (log_dir := tmp_path / "logs").mkdir()
    for name, text in contents.items():
        (log_dir / name).write_text(text)
    report, retry_report = (
        collect_tuples(clean_log_files(warehouse, str(log_dir), BASE_TIME))
        for _ in range(2)
    )
    actual = {file.name: file.read_text() for file in log_dir.iterdir()}
    assert json.loads(actual["a b%.json"]) == [retained, retained] and sorted(
        report
    ) == sorted(retry_report)
    assert actual == contents | {"a b%.json": actual["a b%.json"]}


JSON_PREFIX = '{"fetched_at":"2025-03-15T00:00:00+00:00","satellites":['
SATELLITE_JSON = '{"norad_cat_id":1,"object_name":null,"object_type":null}'


@pytest.mark.parametrize(
    ("lines", "error"),
    [
        ([], staging.StagingMissingError),
        ([JSON_PREFIX, "1", "]}"], staging.StagingUnreadableError),
        ([JSON_PREFIX, SATELLITE_JSON], staging.StagingUnreadableError),
        ([JSON_PREFIX, "]}"], staging.StagingEmptyError),
    ],
)
def test_staging_validation_raises_specific_errors(warehouse, lines, error):
    if lines:
        (staging_dir := Path(warehouse.root, staging.STAGING)).mkdir(parents=True)
        (staging_dir / "part-0").write_text("\n".join(lines))
    with pytest.raises(error):
        staging.validate_staging(staging.read_staging(warehouse))


def test_refresh_writes_staging_and_summary_idempotently(spark, warehouse):
    unnamed_row = catalog_row(1, object_name=None, object_type=None)
    previous_day_row = catalog_row(3, fetched_at=at(-1))
    warehouse.catalog.append(
        frame(spark, CATALOG_FIELDS, [catalog_row(2), unnamed_row, previous_day_row])
    )
    for _ in range(2):
        assert staging.run_refresh(warehouse, at(7.5)).total_objects == 2
    timestamp = "2025-03-15T00:00:07.500000+00:00"
    satellites = [
        {"norad_cat_id": 1, "object_name": None, "object_type": None},
        {"norad_cat_id": 2, "object_name": "OBJECT 2", "object_type": "active"},
    ]
    assert read_document(warehouse, staging.STAGING) == {
        "fetched_at": timestamp,
        "satellites": satellites,
    }
    assert read_document(warehouse, staging.SUMMARY) == {
        "generated_at": timestamp,
        "total_objects": 2,
        "by_type": {"active": 1, "null": 1},
        "object_names": [None, "OBJECT 2"],
    }


def test_refresh_aborts_on_empty_staging(spark, warehouse):
    logs = [(1, '[{"timestamp": "2020-01-01"}]')]
    store_logs(warehouse, frame(spark, INPUT_SCHEMAS["position_logs"], logs))
    with pytest.raises(staging.StagingEmptyError):
        staging.run_refresh(warehouse, BASE_TIME)
    assert not Path(warehouse.root, staging.SUMMARY).exists()
    assert collect_tuples(warehouse.position_logs.read()) == logs


def test_large_load_writes_one_multipart_document_and_correct_summary(spark, warehouse):
    objects_df = spark.range(250_000).select(
        F.expr("id * 7 % 250000 AS norad_cat_id"),
        F.expr("""'"N":' || -norad_cat_id AS object_name"""),
        F.expr("if(id % 5 = 0, 'active', 'debris') AS object_type"),
        F.lit(BASE_TIME).alias("fetched_at"),
    )
    empty_df = warehouse.catalog.read()
    warehouse.catalog.append(empty_df.unionByName(objects_df, allowMissingColumns=True))
    result = staging.run_refresh(warehouse, BASE_TIME)
    by_type = {"active": 50_000, "debris": 200_000}
    staged = read_document(warehouse, staging.STAGING)
    summary = read_document(warehouse, staging.SUMMARY)
    assert [item["norad_cat_id"] for item in staged["satellites"]] == list(
        range(250_000)
    )
    assert summary["object_names"] == [f'"N":{-k}' for k in range(250_000)]
    assert summary["total_objects"] == result.total_objects == 250_000
    assert summary["by_type"] == dict(collect_tuples(result.by_type)) == by_type
    sizes = [
        part.stat().st_size
        for part in Path(warehouse.root, staging.STAGING).glob("part-*")
    ]
    assert max(sizes) < sum(sizes) / 4


def test_stage_loads_writes_one_document_per_load_and_overwrites_on_rerun(
    spark, warehouse
):
    for times in ((0, 1, 1), (1, 2.5, 2.5)):
        rows = [catalog_row(k, fetched_at=at(time)) for k, time in enumerate(times)]
        staging.stage_loads(warehouse, frame(spark, CATALOG_FIELDS, rows))
    load_dirs = sorted(Path(warehouse.root, staging.STAGED_LOADS).glob("load=*"))
    documents = [read_document(warehouse, load_dir) for load_dir in load_dirs]
    expected = [(at(1).isoformat(), 1), (at(2.5).isoformat(), 2)]
    assert [
        (load["fetched_at"], len(load["satellites"])) for load in documents
    ] == expected


def test_fill_gaps_fills_only_short_gaps_of_known_objects_and_is_idempotent(
    spark, warehouse
):
    rows = [position(t, norad_id=k) for t in (0, 30, 65, 99.9, 1000) for k in (1, 2)]
    warehouse.positions.append(positions(spark, rows))
    warehouse.catalog.append(frame(spark, CATALOG_FIELDS, [catalog_row(1)]))
    backfilled_df = backfill.fill_gaps(warehouse).select("norad_id", "timestamp")
    assert_same_rows(backfilled_df, [(1, at(t)) for t in (40, 50, 60, 75, 85)])
    assert collect_tuples(backfill.fill_gaps(warehouse)) == []
    assert warehouse.positions.read().count() == 15


def test_merge_logs_is_idempotent_and_reports_errors(spark, warehouse):
    warehouse.positions.append(positions(spark, [position()]))
    existing = {"norad_id": 1, "timestamp": "2025-03-15T01:00+01:00"}
    entries = [
        existing,
        existing | {"norad_id": 2},
        existing | {"norad_id": "3"},
        {"norad_id": 4},
    ]
    logs_df = frame(
        spark,
        INPUT_SCHEMAS["position_logs"],
        enumerate([json.dumps(entries), "{}", "[]"]),
    )
    assert collect_tuples(backfill.merge_logs(warehouse, logs_df)) == [
        (None, 2, None, None, None, BASE_TIME, 0)
    ]
    assert collect_tuples(backfill.merge_logs(warehouse, logs_df)) == []
    assert warehouse.positions.read().count() == 2
    expected_errors = [(0, 2, "no_id"), (0, 3, "no_time"), (1, None, "unreadable_log")]
    assert_same_rows(warehouse.table("log_problems").read(), expected_errors)


def test_hourly_rollup_upsert_is_idempotent_per_batch(spark, warehouse):
    for batch_id, altitude in (("first", 400.0), ("second", 500.0), ("first", 400.0)):
        batch_df = positions(spark, [position(9, altitude=altitude)])
        rollups.upsert_hourly_rollup(warehouse, batch_df, batch_id)
    assert collect_tuples(rollups.hourly_altitudes(warehouse)) == [
        ("A", BASE_TIME, 2, 450.0, 400.0, 500.0, at(9))
    ]


def test_ground_tracks_report_skipped_objects(spark, warehouse):
    objects = [
        catalog_row(1),
        catalog_row(2, mean_motion=1.0),
        catalog_row(3, epoch="unknown"),
    ]
    tracks_df = store_ground_tracks(
        warehouse, frame(spark, CATALOG_FIELDS, objects), BASE_TIME, at(30)
    )
    assert_same_rows(
        tracks_df.select("norad_id", "timestamp"), [(1, at(t)) for t in (0, 10, 20)]
    )
    skipped = [
        ("OBJECT 2", 2, "deep_space", 3, BASE_TIME),
        ("OBJECT 3", 3, "bad_elements", 3, BASE_TIME),
    ]
    assert_same_rows(warehouse.table("ground_tracks_skipped").read(), skipped)


def test_long_segment_is_stored_in_ordered_bounded_chunks(spark, warehouse):
    times = [k / 2 for k in range(4000)]
    segments_df = store_polylines(
        warehouse, positions(spark, [position(t) for t in reversed(times)])
    )
    assert collect_tuples(segments_df) == [(1, 1, BASE_TIME, at(times[-1]), 4000, 0.0)]
    chunks = collect_dicts(
        warehouse.table("track_polylines").read().orderBy("start_at")
    )
    assert max(len(chunk["points"]) for chunk in chunks) <= 1000
    assert [p["timestamp"] for chunk in chunks for p in chunk["points"]] == [
        at(t) for t in times
    ]
