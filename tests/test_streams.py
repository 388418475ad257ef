"""Tests that streams match batch results regardless of batch boundaries, order, restarts or replays."""

import json
import random
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nadirkit.operators.messages import select_valid_positions, decode_messages
from nadirkit.plans import catalog_sql, dashboard_sql, live_sql, messages_sql
from nadirkit.schemas import (
    CATALOG_FIELDS,
    INPUT_SCHEMAS,
    MESSAGE_FIELDS,
    POSITION_FIELDS,
)
from nadirkit.sources import tables
from nadirkit.sources.inputs import stream_clock_ticks, read_input, stream_input
from nadirkit.sources.tables import Batch
from nadirkit.sources.topics import FolderTopic
from nadirkit.streaming import activity, alerts, feed, ingest, live, runner
from nadirkit.streaming.runner import LiveResult
from nadirkit.warehouse import Warehouse
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.rows import (
    BASE_TIME,
    at,
    catalog_row,
    frame,
    position,
    write_parquet,
)


def delete_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Simulate a crash between the write and the commit so that Spark replays the last micro-batch."""
    (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_input_batch(folder: Path, source: str, batch_id: int, rows) -> None:
    write_parquet(
        folder / f"{source}.parquet" / f"{batch_id}.parquet",
        INPUT_SCHEMAS[source],
        rows,
    )


def message(row: tuple) -> bytes:
    return json.dumps(dict(zip(POSITION_FIELDS, row)), default=str).encode()


def position_stream_case(job):
    return "satellite_positions", lambda warehouse, stream_df, table: job(
        warehouse, stream_df
    )


def message_stream_case(job, *table_names: str):
    def start_stream(warehouse, stream_df, table):
        return job(
            warehouse,
            select_valid_positions(decode_messages(stream_df)),
            *map(table, table_names),
        )

    return "position_messages", start_stream


def consumer_stream_case(job):
    def start_stream(warehouse, stream_df, table):
        return LiveResult(job(warehouse, stream_df), warehouse.positions.read)

    return "position_messages", start_stream


def upsert(warehouse, stream_df, table):
    loads_df = table("catalog_loads")
    snapshots_df = table("raw_satellites")
    return ingest.start_catalog_upsert(warehouse, stream_df, loads_df, snapshots_df)


STREAM_CASES = {
    "latest": (
        *position_stream_case(live.live_latest_positions),
        dashboard_sql.LATEST_POSITIONS,
    ),
    "stats": (
        *position_stream_case(live.live_object_stats),
        dashboard_sql.OBJECT_STATS,
    ),
    "histogram": (
        *position_stream_case(live.live_latitude_histogram),
        dashboard_sql.LATITUDE_HISTOGRAM,
    ),
    "silent": (
        *position_stream_case(live.live_silent_objects),
        live_sql.SILENT_OBJECTS,
    ),
    "sessions": (
        *position_stream_case(activity.live_tracking_sessions),
        live_sql.TRACKING_SESSIONS,
    ),
    "low": (
        *position_stream_case(alerts.live_low_altitude_alerts),
        live_sql.LOW_ALTITUDE_ALERTS,
    ),
    "headline": (*message_stream_case(live.live_headline), live_sql.MESSAGE_HEADLINE),
    "sliding": (
        *message_stream_case(activity.live_sliding_activity),
        live_sql.SLIDING_ACTIVITY,
    ),
    "types": (
        *message_stream_case(activity.live_type_activity, "raw_satellites"),
        live_sql.TYPE_ACTIVITY,
    ),
    "stations": (
        *message_stream_case(alerts.live_station_proximity, "raw_satellites"),
        live_sql.STATION_WARNINGS,
    ),
    "ingest": (
        *consumer_stream_case(ingest.start_ingest),
        messages_sql.INGESTED_POSITIONS,
    ),
    "dedup": (
        *consumer_stream_case(ingest.start_dedup_ingest),
        messages_sql.DISTINCT_TIMELY_POSITIONS,
    ),
    "upsert": ("element_records", upsert, catalog_sql.CURRENT_CATALOG),
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module", autouse=True)
def early_folds():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "SERIES_BATCHES", 2)
        yield


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_sql_with_out_of_order_input_restarts_and_replay(
    request, run_ahead, tmp_path_factory, awkward, name
):
    def run_stream_case(spark, name):
        source, start_stream, _ = STREAM_CASES[name]
        folder = tmp_path_factory.mktemp(name)
        rows = pq.read_table(f"{awkward}/{source}.parquet").to_pylist()
        random.Random(name).shuffle(rows)

        def restart_stream():
            warehouse = Warehouse(spark, str(folder / "warehouse"))
            stream_df = stream_input(spark, str(folder), source)
            return (
                warehouse,
                start_stream(
                    warehouse, stream_df, partial(read_input, spark, awkward)
                ).final(),
            )

        for batch_id in range(3):
            write_input_batch(folder, source, batch_id, rows[batch_id::3])
            warehouse, result_df = restart_stream()
            if batch_id == 1:
                delete_last_checkpoint_commit(warehouse)
        return result_df.toArrow()

    result = run_ahead(request.node, run_stream_case)
    assert result.num_rows > 0
    assert_matches_sql(result, awkward, STREAM_CASES[name][2])


def test_late_readings_split_reopen_and_backdate_alerts(spark, warehouse, tmp_path):
    batches = [
        ({10: 190.0, 20: 210.0, 90_000: 150.0}, [(10, None, 150.0)]),
        ({90_005: 210.0}, [(10, None, 150.0)]),
        ({50: 220.0}, [(10, 50, 190.0), (90_000, None, 150.0)]),
        ({50: 205.0, 90_010: 300.0}, [(10, 90_010, 150.0)]),
        ({-100_000: 199.0}, [(-100_000, 90_010, 150.0)]),
        ({90_020: 300.0}, [(-100_000, 90_010, 150.0)]),
    ]
    for batch_id, (readings, expected) in enumerate(batches):
        rows = [
            position(seconds, altitude=altitude_km)
            for seconds, altitude_km in readings.items()
        ]
        write_input_batch(tmp_path, "satellite_positions", batch_id, rows)
        stream_df = stream_input(spark, str(tmp_path), "satellite_positions")
        alerts_df = alerts.live_low_altitude_alerts(warehouse, stream_df).final()
        assert_same_rows(
            alerts_df,
            [
                (1, at(start), end and at(end), altitude_km)
                for start, end, altitude_km in expected
            ],
        )


def test_append_writes_only_new_rows_and_compaction_rewrites_only_recent_batches(
    spark, warehouse
):
    table, written_counts = warehouse.positions, []
    for batch_id in range(7):
        existing_partitions = set(table.partitions())
        runner.append_and_compact(
            table, frame(spark, POSITION_FIELDS, [position()]), Batch("live", batch_id)
        )
        new_partitions = sorted(set(table.partitions()) - existing_partitions)
        written_counts.append(table.load(new_partitions).count())
    assert written_counts == [1, 1, 3, 1, 3, 1, 3] and table.read().count() == 7


def test_late_and_malformed_messages_are_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    # The last message is deliberately malformed.
    payload = message(position())
    message_rows = [
        (1, at(3600), payload),
        (2, at(3601), payload),
        (3, BASE_TIME, b"\xff"),
    ]
    write_parquet(tmp_path / "position_messages.parquet", MESSAGE_FIELDS, message_rows)
    for _ in range(2):
        messages_df = stream_input(spark, str(tmp_path), "position_messages")
        ingest.start_dedup_ingest(warehouse, messages_df).awaitTermination()
        delete_last_checkpoint_commit(warehouse)
    assert collect_tuples(warehouse.positions.read()) == [position()]
    assert collect_tuples(warehouse.table("late_messages").read()) == [
        (*position(), 2, at(3601))
    ]
    assert collect_tuples(warehouse.rejected_messages.read()) == [
        (3, BASE_TIME, b"\xff", "malformed")
    ]


@pytest.mark.parametrize("backlog", [0, 1])
def test_new_consumer_from_latest_skips_only_backlog(
    spark, warehouse, tmp_path, backlog
):
    topic = FolderTopic(str(tmp_path / "topic"))
    for batch_id in range(3):
        if batch_id or backlog:
            messages_df = frame(
                spark, {"value": "BINARY"}, [(message(position(batch_id)),)]
            )
            topic.publish(messages_df, Batch("feed", batch_id))
        ingest.start_consumer(warehouse, topic, from_latest=True).awaitTermination()
    assert_same_rows(warehouse.positions.read(), [position(1), position(2)])


@pytest.mark.parametrize("file_format", ["text", "parquet"])
def test_lag_scans_only_unconsumed_files(spark, warehouse, tmp_path, file_format):
    topic = FolderTopic(str(tmp_path / "topic"), file_format)
    messages_df = frame(spark, MESSAGE_FIELDS, [(1, BASE_TIME, message(position()))])
    topic.publish(messages_df, Batch("consumed"))
    ingest.start_consumer(warehouse, topic).awaitTermination()
    assert ingest.get_consumer_group_lag(warehouse, topic).inputFiles() == []

    topic.publish(messages_df, Batch("waiting"))
    lag_df = ingest.get_consumer_group_lag(warehouse, topic)
    assert {Path(file).parent.name for file in lag_df.inputFiles()} == {"waiting-0"}
    assert collect_tuples(lag_df)[0][1:4] == (1, 0, 1)


def test_lag_handles_nulls_duplicates_special_character_paths_and_uncommitted_batch(
    warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), "parquet")

    def get_lag():
        return collect_tuples(ingest.get_consumer_group_lag(warehouse, topic))[0][1:]

    def write_messages(file_name, rows):
        write_parquet(tmp_path / "topic" / "é +%20" / file_name, MESSAGE_FIELDS, rows)

    assert get_lag() == (0, 0, 0, None)
    payload = message(position())
    write_messages(
        "a1.parquet",
        [(1, BASE_TIME, payload), (1, BASE_TIME, payload), (None, None, None)],
    )
    assert get_lag() == (0, 0, 3, BASE_TIME)
    ingest.start_consumer(warehouse, topic).awaitTermination()
    write_messages("empty.parquet", [])
    assert get_lag() == (2, 1, 0, None)

    write_messages("a[1].parquet", [(2, at(9), payload), (3, None, None)])
    write_messages("{a,b}*.parquet", [(2, at(5), payload)])
    assert get_lag() == (2, 1, 3, at(5))
    ingest.start_consumer(warehouse, topic).awaitTermination()
    assert get_lag() == (4, 2, 0, None)
    delete_last_checkpoint_commit(warehouse)
    assert get_lag() == (4, 2, 3, at(5))


def test_replayed_tick_is_published_and_reported_exactly_once(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    catalog_df = frame(
        spark, CATALOG_FIELDS, [catalog_row(1), catalog_row(2, bstar=None)]
    )
    objects = feed.feed_objects_from_catalog(catalog_df)
    for tick in range(2):
        write_input_batch(tmp_path, "feed_ticks", tick, [(tick, at(tick))])
        ticks_df = stream_input(spark, str(tmp_path), "feed_ticks")
        feed.start_feed(warehouse, objects, ticks_df, topic).awaitTermination()
        delete_last_checkpoint_commit(warehouse)
    published = [
        json.loads(value)
        for (value,) in collect_tuples(topic.read(spark).select("value"))
    ]
    assert sorted(m["timestamp"] for m in published) == [
        at(0).isoformat(),
        at(1).isoformat(),
    ]
    assert all(
        list(m) == list(POSITION_FIELDS) and m["norad_id"] == 1 for m in published
    )
    expected_skipped = [
        ("OBJECT 2", 2, "bad_elements", 1, at(tick)) for tick in range(2)
    ]
    assert_same_rows(warehouse.table("feed_skipped").read(), expected_skipped)


def test_feed_includes_deep_space_objects_when_enabled(spark, warehouse, tmp_path):
    rows = [
        catalog_row(1),
        catalog_row(2, mean_motion=1.0027),
        catalog_row(3, mean_motion=None),
    ]
    objects = feed.feed_objects_from_catalog(frame(spark, CATALOG_FIELDS, rows))
    topic = FolderTopic(str(tmp_path / "topic"))
    write_input_batch(tmp_path, "feed_ticks", 0, [(0, BASE_TIME)])
    ticks_df = stream_input(spark, str(tmp_path), "feed_ticks")
    feed.start_feed(
        warehouse, objects, ticks_df, topic, with_deep_space=True
    ).awaitTermination()
    published_df = select_valid_positions(decode_messages(topic.read(spark))).select(
        "norad_id", "altitude_km"
    )
    assert_same_rows(published_df, [(1, 570), (2, 35_750)], 15)
    skipped_df = warehouse.table("feed_skipped").read()
    assert collect_tuples(skipped_df) == [("OBJECT 3", 3, "bad_elements", 1, BASE_TIME)]


def test_feed_and_consumer_keep_running_with_processing_time_trigger(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    one_second = timedelta(seconds=1)
    objects = feed.feed_objects_from_catalog(
        frame(spark, CATALOG_FIELDS, [catalog_row(bstar=0.0)])
    )
    queries = [
        ingest.start_consumer(warehouse, topic, one_second),
        feed.start_feed(
            warehouse,
            objects,
            stream_clock_ticks(spark, 2 * one_second),
            topic,
            one_second,
        ),
    ]
    reader_warehouse = Warehouse(spark, warehouse.root)
    deadline = time.monotonic() + 120
    try:
        while (
            reader_warehouse.positions.read().count() < 3
            and time.monotonic() < deadline
        ):
            assert not any(query.awaitTermination(1) for query in queries)
    finally:
        for query in queries:
            query.stop()
    ticks = sorted(row[-1] for row in collect_tuples(reader_warehouse.positions.read()))
    assert len(ticks) >= 3 and {b - a for a, b in zip(ticks, ticks[1:])} == {
        2 * one_second
    }
