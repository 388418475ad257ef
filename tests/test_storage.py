import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from nadirkit.schemas import POSITION_FIELDS
from nadirkit.session import (
    delete_materialized,
    materialize,
    passing_copies,
    scratch_folder,
    run_concurrently,
    get_parallelism,
)
from nadirkit.sources.files import Folder
from nadirkit.sources.inputs import read_documents
from nadirkit.sources.tables import Batch, ConcurrentChangeError
from nadirkit.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_records_to_messages,
    open_topic,
)
from nadirkit.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import BASE_TIME, frame, position, positions

ROWS = [position(-1), position(0), position(0), position(None)]


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_missing_table_reads_as_empty_without_creating_files(warehouse):
    assert warehouse.positions.read().columns == list(POSITION_FIELDS)
    assert collect_tuples(warehouse.positions.read()) == []
    assert not Path(warehouse.root).exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_create_preserves_existing_rows(spark, warehouse):
    warehouse.positions.create().append(positions(spark, ROWS))
    assert_same_rows(reopen_warehouse(warehouse).positions.create().read(), ROWS)


def test_read_and_replace_touch_only_selected_day_partition(spark, warehouse):
    table = warehouse.positions
    day_filter = {date(2025, 3, 15)}.__contains__
    table.append(positions(spark, ROWS))
    other_partitions = set(table.partitions()) - set(table.partitions(day_filter))
    assert all("day=2025-03-15" in file for file in table.read(day_filter).inputFiles())

    table.replace(positions(spark, [position(5)]), day_filter)
    assert other_partitions == set(table.partitions()) - set(
        table.partitions(day_filter)
    )
    for df in (table.read(), spark.read.parquet(table.path).select(*POSITION_FIELDS)):
        assert_same_rows(df, [position(-1), position(5), position(None)])


def test_append_does_not_list_earlier_batches(spark, warehouse, monkeypatch):
    warehouse.open_for_sql()
    for batch_id in range(3):
        warehouse.positions.append(
            positions(spark, [position()]), Batch("feed", batch_id)
        )
    listed_entries, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_entries.extend(list_names(*args)) or list_names(*args),
    )
    appended_df = warehouse.positions.append(
        positions(spark, [position()]), Batch("feed", 3)
    )
    assert listed_entries == ["day=2025-03-15"] and len(appended_df.inputFiles()) == 1


def test_replace_rejects_non_table_directory(spark, warehouse):
    (folder := Path(warehouse.root, "notes")).mkdir(parents=True)
    (folder / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.table("notes").replace(spark.range(1))
    assert [file.name for file in folder.iterdir()] == ["mine.txt"]


def test_append_is_idempotent_per_writer_and_batch_id(spark, warehouse):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        reopen_warehouse(warehouse).positions.append(
            positions(spark, [position()]), batch
        )
    assert warehouse.positions.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.positions
    table.append(positions(spark, ROWS))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().filter(
                "timestamp IS NOT NULL OR isnull(raise_error('broken'))"
            )
        )
    assert_same_rows(table.read(), ROWS)


def test_rewrite_preserves_concurrent_appends_and_rejects_concurrent_rewrite(
    spark, warehouse
):
    table = warehouse.positions
    table.append(positions(spark, [position(1)]))
    snapshot = table.rewritable()
    reopen_warehouse(warehouse).positions.append(positions(spark, [position(2)]))
    table.swap(snapshot, positions(spark, [position(3)]))
    with pytest.raises(ConcurrentChangeError):
        table.swap(snapshot, positions(spark, [position(4)]))
    assert_same_rows(table.read(), [position(2), position(3)])


def test_concurrent_appends_all_commit(spark, warehouse):
    positions_df = positions(spark, [position()])
    run_concurrently(
        spark,
        *[lambda: reopen_warehouse(warehouse).positions.append(positions_df)] * 12,
    )
    assert warehouse.positions.read().count() == 12


def test_views_and_later_writes_are_visible_across_sessions(spark, warehouse):
    def query_record_counts() -> list:
        reader_session.catalog.refreshTable(view)
        return collect_tuples(reader_session.sql(f"SELECT total_records FROM {view}"))

    reader_session = spark.newSession()
    view = f"{warehouse.database}.analytics_positions"
    warehouse.open_for_sql()
    assert (
        query_record_counts()
        == collect_tuples(
            reader_session.table(f"{warehouse.database}.analytics_satellites")
        )
        == []
    )
    reopen_warehouse(warehouse).positions.append(positions(spark, ROWS))
    assert query_record_counts() == [(4,)]
    warehouse.positions.replace(positions(spark, [position()]))
    assert query_record_counts() == [(1,)]


def test_open_for_sql_discovers_unregistered_partitions(spark, warehouse):
    warehouse.positions.append(positions(spark, ROWS))
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    other_warehouse.open_for_sql()
    assert_same_rows(
        other_warehouse.view("satellite_positions").select(*POSITION_FIELDS), ROWS
    )


def test_folder_topic_publishes_idempotently_and_ignores_staging_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = frame(spark, {"value": "BINARY"}, [("é".encode(),)])
    messages_df.selectExpr("string(value)").write.text(
        str(tmp_path / "_draft-of-a-failed-run")
    )
    for batch_id in (0, 0, 1):
        topic.publish(messages_df, Batch("feed", batch_id))
    assert collect_tuples(topic.read(spark).select("value")) == [("é".encode(),)] * 2


def test_open_topic_parses_uris(monkeypatch):
    assert open_topic("kafka://a:9092,b:9092") == KafkaTopic(
        "a:9092,b:9092", "satellite_positions"
    )
    assert open_topic("kafka://a:9092/other") == KafkaTopic("a:9092", "other")
    assert open_topic("hdfs://a/topic") == FolderTopic("hdfs://a/topic")
    monkeypatch.delenv("KAFKA_BROKER", raising=False)
    assert open_topic("kafka://") == KafkaTopic("localhost:9092", "satellite_positions")
    monkeypatch.setenv("KAFKA_BROKER", "c:1")
    assert open_topic("kafka:///other") == KafkaTopic("c:1", "other")


def get_kafka_options(reader_or_writer: MagicMock) -> dict:
    reader_or_writer.format.assert_called_once_with("kafka")
    return reader_or_writer.format.return_value.options.call_args.kwargs


def test_kafka_topic_publishes_unkeyed_values_and_sets_starting_offsets_and_rate_limit():
    base_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    topic = KafkaTopic("broker:9092", options={"kafka.security.protocol": "SSL"})
    messages_df = MagicMock()
    session = MagicMock(**{"sparkContext.defaultParallelism": 5})
    topic.publish(messages_df, Batch("feed"))
    messages_df.select.assert_called_once_with("value")
    assert get_kafka_options(messages_df.select().write) == base_options | {
        "topic": "satellite_positions"
    }

    topic.subscribe(session, "checkpoint", from_latest=True)
    assert get_kafka_options(session.readStream) == base_options | {
        "subscribe": "satellite_positions",
        "groupIdPrefix": "satellite-consumer-group",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100000000",
        "minPartitions": "5",
    }


def test_kafka_lag_starts_at_last_committed_offsets(spark, tmp_path):
    # Simulate a checkpoint in which batch 10 started but never committed.
    checkpoint_files = {
        "commits/9": "v1",
        "offsets/9": 'v1\n{}\n{"t":{"0":7}}',
        "offsets/10": "v1\n{}\n{}",
    }
    for name, text in checkpoint_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    session = MagicMock(sparkContext=spark.sparkContext, _jsc=spark._jsc)
    KafkaTopic("broker:9092", "t").unread(session, str(tmp_path))
    assert get_kafka_options(session.read)["startingOffsets"] == '{"t":{"0":7}}'


def test_kafka_message_ids_are_unique_across_partitions(spark):
    schema = {
        "partition": "INT",
        "offset": "BIGINT",
        "timestamp": "TIMESTAMP",
        "value": "BINARY",
    }
    records_df = frame(
        spark, schema, [(0, 7, BASE_TIME, b"a"), (1, 7, BASE_TIME, b"b")]
    )
    assert_same_rows(
        kafka_records_to_messages(records_df),
        [(7, BASE_TIME, b"a"), (2**48 + 7, BASE_TIME, b"b")],
    )


def test_read_documents_reads_whole_files_and_returns_empty_for_missing_path(
    spark, tmp_path
):
    (tmp_path / "log.json").write_text("[\n{}\n]")
    assert collect_tuples(
        read_documents(spark, str(tmp_path), "log_id").select("body")
    ) == [("[\n{}\n]",)]
    assert (
        collect_tuples(read_documents(spark, str(tmp_path / "absent"), "log_id")) == []
    )


def test_read_documents_reads_small_files_as_binary_with_bounded_partition_count(
    spark, tmp_path, capsys
):
    bodies = [f'["é",\r\n{k}]' for k in range(2000)]
    for k, body in enumerate([*bodies, ""]):
        (tmp_path / f"{k}.json").write_bytes(body.encode())
    documents_df = read_documents(spark, str(tmp_path), "log_id")
    actual = collect_tuples(documents_df.selectExpr("body", "spark_partition_id()"))
    assert sorted(body for body, _ in actual) == sorted(bodies)
    assert len({partition_id for _, partition_id in actual}) <= get_parallelism(
        documents_df
    )
    documents_df.explain()
    assert "FileScan text" not in capsys.readouterr().out


def test_read_documents_reads_compressed_and_uncompressed_files_once(spark, tmp_path):
    (tmp_path / "plain.json").write_text("[1]")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"[2]"))
    bodies_df = read_documents(spark, str(tmp_path), "log_id").select("body")
    assert_same_rows(bodies_df, [("[1]",), ("[2]",)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cleanup_deletes_only_released_materializations(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    retained_df, released_df = (
        materialize(spark.range(3), "numbers") for _ in range(2)
    )
    with passing_copies():
        released_paths = get_input_paths(released_df) + get_input_paths(
            materialize(spark.range(3), "numbers")
        )
    delete_materialized(released_df, spark.read.parquet(*retained_df.inputFiles()))
    assert (
        released_paths
        and not any(map(Path.exists, released_paths))
        and retained_df.count() == 3
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context), "work")
