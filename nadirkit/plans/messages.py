"""Position topic queries: publishing, consuming, and producer and consumer restarts."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.functions.times import format_iso
from nadirkit.operators import quality
from nadirkit.operators.messages import (
    select_valid_positions,
    decode_messages,
    encode_messages,
    rejected,
)
from nadirkit.plans.common import (
    START,
    catalog,
    read_message_stream,
    create_warehouse,
    positions,
    create_warehouse_with_positions,
)
from nadirkit.schemas import LOG_ENTRY_JSON, to_ddl
from nadirkit.session import materialize, scratch_folder
from nadirkit.sources.inputs import read_input, stream_input
from nadirkit.sources.tables import Batch
from nadirkit.sources.topics import FolderTopic
from nadirkit.streaming.chain import track_catalog
from nadirkit.streaming.feed import feed_objects_from_sets, start_feed
from nadirkit.streaming.ingest import (
    get_consumer_group_lag,
    start_consumer,
    start_dedup_ingest,
    start_ingest,
)


def _read_decoded_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode_messages(read_input(spark, sf_dir, "position_messages", spread=True))


def _create_topic(spark: SparkSession, file_format: str = "text") -> FolderTopic:
    return FolderTopic(scratch_folder(spark, "topic"), file_format)


def iso_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each position's timestamp with the ISO 8601 string used in messages."""
    iso_timestamp = format_iso("timestamp").alias("timestamp_text")
    return positions(spark, sf_dir).select("norad_id", "timestamp", iso_timestamp)


def message_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay stored positions to a topic and return each message with its parsed payload."""
    topic = _create_topic(spark)
    topic.publish(encode_messages(positions(spark, sf_dir)), Batch("replay"))
    published_df = topic.read(spark).selectExpr("string(value) AS message")
    payload = F.from_json("message", to_ddl(LOG_ENTRY_JSON))
    parsed_df = published_df.withColumn("content", payload).select(
        "message", "content.*"
    )
    return parsed_df.withColumnRenamed("timestamp", "timestamp_text")


def message_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the position from each valid message."""
    return select_valid_positions(_read_decoded_messages(spark, sf_dir), "message_id")


def message_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each with its rejection reason."""
    rejected_df = create_warehouse(spark).rejected_messages.append(
        rejected(_read_decoded_messages(spark, sf_dir))
    )
    return rejected_df.drop("value")


def ingest_lag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the topic's hourly message volume, rejection count and ingest lag."""
    return quality.ingest_lag(_read_decoded_messages(spark, sf_dir))


def position_feed_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the feed over the tick stream and decode all published messages."""
    warehouse = create_warehouse(spark)
    topic = _create_topic(spark)
    objects_df = feed_objects_from_sets(
        warehouse, read_input(spark, sf_dir, "tle_sets")
    )
    start_feed(
        warehouse, objects_df, stream_input(spark, sf_dir, "feed_ticks"), topic
    ).awaitTermination()
    return select_valid_positions(decode_messages(topic.read(spark)))


def position_feed_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the feed after seven minutes of ticks, restart it, and count its messages per tick."""
    warehouse = create_warehouse(spark)
    topic = _create_topic(spark)
    objects_df = feed_objects_from_sets(
        warehouse, read_input(spark, sf_dir, "tle_sets")
    )
    ticks_df = read_input(spark, sf_dir, "feed_ticks")
    ticks_dir = scratch_folder(spark, "clock")
    is_before_stop = F.col("tick_at") < START + timedelta(minutes=7)
    for batch_filter in (is_before_stop, ~is_before_stop):
        ticks_df.filter(batch_filter).write.parquet(
            f"{ticks_dir}/feed_ticks.parquet", mode="append"
        )
        tick_stream_df = stream_input(spark, ticks_dir, "feed_ticks")
        start_feed(warehouse, objects_df, tick_stream_df, topic).awaitTermination()
    return (
        select_valid_positions(decode_messages(topic.read(spark)))
        .groupBy("timestamp")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("norad_id").alias("n_objects"),
        )
    )


def position_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the message stream and return the resulting position table."""
    warehouse = create_warehouse(spark)
    start_ingest(warehouse, read_message_stream(spark, sf_dir)).awaitTermination()
    return warehouse.positions.read()


def position_ingest_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest into an existing table across a consumer restart and return the per-object view."""
    warehouse = create_warehouse_with_positions(spark, sf_dir)
    topic = _create_topic(spark, "parquet")
    messages_df = read_input(spark, sf_dir, "position_messages", spread=True)
    is_before_stop = F.col("received_at") < START + timedelta(hours=3)
    for batch_id, batch_filter in enumerate((is_before_stop, ~is_before_stop)):
        topic.publish(messages_df.filter(batch_filter), Batch("arrivals", batch_id))
        start_consumer(warehouse, topic).awaitTermination()
    return warehouse.view("analytics_positions")


def ingest_from_latest_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume from the latest offset at 01:00, stop at 02:00, catch up, and return the table."""
    warehouse = create_warehouse(spark)
    topic = _create_topic(spark, "parquet")
    messages_df = read_input(spark, sf_dir, "position_messages", spread=True)
    is_backlog = F.col("received_at") < START + timedelta(hours=1)
    is_after_stop = F.col("received_at") >= START + timedelta(hours=2)

    topic.publish(messages_df.filter(is_backlog), Batch("backlog"))
    topic.subscribe(spark, warehouse.checkpoint("ingest"), from_latest=True)
    for batch_id, batch_filter in enumerate(
        (~is_backlog & ~is_after_stop, is_after_stop)
    ):
        topic.publish(messages_df.filter(batch_filter), Batch("arrivals", batch_id))
        start_consumer(warehouse, topic, from_latest=True).awaitTermination()
    return warehouse.positions.read()


def consumer_group_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the lag of two consumer groups after each of three batches published to one topic.

    ``live`` catches up after every batch, while ``archive`` does not run after the second.
    """
    warehouse = create_warehouse(spark)
    topic = _create_topic(spark, "parquet")
    messages_df = read_input(spark, sf_dir, "position_messages", spread=True)
    cutoff_conditions = (
        F.col("received_at") >= START + timedelta(hours=hours) for hours in (2, 4)
    )
    batch_id_col = 1 + sum(condition.cast("int") for condition in cutoff_conditions)
    groups, reports = ("live", "archive"), []
    for phase, active_groups in enumerate((groups, groups[:1], groups), start=1):
        topic.publish(
            messages_df.filter(batch_id_col == phase), Batch("arrivals", phase)
        )
        for query in [
            start_consumer(warehouse, topic, group=group) for group in active_groups
        ]:
            query.awaitTermination()
        lag_df = reduce(
            DataFrame.union,
            (get_consumer_group_lag(warehouse, topic, group) for group in groups),
        )
        reports.append(
            materialize(lag_df.select(F.lit(phase).alias("phase"), "*"), "lag")
        )
    return reduce(DataFrame.union, reports)


def stream_dedup_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position table after deduplicating the stream and separating out late records."""
    warehouse = create_warehouse(spark)
    start_dedup_ingest(warehouse, read_message_stream(spark, sf_dir)).awaitTermination()
    return warehouse.positions.read()


def tracking_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the latest snapshot through feed, topic and table, and return per-object statistics."""
    tick_stream_df = stream_input(spark, sf_dir, "feed_ticks")
    return track_catalog(
        create_warehouse(spark),
        catalog(spark, sf_dir),
        tick_stream_df,
        _create_topic(spark),
    )
