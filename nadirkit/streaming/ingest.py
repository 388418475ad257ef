"""Streaming jobs that ingest the position topic and upsert the current catalog."""

import logging
import re
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nadirkit.functions.times import micros, micros_between
from nadirkit.operators import catalog
from nadirkit.operators.joins import null_safe_anti_join
from nadirkit.operators.messages import (
    select_valid_positions,
    decode_messages,
    rejected,
)
from nadirkit.schemas import CATALOG_FIELDS, MESSAGE_JSON, POSITION_FIELDS, Fields
from nadirkit.session import cached
from nadirkit.sources.tables import Batch
from nadirkit.sources.topics import DEFAULT_GROUP, Topic
from nadirkit.streaming.runner import Interval, LiveResult, start
from nadirkit.warehouse import Warehouse

log = logging.getLogger(__name__)


def start_ingest(
    warehouse: Warehouse,
    messages: DataFrame,
    every: Interval = None,
    fields: Fields = MESSAGE_JSON,
) -> StreamingQuery:
    """Append every valid message in a stream to the position table exactly once.

    Late and duplicate messages are kept. Malformed messages go to ``rejected_messages`` with their
    raw payload and rejection reason. Creates the table if needed and registers its views.
    """
    warehouse.open_for_sql()
    positions_table = warehouse.positions

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode_messages(batch_df, fields)) as decoded_df:
            written_df = positions_table.append(
                select_valid_positions(decoded_df), batch
            )
            rejected_df = warehouse.rejected_messages.append(
                rejected(decoded_df), batch
            )
        if log.isEnabledFor(logging.INFO):
            counts = written_df.count(), rejected_df.count()
            log.info("Batch %d: stored %d messages, skipped %d", batch.number, *counts)

    return start(messages, warehouse.checkpoint("ingest"), process_batch, every)


def get_group_warehouse(warehouse: Warehouse, group: str) -> Warehouse:
    """Return the warehouse for a consumer group's tables and checkpoints.

    The default group uses ``warehouse`` itself.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", group):
        raise ValueError(f"{group!r} is no valid group name.")
    if group == DEFAULT_GROUP:
        return warehouse
    return Warehouse(warehouse.spark, f"{warehouse.root}/groups/{group}")


def start_consumer(
    warehouse: Warehouse,
    topic: Topic,
    every: Interval = None,
    from_latest: bool = False,
    fields: Fields = MESSAGE_JSON,
    group: str = DEFAULT_GROUP,
) -> StreamingQuery:
    """Run ``start_ingest`` on a topic, writing to the warehouse from ``get_group_warehouse``.

    With ``from_latest``, a new group skips the backlog. A group with a checkpoint always resumes
    from it, catching up on messages that arrived while it was stopped.
    """
    group_warehouse = get_group_warehouse(warehouse, group)
    messages = topic.subscribe(
        group_warehouse.spark, group_warehouse.checkpoint("ingest"), from_latest, group
    )
    return start_ingest(group_warehouse, messages, every, fields)


def get_consumer_group_lag(
    warehouse: Warehouse, topic: Topic, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Return a group's stored, skipped and unread counts in one row, without advancing offsets."""
    group_warehouse = get_group_warehouse(warehouse, group)
    rejected_df = group_warehouse.rejected_messages.read().selectExpr(
        "false AS unread", "NULL AS received_at"
    )
    unread_df = topic.unread(
        group_warehouse.spark, group_warehouse.checkpoint("ingest")
    )
    not_ingested_df = unread_df.selectExpr("true AS unread", "received_at").union(
        rejected_df
    )
    return not_ingested_df.select(
        F.lit(group).alias("group_name"),
        F.lit(group_warehouse.positions.count()).cast("bigint").alias("n_stored"),
        F.expr("count_if(NOT unread) AS n_skipped"),
        F.expr("count_if(unread) AS n_unread"),
        F.min("received_at").alias("oldest_unread_at"),
    )


def start_dedup_ingest(
    warehouse: Warehouse,
    messages: DataFrame,
    every: Interval = None,
    allowed_lateness: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Like ``start_ingest``, but deduplicate positions and route late ones to ``late_messages``.

    Each micro-batch is deduplicated against the day partitions it overlaps. Unlike a watermark,
    this works for any arrival order, and unlike ``dropDuplicates``, it needs no unbounded state.
    """
    warehouse.open_for_sql()
    positions_table = warehouse.positions
    late_table = warehouse.table("late_messages", daily_by="received_at")
    is_late = micros_between("timestamp", "received_at") > micros(allowed_lateness)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode_messages(batch_df)) as decoded_df:
            valid_df = select_valid_positions(decoded_df, "message_id", "received_at")
            on_time_df = valid_df.filter(~is_late).select(*POSITION_FIELDS).distinct()
            new_df = null_safe_anti_join(
                on_time_df,
                positions_table.read_around(on_time_df),
                list(POSITION_FIELDS),
            )
            positions_table.append(new_df, batch)
            late_table.append(valid_df.filter(is_late), batch)
            warehouse.rejected_messages.append(rejected(decoded_df), batch)

    return start(messages, warehouse.checkpoint("dedup_ingest"), process_batch, every)


def start_catalog_upsert(
    warehouse: Warehouse,
    records: DataFrame,
    loads: DataFrame,
    snapshots: DataFrame,
    every: Interval = None,
) -> LiveResult:
    """Upsert streamed element records into ``current_catalog``, keeping the latest row per object.

    The table is seeded from ``snapshots`` on the first run. Records that are malformed, have no ID
    or have no match in ``loads`` are quarantined individually in ``rejected_records``.
    """
    catalog_table = warehouse.table("current_catalog", CATALOG_FIELDS)
    if not catalog_table.partitions():
        catalog_table.append(catalog.newest_rows(snapshots))
    rejected_table = warehouse.table("rejected_records")
    rejection_reason = F.expr(
        """CASE WHEN reason IS NOT NULL THEN reason WHEN norad_cat_id IS NULL THEN 'no_id'
                WHEN loaded_at IS NULL THEN 'unknown_load' END"""
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        joined_df = catalog.decode_records(batch_df).join(loads, "load_id", "left")
        with cached(joined_df.withColumn("reason", rejection_reason)) as checked_df:
            valid_df = catalog.stamp(
                checked_df.filter("reason IS NULL"), F.col("loaded_at")
            )
            catalog_table.merge(valid_df, catalog.newest_rows, batch)
            rejected_df = checked_df.filter("reason IS NOT NULL").select(
                *batch_df.columns, "reason"
            )
            rejected_table.append(rejected_df, batch)

    query = start(
        records, warehouse.checkpoint("current_catalog"), process_batch, every
    )
    return LiveResult(query, catalog_table.read)
