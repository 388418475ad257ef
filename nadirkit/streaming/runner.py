"""Helpers for running streaming queries that write micro-batches to tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nadirkit.session import passing_copies
from nadirkit.sources.files import Folder
from nadirkit.sources.tables import Batch, Table, Transform, get_writer_prefix

# Trigger interval. With ``None`` the query processes all available data and then stops.
Interval = timedelta | None


@dataclass(frozen=True)
class LiveResult:
    """A streaming query and a ``read`` function for its output as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


def compact_recent_batches(table: Table, batch: Batch, merge_fn: Transform) -> None:
    """Compact each completed series of batches, applying ``merge_fn`` to their rows.

    This stream must be the table's only writer. Spark will not replay those batches, and previously
    compacted data is not rewritten, so the cost does not grow with table size.
    """
    if batch.follows_a_series:
        writer_partitions = [
            partition
            for partition in table.rewritable()
            if get_writer_prefix(partition) == get_writer_prefix(batch.key)
        ]
        if old_partitions := sorted(
            set(writer_partitions) - set(table.partitions_of(batch))
        ):
            table.swap(
                old_partitions, merge_fn(table.load(old_partitions)), compact=True
            )


def append_and_compact(
    table: Table, batch_df: DataFrame, batch: Batch, merge_fn: Transform = lambda df: df
) -> None:
    """Append a micro-batch to the stream's own table, then run ``compact_recent_batches``."""
    table.append(batch_df, batch)
    compact_recent_batches(table, batch, merge_fn)


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, Batch], object],
    every: Interval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, checkpointing to ``checkpoint_path``.

    After a failure Spark replays the last batch with the same ``Batch`` key, which tables and
    topics use to make writes idempotent. The key includes the checkpoint ID, so a stream on a
    new checkpoint, whose batch IDs restart at 0, is never mistaken for a replay.
    """

    @cache
    def get_checkpoint_id() -> str:
        return json.loads(
            Folder(stream_df.sparkSession, checkpoint_path).read_text("metadata")
        )["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_copies():
            batch_handler(batch_df, Batch(get_checkpoint_id(), batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.start(checkpointLocation=checkpoint_path)
