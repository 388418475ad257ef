"""The position topic, backed by Kafka or a shared directory.

Both implementations publish a ``value`` column and expose a stream of ``message_id``,
``received_at`` and binary ``value`` columns.
"""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from nadirkit.schemas import MESSAGE_FIELDS, to_ddl
from nadirkit.session import create_empty_df
from nadirkit.sources.files import Folder
from nadirkit.sources.inputs import MAX_BYTES_PER_BATCH
from nadirkit.sources.tables import Batch

DEFAULT_GROUP = "satellite-consumer-group"

# Caps the micro-batch size so that it fits in the cluster's cache after extended downtime.
MAX_MESSAGES_PER_BATCH = 100_000_000


def default_broker() -> str:
    """Return the broker address from ``KAFKA_BROKER``, defaulting to localhost."""
    return os.environ.get("KAFKA_BROKER", "localhost:9092")


def read_committed_offsets(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the offset JSON of a single-source stream's last committed batch, if any."""
    checkpoint_dir = Folder(spark, checkpoint)
    batch_ids = [
        int(name) for name in checkpoint_dir.names("commits") if name.isdigit()
    ]
    return (
        checkpoint_dir.read_text(f"offsets/{max(batch_ids)}").splitlines()[-1]
        if batch_ids
        else None
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed messages. Spark's Kafka connector must be on the classpath.

    ``options`` are passed through to the connector and override the defaults set here.
    """

    servers: str = field(default_factory=default_broker)
    name: str = "satellite_positions"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Send and flush messages. Kafka cannot deduplicate by ``batch``, so replays resend them."""
        options = self._options(topic=self.name)
        messages.select("value").write.format("kafka").options(**options).save()

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        from_latest: bool,
        group: str = DEFAULT_GROUP,
    ) -> DataFrame:
        """Stream the topic. ``from_latest`` applies only if ``checkpoint`` has no saved offsets."""
        options = self._options(
            subscribe=self.name,
            groupIdPrefix=group,
            startingOffsets="latest" if from_latest else "earliest",
            maxOffsetsPerTrigger=str(MAX_MESSAGES_PER_BATCH),
            # Parallelize decoding across the cluster even if the topic has few partitions.
            minPartitions=str(spark.sparkContext.defaultParallelism),
        )
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def unread(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the messages after the committed offsets, without modifying ``checkpoint``."""
        starting_offsets = read_committed_offsets(spark, checkpoint) or "earliest"
        options = self._options(subscribe=self.name) | {
            "startingOffsets": starting_offsets
        }
        return kafka_records_to_messages(
            spark.read.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID packs the partition above a 48-bit offset."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "timestamp AS received_at",
        "value",
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers match ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic with one subdirectory per published batch.

    ``text`` files contain one message per line, without IDs. ``parquet`` files contain full message
    rows, such as those captured from a broker.
    """

    path: str
    file_format: str = "text"

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish the messages atomically, skipping batches that are already published."""
        folder = Folder(messages.sparkSession, self.path)
        batch_dir = f"{batch.writer}-{batch.number}"
        if folder.exists(batch_dir):
            return
        if self.file_format == "text":
            messages = messages.select(F.col("value").cast("string"))
        staging_dir = folder.new_name("_draft-")
        messages.write.save(f"{folder.path}/{staging_dir}", self.file_format)
        if not folder.reveal(staging_dir, batch_dir) and not folder.exists(batch_dir):
            raise OSError(f"Cannot publish {batch_dir} in {folder.path}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return self._load(spark, spark.read)

    def unread(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the messages not yet in a committed batch, without modifying ``checkpoint``.

        Pending files are selected by name, so processed files are never opened.
        """
        if not (offsets := read_committed_offsets(spark, checkpoint)):
            return self.read(spark)
        source_log = spark.read.schema("path STRING, batchId BIGINT").json(
            f"{checkpoint}/sources/0"
        )
        committed = source_log.filter(
            F.col("batchId") <= json.loads(offsets)["logOffset"]
        )
        strip_scheme = "regexp_replace({}, '^[^/]*/+', '') AS file".format
        Folder(spark, self.path).create()
        files = spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        listing = files.selectExpr("path", strip_scheme("_metadata.file_path"))
        pending = listing.join(
            committed.selectExpr(strip_scheme("path")), "file", "left_anti"
        ).select("path")
        paths = [_escape_glob(path) for (path,) in pending.collect()]
        return (
            self._load(spark, spark.read, paths)
            if paths
            else create_empty_df(spark, MESSAGE_FIELDS)
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        from_latest: bool,
        group: str = DEFAULT_GROUP,
    ) -> DataFrame:
        """Stream the topic. ``from_latest`` applies only if ``checkpoint`` has no saved progress.

        A file source cannot start from the latest offset. Instead, the first subscription runs a
        no-op query on the same checkpoint, which commits the backlog without opening its files.
        """
        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        stream = self._load(spark, reader)
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.exists("subscribed"):
            if from_latest:
                noop_writer = stream.writeStream.foreachBatch(
                    lambda batch_df, batch_id: None
                )
                noop_writer = noop_writer.option(
                    "checkpointLocation", checkpoint
                ).trigger(availableNow=True)
                noop_writer.start().awaitTermination()
            checkpoint_dir.write_text("subscribed", f"{group} {self.path}")
        return stream

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        files: list[str] | None = None,
    ) -> DataFrame:
        Folder(spark, self.path).create()
        reader = reader.option("recursiveFileLookup", True)
        if self.file_format != "text":
            return reader.schema(to_ddl(MESSAGE_FIELDS)).load(
                files or self.path, self.file_format
            )
        return reader.text(files or self.path).selectExpr(
            "CAST(NULL AS BIGINT) AS message_id",
            "_metadata.file_modification_time AS received_at",
            "CAST(value AS BINARY) AS value",
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://[host:port,...][/name]``, otherwise a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers or default_broker(), name or KafkaTopic.name)
