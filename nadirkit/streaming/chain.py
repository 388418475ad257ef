"""End-to-end pipeline: propagate the catalog, publish and ingest positions, expose analytics."""

from pyspark.sql import DataFrame

from nadirkit.schemas import LOG_ENTRY_JSON
from nadirkit.sources.topics import Topic
from nadirkit.streaming.feed import feed_objects_from_catalog, start_feed
from nadirkit.streaming.ingest import start_consumer
from nadirkit.warehouse import Warehouse


def track_catalog(
    warehouse: Warehouse, catalog: DataFrame, ticks: DataFrame, topic: Topic
) -> DataFrame:
    """Ingest the latest snapshot's positions via ``topic`` and return the analytics view.

    Processes the currently available ticks. Later calls resume with any new ticks.
    """
    start_feed(
        warehouse, feed_objects_from_catalog(catalog), ticks, topic
    ).awaitTermination()
    # These messages use catalog IDs, which may not fit in 32 bits.
    start_consumer(warehouse, topic, fields=LOG_ENTRY_JSON).awaitTermination()
    return warehouse.view("analytics_positions")
