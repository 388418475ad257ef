"""Live feed producer that publishes one position message per object and tick."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nadirkit.functions.elements import is_deep_space
from nadirkit.jobs.catalog import check_element_sets
from nadirkit.operators import deep_space, propagation, sgp4
from nadirkit.operators.catalog import get_latest_snapshot, parse_epoch
from nadirkit.operators.frames import position_records
from nadirkit.operators.messages import encode_messages
from nadirkit.operators.tle import decode_sets
from nadirkit.session import cached, materialize
from nadirkit.sources.tables import Batch, Transform
from nadirkit.sources.topics import Topic
from nadirkit.streaming.runner import Interval, start
from nadirkit.warehouse import Warehouse

log = logging.getLogger(__name__)


def feed_objects_from_sets(warehouse: Warehouse, element_sets: DataFrame) -> DataFrame:
    """Build feed objects from TLEs. Sets that fail to decode go to ``undecodable_sets``."""
    check_element_sets(warehouse, element_sets)
    return decode_sets(element_sets).drop("checksum_ok")


def feed_objects_from_catalog(catalog: DataFrame) -> DataFrame:
    """Build feed objects from every row of the latest catalog snapshot."""
    return propagation.to_feed_objects(parse_epoch(get_latest_snapshot(catalog)))


def _build_propagator(orbit_terms: DataFrame, propagate: Transform) -> Transform:
    """Materialize and count the orbit terms once, and return a transform from ticks to states."""
    orbit_terms = materialize(orbit_terms, "orbit-terms")
    n_objects = orbit_terms.count()
    return lambda ticks: propagate(
        propagation.cross_join_ticks(orbit_terms, ticks, n_objects)
    )


def start_feed(
    warehouse: Warehouse,
    objects: DataFrame,
    ticks: DataFrame,
    topic: Topic,
    every: Interval = None,
    with_deep_space: bool = False,
) -> StreamingQuery:
    """Publish each object's position at every tick in the ``ticks`` stream.

    ``objects`` contains ``name``, ``norad_id``, ``epoch`` and the orbital elements, and is read
    once at startup. Objects that cannot be propagated are recorded in ``feed_skipped`` and do not
    block the others. This includes objects with orbital periods of 225 minutes or more, unless
    ``with_deep_space`` is set.
    """
    near_earth_df, propagators = objects, []
    if with_deep_space:
        deep_space_df = objects.filter(is_deep_space())
        near_earth_df = objects.filter(~is_deep_space())
        orbit_terms = deep_space.with_orbit_terms(deep_space_df, F.current_timestamp())
        propagators.append(_build_propagator(orbit_terms, deep_space.propagate))
    propagators.append(
        _build_propagator(sgp4.with_orbit_terms(near_earth_df), sgp4.propagate)
    )
    skipped_table = warehouse.table("feed_skipped", daily_by="first_at")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        states = reduce(
            DataFrame.unionByName, (propagate(batch_df) for propagate in propagators)
        )
        with cached(position_records(states)) as records:
            positions = propagation.filter_successful_states(records)
            topic.publish(encode_messages(positions), batch)
            skipped_table.append(propagation.report_skipped_objects(records), batch)
            if log.isEnabledFor(logging.INFO):
                log.info("Batch %d: sent %d messages", batch.number, positions.count())

    return start(ticks, warehouse.checkpoint("feed"), process_batch, every)
