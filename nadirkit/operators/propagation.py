"""Orbit propagation for entire catalogs over many timestamps."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.elements import is_deep_space
from nadirkit.functions.times import micros
from nadirkit.operators import deep_space, sgp4
from nadirkit.schemas import ELEMENTS
from nadirkit.session import get_parallelism

FEED_INTERVAL = timedelta(seconds=10)

# Split work by object and page of timestamps, so long time ranges parallelize like large catalogs.
INSTANTS_PER_PAGE = 1024

# About 16 MB of ticks.
MAX_BROADCAST_TICKS = 500_000

MIN_ROWS_PER_TASK = 2000


@dataclass(frozen=True)
class TimeGrid:
    """A grid of ``count`` evenly spaced timestamps beginning at ``start``."""

    start: datetime
    step: timedelta
    count: int

    def __post_init__(self):
        if self.count < 1 or self.step <= timedelta(0):
            raise ValueError(
                "A time grid needs a positive step and at least one instant."
            )

    @classmethod
    def between(
        cls, start: datetime, end: datetime, step: timedelta = FEED_INTERVAL
    ) -> "TimeGrid":
        """Create a grid from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(start, step, -((start - end) // step))

    def instant(self, index: Column) -> Column:
        """Return the timestamp at the given index, which may be fractional."""
        offset = (index * micros(self.step)).cast("bigint")
        return F.timestamp_micros(F.unix_micros(F.lit(self.start)) + offset)


def to_feed_objects(catalog_df: DataFrame) -> DataFrame:
    """Select catalog elements with the ``name`` and ``norad_id`` columns used to store positions."""
    return catalog_df.selectExpr(
        "object_name AS name", "norad_cat_id AS norad_id", "epoch", *ELEMENTS
    )


def cross_join_grid(objects: DataFrame, key: str, grid: TimeGrid) -> DataFrame:
    """Cross join objects, identified by ``key``, with every ``timestamp`` in the grid."""
    last_index = grid.count - 1
    if grid.count <= INSTANTS_PER_PAGE:
        pages = objects.repartition(get_parallelism(objects), key)
        indexes_sql = f"sequence(0L, {last_index})"
    else:
        pages = objects.selectExpr(
            "*", f"explode(sequence(0L, {last_index}, {INSTANTS_PER_PAGE})) page"
        )
        pages = pages.repartition(get_parallelism(objects), key, "page")
        indexes_sql = (
            f"sequence(page, least(page + {INSTANTS_PER_PAGE - 1}, {last_index}))"
        )
    exploded_df = pages.selectExpr("*", f"explode({indexes_sql}) AS grid_index")
    return exploded_df.select(
        *objects.columns, grid.instant(F.col("grid_index")).alias("timestamp")
    )


def cross_join_ticks(
    objects: DataFrame, ticks: DataFrame, n_objects: int | None = None
) -> DataFrame:
    """Cross join objects with ``ticks``, using each ``tick_at`` as the ``timestamp``.

    Ticks are hashed into pages and each object is replicated per page. Ticks are broadcast only if
    their count is within the limit; larger inputs have enough pages to parallelize a shuffle join.
    Pass ``n_objects`` to avoid splitting a small batch into many tiny tasks and files.
    """
    n_ticks = ticks.count()
    n_pages = max(1, math.ceil(n_ticks / INSTANTS_PER_PAGE))
    tick_pages = ticks.selectExpr(
        f"pmod(xxhash64(*), {n_pages}) AS page", "tick_at AS timestamp"
    )
    if n_ticks <= MAX_BROADCAST_TICKS:
        tick_pages = F.broadcast(tick_pages)
    object_pages = objects.selectExpr(
        "*", f"explode(sequence(0L, {n_pages - 1})) AS page"
    )
    n_partitions = get_parallelism(objects)
    if n_objects is not None:
        n_partitions = min(n_partitions, 1 + n_objects * n_ticks // MIN_ROWS_PER_TASK)
    return object_pages.repartition(n_partitions).join(tick_pages, "page").drop("page")


def propagate_on_grid(elements: DataFrame, key: str, grid: TimeGrid) -> DataFrame:
    """Compute the inertial position and ``status`` of each element set at every grid timestamp."""
    return sgp4.propagate(cross_join_grid(sgp4.with_orbit_terms(elements), key, grid))


def propagate_at_ticks(elements: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the inertial position and ``status`` of each element set at every tick."""
    return sgp4.propagate(cross_join_ticks(sgp4.with_orbit_terms(elements), ticks))


def propagate_deep_space_at_ticks(elements: DataFrame, ticks: DataFrame) -> DataFrame:
    """Propagate only the valid element sets that ``propagate_at_ticks`` marks as ``deep_space``."""
    deep_space_elements = elements.filter(is_deep_space()).repartition(
        get_parallelism(elements)
    )
    terms = deep_space.with_orbit_terms(
        deep_space_elements, ticks.agg(F.min("tick_at")).scalar()
    )
    return deep_space.propagate(cross_join_ticks(terms, ticks))


def filter_successful_states(states: DataFrame) -> DataFrame:
    """Return the rows where propagation succeeded."""
    return states.filter("status = 'ok'").drop("status")


def build_status_report(states: DataFrame, *id_columns: str) -> DataFrame:
    """Return the tick count and earliest timestamp per object and status."""
    return states.groupBy(*id_columns, "status").agg(
        F.count("*").alias("n_ticks"), F.min("timestamp").alias("first_at")
    )


def report_skipped_objects(records: DataFrame) -> DataFrame:
    """Build a status report for the position records skipped because their status is not ``ok``."""
    return build_status_report(records.filter("status <> 'ok'"), "name", "norad_id")
