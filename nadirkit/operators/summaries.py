"""Mergeable altitude aggregates, for incremental updates without rereading historical raw rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.times import time_bucket_start

# Summary column -> (aggregate expression over positions, function that merges partial results).
PARTIAL_AGGREGATES = {
    "n_positions": ("count(*)", "sum"),
    "n_altitudes": ("count(altitude_km)", "sum"),
    "sum_altitude_km": ("sum(altitude_km)", "sum"),
    "min_altitude_km": ("min(altitude_km)", "min"),
    "max_altitude_km": ("max(altitude_km)", "max"),
    "last_seen": ("max(timestamp)", "max"),
}
FIELDS = {
    "n_positions": "BIGINT",
    "n_altitudes": "BIGINT",
    "sum_altitude_km": "DOUBLE",
    "min_altitude_km": "DOUBLE",
    "max_altitude_km": "DOUBLE",
    "last_seen": "TIMESTAMP",
}


def hour_start() -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return time_bucket_start("timestamp", timedelta(hours=1)).alias("hour_start")


def summarise(positions: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute the partial aggregates of ``positions``, grouped by ``keys``."""
    return positions.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, (sql, _) in PARTIAL_AGGREGATES.items())
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates by ``keys``, also computing any ``extra_aggs``."""
    merge_exprs = (
        F.expr(f"{merge_fn}({name}) AS {name}")
        for name, (_, merge_fn) in PARTIAL_AGGREGATES.items()
    )
    return summaries.groupBy(*keys).agg(*merge_exprs, *extra_aggs)


def mean_altitude() -> Column:
    """Return a summary's unrounded mean altitude, or null if it has no altitude values."""
    return F.expr("try_divide(sum_altitude_km, n_altitudes) AS avg_altitude_km")
