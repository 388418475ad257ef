"""Metrics and datasets for the dashboard panels.

The dashboard keys objects by exact ``name``, so fragments that share a name are aggregated
together. Duplicate and out-of-range rows are counted like any others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.functions.geometry import latitude_bin
from nadirkit.functions.numbers import (
    partial_mean_aggs,
    merge_partial_mean_aggs,
    round_to,
    rounded_mean,
)
from nadirkit.functions.times import format_update_time
from nadirkit.operators.joins import KeySalter, lookup_join
from nadirkit.operators.sequences import sort_skew_safe, sort_with_row_index
from nadirkit.session import materialize

GLOBE_COLUMNS = ("name", "latitude", "longitude", "altitude_km", "timestamp")

POSITION_ROLLUP = """
SELECT name, norad_id, avg(altitude_km) AS avg_altitude_km, min(altitude_km) AS min_altitude_km,
       max(altitude_km) AS max_altitude_km, count(*) AS total_records, max(timestamp) AS last_seen
FROM {positions}
GROUP BY name, norad_id
"""


def name_totals(positions: DataFrame) -> DataFrame:
    """Aggregate positions by name for the KPI, statistics and globe panels. Supports streaming."""
    return positions.groupBy("name").agg(
        F.count("*").alias("n_positions"),
        F.max("timestamp").alias("last_seen"),
        F.min("altitude_km").alias("lowest"),
        F.max("altitude_km").alias("highest"),
        *partial_mean_aggs("altitude_km"),
        *partial_mean_aggs("latitude"),
    )


def headline_figures(totals: DataFrame) -> DataFrame:
    """Reduce ``name_totals`` to one row: object and position counts, mean altitude, last update."""
    grand_totals = totals.agg(
        F.count("name").alias("total_sats"),
        F.coalesce(F.sum("n_positions"), F.lit(0)).alias("total_pos"),
        F.max("last_seen").alias("last_update"),
        *merge_partial_mean_aggs("altitude_km"),
    )
    return grand_totals.select(
        "total_sats",
        "total_pos",
        rounded_mean("altitude_km").alias("avg_alt"),
        "last_update",
        format_update_time("last_update").alias("last_update_label"),
    )


def position_kpis(positions: DataFrame) -> DataFrame:
    """Compute the headline KPIs in a single pass over the positions."""
    return headline_figures(name_totals(positions))


def position_rollup(positions: DataFrame) -> DataFrame:
    """Compute unrounded altitude statistics per name and catalog number."""
    return positions.sparkSession.sql(POSITION_ROLLUP, positions=positions.select("*"))


def stats_from_totals(totals: DataFrame) -> DataFrame:
    """Derive per-name altitude and latitude statistics from ``name_totals``, to one decimal."""
    return totals.select(
        "name",
        rounded_mean("altitude_km").alias("avg_altitude_km"),
        round_to("lowest", 1).alias("min_altitude_km"),
        round_to("highest", 1).alias("max_altitude_km"),
        rounded_mean("latitude").alias("avg_latitude"),
        "n_positions",
    )


def object_stats(positions: DataFrame) -> DataFrame:
    """Compute per-name statistics in a single pass over the positions. Supports streaming."""
    return stats_from_totals(name_totals(positions))


def sort_by_altitude_desc(stats: DataFrame) -> DataFrame:
    """Sort ``object_stats`` by descending mean altitude, nulls last."""
    return stats.orderBy(F.desc_nulls_last("avg_altitude_km"), "name")


def with_altitude_rank(stats: DataFrame) -> DataFrame:
    """Add ``altitude_rank`` to ``object_stats``: 1 plus the number of names with a higher mean.

    Names are counted per distinct mean altitude, and the means are ranked within buckets that widen
    with altitude. Fewer than 1,500 buckets cover all doubles, so their totals fit in a small array.
    """
    stats = materialize(stats, "object-stats")
    bucket = F.expr("coalesce(rint(asinh(avg_altitude_km)), double('-inf'))")
    altitude_counts = (
        stats.groupBy("avg_altitude_km")
        .agg(F.count("*").alias("n"))
        .withColumn("band", bucket)
    )
    bucket_counts = altitude_counts.groupBy("band").agg(F.sum("n").alias("n"))
    bucket_array = bucket_counts.agg(F.collect_list(F.struct("band", "n"))).scalar()
    bucket_window = Window.partitionBy("band").orderBy(
        F.desc_nulls_last("avg_altitude_km")
    )
    running_counts = altitude_counts.withColumns(
        {"bands": bucket_array, "reached": F.sum("n").over(bucket_window)}
    )
    rank_offset = (
        "aggregate(bands, 0L, (total, b) -> total + if(b.band > band, b.n, 0))"
    )
    ranks = running_counts.selectExpr(
        "avg_altitude_km",
        f"{rank_offset} + reached - n + 1 AS altitude_rank",
    )
    return lookup_join(stats, ranks, ["avg_altitude_km"])


def last_seen(positions: DataFrame) -> DataFrame:
    """Return the ``name_totals`` columns required by ``positions_at_last_seen``."""
    return name_totals(positions).select("name", "n_positions", "last_seen")


def positions_at_last_seen(positions: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the rows at each name's ``last_seen``, including ties.

    Rows with a null name or timestamp never match.
    """
    salter = KeySalter(totals, "name", count="n_positions")
    latest_timestamps = totals.selectExpr("name", "last_seen AS timestamp")
    latest = salter.join(
        positions.select(*GLOBE_COLUMNS),
        latest_timestamps,
        "timestamp",
        how="left_semi",
    )
    return latest.select(*GLOBE_COLUMNS)


def latest_positions(positions: DataFrame) -> DataFrame:
    """Return all rows at the latest timestamp for each name.

    A window would shuffle all of a name's candidates to one task, whereas ``max`` is combined
    map-side. The materialized maxima are broadcast if small, which avoids shuffling the positions.
    """
    return positions_at_last_seen(
        positions, materialize(last_seen(positions), "last-seen")
    )


def display_tracks(latest: DataFrame, num_points: int = 60) -> DataFrame:
    """Generate a decorative track on the globe for each latest position.

    This is not a real orbit: it spans 540 degrees of longitude and its latitude may pass the poles.
    """
    phase = f"(-pi() + 2 * pi() * k / {num_points - 1})"
    return latest.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS k"
    ).selectExpr(
        "name",
        "k",
        f"pmod(longitude + 1.5 * degrees({phase}), 360) - 180 AS longitude",
        f"(abs(latitude) + 10) * sin({phase} + radians(latitude)) AS latitude",
    )


def select_latitudes(positions: DataFrame) -> DataFrame:
    """Select the name and latitude of every position."""
    return positions.select("name", "latitude")


def latitude_history(positions: DataFrame) -> DataFrame:
    """Return each position's name, latitude and timestamp, sorted by timestamp with nulls last."""
    points = positions.select("name", "latitude", "timestamp")
    return sort_skew_safe(points, F.asc_nulls_last("timestamp"), "name")


def latitude_series(positions: DataFrame) -> DataFrame:
    """Return ``latitude_history`` with ``seq``, a 1-based row number within each name.

    ``positions`` is shuffled once but scanned more than once, so pass a materialized DataFrame.
    """
    points = positions.select("name", "latitude", "timestamp")
    series = sort_with_row_index(points, ["name"], ["timestamp", "name", "latitude"])
    return series.selectExpr("name", "index + 1 AS seq", "latitude", "timestamp")


def latitude_histogram(positions: DataFrame, num_bins: int = 30) -> DataFrame:
    """Count rows per name and latitude bin, omitting empty bins. Supports streaming."""
    bin_width = 180 / num_bins
    in_range = select_latitudes(positions).filter(F.col("latitude").between(-90, 90))
    counts = in_range.groupBy(
        "name", latitude_bin(F.col("latitude"), num_bins).alias("bin")
    ).count()
    return counts.selectExpr(
        "name",
        "bin",
        f"bin * {bin_width}D - 90 AS bin_lo",
        f"(bin + 1) * {bin_width}D - 90 AS bin_hi",
        "count AS n",
    )
