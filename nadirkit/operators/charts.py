"""Aggregate and downsample the position table for charts and maps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.functions.geometry import (
    cell_area_km2,
    latitude_bin,
    has_valid_coordinates,
)
from nadirkit.functions.times import time_bucket_start, micros, micros_between
from nadirkit.operators.dashboard import GLOBE_COLUMNS
from nadirkit.operators.joins import KeySalter, lookup_join
from nadirkit.operators.propagation import TimeGrid
from nadirkit.schemas import POSITION_FIELDS
from nadirkit.session import materialize


def downsample_latitudes(
    positions: DataFrame, bucket_size: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return the first, last, minimum and maximum latitude per name and time bucket.

    This is M4 downsampling, which preserves the shape of the plotted line.
    """
    points = positions.filter("latitude IS NOT NULL AND timestamp IS NOT NULL")
    return points.groupBy(
        "name", time_bucket_start("timestamp", bucket_size).alias("bucket_start")
    ).agg(
        F.expr("min(struct(timestamp, latitude)).latitude AS first_latitude"),
        F.expr("max(struct(timestamp, latitude)).latitude AS last_latitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.count("*").alias("n_points"),
    )


def density_grid(positions: DataFrame, cell_degrees: int = 6) -> DataFrame:
    """Count positions and distinct objects per grid cell, and compute positions per unit area."""
    lat_index = latitude_bin(F.col("latitude"), 180 // cell_degrees)
    lon_index = F.expr(
        f"int(floor((longitude + 180) / {cell_degrees})) % {360 // cell_degrees}"
    )
    cells = (
        positions.filter(has_valid_coordinates())
        .groupBy(
            (lat_index * cell_degrees - 90).alias("lat_lo"),
            (lon_index * cell_degrees - 180).alias("lon_lo"),
        )
        .agg(
            F.count("*").alias("n_positions"),
            F.count_distinct("norad_id").alias("n_objects"),
        )
    )
    area = cell_area_km2(F.col("lat_lo"), cell_degrees) / 1e6
    return cells.withColumn("per_million_km2", F.col("n_positions") / area)


def replay_frames(positions: DataFrame, frames: TimeGrid) -> DataFrame:
    """Return the latest positions per name as of each frame, including ties.

    Positions are reduced to one timestamp per name and frame before being forward-filled.
    """
    frame_index = F.ceil(
        micros_between(F.lit(frames.start), "timestamp") / micros(frames.step)
    )
    latest_per_frame = (
        positions.filter("name IS NOT NULL")
        .filter(F.col("timestamp") <= frames.start + (frames.count - 1) * frames.step)
        .groupBy("name", F.greatest(frame_index, F.lit(0)).alias("first_frame"))
        .agg(F.max("timestamp").alias("timestamp"), F.count("*").alias("n"))
    )
    frame_window = Window.partitionBy("name").orderBy("first_frame")
    next_frame = F.lead("first_frame", 1, frames.count).over(frame_window)
    frame_ranges = materialize(
        latest_per_frame.withColumn("last_frame", next_frame - 1), "shown"
    )
    joined = KeySalter(frame_ranges, "name", count="n").join(
        positions.select(*GLOBE_COLUMNS), frame_ranges, "timestamp"
    )
    exploded = joined.withColumn(
        "frame", F.explode(F.sequence("first_frame", "last_frame"))
    )
    return exploded.select(
        frames.instant(F.col("frame")).alias("frame_at"), *GLOBE_COLUMNS
    )


def lowest_objects(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` lowest-altitude objects per day. Ties share a rank and are all kept.

    Ranking runs on distinct altitudes rather than objects, so any number of ties adds only one
    row to the window.
    """
    daily_minima = (
        positions.filter(
            "norad_id IS NOT NULL AND timestamp IS NOT NULL AND altitude_km > 0"
        )
        .groupBy(F.to_date("timestamp").alias("event_date"), "norad_id")
        .agg(
            F.expr(
                "min(struct(altitude_km AS min_altitude_km, timestamp AS lowest_at)) AS low"
            )
        )
        .select("event_date", "norad_id", "low.*")
    )
    altitude_window = Window.partitionBy("event_date").orderBy("min_altitude_km")
    altitude_counts = daily_minima.groupBy("event_date", "min_altitude_km").count()
    ranks = (
        altitude_counts.withColumn("level", F.row_number().over(altitude_window))
        .filter(F.col("level") <= top_n)
        .withColumn(
            "altitude_rank", (F.sum("count").over(altitude_window) - F.col("count") + 1)
        )
        .filter(F.col("altitude_rank") <= top_n)
    )
    return daily_minima.join(ranks, ["event_date", "min_altitude_km"]).selectExpr(
        "event_date", "norad_id", "int(altitude_rank)", "min_altitude_km", "lowest_at"
    )


def sample_per_name(
    positions: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per name, uniformly and without replacement.

    Each row gets an exponentially distributed sort key from a hash of its content, and the rows
    with the smallest keys are kept, so the sample is independent of partitioning and row order.
    Each task shuffles only its local top rows.

    Duplicate rows are separate candidates. They are counted, and only their smallest keys are
    generated: with k duplicates remaining, the gap to the next key is exponential with mean 1 / k.
    """

    def gap_sql(k: str) -> str:
        return f"-ln((shiftrightunsigned(xxhash64(content, {k}), 11) + 1) / {2**53}D) / {k}"

    remaining_counts = "sequence(copies, copies - copy + 1)"
    sort_key = f"if(copy = 1, {gap_sql('copies')}, aggregate({remaining_counts}, 0D, (t, k) -> t + {gap_sql('k')}))"
    candidates = (
        positions.groupBy(*POSITION_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.xxhash64(F.lit(seed), *POSITION_FIELDS).alias("content"),
        )
        .selectExpr("*", f"explode(sequence(1, least(copies, {sample_size}))) AS copy")
        .selectExpr(*POSITION_FIELDS, f"{sort_key} AS wait")
    )
    sample_window = Window.partitionBy("name").orderBy("wait", *POSITION_FIELDS)
    ranked = candidates.withColumn("sample_no", F.row_number().over(sample_window))
    totals = positions.groupBy("name").agg(F.count("*").alias("n_total"))
    return lookup_join(
        ranked.filter(F.col("sample_no") <= sample_size), totals, ["name"]
    ).select("name", "sample_no", "n_total", *list(POSITION_FIELDS)[1:])
