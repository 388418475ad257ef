"""Approximate aggregations using mergeable sketches, so no group is collected into one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.geometry import latitude_bin

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def object_sketches(positions: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of distinct objects per UTC date and latitude band."""
    valid_df = positions.filter(
        "norad_id IS NOT NULL AND timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90"
    )
    return valid_df.groupBy(
        F.to_date("timestamp").alias("event_date"),
        latitude_bin(F.col("latitude")).alias("bin"),
    ).agg(
        F.count("*").alias("n_positions"),
        F.hll_sketch_agg("norad_id", SKETCH_BITS).alias("sketch"),
    )


def distinct_object_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct objects per date and band, per date, per band and overall; null means "all"."""
    aggregates = (
        F.expr("coalesce(sum(n_positions), 0) AS n_positions"),
        F.expr(
            "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS approx_objects"
        ),
    )
    keys = ("event_date", "bin")
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *aggregates
    )
    return subtotals.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def estimate_altitude_quantiles(positions: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate p5, p50 and p95 altitude per name, with a rank error of at most n / accuracy."""
    quantiles = (
        positions.filter("altitude_km IS NOT NULL")
        .groupBy("name")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("altitude_km", [0.05, 0.5, 0.95], accuracy).alias("at"),
        )
    )
    return quantiles.selectExpr(
        "name", "n", "at[0] AS p05_km", "at[1] AS p50_km", "at[2] AS p95_km"
    )
