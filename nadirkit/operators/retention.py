"""Retention filtering and auditing for positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def survivors(positions: DataFrame, cutoff: Column) -> DataFrame:
    """Return the positions strictly after ``cutoff``, including future-dated ones."""
    return positions.filter(F.col("timestamp") > cutoff)


def audit_retention(positions: DataFrame, cutoff: Column) -> DataFrame:
    """Return one row counting the positions to remove, keep or quarantine for a null timestamp."""
    counts = positions.agg(
        F.count("*").alias("n_before"),
        F.count_if(F.col("timestamp") <= cutoff).alias("n_removed"),
        F.count_if(F.col("timestamp") > cutoff).alias("n_kept"),
        F.count_if(F.isnull("timestamp")).alias("n_undated"),
    )
    return counts.select(cutoff.alias("cutoff"), "*")
